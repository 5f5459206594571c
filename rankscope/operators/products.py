"""Product feature and text tables from product snapshot rows.

Input rows carry ``query``, ``position``, ``productId`` and a ``product``
struct (schema ``PRODUCT_BODY``); any other key columns present (such as
``run_id``) are carried through in front.  Every feature is one column
expression, so the whole table is one narrow ``select`` under whole-stage
codegen; text cleaning is the only regex-heavy part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.functions.dates import parse_iso_date
from rankscope.functions.text import clean_text, word_count
from rankscope.schemas import PRODUCT_BODY

# Anchor of the "days since" features.  Keep it fixed across runs: a moving
# anchor changes every stored feature row and defeats de-duplication.
DEFAULT_AS_OF = "2027-01-01"

_PRODUCT_FIELDS = [f.name for f in PRODUCT_BODY.fields]

_LEAD_KEYS = ("run_id",)


def _lead_keys(df: DataFrame) -> list[str]:
    return [c for c in _LEAD_KEYS if c in df.columns]


def has_body(product: Column) -> Column:
    """True when the product struct is present and has any non-null field."""
    any_field = F.lit(False)
    for name in _PRODUCT_FIELDS:
        any_field = any_field | product[name].isNotNull()
    return product.isNotNull() & any_field


def with_body(products: DataFrame) -> DataFrame:
    """Rows whose product body is neither null nor empty."""
    return products.filter(has_body(F.col("product")))


def _length(col: Column) -> Column:
    return F.coalesce(F.length(col), F.lit(0)).cast("long")


def _count(col: Column) -> Column:
    return F.coalesce(F.array_size(col), F.lit(0)).cast("long")


def _log1p(col: Column) -> Column:
    return F.log1p(col.cast("double"))


def _flag(col: Column) -> Column:
    return F.when(col, 1).otherwise(0).cast("int")


def product_features(products: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The 32-column numeric product table, 17 columns stored as ln(1 + x).

    Missing numbers count as 0, a missing category or language as ''; msrp
    comes from the first SKU and the in-app flag and interactive elements
    from the first rating entry.  Dates are UTC days; "days since" counts
    from the date to ``as_of`` and is null when the date is.
    """
    p = F.col("product")
    first_rating = F.get(p["productRatings"], 0)
    first_sku = F.get(p["skusSummary"], 0)
    anchor = F.lit(dt.date.fromisoformat(as_of))
    release = parse_iso_date(p["releaseDateUtc"])
    update = parse_iso_date(p["lastUpdateDateUtc"])

    def num(name: str) -> Column:
        return F.coalesce(p[name].cast("double"), F.lit(0.0))

    cols = [
        _log1p(_length(p["title"])).alias("title_length"),
        _log1p(word_count(p["title"])).alias("title_word_count"),
        _length(p["shortTitle"]).alias("shortTitle_length"),
        _log1p(_length(p["description"])).alias("description_length"),
        _log1p(word_count(p["description"])).alias("description_word_count"),
        _log1p(_length(p["shortDescription"])).alias("shortDescription_length"),
        _count(p["supportedLanguages"]).alias("supportedLanguages_count"),
        _log1p(_count(p["platforms"])).alias("platforms_count"),
        _log1p(_count(p["features"])).alias("features_count"),
        _log1p(_count(p["permissionsRequired"])).alias("permissionsRequired_count"),
        _log1p(_count(p["images"])).alias("images_count"),
        _log1p(_count(p["screenshots"])).alias("screenshots_count"),
        _count(p["trailers"]).alias("trailers_count"),
        _count(first_rating["interactiveElements"]).alias("interactiveElements_count"),
        _log1p(num("averageRating")).alias("averageRating"),
        _log1p(num("ratingCount")).alias("ratingCount"),
        num("price").alias("price"),
        _log1p(F.coalesce(first_sku["msrp"], F.lit(0.0))).alias("msrp"),
        _log1p(num("approximateSizeInBytes")).alias("approximateSizeInBytes"),
        _log1p(num("maxInstallSizeInBytes")).alias("maxInstallSizeInBytes"),
        _flag(p["hasAddOns"]).alias("hasAddOns"),
        _flag(p["hasThirdPartyIAPs"]).alias("hasThirdPartyIAPs"),
        _flag(first_rating["hasInAppPurchases"]).alias("hasInAppPurchases"),
        F.coalesce(p["categoryId"], F.lit("")).alias("categoryId"),
        F.coalesce(p["language"], F.lit("")).alias("language"),
        release.alias("releaseDateUtc"),
        update.alias("lastUpdateDateUtc"),
        _log1p(F.datediff(anchor, release)).alias("days_since_release"),
        _log1p(F.datediff(anchor, update)).alias("days_since_update"),
    ]
    return with_body(products).select(
        *_lead_keys(products), "query", "position", "productId", *cols)


def product_texts(products: DataFrame) -> DataFrame:
    """Cleaned title, short title, description and short description."""
    p = F.col("product")
    return with_body(products).select(
        *_lead_keys(products), "query", "position", "productId",
        *[clean_text(p[name]).alias(name)
          for name in ("title", "shortTitle", "description", "shortDescription")],
    )
