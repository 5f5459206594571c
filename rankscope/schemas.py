"""Explicit schemas of response bodies, snapshots and feature tables.

Bodies arrive as JSON text; they are parsed with these schemas instead of
inferring one, so that a malformed body yields nulls rather than a new
column set.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEARCH_BODY = T.StructType([
    T.StructField("productsList", T.ArrayType(T.StructType([
        T.StructField("productId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publisherName", T.StringType()),
    ]))),
    T.StructField("cursor", T.StringType()),
])

REVIEW_ITEM = T.StructType([
    T.StructField("rating", T.DoubleType()),
    T.StructField("helpfulPositive", T.LongType()),
    T.StructField("helpfulNegative", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("publishedDate", T.StringType()),
])

REVIEWS_BODY = T.StructType([
    T.StructField("items", T.ArrayType(REVIEW_ITEM)),
    T.StructField("hasMorePages", T.BooleanType()),
    T.StructField("nextPageNumber", T.IntegerType()),
    T.StructField("totalCount", T.LongType()),
])

_STR_LIST = T.ArrayType(T.StringType())

PRODUCT_BODY = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("shortTitle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("shortDescription", T.StringType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("releaseDateUtc", T.StringType()),
    T.StructField("lastUpdateDateUtc", T.StringType()),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("ratingCount", T.LongType()),
    T.StructField("approximateSizeInBytes", T.LongType()),
    T.StructField("maxInstallSizeInBytes", T.LongType()),
    T.StructField("hasAddOns", T.BooleanType()),
    T.StructField("hasThirdPartyIAPs", T.BooleanType()),
    T.StructField("supportedLanguages", _STR_LIST),
    T.StructField("platforms", _STR_LIST),
    T.StructField("features", _STR_LIST),
    T.StructField("permissionsRequired", _STR_LIST),
    T.StructField("images", _STR_LIST),
    T.StructField("screenshots", _STR_LIST),
    T.StructField("trailers", _STR_LIST),
    T.StructField("skusSummary", T.ArrayType(T.StructType([
        T.StructField("msrp", T.DoubleType()),
    ]))),
    T.StructField("productRatings", T.ArrayType(T.StructType([
        T.StructField("hasInAppPurchases", T.BooleanType()),
        T.StructField("interactiveElements", _STR_LIST),
    ]))),
])

# Key columns that every feature table starts with.
ROW_KEYS = ["query", "position", "productId"]

PRODUCT_FEATURES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("title_length", T.DoubleType()),
    T.StructField("title_word_count", T.DoubleType()),
    T.StructField("shortTitle_length", T.LongType()),
    T.StructField("description_length", T.DoubleType()),
    T.StructField("description_word_count", T.DoubleType()),
    T.StructField("shortDescription_length", T.DoubleType()),
    T.StructField("supportedLanguages_count", T.LongType()),
    T.StructField("platforms_count", T.DoubleType()),
    T.StructField("features_count", T.DoubleType()),
    T.StructField("permissionsRequired_count", T.DoubleType()),
    T.StructField("images_count", T.DoubleType()),
    T.StructField("screenshots_count", T.DoubleType()),
    T.StructField("trailers_count", T.LongType()),
    T.StructField("interactiveElements_count", T.LongType()),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("ratingCount", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("msrp", T.DoubleType()),
    T.StructField("approximateSizeInBytes", T.DoubleType()),
    T.StructField("maxInstallSizeInBytes", T.DoubleType()),
    T.StructField("hasAddOns", T.IntegerType()),
    T.StructField("hasThirdPartyIAPs", T.IntegerType()),
    T.StructField("hasInAppPurchases", T.IntegerType()),
    T.StructField("categoryId", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("releaseDateUtc", T.DateType()),
    T.StructField("lastUpdateDateUtc", T.DateType()),
    T.StructField("days_since_release", T.DoubleType()),
    T.StructField("days_since_update", T.DoubleType()),
])

PRODUCT_TEXTS = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("shortTitle", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("shortDescription", T.StringType()),
])

REVIEW_FEATURES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_review_rating", T.DoubleType()),
    T.StructField("median_review_rating", T.DoubleType()),
    T.StructField("positive_votes_sum", T.LongType()),
    T.StructField("negative_votes_sum", T.LongType()),
    T.StructField("avg_positive_votes", T.DoubleType()),
    T.StructField("avg_negative_votes", T.DoubleType()),
    T.StructField("percent_empty_reviews", T.DoubleType()),
    T.StructField("percent_reviews_with_title", T.DoubleType()),
    T.StructField("review_count_0_words", T.LongType()),
    T.StructField("review_count_1_50_words", T.LongType()),
    T.StructField("review_count_51_100_words", T.LongType()),
    T.StructField("review_count_101_plus_words", T.LongType()),
])

REVIEW_TEXTS = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("reviewText", T.StringType()),
])

# Stored feature kinds and the columns of their documents.
FEATURE_KINDS = {
    "product_features": PRODUCT_FEATURES,
    "product_texts": PRODUCT_TEXTS,
    "review_features": REVIEW_FEATURES,
    "review_texts": REVIEW_TEXTS,
}


# Snapshot tables replayed into the feature tables: one product line per
# (run, query, position) and one review line per listed review.
PRODUCT_SNAPSHOT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("product", PRODUCT_BODY),
])

REVIEW_SNAPSHOT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("review_seq", T.LongType()),
] + list(REVIEW_ITEM.fields))


class SnapshotSchemaError(ValueError):
    """A snapshot table lacks a column or holds it with another type."""


def _problems(actual: T.DataType, expected: T.DataType, path: str) -> list[str]:
    if isinstance(expected, T.StructType):
        if not isinstance(actual, T.StructType):
            return [f"{path}: expected a struct, found {actual.simpleString()}"]
        found = {f.name: f.dataType for f in actual.fields}
        out = []
        for f in expected.fields:
            name = f"{path}.{f.name}" if path else f.name
            if f.name not in found:
                out.append(f"{name}: missing")
            else:
                out.extend(_problems(found[f.name], f.dataType, name))
        return out
    if actual != expected:
        return [f"{path}: expected {expected.simpleString()}, found {actual.simpleString()}"]
    return []


def validate_schema(schema: T.StructType, expected: T.StructType, table: str) -> None:
    """Raise ``SnapshotSchemaError`` unless every expected column (and
    nested field) is present with its type; extra columns are allowed."""
    problems = _problems(schema, expected, "")
    if problems:
        raise SnapshotSchemaError(f"{table}: " + "; ".join(problems))
