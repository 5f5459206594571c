"""Jobs that build the four feature tables from snapshot rows.

``product_records`` holds one row per (run, query, rank) with the product
body as a struct; ``review_records`` one row per review listed under a
ranked product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import products as P
from rankscope.operators import reviews as R
from rankscope.operators.products import has_body
from rankscope.sources.tables import read_table


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_records")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_records")


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric product features of every ranked product with a body."""
    return P.product_features(_products(spark, data_dir))


def product_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned product texts of every ranked product with a body."""
    return P.product_texts(_products(spark, data_dir))


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review aggregates per ranked product with reviews."""
    return R.review_features(_reviews(spark, data_dir))


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, de-duplicated reviews per ranked product."""
    return R.review_texts(_reviews(spark, data_dir))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title and body of every review line."""
    return R.clean_review_text(_reviews(spark, data_dir))


def distinct_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines with landed-twice copies collapsed."""
    return R.distinct_review_lines(_reviews(spark, data_dir))


def profile_review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the review lines, with the published-date range."""
    return R.profile_table(_reviews(spark, data_dir), {"published_day": "publishedDate"})


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl run: queries, products, empty products, reviews, reviewed
    products.  Distinct counts are planned as two-phase aggregates, so a run
    holding most rows never lands in one task."""
    products = _products(spark, data_dir)
    reviews = _reviews(spark, data_dir)
    queries = (products.select("run_id", "query").unionByName(reviews.select("run_id", "query"))
               .groupBy("run_id").agg(F.countDistinct("query").alias("queries")))
    prod = products.groupBy("run_id").agg(
        F.count_if(has_body(F.col("product"))).alias("products"),
        F.count_if(~has_body(F.col("product"))).alias("empty_products"))
    rev = reviews.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("query", "position", "productId").alias("reviewed_products"))
    joined = queries.join(prod, "run_id", "full_outer").join(rev, "run_id", "full_outer")
    return joined.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("queries", "products", "empty_products", "reviews", "reviewed_products")],
    )
