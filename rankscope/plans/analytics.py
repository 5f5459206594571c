"""Ranking analytics jobs over the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.text import english_stop_words
from rankscope.operators import analytics as A
from rankscope.operators import crawl as C
from rankscope.operators import visibility as V
from rankscope.operators.features import concat_text, document_terms
from rankscope.operators.products import product_features, product_texts
from rankscope.operators.reviews import review_texts
from rankscope.sources.tables import read_table


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position movement of each product under each query between runs."""
    return A.rank_changes(read_table(spark, data_dir, "product_records"))


def product_query_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct queries, runs, appearances, best and mean position."""
    return A.product_query_reach(read_table(spark, data_dir, "product_records"))


def baseline_rmse_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE per query of the mean-position-in-other-runs baseline."""
    return A.baseline_rmse_per_query(product_features(read_table(spark, data_dir, "product_records")))


def approx_distinct_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct cleaned review bodies per query."""
    return A.approx_distinct_review_texts(read_table(spark, data_dir, "review_records"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quantiles per product category."""
    return A.approx_rating_quantiles(read_table(spark, data_dir, "review_records"),
                                     read_table(spark, data_dir, "product_records"))


def frequent_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review terms above 1% of their query's tokens, with counts."""
    texts = review_texts(read_table(spark, data_dir, "review_records"))
    keys = ["run_id", "query", "position", "review_seq"]
    docs = texts.select(*keys, concat_text(["title", "reviewText"]).alias("text"))
    terms = document_terms(docs, keys, F.col("text"), (1, 1), english_stop_words(), clean=False)
    return A.frequent_terms(terms)


def crawl_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure share per request kind across consecutive crawl runs."""
    from rankscope.operators import crawl as C

    responses = read_table(spark, data_dir, "crawl_responses")
    return A.crawl_health_trend(C.crawl_failure_rates(C.resolved_requests(responses), responses))


def position_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each numeric product feature with position, per query."""
    return A.position_correlations(product_features(read_table(spark, data_dir, "product_records")))


def _recrawled(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.resolved_requests(read_table(spark, data_dir, "recrawl_responses"))


def rank_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How steady each query's result list is from crawl run to crawl run."""
    return V.rank_volatility(C.rank_hits(C.assemble_search_pages(_recrawled(spark, data_dir))))


def review_burst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a sudden growth of reviews, a sign of review campaigns."""
    return V.review_bursts(_recrawled(spark, data_dir))


def publisher_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visible each publisher is in the search results of a run."""
    hits = C.assemble_search_pages(C.resolved_requests(read_table(spark, data_dir, "crawl_responses")))
    return V.publisher_visibility(C.rank_hits(hits), hits)


def top_rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wording of well-ranked listings, next to those further down."""
    docs = product_texts(read_table(spark, data_dir, "product_records")).select(
        "run_id", "query", "position", concat_text(["title", "shortTitle", "description", "shortDescription"]).alias("text"))
    terms = document_terms(docs, ["run_id", "query", "position"], F.col("text"), (1, 1), english_stop_words(), clean=False)
    return V.top_rank_terms(terms, docs)


def redundant_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms of which a crawl can leave one out."""
    return V.redundant_queries(read_table(spark, data_dir, "listing_runs"))
