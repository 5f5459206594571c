"""Streaming jobs over the landed tables of a data folder.

Each call streams the table from the start into a fresh output folder under
the shared folder and returns the state once the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.session import new_output_dir
from rankscope.sources.tables import read_table, table_path
from rankscope.streaming import jobs as S


def stream_resolve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request outcomes of crawl responses read as a stream."""
    return S.resolve_responses(spark, table_path(data_dir, "crawl_responses"),
                               new_output_dir(spark, "stream_resolve_responses"))


def stream_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review aggregates per ranked product, kept up to date from a stream."""
    return S.review_aggregates(spark, table_path(data_dir, "review_records"),
                               new_output_dir(spark, "stream_review_features"))


def stream_late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and late landings per run and hour from a stream."""
    return S.late_landings(spark, table_path(data_dir, "crawl_responses"),
                           new_output_dir(spark, "stream_late_landings"))


def stream_append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product feature rows of streamed runs appended to the history."""
    return S.append_history(spark, table_path(data_dir, "product_records"),
                            read_table(spark, data_dir, "feature_history"),
                            new_output_dir(spark, "stream_append_history"))
