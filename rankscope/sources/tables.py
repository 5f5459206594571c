"""Readers for the landed tables of a crawl deployment.

Each table lives under ``<data_dir>/<name>.parquet``.  Readers return lazy
DataFrames so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.session import use_utc

TABLES = (
    "search_terms", "crawl_responses", "product_records", "review_records",
    "feature_history", "study_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
