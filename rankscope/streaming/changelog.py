"""Changelog tables written by streaming jobs.

A streaming job writes what one micro-batch produced under
``<path>/batch_id=<n>``.  Writing a batch replaces that folder, so a batch
that is re-run after a failure (Structured Streaming re-runs the last
uncommitted batch from its checkpoint) leaves exactly one copy.  Readers
either take the newest row per key (an upsert table) or every row (an
append table).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.utils import AnalysisException


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows, replacing an earlier attempt of the batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_changelog(spark: SparkSession, path: str, schema: T.StructType,
                   before: int | None = None) -> DataFrame:
    """Every row written so far, with ``batch_id``; only batches below
    ``before`` when given.  An absent changelog reads as empty."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def latest_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of an upsert changelog (largest batch_id)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    newest = changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so that the next call resumes where this one ended."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


BatchFunction = Callable[[DataFrame, int], None]
