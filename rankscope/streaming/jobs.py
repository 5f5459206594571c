"""Structured Streaming jobs over landing tables.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under its output folder and runs until it has caught up with the
files present (``availableNow``); calling it again with the same output
folder resumes from the checkpoint, so files that landed in between are
processed once and nothing is counted twice.  Outputs are changelog tables
(see ``rankscope.streaming.changelog``) whose readers give the current
state.

* ``resolve_responses``: request outcomes, kept as a streaming aggregate of
  minimums per request, so late and repeated deliveries are absorbed in any
  order and batch split.
* ``review_aggregates``: review count, mean, exact median and empty share per
  ranked product, as a streaming aggregate (the exact median's state is a
  value histogram per product, bounded by the product's review list).
* ``late_landings``: per run and hour, on-time and late responses; late rows
  go to a side table.  When each run started is kept as a small table per
  batch.
* ``append_history``: each batch of complete runs is appended to the feature
  history as extended by earlier batches, skipping rows already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankscope.operators import crawl as C
from rankscope.operators import history as H
from rankscope.operators import landings as L
from rankscope.operators.products import DEFAULT_AS_OF, product_features
from rankscope.operators.reviews import review_line_values
from rankscope.sources.streams import read_stream
from rankscope.streaming.changelog import (
    latest_rows,
    read_changelog,
    run_until_caught_up,
    write_batch,
)

REVIEW_KEYS = ["run_id", "query", "position", "productId"]

OUTCOME_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
])

REVIEW_STATE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_review_rating", T.DoubleType()),
    T.StructField("median_review_rating", T.DoubleType()),
    T.StructField("percent_empty_reviews", T.DoubleType()),
])

ON_TIME_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("responses", T.LongType()),
    T.StructField("successes", T.LongType()),
])

START_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("started", T.TimestampType())])

FINGERPRINT_SCHEMA = T.StructType([T.StructField("_fp", T.StringType())])

HISTORY_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])


def resolve_responses(spark: SparkSession, source: str, out_dir: str,
                      files_per_trigger: int | None = None,
                      max_retries: int = C.DEFAULT_MAX_RETRIES) -> DataFrame:
    """Request outcomes kept up to date as crawl responses land.

    The state per request is two minimums (first fatal attempt, first
    success without its body), so it stays a few numbers per request.  Each
    batch upserts the outcomes of the requests it changed.
    """
    changes = f"{out_dir}/outcomes"
    summary = C.attempt_summary(read_stream(spark, source, files_per_trigger),
                                max_retries, keep_body=False)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.request_outcomes(batch), changes, batch_id)

    writer = summary.writeStream.outputMode("update").foreachBatch(upsert)
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return latest_rows(read_changelog(spark, changes, OUTCOME_SCHEMA), C.REQUEST_KEYS)


def review_aggregates(spark: SparkSession, source: str, out_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Review count, mean and exact median rating and empty share per ranked
    product, updated in place as review lines land."""
    changes = f"{out_dir}/review_features"
    lines = review_line_values(read_stream(spark, source, files_per_trigger))
    state = lines.groupBy(*REVIEW_KEYS).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("_r").alias("average_review_rating"),
        F.median("_r").alias("median_review_rating"),
        F.avg(F.when(F.col("_w") == 0, 1.0).otherwise(0.0)).alias("percent_empty_reviews"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    writer = state.writeStream.outputMode("update").foreachBatch(upsert)
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return latest_rows(read_changelog(spark, changes, REVIEW_STATE_SCHEMA), REVIEW_KEYS)


def late_landings(spark: SparkSession, source: str, out_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Per run and hour, on-time responses and successes, and late rows,
    over a stream delivered in the order of landing.  Late rows are written
    in full to ``<out_dir>/late``."""
    on_time_path, late_path, starts_path = f"{out_dir}/on_time", f"{out_dir}/late", f"{out_dir}/starts"
    stream = read_stream(spark, source, files_per_trigger)
    late_schema = T.StructType(list(stream.schema.fields) + [
        T.StructField("hour", T.TimestampType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        known = read_changelog(spark, starts_path, START_SCHEMA, before=batch_id)
        flagged = L.flag_late(batch, known).persist()
        write_batch(L.on_time_counts(flagged), on_time_path, batch_id)
        write_batch(flagged.filter("late").drop("late").select(*late_schema.names), late_path, batch_id)
        write_batch(L.run_starts(flagged), starts_path, batch_id)
        flagged.unpersist()

    writer = stream.writeStream.foreachBatch(process)
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    on_time = read_changelog(spark, on_time_path, ON_TIME_SCHEMA)
    late_rows = read_changelog(spark, late_path, late_schema)
    return L.landing_report(on_time, late_rows)


def append_history(spark: SparkSession, source: str, history: DataFrame, out_dir: str,
                   files_per_trigger: int | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Append each arriving batch of complete runs' product feature rows to
    the history, in ascending run_id, skipping rows already stored.

    The history seen by batch ``n`` is ``history`` plus the rows appended by
    batches before ``n``; a re-run batch replaces its own rows, so each run
    is appended exactly once.  The given history is fingerprinted once each
    time the stream starts; each batch then adds the fingerprints of the rows
    it inserted (computed when marking them), so no batch re-reads stored
    documents.  Returns the
    appended rows as ``(query, position, productId, data)``.
    """
    appended, added_fps = f"{out_dir}/appended", f"{out_dir}/fingerprints"
    base_fps = f"{out_dir}/base_fingerprints"
    kind = "product_features"
    stream = read_stream(spark, source, files_per_trigger)
    schema = H.batch_schema(product_features(stream, as_of), "run_id")
    H.stored_fingerprints(history, kind, schema).distinct() \
        .write.mode("overwrite").parquet(base_fps)
    base = history.select(*HISTORY_SCHEMA.fieldNames())
    base_max = base.agg(F.coalesce(F.max("row_id"), F.lit(0)).alias("row_id"))

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = read_changelog(spark, appended, HISTORY_SCHEMA, before=batch_id)
        fps = spark.read.parquet(base_fps).unionByName(
            read_changelog(spark, added_fps, FINGERPRINT_SCHEMA, before=batch_id).drop("batch_id"))
        ids = base_max.unionByName(earlier.select("row_id"))
        marked = H.mark_new_rows(base, product_features(batch, as_of), kind,
                                 order_col="run_id", fingerprints=fps)
        inserted = marked.filter("is_new").select("data", "_fp").persist()
        write_batch(H.stored_rows(ids, inserted, kind), appended, batch_id)
        write_batch(inserted.select("_fp"), added_fps, batch_id)
        inserted.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(process), f"{out_dir}/checkpoint")
    added = H.with_document(read_changelog(spark, appended, HISTORY_SCHEMA))
    return added.select(F.col("d_query").alias("query"), F.col("d_position").alias("position"),
                        F.col("d_productId").alias("productId"), "data")
