"""Late landings: responses that land more than a day after their run started.

A run starts with its first landed response.  Late rows are the deliveries that arrive days after
their run; counting them apart keeps the landing counts per hour honest without dropping them
silently.  Exactly 24 hours after the start is on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.operators.crawl import is_success

LATE_AFTER = "INTERVAL 24 HOURS"


def run_starts(responses: DataFrame) -> DataFrame:
    """``(run_id, started)``: when each run's first response landed."""
    return responses.groupBy("run_id").agg(F.min("landed_at").alias("started"))


def flag_late(responses: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Responses with ``hour`` (landed_at truncated to the hour, UTC) and ``late``.  ``known`` gives
    the starts of runs whose first responses came in earlier batches of a stream."""
    starts = run_starts(responses)
    if known is not None:
        starts = starts.unionByName(known.select("run_id", "started")).groupBy("run_id").agg(
            F.min("started").alias("started"))
    late = F.col("landed_at") > F.col("started") + F.expr(LATE_AFTER)
    return responses.join(starts, "run_id").withColumns(
        {"hour": F.date_trunc("hour", "landed_at"), "late": late}).drop("started")


def on_time_counts(flagged: DataFrame) -> DataFrame:
    """Per (run_id, hour): on-time responses and on-time successes."""
    ok = is_success(F.col("status"), F.col("content_type"))
    return flagged.filter(~F.col("late")).groupBy("run_id", "hour").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(ok).alias("successes"))


def landing_report(on_time: DataFrame, late_rows: DataFrame) -> DataFrame:
    """One row per (run_id, hour) with on-time responses, successes and late
    rows; partial on-time counts (one per stream batch) are summed."""
    summed = on_time.groupBy("run_id", "hour").agg(
        F.sum("responses").alias("responses"), F.sum("successes").alias("successes"))
    late = late_rows.groupBy("run_id", "hour").agg(F.count(F.lit(1)).alias("late"))
    return summed.join(late, ["run_id", "hour"], "full").select(
        "run_id", "hour", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("responses", "successes", "late")])


def late_landings(responses: DataFrame) -> DataFrame:
    """Per run and hour: on-time responses, on-time successes, late rows."""
    flagged = flag_late(responses)
    return landing_report(on_time_counts(flagged), flagged.filter("late"))
