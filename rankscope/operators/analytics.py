"""Ranking analytics over snapshot rows: rank movement, product reach,
baseline error, and sketches of review texts and ratings.

Every aggregate here is algebraic or a mergeable sketch, so partial
aggregation runs before each shuffle and a query or product that holds a
large share of the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.text import clean_text

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# A term is frequent when it exceeds this share of its query's tokens.
FREQUENT_SHARE = 0.01


def rank_changes(records: DataFrame) -> DataFrame:
    """Position movement of each (query, productId) between consecutive runs
    in which it is ranked; its lowest position counts within a run."""
    # One shuffle on (query, productId) serves both the per-run minimum and
    # the window; a product rarely repeats within one query and run, so a
    # map-side partial aggregate would save little.
    per_run = (records.select("query", "productId", "run_id", "position")
               .repartition("query", "productId")
               .groupBy("query", "productId", "run_id").agg(F.min("position").alias("position")))
    w = Window.partitionBy("query", "productId").orderBy("run_id")
    moved = per_run.select(
        "query", "productId", "run_id",
        F.lag("run_id").over(w).alias("previous_run_id"), "position",
        F.lag("position").over(w).alias("previous_position"))
    return moved.filter(F.col("previous_run_id").isNotNull()).withColumn(
        "change", F.col("previous_position") - F.col("position"))


def product_query_reach(records: DataFrame) -> DataFrame:
    """Per product: distinct queries and runs, appearances, best and mean
    position."""
    return records.groupBy("productId").agg(
        F.countDistinct("query").alias("queries"),
        F.countDistinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("appearances"),
        F.min("position").alias("best_position"),
        F.avg("position").alias("mean_position"),
    )


def baseline_rmse_per_query(features: DataFrame) -> DataFrame:
    """RMSE per query of predicting each row's position by the mean position
    of the same query in the other runs (rows without other runs are left
    out).  Sums per (query, run) and per query give every leave-one-run-out
    mean without a self-join."""
    rows = features.filter(F.col("position").isNotNull())
    per_run = rows.groupBy("query", "run_id").agg(
        F.sum("position").alias("_s_run"), F.count(F.lit(1)).alias("_n_run"))
    per_query = per_run.groupBy("query").agg(F.sum("_s_run").alias("_s"), F.sum("_n_run").alias("_n"))
    stats = per_run.join(per_query, "query")
    scored = rows.join(stats, ["query", "run_id"]).withColumn(
        "_others", F.col("_n") - F.col("_n_run"))
    scored = scored.filter(F.col("_others") > 0).withColumn(
        "_pred", (F.col("_s") - F.col("_s_run")) / F.col("_others"))
    return scored.groupBy("query").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sqrt(F.avg(F.pow(F.col("_pred") - F.col("position"), 2))).alias("rmse"))


def approx_distinct_review_texts(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per query: review lines and a HyperLogLog++ estimate of the distinct
    cleaned bodies (the empty string counts as one value)."""
    cleaned = reviews.select("query", clean_text(F.col("reviewText")).alias("_t"))
    return cleaned.groupBy("query").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("_t", rsd).alias("distinct_texts"))


def approx_rating_quantiles(reviews: DataFrame, records: DataFrame,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product category: rated lines and approximate quartiles and 90th
    percentile of rating (a mergeable quantile sketch per category)."""
    cats = records.select("run_id", "query", "position", "productId",
                          F.col("product.categoryId").alias("category"))
    rated = reviews.filter(F.col("rating").isNotNull()).select(
        "run_id", "query", "position", "productId", "rating")
    joined = rated.join(cats, ["run_id", "query", "position", "productId"], "left")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75, 0.9], accuracy)
    return joined.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def frequent_terms(terms: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Per query, every term above ``share`` of the query's tokens with its
    count and the query's total tokens.  Counts are exact: the word count
    is a (query, term) aggregate whose partial sums run before the shuffle,
    so even a query with a third of the tokens spreads over its terms."""
    counts = terms.groupBy("query", "token").agg(F.sum("count").alias("count"))
    totals = counts.groupBy("query").agg(F.sum("count").alias("total_tokens"))
    return counts.join(totals, "query").filter(
        F.col("count") > F.col("total_tokens") * share).select(
        "query", F.col("token").alias("term"), "count", "total_tokens")


def crawl_health_trend(rates: DataFrame) -> DataFrame:
    """Per request kind and run, in run order: the failure share, the share
    of the kind's previous run and the change, to spot a source that starts
    failing before it empties a run.  The input is the per (run, kind)
    failure table, a handful of rows per run."""
    w = Window.partitionBy("kind").orderBy("run_id")
    trend = rates.select(
        "kind", "run_id", "requests", "failed", "failure_rate",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("failure_rate").over(w).alias("previous_failure_rate"))
    return trend.withColumn("change", F.col("failure_rate") - F.col("previous_failure_rate"))


def position_correlations(features: DataFrame, keys: tuple[str, ...] = ("run_id", "query",
                                                                          "position")) -> DataFrame:
    """Per query and numeric product feature: rows, and the Pearson
    correlation of the feature with search position (negative: larger
    values go with better ranks).  Null when the feature or the position
    does not vary within the query.  Correlation is algebraic, so partial
    sums run before the shuffle and a query with many rows is merged from
    its partial aggregates."""
    numeric = [c for c, t in features.dtypes
               if t in ("double", "bigint", "int") and c not in keys]
    values = features.select("query", F.col("position").cast("double").alias("position"),
                             *[F.col(c).cast("double").alias(c) for c in numeric])
    long = values.unpivot(["query", "position"], numeric, "feature", "value")
    # Covariance over the product of standard deviations; a zero spread
    # gives null instead of a division error.
    stats = long.groupBy("query", "feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.covar_samp("value", "position").alias("_cov"),
        (F.stddev_samp("value") * F.stddev_samp("position")).alias("_spread"))
    r = F.try_divide(F.col("_cov"), F.when(F.col("_spread") > 0, F.col("_spread")))
    return stats.select("query", "feature", "rows", r.alias("correlation"))
