"""Leaderboards from model studies: importance standardisation, top-k,
RMSE weights, per-query comparisons and weighted feature rankings.

Studies are small next to the crawl data, but every step is still a
DataFrame plan: windows partition by file or study, never globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.sources.study import csv_rows, number

# Column names that hold the feature name, in order of preference.
NAME_COLUMNS = ["feature", "term", "token", "ngram", "word", "feature_name", "name"]

# Column names that hold an importance score, in order of preference.
SCORE_COLUMNS = ["importance", "gain", "Gain", "score", "weight", "split", "importance_gain",
                 "importance_gain_normalized", "mean_gain", "avg_gain"]

# Cell texts that CSV readers commonly treat as missing values.
MISSING_TEXTS = ["", "n/a", "N/A", "NA", "nan", "NaN", "null", "NULL", "None", "#N/A", "-nan"]

# Weight used for a model without a usable RMSE.
DEFAULT_WEIGHT = 0.25

# Leaderboard depth of the end-to-end job; the operator default is 30.
PIPELINE_TOP_N = 300


def _first_present(header: Column, names: list[str]) -> Column:
    return F.coalesce(*[F.when(F.array_contains(header, n), F.lit(n)) for n in names])


def _cell(name: Column) -> Column:
    return F.when(name.isNotNull(), F.col("cells")[name])


def _missing(text: Column) -> Column:
    return text.isNull() | F.trim(text).isin(MISSING_TEXTS)


def impact_label(mean_shap: Column) -> Column:
    """positive when the signed mean SHAP is negative (a smaller position is
    better), negative when it is positive, neutral when zero or null."""
    return (F.when(mean_shap < 0, "positive").when(mean_shap > 0, "negative")
            .otherwise("neutral"))


def _numeric_fallback(rows: DataFrame) -> DataFrame:
    """Per file, the first column whose non-missing values all parse."""
    cells = rows.select("file_id", F.posexplode("header").alias("idx", "col"), "cells")
    cells = cells.withColumn("v", F.col("cells")[F.col("col")])
    per_col = cells.groupBy("file_id", "idx", "col").agg(
        F.min(F.when(_missing(F.col("v")) | number(F.col("v")).isNotNull(), 1)
              .otherwise(0)).alias("_ok"),
        F.count_if(~_missing(F.col("v"))).alias("_filled"))
    numeric = per_col.filter((F.col("_ok") == 1) & (F.col("_filled") > 0))
    return numeric.groupBy("file_id").agg(F.min(F.struct("idx", "col"))["col"].alias("_num_col"))


def standardize_importance(files: DataFrame) -> DataFrame:
    """Uniform (feature, score, mean_shap, impact_shap) rows of every
    importance file, whatever its column names; score is an absolute value.
    Files with no usable score column are skipped."""
    rows = csv_rows(files.filter(F.col("kind") == "importance"))
    header = F.col("header")
    rows = rows.join(_numeric_fallback(rows), "file_id", "left")
    name_col = F.coalesce(_first_present(header, NAME_COLUMNS), F.get(header, 0))
    score_col = _first_present(header, SCORE_COLUMNS)
    has_shap = F.array_contains(header, "mean_shap")
    mean_shap = F.when(has_shap, number(_cell(F.lit("mean_shap"))))
    score = (F.when(score_col.isNotNull(), F.coalesce(number(_cell(score_col)), F.lit(0.0)))
             .when(has_shap, F.coalesce(mean_shap, F.lit(0.0)))
             .when(F.col("_num_col").isNotNull(),
                   F.coalesce(number(_cell(F.col("_num_col"))), F.lit(0.0))))
    impact = F.when(F.array_contains(header, "impact_shap"), _cell(F.lit("impact_shap")))
    return rows.select(
        "file_id", "study_id", "model", "scope", "query", "line",
        _cell(name_col).alias("feature"),
        F.abs(score).alias("score"),
        mean_shap.alias("mean_shap"),
        F.when(~_missing(impact), impact).alias("impact_shap"),
    ).filter(F.col("score").isNotNull())


def label_impact(std: DataFrame) -> DataFrame:
    """Impact label of each standardised row from its signed mean SHAP."""
    return std.select("file_id", "line", "feature", "mean_shap",
                      impact_label(F.col("mean_shap")).alias("label"))


def top_features(std: DataFrame, top_n: int = 30) -> DataFrame:
    """Per file: share of the file's total score (taken before the cut),
    rank by score descending (ties: feature, then line), first N kept."""
    per_file = Window.partitionBy("file_id")
    total = F.sum("score").over(per_file)
    ranked = std.withColumn(
        "normalized_importance",
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("score") / total),
    ).withColumn(
        "rank",
        F.row_number().over(per_file.orderBy(F.desc("score"), "feature", "line")).cast("int"),
    )
    return ranked.filter(F.col("rank") <= top_n).select(
        "file_id", "study_id", "model", "query", "feature", "normalized_importance",
        "impact_shap", "rank")


def _summary_rows(files: DataFrame, scope: str) -> DataFrame:
    """Data lines of one scope's summary files; ``lc`` has the cells by lower-case name."""
    summaries = files.filter((F.col("kind") == "summary") & (F.col("scope") == scope))
    return csv_rows(summaries, lower_names=True).withColumnRenamed("cells", "lc")


def model_weights(files: DataFrame) -> DataFrame:
    """Per study: each model's global RMSE and weight proportional to 1/RMSE.

    Zero-RMSE models, when present, share the whole weight equally; a
    model without a usable RMSE gets a null weight.
    """
    rows = _summary_rows(files, "global")
    first = rows.groupBy("study_id", "model").agg(
        F.min(F.struct("line", F.col("lc")["rmse"].alias("v")))["v"].alias("_v"))
    models = (files.filter((F.col("kind") == "summary") & (F.col("scope") == "global"))
              .select("study_id", "model").distinct())
    rmse = models.join(first, ["study_id", "model"], "left").withColumn("rmse", number(F.col("_v")))
    per_study = Window.partitionBy("study_id")
    usable = F.col("rmse").isNotNull() & (F.col("rmse") >= 0) & ~F.col("rmse").isin(float("inf"))
    zeros = F.count_if(usable & (F.col("rmse") == 0)).over(per_study)
    inv_sum = F.sum(F.when(usable & (F.col("rmse") > 0), 1.0 / F.col("rmse"))).over(per_study)
    weight = (F.when(~usable, F.lit(None).cast("double"))
              .when(zeros > 0, F.when(F.col("rmse") == 0, 1.0 / zeros).otherwise(0.0))
              .otherwise((1.0 / F.col("rmse")) / inv_sum))
    return rmse.select("study_id", "model", "rmse", weight.alias("weight"))


def per_query_rmse(files: DataFrame) -> DataFrame:
    """Stacked per-query RMSE rows of every model (column names in any
    case, samples optional, unparseable numbers null)."""
    rows = _summary_rows(files, "per_query")
    lc = F.col("lc")
    samples = number(lc["samples"])
    return rows.select(
        "study_id", "model", lc["query"].alias("query"),
        F.when(samples.isNotNull(), samples.try_cast("long")).alias("samples"),
        number(lc["rmse"]).alias("rmse"),
    )


def best_model_per_query(per_query: DataFrame) -> DataFrame:
    """For each study and query, the model with the lowest RMSE, nulls last."""
    w = Window.partitionBy("study_id", "query").orderBy(F.asc_nulls_last("rmse"), "model")
    return (per_query.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("study_id", "query", "model", "rmse"))


def best_queries(per_query: DataFrame, k: int = 10) -> DataFrame:
    """The k queries with the lowest RMSE per study and model."""
    w = Window.partitionBy("study_id", "model").orderBy("rmse", "query")
    ranked = per_query.filter(F.col("rmse").isNotNull()).withColumn(
        "rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("study_id", "model", "rank", "query", "rmse")


def model_overview(per_query: DataFrame, best: DataFrame, weights: DataFrame) -> DataFrame:
    """Per study and model: mean and median per-query RMSE, queries covered,
    wins and global RMSE, ranked within each study."""
    stats = per_query.groupBy("study_id", "model").agg(
        F.avg("rmse").alias("avg_rmse"), F.median("rmse").alias("median_rmse"),
        F.countDistinct("query").alias("queries"))
    wins = best.groupBy("study_id", "model").agg(F.count(F.lit(1)).alias("wins"))
    joined = (stats.join(wins, ["study_id", "model"], "left")
              .join(weights.select("study_id", "model", F.col("rmse").alias("global_rmse")),
                    ["study_id", "model"], "left"))
    return joined.select(
        "study_id", "model", "avg_rmse", "median_rmse", "queries",
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"), "global_rmse",
    ).orderBy("study_id", F.asc_nulls_last("avg_rmse"), F.asc_nulls_last("median_rmse"),
              F.desc("wins"), "model")


def feature_consensus(files: DataFrame, top_n: int = 30) -> DataFrame:
    """Across a model's per-query importance files: how often each feature
    makes the top N, mean and median share, mean rank and impact shares.
    A feature that a file lists twice counts once, at its better rank."""
    per_query_files = files.filter((F.col("kind") == "importance") & (F.col("scope") == "per_query"))
    totals = per_query_files.groupBy("study_id", "model").agg(
        F.count(F.lit(1)).alias("queries_total"))
    tops = top_features(standardize_importance(per_query_files), top_n)
    listed = tops.groupBy("study_id", "model", "file_id", "feature").agg(
        F.min(F.struct("rank", "normalized_importance", "impact_shap")).alias("best")).select(
        "study_id", "model", "feature", "best.*")
    agg = listed.groupBy("study_id", "model", "feature").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.avg("normalized_importance").alias("mean_normalized_importance"),
        F.median("normalized_importance").alias("median_normalized_importance"),
        F.avg("rank").alias("mean_rank"),
        F.count_if(F.col("impact_shap") == "positive").alias("_pos"),
        F.count_if(F.col("impact_shap") == "negative").alias("_neg"),
        F.count_if(F.col("impact_shap") == "neutral").alias("_neu"),
    )
    joined = agg.join(totals, ["study_id", "model"])
    presence = F.col("appearances") / F.col("queries_total")
    return joined.select(
        "study_id", "model", "feature", "appearances", "queries_total",
        presence.alias("presence_rate"), "mean_normalized_importance",
        "median_normalized_importance", "mean_rank",
        (F.col("_pos") / F.col("appearances")).alias("pos_share"),
        (F.col("_neg") / F.col("appearances")).alias("neg_share"),
        (F.col("_neu") / F.col("appearances")).alias("neu_share"),
        (F.col("mean_normalized_importance") * presence).alias("score_equal"),
    )


def _weighted(df: DataFrame, weights: DataFrame, score: str) -> DataFrame:
    w = weights.select("study_id", "model", "weight")
    joined = df.join(F.broadcast(w), ["study_id", "model"], "left")
    return joined.withColumn(
        "score_weighted", F.col(score) * F.coalesce(F.col("weight"), F.lit(DEFAULT_WEIGHT)))


def per_query_leaderboard(consensus: DataFrame, weights: DataFrame) -> DataFrame:
    """Feature consensus of all models weighted by the models' RMSE weights.

    The weights table has one row per (study, model) with a summary file, a
    size bounded by studies x models, so it is broadcast.
    """
    board = _weighted(consensus, weights, "score_equal")
    return board.select(
        "study_id", "model", "feature", "score_equal", "weight", "score_weighted",
        "presence_rate", "mean_rank", "mean_normalized_importance", "appearances",
    ).orderBy("study_id", F.desc("score_weighted"), F.desc("score_equal"),
              F.desc("presence_rate"), F.desc("mean_normalized_importance"),
              F.desc("appearances"), "mean_rank", "model", "feature"
              ).drop("mean_normalized_importance", "appearances")


def global_leaderboard(tops: DataFrame, weights: DataFrame) -> DataFrame:
    """Top features of every model stacked; score_weighted = share x weight
    (0.25 without one).  Features are not merged across models."""
    board = _weighted(tops.withColumn("score_equal", F.col("normalized_importance")),
                      weights, "score_equal")
    return board.select(
        "study_id", "model", "feature", "normalized_importance", "impact_shap", "rank",
        "score_equal", "weight", "score_weighted",
    ).orderBy("study_id", F.desc("score_weighted"), F.desc("score_equal"), "rank", "model")


def report_lines(weights: DataFrame, studies: DataFrame) -> DataFrame:
    """One line per model with its global RMSE to five decimals, or a
    fallback line for a study without any."""
    lines = weights.filter(F.col("rmse").isNotNull()).select(
        "study_id", "model",
        F.format_string("- **%s**: RMSE = %.5f", F.col("model"), F.col("rmse")).alias("line"))
    missing = studies.select("study_id").distinct().join(lines, "study_id", "left_anti").select(
        "study_id", F.lit(None).cast("string").alias("model"),
        F.lit("- No global summaries found.").alias("line"))
    return lines.unionByName(missing)
