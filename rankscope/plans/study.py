"""Jobs over stored study files: importances, RMSEs and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators import leaderboards as L
from rankscope.session import new_output_dir
from rankscope.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_files")


def standardize_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform rows of every importance file."""
    return L.standardize_importance(_files(spark, data_dir))


def label_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impact label of every importance row from its mean SHAP."""
    return L.label_impact(L.standardize_importance(_files(spark, data_dir)))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 30 features of every importance file."""
    return L.top_features(L.standardize_importance(_files(spark, data_dir)))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global RMSE and 1/RMSE weight of each model of each study."""
    return L.model_weights(_files(spark, data_dir))


def per_query_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked per-query RMSE rows of every model."""
    return L.per_query_rmse(_files(spark, data_dir))


def best_model_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-RMSE model per study and query."""
    return L.best_model_per_query(L.per_query_rmse(_files(spark, data_dir)))


def best_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten lowest-RMSE queries per study and model."""
    return L.best_queries(L.per_query_rmse(_files(spark, data_dir)))


def model_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-query RMSE summary, wins and global RMSE per study and model."""
    files = _files(spark, data_dir)
    per_query = L.per_query_rmse(files)
    return L.model_overview(per_query, L.best_model_per_query(per_query), L.model_weights(files))


def feature_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus of per-query top-30 features per study and model."""
    return L.feature_consensus(_files(spark, data_dir))


def per_query_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE-weighted consensus leaderboard per study."""
    files = _files(spark, data_dir)
    return L.per_query_leaderboard(L.feature_consensus(files), L.model_weights(files))


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text report lines of global RMSEs per study."""
    files = _files(spark, data_dir)
    return L.report_lines(L.model_weights(files), files)


def leaderboards_of(spark: SparkSession, files: DataFrame, out: str,
                    top_n: int = L.PIPELINE_TOP_N) -> DataFrame:
    """Top features, model weights, report lines and the weighted global
    leaderboard of study files, written under ``out``; returns the
    leaderboard read back from its written copy."""
    global_files = files.filter(F.col("scope") == "global")
    tops = L.top_features(L.standardize_importance(global_files), top_n)
    weights = L.model_weights(files)
    tops.write.partitionBy("model").parquet(f"{out}/top_features")
    weights.write.parquet(f"{out}/model_weights")
    L.report_lines(weights, files).write.parquet(f"{out}/report_lines")
    board = L.global_leaderboard(spark.read.parquet(f"{out}/top_features"),
                                 spark.read.parquet(f"{out}/model_weights"))
    board.write.parquet(f"{out}/global_leaderboard")
    return spark.read.parquet(f"{out}/global_leaderboard").orderBy(
        "study_id", F.desc("score_weighted"), F.desc("score_equal"), "rank", "model")


def study_to_leaderboards(spark: SparkSession, data_dir: str,
                          top_n: int = L.PIPELINE_TOP_N) -> DataFrame:
    """Study files to the weighted global leaderboard of every study.

    Writes the top features, model weights, report lines and leaderboard
    under one output folder and returns the leaderboard.
    """
    return leaderboards_of(spark, _files(spark, data_dir),
                           new_output_dir(spark, "study_to_leaderboards"), top_n)
