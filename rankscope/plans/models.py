"""Jobs that fit, score and explain position models.

Fitted models are stored under the shared folder.  Jobs that read the global model (predictions,
importances, SHAP values) load the one stored for exactly their rows, or fit it first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.models import position as M
from rankscope.models.boosting import BoostingParams
from rankscope.models.presets import (REVIEW_TEXT, fit_and_explain, history_tables, run_study, shap_sample,
                                      text_table)
from rankscope.models.trees import score, shap_long, split_counts
from rankscope.models.tuning import tune, tune_groups
from rankscope.operators.features import eligible_groups, training_rows
from rankscope.operators.products import product_features
from rankscope.operators.reviews import review_texts
from rankscope.session import new_output_dir, shared_dir
from rankscope.sources.tables import read_table

LOG = logging.getLogger("rankscope.models")

GLOBAL_PARAMS = BoostingParams()

# Groups of a few rows can only split if leaves may be small.
QUERY_PARAMS = BoostingParams(min_leaf_rows=3)

FOLDS = 5


def _product_rows(spark: SparkSession, data_dir: str, table: str = "product_records") -> DataFrame:
    rows = product_features(read_table(spark, data_dir, table))
    return rows.filter(F.col("position").isNotNull())


def global_model(spark: SparkSession, data_dir: str) -> tuple[M.TrainingTable, M.FittedModel | None]:
    """The stored global product-feature model of the snapshot rows in ``data_dir``."""
    table = M.product_training_table(_product_rows(spark, data_dir))
    return table, M.fitted_once(spark, table, GLOBAL_PARAMS, f"{shared_dir(spark)}/rankscope/position_models")


def fit_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the fitted global model."""
    table = M.product_training_table(_product_rows(spark, data_dir))
    fitted = M.fit_position_model(spark, table, GLOBAL_PARAMS, new_output_dir(spark, "models/product_features"))
    row = ("product_features", 0, 0, 0, len(table.features), None) if fitted is None else (
        "product_features", fitted.train_rows, fitted.validation_rows, len(fitted.ensemble.trees),
        len(table.features), fitted.rmse)
    return spark.createDataFrame(
        [row], "model string, train_rows long, validation_rows long, trees int, features int, rmse double")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE per boosting iteration and the best iteration."""
    fitted = global_model(spark, data_dir)[1]
    rows = [] if fitted is None else [(i, float(v), i == len(fitted.ensemble.trees))
                                      for i, v in enumerate(fitted.curve, start=1)]
    return spark.createDataFrame(rows, "iteration int, rmse double, best boolean")


def predict_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted position of every product feature row."""
    table, fitted = global_model(spark, data_dir)
    if fitted is None:
        return table.rows.select("run_id", "query", "position", F.lit(None).cast("double").alias("predicted"))
    scored = score(table.rows, fitted.ensemble, ["run_id", "query", "position"])
    return scored.select("run_id", "query", "position", F.expm1("score").alias("predicted"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-count importance of every model input."""
    table, fitted = global_model(spark, data_dir)
    if fitted is None:
        return spark.createDataFrame([(n, 0, 0.0) for n in table.features],
                                     "feature string, importance long, importance_percent double")
    return split_counts(fitted.models, table.features).drop("_idx")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row, per-feature tree SHAP contributions in label units."""
    table, fitted = global_model(spark, data_dir)
    if fitted is None:
        return table.rows.select("run_id", "query", "position", F.explode(
            F.array(*[F.lit(n) for n in table.features])).alias("feature"),
            F.lit(0.0).alias("shap"), F.lit(0.0).alias("base"))
    return shap_long(table.rows, fitted.ensemble, ["run_id", "query", "position"])


def history_to_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and explain the four global models on the stored history; store
    models, importances and summaries; return importance rows with RMSE."""
    history = read_table(spark, data_dir, "feature_history")
    return run_study(spark, history_tables(history), GLOBAL_PARAMS, new_output_dir(spark, "study")).drop("query", "samples")


def history_to_query_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for each search query by itself: one model per query and kind of feature rows."""
    history = read_table(spark, data_dir, "feature_history")
    return run_study(spark, history_tables(history, per_query=True), QUERY_PARAMS, new_output_dir(spark, "query_studies"))


def explain_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term importance and SHAP impact of the review-text model, explained
    on a seeded sample of at most 4,000 training rows."""
    texts = review_texts(read_table(spark, data_dir, "review_records"))
    keys = ["run_id", "query", "position", "review_seq"]
    rows = training_rows(texts).select(*keys, F.lit("").alias("title"), F.col("text").alias("reviewText"))
    table = text_table(rows, keys, REVIEW_TEXT)
    return fit_and_explain(table, GLOBAL_PARAMS, new_output_dir(spark, "models/review_texts"),
                           shap_sample(table, keys)).drop("group", "samples", "rmse")


def tune_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty seeded trials over the search space on the global product
    table; the best one's model is stored; one row per trial."""
    table = M.product_training_table(_product_rows(spark, data_dir))
    return tune(spark, table, new_output_dir(spark, "models/tuned"))


def fit_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tuned model per query with at least 10 rows (query not an input);
    samples and validation RMSE on the position scale per query."""
    rows = _product_rows(spark, data_dir)
    groups = eligible_groups(rows, "query", 10).select(F.col("query").alias("_query"))
    kept = rows.join(groups, F.col("query").eqNullSafe(F.col("_query")), "left_semi")
    table = M.product_training_table(kept, with_query=False)
    return tune_groups(spark, table, "query", new_output_dir(spark, "models/per_query"))


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from the global model fitted on the first run of each 2^40
    run_id block, then add trees with the remaining rows (same settings,
    no tuning); RMSE before and after on the new rows' validation share."""
    table = M.product_training_table(_product_rows(spark, data_dir))
    runs = table.rows.select("run_id").distinct()
    first = runs.groupBy(F.shiftright("run_id", 40).alias("_block")).agg(
        F.min("run_id").alias("run_id")).select("run_id")
    start = M.TrainingTable(table.rows.join(first, "run_id", "left_semi"), table.features,
                            table.keys, table.artifacts)
    new = M.TrainingTable(table.rows.join(first, "run_id", "left_anti"), table.features,
                          table.keys, table.artifacts)
    out = new_output_dir(spark, "models/continued")
    schema = "trees_before int, trees_after int, rmse_before double, rmse_after double"
    if M.fit_position_model(spark, start, GLOBAL_PARAMS, f"{out}/start") is None:
        return spark.createDataFrame([], schema)
    base = M.read_position_model(spark, f"{out}/start").ensemble
    continued = M.continue_fit(spark, base, GLOBAL_PARAMS, new, out)
    holdout = new.rows.filter(F.col("split") == "validation")
    return spark.createDataFrame(
        [(len(base.trees), len(continued.trees), M.position_rmse(holdout, base),
          M.position_rmse(holdout, continued))], schema)


def _report_errors(spark: SparkSession, scored: DataFrame, part: str, name: str) -> DataFrame:
    """Write predictions and log each part's RMSE next to that of the mean."""
    path = new_output_dir(spark, name)
    scored.write.parquet(path)
    written = spark.read.parquet(path)
    errors = [F.sqrt(F.avg(F.pow(F.col(c) - F.col("position"), 2))).alias(c) for c in ("predicted", "baseline")]
    for row in written.groupBy(part).agg(*errors).orderBy(part).collect():
        LOG.info("%s %s %s: RMSE %s, of the mean %s", name, part, row[part], row["predicted"], row["baseline"])
    return written


def cross_validate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for products that the model has never seen: each product
    lies in one of five folds, and its model learns from the other four."""
    rows = _product_rows(spark, data_dir)
    # Folds are dealt in turn over the products in the order of a hash.
    products = rows.select("productId").distinct()
    folds = M.dealt_folds(products, "productId", FOLDS)
    rows = rows.join(folds, rows["productId"].eqNullSafe(folds["_productId"])).drop("_productId")
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("_own"))
    train = rows.withColumnRenamed("fold", "_own").withColumn("fold", F.explode(others)).drop("_own")
    scored = M.predicted_apart(train, rows, "fold", GLOBAL_PARAMS, new_output_dir(spark, "models/cross_validated"))
    return _report_errors(spark, scored.select("run_id", "query", "position", "productId", "fold", "predicted", "baseline"),
                          "fold", "cross_validation")


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for each quarter's rows by a model that learnt from the
    quarters before it."""
    records = read_table(spark, data_dir, "listing_runs")
    starts = records.groupBy("run_id").agg(F.to_date(F.date_trunc("quarter", F.min("fetched_at"))).alias("quarter"))
    rows = _product_rows(spark, data_dir, "listing_runs").join(starts, "run_id")
    quarters = starts.select(F.col("quarter").alias("later")).distinct()
    train = rows.join(F.broadcast(quarters), F.col("quarter") < F.col("later")).drop("quarter") \
        .withColumnRenamed("later", "quarter")
    scored = M.predicted_apart(train, rows, "quarter", GLOBAL_PARAMS, new_output_dir(spark, "models/backtest"))
    return _report_errors(spark, scored.select("run_id", "query", "position", "productId", "quarter", "predicted", "baseline"),
                          "quarter", "backtest")
