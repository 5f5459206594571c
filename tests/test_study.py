"""Study files to leaderboards, on small made-up study files covering the
header layouts and the RMSE edge cases."""

from __future__ import annotations

import pytest

from rankscope.operators import leaderboards as L

FILE_SCHEMA = ("file_id long, study_id long, model string, scope string, query string, "
               "kind string, content string")


@pytest.fixture(scope="module")
def files(spark):
    # Made-up study files.
    rows = [
        (1, 1, "product_features", "global", None, "importance",
         "feature,importance,importance_percent,mean_shap,impact_shap\n"
         "a,6,60,-0.5,positive\nb,3,30,0.2,negative\nc,1,10,,neutral\n"),
        (2, 1, "review_texts", "global", None, "importance",
         "term,gain,mean_shap\ngood app,n/a,\nbad,-4,0.1\n"),
        (3, 1, "review_features", "per_query", "q1", "importance",
         "name,mean_shap\nreview_count,-0.25\n"),
        (4, 1, "product_features", "global", None, "summary", "rmse\n2.0\n"),
        (5, 1, "review_texts", "global", None, "summary", "RMSE\n6\n"),
        (6, 2, "product_features", "global", None, "summary", "rmse\n0\n"),
        (7, 2, "review_texts", "global", None, "summary", "rmse\n0\n"),
        (8, 2, "review_features", "global", None, "summary", "rmse\n4.5\n"),
        (9, 3, "product_texts", "global", None, "summary", "rmse\nnan\n"),
        (10, 1, "product_features", "per_query", None, "summary",
         "query,samples,rmse\nq1,12,3.5\nq2,10,nan\n"),
        (11, 1, "review_texts", "per_query", None, "summary", "Query,RMSE\nq1,3.5\nq2,9\n"),
    ]
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_standardize_importance(files):
    got = {(r.file_id, r.line): (r.feature, r.score, r.mean_shap, r.impact_shap)
           for r in L.standardize_importance(files).collect()}
    assert got == {
        (1, 1): ("a", 6.0, -0.5, "positive"), (1, 2): ("b", 3.0, 0.2, "negative"),
        (1, 3): ("c", 1.0, None, "neutral"),
        (2, 1): ("good app", 0.0, None, None), (2, 2): ("bad", 4.0, 0.1, None),
        (3, 1): ("review_count", 0.25, -0.25, None),
    }


def test_top_features_share_and_rank(files):
    top = L.top_features(L.standardize_importance(files), 2)
    got = {(r.file_id, r.rank): (r.feature, r.normalized_importance) for r in top.collect()}
    assert got[(1, 1)] == ("a", pytest.approx(0.6))
    assert got[(1, 2)] == ("b", pytest.approx(0.3))
    assert (1, 3) not in got
    assert got[(2, 1)] == ("bad", pytest.approx(1.0))


def test_model_weights(files):
    got = {(r.study_id, r.model): (r.rmse, r.weight) for r in L.model_weights(files).collect()}
    assert got[(1, "product_features")] == (2.0, pytest.approx(0.75))
    assert got[(1, "review_texts")] == (6.0, pytest.approx(0.25))
    assert got[(2, "product_features")][1] == pytest.approx(0.5)
    assert got[(2, "review_texts")][1] == pytest.approx(0.5)
    assert got[(2, "review_features")][1] == 0.0
    assert got[(3, "product_texts")] == (None, None)


def test_per_query_and_best_model(files):
    pq = L.per_query_rmse(files)
    rows = sorted((r.model, r.query, r.samples, r.rmse) for r in pq.collect())
    assert rows == [("product_features", "q1", 12, 3.5), ("product_features", "q2", 10, None),
                    ("review_texts", "q1", None, 3.5), ("review_texts", "q2", None, 9.0)]
    best = {r.query: (r.model, r.rmse) for r in L.best_model_per_query(pq).collect()}
    assert best == {"q1": ("product_features", 3.5), "q2": ("review_texts", 9.0)}


def test_report_lines(files):
    lines = L.report_lines(L.model_weights(files), files).collect()
    got = {(r.study_id, r.model): r.line for r in lines}
    assert got[(1, "product_features")] == "- **product_features**: RMSE = 2.00000"
    assert got[(2, "review_features")] == "- **review_features**: RMSE = 4.50000"
    assert got[(3, None)] == "- No global summaries found."


def test_csv_layouts(spark):
    # Made-up files: an index column, quotes, a quoted line break, repeated names, a wide table.
    wide = ",".join(f"c{i}" for i in range(20)) + ",feature,importance\n" + "x," * 20 + "far,7\n"
    rows = [(1, ",feature,importance\r\n0,a,2\r\n\r\n1,b,3\r\n"),
            (2, 'feature,importance\n"say ""hi"", you",1\n"two\nlines",4\n"",5\n'),
            (3, "feature,importance,feature\na,1,z\n5\" screen,2,y\nshort\n"),
            (4, wide), (5, ""), (6, "feature,importance\na,12f\n")]
    files = spark.createDataFrame(
        [(i, 1, "m", "global", None, "importance", text) for i, text in rows], FILE_SCHEMA)
    got = {(r.file_id, r.line): (r.feature, r.score) for r in L.standardize_importance(files).collect()}
    assert got == {(1, 1): ("a", 2.0), (1, 2): ("b", 3.0), (2, 1): ('say "hi", you', 1.0),
                   (2, 2): ("two\nlines", 4.0), (2, 3): (None, 5.0), (3, 1): ("a", 1.0),
                   (3, 2): ('5" screen', 2.0), (3, 3): ("short", 0.0), (4, 1): ("far", 7.0),
                   (6, 1): ("a", 0.0)}


def test_summary_with_index_column_and_repeated_names(spark):
    # Made-up summary files.
    files = spark.createDataFrame([
        (1, 1, "a", "global", None, "summary", ",rmse\n0,2.0\n"),
        (2, 1, "b", "per_query", None, "summary", "query,rmse,RMSE\nq,1.5,9\n")], FILE_SCHEMA)
    assert [(r.rmse, r.weight) for r in L.model_weights(files).collect()] == [(2.0, 1.0)]
    assert [(r.query, r.rmse) for r in L.per_query_rmse(files).collect()] == [("q", 1.5)]


def test_consensus_counts_files(spark):
    # Made-up files; the first lists its feature twice.
    files = spark.createDataFrame(
        [(i, 1, "m", "per_query", f"q{i}", "importance", "feature,importance\n" + lines)
         for i, lines in enumerate(["a,3\na,1\n", "b,1\n"])], FILE_SCHEMA)
    got = {r.feature: (r.appearances, r.presence_rate, r.mean_normalized_importance)
           for r in L.feature_consensus(files).collect()}
    assert got == {"a": (1, 0.5, 0.75), "b": (1, 0.5, 1.0)}
