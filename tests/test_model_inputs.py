"""Model inputs: the holdout split, training rows and term syncing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rankscope.operators import terms as TM
from rankscope.operators.features import (holdout_split, model_columns, prepare_target,
                                          training_rows)


def test_holdout_split_is_seeded_stable_and_near_a_fifth(spark):
    rows = spark.range(20000).select(F.col("id").alias("run_id"), (F.col("id") % 97).alias("q"))
    one = {r.run_id: r.split for r in holdout_split(rows, ["run_id", "q"], 0.2, 42).collect()}
    shuffled = rows.repartition(7, "q").orderBy(F.rand(3))
    two = {r.run_id: r.split for r in holdout_split(shuffled, ["run_id", "q"], 0.2, 42).collect()}
    assert one == two
    share = sum(v == "validation" for v in one.values()) / len(one)
    assert 0.18 < share < 0.22
    other = {r.run_id: r.split for r in holdout_split(rows, ["run_id", "q"], 0.2, 7).collect()}
    assert other != one


def test_training_rows_rule(spark):
    # Made-up cleaned review texts.
    rows = [(1, "q", 1, 1, "great", "works well"), (1, "q", 1, 2, None, "only body"),
            (1, "q", 1, 3, "title only", ""), (1, "q", 1, 4, "t", None),
            (1, "q", None, 5, "no position", "body")]
    df = spark.createDataFrame(rows, "run_id long, query string, position long, "
                                     "review_seq long, title string, reviewText string")
    got = sorted((r.review_seq, r.text) for r in training_rows(df).collect())
    assert got == [(1, "great works well"), (2, " only body")]


def test_sync_terms_actions(spark, small_dir):
    terms = spark.read.parquet(os.path.join(small_dir, "search_terms.parquet"))
    synced = {r.term: r.action for r in TM.sync_terms(terms).collect()}
    rows = terms.collect()

    def norm(t):
        if t is None:
            return None
        t = t.strip(" \t\n\r").lower()
        return t or None

    wanted = {norm(r.term) for r in rows if r.origin == "file"} - {None}
    stored = {norm(r.term) for r in rows if r.origin == "stored"} - {None}
    want = {t: ("keep" if t in wanted and t in stored else "add" if t in wanted else "delete")
            for t in wanted | stored}
    assert synced == want
    kept = {r.term for r in TM.stored_after_sync(TM.sync_terms(terms)).collect()}
    assert kept == wanted


def test_no_wanted_terms_is_an_error(spark):
    # Made-up term list with only blanks in the wanted list.
    df = spark.createDataFrame([(1, "  ", "file"), (2, None, "file"), (3, "kept", "stored")],
                               "term_id long, term string, origin string")
    with pytest.raises(TM.NoSearchTerms):
        TM.search_keys(df).collect()


def test_label_is_no_model_input(spark):
    rows = spark.createDataFrame([(1, 3, "q", 2.0)], "run_id long, position long, query string, price double")
    assert model_columns(prepare_target(rows)) == model_columns(rows)
