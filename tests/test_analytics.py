"""Ranking analytics: sketches against exact answers, and the baseline."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankscope.functions.text import clean_text, english_stop_words, tokens
from rankscope.operators import analytics as A
from rankscope.operators import visibility as V
from rankscope.operators.features import concat_text
from rankscope.operators.reviews import review_texts
from rankscope.plans import analytics


@pytest.fixture(scope="module")
def reviews(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "review_records.parquet"))


def test_distinct_texts_within_error(spark, small_dir, reviews):
    got = {r.query: r for r in analytics.approx_distinct_review_texts(spark, small_dir).collect()}
    exact = {r.query: r for r in reviews.groupBy("query").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(clean_text(F.col("reviewText"))).alias("d")).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[q].distinct_texts - exact[q].d) / exact[q].d for q in exact]
    assert all(got[q].lines == exact[q].lines for q in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_rating_quantiles_rank_error(spark, small_dir, reviews):
    records = spark.read.parquet(os.path.join(small_dir, "product_records.parquet"))
    got = analytics.approx_rating_quantiles(spark, small_dir).collect()
    keys = ["run_id", "query", "position", "productId"]
    rated = reviews.filter(F.col("rating").isNotNull()).join(
        records.select(*keys, F.col("product.categoryId").alias("category")), keys, "left")
    exact = rated.groupBy("category").agg(F.sort_array(F.collect_list("rating")).alias("v"))
    values = {r.category: np.array(r.v) for r in exact.collect()}
    assert {r.category for r in got} == set(values)
    for row in got:
        v = values[row.category]
        n = len(v)
        assert row.lines == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            q = getattr(row, name)
            ranks = np.flatnonzero(v == q)
            assert len(ranks) > 0, "a quantile must be an actual rating"
            target = p * n
            assert min(abs(ranks + 1 - target)) <= max(1.0, 0.01 * n) + 1


def test_frequent_terms_match_brute_force(spark, small_dir, reviews):
    got = {(r.query, r.term): (r["count"], r.total_tokens)
           for r in analytics.frequent_review_terms(spark, small_dir).collect()}
    texts = review_texts(reviews)
    docs = texts.select("query", tokens(clean_text(concat_text(["title", "reviewText"])),
                                        english_stop_words()).alias("words"))
    counts: dict[str, collections.Counter] = collections.defaultdict(collections.Counter)
    for row in docs.collect():
        counts[row.query].update(row.words)
    want = {}
    for query, c in counts.items():
        total = sum(c.values())
        for term, n in c.items():
            if n > 0.01 * total:
                want[(query, term)] = (n, total)
    assert got == want


def test_baseline_rmse_by_brute_force(spark):
    # Made-up rows: three runs of two queries.
    rows = [(1, "a", 1), (1, "a", 2), (2, "a", 4), (3, "a", 3), (1, "b", 5), (2, "b", None)]
    df = spark.createDataFrame(rows, "run_id long, query string, position long")
    got = {r.query: (r.samples, r.rmse) for r in A.baseline_rmse_per_query(df).collect()}
    # Query a: run 1 rows are predicted by mean(4, 3) = 3.5; run 2 by mean(1, 2, 3) = 2;
    # run 3 by mean(1, 2, 4) = 7/3.  Query b has no other run with a position.
    errs = [(3.5 - 1) ** 2, (3.5 - 2) ** 2, (2 - 4) ** 2, (7 / 3 - 3) ** 2]
    assert got == {"a": (4, pytest.approx(math.sqrt(sum(errs) / 4)))}


def test_crawl_health_trend(spark):
    # Made-up failure table of two kinds over three runs.
    rates = spark.createDataFrame(
        [(1, "search", 10, 1, 0.1), (2, "search", 10, 3, 0.3), (5, "search", 10, 2, 0.2),
         (2, "reviews", 4, 0, 0.0)],
        "run_id long, kind string, requests long, failed long, failure_rate double")
    got = {(r.kind, r.run_id): (r.previous_run_id, r.change)
           for r in A.crawl_health_trend(rates).collect()}
    assert got[("search", 1)] == (None, None)
    assert got[("search", 2)][0] == 1 and got[("search", 2)][1] == pytest.approx(0.2)
    assert got[("search", 5)][0] == 2 and got[("search", 5)][1] == pytest.approx(-0.1)
    assert got[("reviews", 2)] == (None, None)


def test_position_correlations_by_numpy(spark):
    # Made-up feature rows: price falls with position in query a, is flat in b.
    rows = [(1, "a", p, float(10 - p), float(p % 3)) for p in range(1, 8)] + \
           [(1, "b", p, 5.0, float(p)) for p in range(1, 5)]
    df = spark.createDataFrame(rows, "run_id long, query string, position long, price double, "
                                     "ratingCount double")
    got = {(r.query, r.feature): (r.rows, r.correlation)
           for r in A.position_correlations(df).collect()}
    pos = np.arange(1, 8, dtype=float)
    assert got[("a", "price")] == (7, pytest.approx(-1.0))
    assert got[("a", "ratingCount")][1] == pytest.approx(np.corrcoef(pos % 3, pos)[0, 1])
    assert got[("b", "price")] == (4, None)
    assert got[("b", "ratingCount")][1] == pytest.approx(1.0)


def test_terms_of_well_ranked_listings(spark):
    docs = spark.createDataFrame([("a", p) for p in (1, 2, 10, 11, 12)] + [("b", 3), ("b", 4), (None, 20), (None, 21)],
                                 "query string, position long")
    terms = [("a", 1, "fast"), ("a", 2, "fast"), ("a", 11, "fast"), ("a", 12, "rare"), ("b", 3, "fast"), ("b", 4, "fast"),
             (None, 20, "old"), (None, 21, "old")]
    found = {(r.query, r.term): tuple(r)[2:] for r in V.top_rank_terms(
        spark.createDataFrame(terms, "query string, position long, token string"), docs).collect()}
    assert found == {("a", "fast"): (2, 1, 2 / 3, 1 / 2, 2 / 3 - 1 / 2), ("b", "fast"): (2, 0, 1.0, None, None),
                     (None, "old"): (0, 2, None, 1.0, None)}
