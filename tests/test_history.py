"""The feature history: containment rule, append law, upserts, versions,
deletes and lookups, against plain-Python readings of the stored JSON."""

from __future__ import annotations

import collections
import datetime as dt
import hashlib
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from rankscope.functions.documents import lenient_double
from rankscope.operators import history as H


def made_history(spark, docs):
    """History rows of (kind, data) pairs, row ids from 1."""
    rows = [(i + 1, kind, data, dt.datetime(2026, 1, 1)) for i, (kind, data) in enumerate(docs)]
    return spark.createDataFrame(rows, "row_id long, kind string, data string, stored_at timestamp")


def test_containment_rule_and_second_append(spark):
    # Made-up documents and batch rows covering the containment cases.
    history = made_history(spark, [
        ("product_features", json.dumps({"a": 1.0, "b": "x", "extra": 5})),
        ("product_features", json.dumps({"a": 2})),
        ("product_features", json.dumps({"a": 3, "b": None})),
        ("review_features", json.dumps({"a": 5, "b": "z"})),
        ("product_features", "not json"),
    ])
    batch = spark.createDataFrame(
        [(1, "x"), (2, None), (3, None), (4, "y"), (4, "y"), (5, "z"), (1, "X")],
        "a long, b string")
    marked = H.mark_new_rows(history, batch, "product_features", exclude=())
    flags = sorted((r.a, r.b, r.is_new) for r in marked.collect())
    assert flags == sorted([
        (1, "x", False),   # extra keys ignored, 1.0 equals 1
        (2, None, True),   # a missing key is not equal to null
        (3, None, False),  # null equals null
        (4, "y", True), (4, "y", True),  # repeats inside the batch are all new
        (5, "z", True),    # only documents of the same kind count
        (1, "X", True),    # strings compare exactly
    ])
    inserted = H.new_rows(history, batch, "product_features", exclude=())
    extended = history.unionByName(H.stored_rows(history, inserted, "product_features"))
    again = H.new_rows(extended, batch, "product_features", exclude=())
    assert again.count() == 0
    docs = [json.loads(r.data) for r in inserted.collect()]
    assert all(list(d) == sorted(d) for d in docs)
    assert {"a": 2, "b": None} in docs


def test_changed_numbers_are_new_rows(spark):
    # Made-up documents; each batch row differs from one of them in one small way, or not at all.
    history = made_history(spark, [
        ("product_features", json.dumps({"n": 1234567890123, "x": math.log1p(100e9), "s": "5"})),
        ("product_features", json.dumps({"n": 7, "x": 100_000_000_000.0, "s": "5"}))])
    batch = spark.createDataFrame([
        (1234567890123, math.log1p(100e9), "5"), (1234567890124, math.log1p(100e9), "5"),
        (1234567890123, math.log1p(100e9 + 3), "5"), (1234567890123, math.log1p(100e9), "5.0"),
        (7, 100e9, "5"), (7, 100e9 + 3, "5")], "n long, x double, s string")
    marked = H.mark_new_rows(history, batch, "product_features", exclude=())
    new = {(r.n, r.x, r.s) for r in marked.filter("is_new").collect()}
    assert new == {(1234567890124, math.log1p(100e9), "5"), (1234567890123, math.log1p(100e9 + 3), "5"),
                   (1234567890123, math.log1p(100e9), "5.0"), (7, 100e9 + 3, "5")}


def test_lenient_numbers(spark):
    texts = ["12", " -3.5 ", ".5", "1e3", "12f", "5d", "0x1p3", "", None, "word"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = [r.v for r in rows.orderBy("i").select(lenient_double(F.col("t")).alias("v")).collect()]
    assert got == [12.0, -3.5, 0.5, 1000.0, None, None, None, None, None, None]


def test_run_order_rule(spark):
    history = made_history(spark, [])
    batch = spark.createDataFrame([(1, 7, "p"), (2, 7, "p"), (2, 8, "q"), (2, 8, "q")],
                                  "run_id long, a long, b string")
    new = H.new_rows(history, batch, "product_features", order_col="run_id")
    assert sorted((r.run_id, r.a) for r in new.collect()) == [(1, 7), (2, 8), (2, 8)]


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "feature_history.parquet"))


def _key(kind, doc):
    pos = doc.get("position")
    if isinstance(pos, str):
        try:
            pos = float(pos)
        except ValueError:
            pos = None
    if isinstance(pos, float):
        pos = int(pos) if not math.isnan(pos) and pos.is_integer() else None
    return kind, doc.get("query"), pos, doc.get("productId")


def parsed(stored):
    out = []
    for r in stored.collect():
        try:
            doc = json.loads(r.data)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((r.row_id, r.kind, doc, r.data))
    return out


def test_latest_rows_match_python(stored):
    latest = {}
    counts = collections.Counter()
    for row_id, kind, doc, data in sorted(parsed(stored), key=lambda t: t[0]):
        key = _key(kind, doc)
        latest[key] = (row_id, data)
        counts[key] += 1
    got = {(r.kind, r.query, r.position, r.productId): (r.row_id, r.data, r.versions)
           for r in H.latest_rows(stored).collect()}
    assert got == {k: (*v, counts[k]) for k, v in latest.items()}


def _canonical(doc):
    def norm(v):
        if isinstance(v, bool) or v is None:
            return v
        if isinstance(v, (int, float)):
            return None if isinstance(v, float) and math.isnan(v) else float(v)
        if v == "NaN":
            return None
        return v
    return tuple(sorted((k, repr(norm(v))) for k, v in doc.items()))


def test_versions_match_python(stored):
    docs = collections.defaultdict(list)
    for row_id, kind, doc, _ in parsed(stored):
        docs[_key(kind, doc)].append(_canonical(doc))
    want = {k: (len(v), len(set(v))) for k, v in docs.items() if len(v) > 1}
    got = {(r.kind, r.query, r.position, r.productId): (r.documents, r.distinct_versions)
           for r in H.versions(stored).collect()}
    assert got == want


def test_delete_and_lookup(spark, stored):
    rows = parsed(stored)
    query = collections.Counter(d.get("query") for _, _, d, _ in rows).most_common(1)[0][0]
    kept, counts = H.delete_matches(stored, query)
    deleted = collections.Counter(k for _, k, d, _ in rows if d.get("query") == query)
    got = {r.kind: r.deleted for r in counts.collect()}
    assert {k: v for k, v in got.items() if v} == dict(deleted)
    assert kept.count() == stored.count() - sum(deleted.values())
    found = H.lookup(stored, ["query", "productId"], limit=3, kind="review_features", query=query)
    ids = [r.row_id for r in found.collect()]
    want = sorted(i for i, k, d, _ in rows if k == "review_features" and d.get("query") == query)
    assert ids == want[:3]
    with pytest.raises(H.UnknownField):
        H.lookup(stored, ["query"], colour="red")
