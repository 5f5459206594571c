"""Proofs of a manifest against trees built in plain Python."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankscope.llm.manifest import check_documents, folded, missing_nodes, prove_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, part string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row[k] for k in (0, 3, 2, 4, 1)]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(digests):
    """The root, and each leaf's siblings with their sides, from the leaf up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, k in zip(paths, at):
            path.append((k % 2 == 1, digests[k ^ 1] if k ^ 1 < len(digests) else ""))
        digests = [sha("".join(digests[k:k + 2])) for k in range(0, len(digests), 2)]
        at = [k // 2 for k in at]
    return digests[0], paths


def plain_proofs(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, plain_leaf(row)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    grown = [plain_tree([leaf for *_, leaf in sorted(trees[lang])]) for lang in order]
    root, above = plain_tree([subroot for subroot, _ in grown])
    return sorted((leaf, subroot, root, [*path, *top]) for lang, (subroot, paths), top in zip(order, grown, above)
                  for (*_, leaf), path in zip(sorted(trees[lang]), paths))


def rows_of(count: int) -> list[tuple]:
    draw = np.random.default_rng(count)
    langs = ["en", "en", "en", "", None, "zh", "é"]
    rows = [(int(k) * 3, f"text {k}", langs[draw.integers(7)], None if k % 5 == 0 else "web", int(k), 1, "x")
            for k in draw.permutation(count)]
    odd = [(None, None, None, None, None, 1, None), (3, "", "en", "", 0, 1, "x"), (3, "ü" * 70_000, "en", "", 0, 1, "x")]
    return rows + odd + odd[:2]


@pytest.mark.parametrize("count, levels", [(0, 12), (60, 1), (60, 2), (61, 12), (300, 3)])
def test_proofs_equal_plain_trees(spark, count, levels):
    rows = rows_of(count)
    found = prove_documents(spark.createDataFrame(rows, SCHEMA), levels=levels).select(
        "*", folded().alias("again")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == plain_proofs(rows)
    assert all(r.again == r.root for r in found)


def test_changed_rows_are_found(spark):
    docs = spark.createDataFrame(rows_of(40), SCHEMA).withColumn(
        "arrived", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("."))).otherwise(F.col("text")))
    for row in check_documents(docs, {"text": "arrived"}).collect():
        assert row.verified == (row.doc_id is None or row.doc_id % 2 == 1)


def test_no_rows_and_one_row(spark):
    docs = spark.createDataFrame(rows_of(1)[:1], SCHEMA)
    assert check_documents(docs.limit(0)).collect() == []
    only = check_documents(docs).first()
    assert only.leaf == only.subroot == only.root and only.verified and only.proof_sha256 == sha("")


def test_missing_nodes_are_enough_and_none_is_spare():
    draw = np.random.default_rng(2)
    for size in (1, 2, 7, 16, 21):
        for _ in range(20):
            places = np.flatnonzero(draw.random(size) < 0.4)
            if not len(places):
                continue
            found = missing_nodes(places, size)
            below = [set(range(place << level, min((place + 1) << level, size))) for level, place in found]
            assert sorted([*places, *(leaf for leaves in below for leaf in leaves)]) == list(range(size))
            for level, place in found:
                beside = place ^ 1
                assert any(p >> level == beside for p in places)
