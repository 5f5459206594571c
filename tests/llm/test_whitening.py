"""Rank-one updates and whitening against a direct eigendecomposition."""

from __future__ import annotations

import math

import numpy as np

from rankscope.llm.spectra import empty_spectrum, joined, with_vector
from rankscope.llm.whitening import whiten, whitened_components


def spectrum_of(x):
    found = empty_spectrum(x.shape[1])
    for row in x:
        found = with_vector(found, row)
    return found


def assert_scatter(found, x):
    centred = x - x.mean(axis=0)
    want = centred.T @ centred
    got = found.vectors * found.values @ found.vectors.T
    assert found.count == len(x) and (found.total == x.sum(axis=0)).all()
    assert np.abs(got - want).max() <= 1e-10 * max(np.abs(want).max(), 1)
    assert np.abs(found.vectors.T @ found.vectors - np.eye(x.shape[1])).max() < 1e-10


def test_updates_give_the_scatter_matrix():
    draw = np.random.default_rng(4)
    plain = draw.integers(-50, 50, (200, 12)) + 1_000_000
    tied = plain.copy()
    tied[:, 3], tied[:, 5], tied[20:90] = tied[:, 2], 1_000_000, tied[0]
    for x in (plain, tied, plain[:5], plain[:1], np.repeat(plain[:1], 9, axis=0), plain[:, :1], np.eye(12, dtype=int) * 8):
        assert_scatter(spectrum_of(x), x)
    assert_scatter(joined(spectrum_of(plain), spectrum_of(tied[:30])), np.vstack([plain, tied[:30]]))
    assert_scatter(joined(spectrum_of(plain[:1]), spectrum_of(plain[1:2])), plain[:2])


def test_whitened_rows_equal_a_direct_solution(spark):
    draw = np.random.default_rng(6)
    vectors = (draw.normal(size=(400, 6)) * [5, 3, 2, 1, 0.5, 0.2]).astype(np.float32)
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [math.nan] * 6, "x"),
           (903, [math.inf, 0.0, 0.0, 0.0, 0.0, 0.0], "x"), (904, [1.0, 2.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<float>, part string").repartition(20)
    every = np.vstack([vectors, vectors[:3]]).astype(float)
    x = np.floor(64 * every).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1] / np.sqrt(variances[::-1])
    found = sorted(whiten(table).collect(), key=lambda r: r.vec_id)
    assert len(found) == len(x)
    got = np.array([r.whitened for r in found])
    want = want[[r.vec_id for r in found]]
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert np.allclose(found[0].explained, variances[::-1] / variances.sum())
    deviations = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [r.deviation for r in found] == [deviations[r.vec_id] for r in found]
    assert found[0].identity_error < 1e-9 and found[0].n == len(x)


def test_no_rows_equal_rows_and_flat_directions(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)
    assert whitened_components(table.limit(0)).collect() == []
    rows = whitened_components(table).collect()
    assert len(rows) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in rows)
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-12 and r.whitened[1] is None for r in flat)
