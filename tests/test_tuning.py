"""Boosted position models: fitting in one task and spread over the cluster, trials, groups,
continued training and out-of-sample predictions."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from rankscope.operators.features import holdout_split
from rankscope.plans import models as P


def test_cross_validation_leaves_products_out(spark, small_dir):
    rows = P.cross_validate_by_product(spark, small_dir).collect()
    folds = {}
    for r in rows:
        folds.setdefault(r.productId, set()).add(r.fold)
    assert all(len(f) == 1 for f in folds.values()) and {r.fold for r in rows} == set(range(5))
    for fold in range(5):
        others = [r.position for r in rows if r.fold != fold]
        mine = {r.baseline for r in rows if r.fold == fold}
        assert len(mine) == 1 and mine.pop() == pytest.approx(np.mean(others))
    assert all(r.predicted is not None for r in rows)


def test_backtest_learns_from_earlier_quarters_only(spark, small_dir):
    rows = P.backtest_by_quarter(spark, small_dir).collect()
    quarters = sorted({r.quarter for r in rows})
    assert all(r.predicted is None and r.baseline is None for r in rows if r.quarter == quarters[0])
    for quarter in quarters[1:]:
        earlier = [r.position for r in rows if r.quarter < quarter]
        mine = [r for r in rows if r.quarter == quarter]
        assert mine[0].baseline == pytest.approx(np.mean(earlier))
        assert np.mean([(r.predicted - r.position) ** 2 for r in mine]) < np.mean([(r.baseline - r.position) ** 2 for r in mine])


def test_query_studies(spark, tiny_dir):
    groups, tables = {}, P.history_to_query_studies(spark, tiny_dir).collect()
    for r in tables:
        groups.setdefault((r.model, r.query), []).append(r)
    assert {m for m, _ in groups} == {"product_features", "review_features", "product_texts", "review_texts"}
    for (model, _), rows in groups.items():
        total = sum(r.importance_percent for r in rows)
        assert total == pytest.approx(100) or total == 0
        assert len({r.feature for r in rows}) == len(rows) and "query" not in {r.feature for r in rows} or "texts" in model
        assert len({(r.samples, r.rmse) for r in rows}) == 1 and rows[0].rmse >= 0
        assert rows[0].samples >= (3 if model.endswith("texts") else 10)
        assert all(r.impact_shap == ("neutral" if not r.mean_shap else "positive" if r.mean_shap < 0 else "negative")
                   for r in rows)
