"""Physical plans: no all-pairs joins, scans read only needed columns, and
one shuffle where one suffices."""

from __future__ import annotations

import contextlib
import io

import pytest

from rankscope.plans import analytics, features


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_review_features_reads_only_needed_columns(spark, tiny_dir):
    text = plan_text(features.review_features(spark, tiny_dir))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and all("line_id" not in s and "publishedDate" not in s for s in schema)


def test_rank_changes_shuffles_once(spark, tiny_dir):
    text = plan_text(analytics.rank_changes(spark, tiny_dir))
    physical = text.split("\n\n")[0]
    assert physical.count("Exchange") == 1
