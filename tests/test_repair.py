"""Probing and changing stored documents by any keys."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from rankscope.operators import history as H
from rankscope.operators.terms import NoSearchTerms
from rankscope.session import new_output_dir

DOCS = ['{"query": "a", "n": 5, "c": null}', '{"n": 5.0, "query": "a"}', '{"query": "a", "n": "5", "c": null}', "[1]", "junk",
        '{"query": "A", "c": "x, \\"c\\": null", "n": 7, "z": 1.50}', '{"query": "a", "n": 5, "c": null}', None]


@pytest.fixture()
def stored(spark):
    """Documents made up for the test, in files of their own."""
    path = new_output_dir(spark, "test-history")
    for k, text in enumerate(DOCS):
        spark.createDataFrame([(k, "product_features", text)], "row_id long, kind string, data string") \
            .withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)
    return path


def repairs(spark, rows):
    return spark.createDataFrame(rows, "wanted map<string,string>, changes map<string,string>")


def test_probes_of_any_keys(spark, stored):
    probes = [{"n": "5"}, {"n": '"5"'}, {"c": "null"}, {"c": "null", "query": '"a"'}, {"query": '"A"'}, {"none": "null"}]
    frame = spark.createDataFrame([(k, p) for k, p in enumerate(probes)], "probe int, wanted map<string,string>")
    found = {}
    for r in H.find_documents(spark.read.parquet(stored), frame).collect():
        found.setdefault(r.probe, set()).add(r.row_id)
    assert found == {0: {0, 1, 6}, 1: {2}, 2: {0, 2, 6}, 3: {0, 2, 6}, 4: {5}}
    assert H.find_documents(spark.read.parquet(stored), frame.limit(0)).collect() == []
