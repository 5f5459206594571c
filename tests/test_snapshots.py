"""Snapshot files: header CSV, nested documents and line snapshots read back
unchanged."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from rankscope.operators.products import product_texts

KEYS = ["run_id", "query", "position", "productId"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_snapshot_schemas_validate(spark, small_dir):
    from rankscope.schemas import (PRODUCT_SNAPSHOT, REVIEW_SNAPSHOT, SnapshotSchemaError,
                                   validate_schema)

    records = spark.read.parquet(os.path.join(small_dir, "product_records.parquet"))
    reviews = spark.read.parquet(os.path.join(small_dir, "review_records.parquet"))
    validate_schema(records.schema, PRODUCT_SNAPSHOT, "product_records")
    validate_schema(reviews.schema, REVIEW_SNAPSHOT, "review_records")
    broken = reviews.drop("review_seq").withColumn("position", F.col("position").cast("string"))
    try:
        validate_schema(broken.schema, REVIEW_SNAPSHOT, "review_records")
    except SnapshotSchemaError as exc:
        assert "review_seq: missing" in str(exc) and "position: expected bigint" in str(exc)
    else:
        raise AssertionError("a broken snapshot schema must be rejected")
