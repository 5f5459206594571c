"""Streaming jobs: the final state equals the batch result, whatever the
batch split, and a restart from the checkpoint neither loses nor doubles
rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankscope.operators import crawl as C
from rankscope.operators import history as H
from rankscope.operators import landings as L
from rankscope.operators.products import product_features
from rankscope.operators.reviews import review_features
from rankscope.streaming import jobs as S


def land_files(df, folder: str, order: str, pieces: int) -> list[str]:
    """Write ``df`` as ``pieces`` Parquet files in ``order``, one folder per
    file so that each can be copied into a landing folder later."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece-{i:03d}")
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_into(landing: str, pieces: list[str]) -> None:
    """Land files: copy each piece's data file into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for piece in pieces:
        for name in sorted(os.listdir(piece)):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(piece)}-{name}")
                with open(os.path.join(piece, name), "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(scope="module")
def responses(spark, tiny_dir):
    return spark.read.parquet(os.path.join(tiny_dir, "crawl_responses.parquet"))


def test_resolve_stream_equals_batch_with_restart(spark, responses, tmp_path):
    pieces = land_files(responses, str(tmp_path / "pieces"), "landed_at", 6)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    copy_into(landing, pieces[:3])
    S.resolve_responses(spark, landing, out, files_per_trigger=2)
    copy_into(landing, pieces[3:])
    streamed = S.resolve_responses(spark, landing, out, files_per_trigger=1)
    expected = C.resolve_attempts(responses)
    keys = C.REQUEST_KEYS
    assert rows(streamed.select(*expected.columns), keys) == rows(expected, keys)


def test_small_files_share_a_batch(spark, responses, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    copy_into(landing, land_files(responses, str(tmp_path / "pieces"), "landed_at", 6))
    streamed = S.resolve_responses(spark, landing, out)
    assert len([n for n in os.listdir(f"{out}/outcomes") if n.startswith("batch_id=")]) == 1
    expected = C.resolve_attempts(responses)
    assert rows(streamed.select(*expected.columns), C.REQUEST_KEYS) == rows(expected, C.REQUEST_KEYS)


def test_review_stream_equals_batch(spark, tiny_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(tiny_dir, "review_records.parquet"))
    pieces = land_files(lines, str(tmp_path / "pieces"), "line_id", 5)
    landing = str(tmp_path / "landing")
    copy_into(landing, pieces)
    streamed = S.review_aggregates(spark, landing, str(tmp_path / "out"), files_per_trigger=2)
    cols = streamed.columns
    expected = review_features(lines).select(*cols)
    assert rows(streamed, S.REVIEW_KEYS) == rows(expected, S.REVIEW_KEYS)


def test_late_is_over_a_day_after_the_runs_first_response(spark):
    # Made-up landings: hours after an arbitrary date.
    base = dt.datetime(2026, 3, 1)
    hours = {1: [(1, 5), (2, 0), (3, 24), (4, 24.01), (5, 90)], 2: [(6, 30), (7, 53)]}
    data = [(i, run, base + dt.timedelta(hours=h), 200, "application/json")
            for run, landed in hours.items() for i, h in landed]
    df = spark.createDataFrame(
        data, "response_id long, run_id long, landed_at timestamp, status int, content_type string")
    assert {r.response_id for r in L.flag_late(df).filter("late").collect()} == {4, 5}


def test_late_stream_equals_batch(spark, responses, tmp_path):
    pieces = land_files(responses, str(tmp_path / "pieces"), "landed_at", 4)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    copy_into(landing, pieces[:2])
    S.late_landings(spark, landing, out)
    copy_into(landing, pieces[2:])
    streamed = S.late_landings(spark, landing, out)
    expected = L.late_landings(responses)
    keys = ["run_id", "hour"]
    assert rows(streamed, keys) == rows(expected, keys)
    late_total = spark.read.parquet(os.path.join(out, "late")).count()
    assert late_total == expected.agg(F.sum("late")).first()[0]


def test_history_stream_equals_one_pass_append(spark, tiny_dir, tmp_path):
    records = spark.read.parquet(os.path.join(tiny_dir, "product_records.parquet"))
    history = spark.read.parquet(os.path.join(tiny_dir, "feature_history.parquet"))
    runs = [r.run_id for r in records.select("run_id").distinct().orderBy("run_id").collect()]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for i, run in enumerate(runs):
        piece = str(tmp_path / f"run-{i:03d}")
        records.filter(F.col("run_id") == run).coalesce(1).write.parquet(piece)
        copy_into(landing, [piece])
        streamed = S.append_history(spark, landing, history, out)
    expected = H.new_rows(history, product_features(records), "product_features",
                          order_col="run_id")
    assert sorted(r.data for r in streamed.collect()) == sorted(r.data for r in expected.collect())
    again = S.append_history(spark, landing, history, out)
    assert again.count() == streamed.count()
