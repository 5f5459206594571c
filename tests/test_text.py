"""Text functions against the rules they implement."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from rankscope.functions.dates import parse_iso_date
from rankscope.functions.text import bigrams, clean_text, tokens, word_count
from rankscope.sources.tables import read_table


CASES = [
    ("<b>Great</b> App!! Visit https://x.io/a now", "great app!! visit now"),
    ("Tom &amp; Jerry", "tom jerry"),
    ("&lt;i&gt;hi&lt;/i&gt;", "hi"),
    ("it’s a café", "it s a caf"),
    ("httpd server", "server"),
    (None, ""),
    ("A\tB\r\nC  www.example.com/x?y D", "a b c d"),
    ("&amp;lt;b&amp;gt; x", "lt b gt x"),
    ("caf&eacute; &#39;quoted&#39; &#x41;", "caf 'quoted' a"),
    ("  \x1c spaced\x1f out   ", "spaced out"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CASES)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("s")).alias("c")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, (CASES[i], got[i])


def test_clean_text_leaves_only_plain_characters(spark, small_dir):
    cleaned = read_table(spark, small_dir, "review_records").select(
        F.explode(F.array(clean_text(F.col("title")), clean_text(F.col("reviewText")))).alias("c"))
    odd = r"""[^a-z0-9_ .,!?"'-]|  |^ | $"""
    assert cleaned.filter("c <> ''").count() > 0
    assert cleaned.filter(F.col("c").rlike(odd) | F.col("c").isNull()).count() == 0


def test_word_count(spark):
    df = spark.createDataFrame([("don't re-use naïve_x",), (None,), ("",), ("a1 b2",)], "s string")
    got = [r.n for r in df.select(word_count(F.col("s")).alias("n")).collect()]
    assert got == [5, 0, 0, 2]


def test_tokens_and_bigrams(spark):
    df = spark.createDataFrame([("the quick brown fox a b jumps",)], "s string")
    row = df.select(tokens(F.col("s"), ["the", "a"]).alias("t")).select(
        "t", bigrams(F.col("t")).alias("b")).first()
    assert row.t == ["quick", "brown", "fox", "jumps"]
    assert row.b == ["quick brown", "brown fox", "fox jumps"]
    one = spark.createDataFrame([("solo",)], "s string").select(
        bigrams(tokens(F.col("s"))).alias("b")).first()
    assert one.b == []


def test_parse_iso_date(spark):
    values = ["2020-04-07T23:25:43.8822083Z", "2020-04-07T23:59:59Z", "2020-04-07",
              "not available", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(parse_iso_date(F.col("s")).alias("d")).collect()]
    expected = [pd.Timestamp("2020-04-07").date()] * 3 + [None] * 3
    assert got == expected


def test_dates_need_a_day(spark):
    values = ["20200407T232543Z", "20200407", "2020-04-07T2325Z", "12:30", "T12:30", "2020-13-01", "2020"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    got = [str(r.d) for r in df.orderBy("i").select(parse_iso_date(F.col("s")).alias("d")).collect()]
    assert got == ["2020-04-07"] * 3 + ["None"] * 4
