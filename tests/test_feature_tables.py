"""Feature tables against plain-Python statements of their rules."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from rankscope.operators import products as P
from rankscope.operators import reviews as R
from rankscope.sources.tables import read_table

WORD = regex.compile(r"[\p{L}\p{N}_]+")


def words(text):
    return 0 if text is None else len(WORD.findall(text))


def iso_day(text):
    if not isinstance(text, str):
        return None
    ts = pd.to_datetime(text.strip(), utc=True, errors="coerce", format="ISO8601")
    return None if pd.isna(ts) else ts.date()


def _size(x):
    return 0 if x is None else len(x)


def product_row(p, as_of=date(2027, 1, 1)):
    rating = (p["productRatings"] or [None])[0] if p["productRatings"] is not None and len(p["productRatings"]) else None
    sku = p["skusSummary"][0] if p["skusSummary"] is not None and len(p["skusSummary"]) else None
    rel, upd = iso_day(p["releaseDateUtc"]), iso_day(p["lastUpdateDateUtc"])
    lg = lambda x: None if x <= -1 else math.log1p(x)  # undefined below -1: null
    num = lambda v: 0.0 if v is None or v != v else float(v)
    return {
        "title_length": lg(len(p["title"] or "")),
        "title_word_count": lg(words(p["title"])),
        "shortTitle_length": len(p["shortTitle"] or ""),
        "description_length": lg(len(p["description"] or "")),
        "description_word_count": lg(words(p["description"])),
        "shortDescription_length": lg(len(p["shortDescription"] or "")),
        "supportedLanguages_count": _size(p["supportedLanguages"]),
        "screenshots_count": lg(_size(p["screenshots"])),
        "trailers_count": _size(p["trailers"]),
        "interactiveElements_count": _size(rating["interactiveElements"]) if rating else 0,
        "averageRating": lg(num(p["averageRating"])),
        "price": num(p["price"]),
        "msrp": lg(num(sku["msrp"]) if sku else 0.0),
        "hasInAppPurchases": 1 if rating and rating["hasInAppPurchases"] else 0,
        "hasAddOns": 1 if p["hasAddOns"] else 0,
        "categoryId": p["categoryId"] or "",
        "releaseDateUtc": rel,
        "days_since_update": None if upd is None else lg((as_of - upd).days),
    }


def test_product_features_match_rule(spark, small_dir):
    records = read_table(spark, small_dir, "product_records")
    got = {(r.run_id, r.query, r.position): r.asDict()
           for r in P.product_features(records).collect()}
    expected = {}
    for r in records.collect():
        p = r["product"]
        if p is None or all(v is None for v in p.asDict().values()):
            continue
        expected[(r.run_id, r.query, r.position)] = product_row(p.asDict(recursive=True))
    assert got.keys() == expected.keys()
    for key, exp in expected.items():
        row = got[key]
        for col, value in exp.items():
            if value is None:
                assert row[col] is None, (key, col)
            elif isinstance(value, float):
                assert row[col] is not None and abs(row[col] - value) < 1e-9, (key, col)
            else:
                assert row[col] == value, (key, col, row[col], value)


def test_product_texts_cleaned(spark, small_dir):
    records = read_table(spark, small_dir, "product_records").limit(1)
    changed = records.withColumn("product", F.col("product").withField("title", F.lit("<b>A</b> &amp; B"))
                                 .withField("description", F.lit("See http://x.io Now")))
    row = P.product_texts(changed).first()
    assert (row.title, row.description) == ("a b", "see now")


def test_review_features_match_rule(spark, small_dir):
    reviews = read_table(spark, small_dir, "review_records")
    pdf = reviews.toPandas()
    got = {(r.run_id, r.query, r.position, r.productId): r
           for r in R.review_features(reviews).collect()}
    groups = pdf.groupby(["run_id", "query", "position", "productId"])
    assert len(got) == len(groups)
    for key, g in groups:
        row = got[key]
        ratings = g.rating.fillna(0.0).to_numpy()
        w = np.array([words(t) for t in g.reviewText])
        titled = [isinstance(t, str) and t.strip() != "" for t in g.title]
        assert row.review_count == len(g)
        assert abs(row.average_review_rating - ratings.mean()) < 1e-9
        assert abs(row.median_review_rating - float(np.median(ratings))) < 1e-9
        assert row.positive_votes_sum == int(g.helpfulPositive.fillna(0).sum())
        assert abs(row.percent_empty_reviews - float((w == 0).mean())) < 1e-9
        assert abs(row.percent_reviews_with_title - float(np.mean(titled))) < 1e-9
        assert row.review_count_1_50_words == int(((w >= 1) & (w <= 50)).sum())
        assert row.review_count_101_plus_words == int((w > 101).sum())


def test_review_features_examples(spark):
    rows = [(1, "q", 1, "p", i + 1, r, "t", "x " * n) for i, (r, n) in
            enumerate([(5.0, 0), (4.0, 1), (None, 50), (1.0, 51)])]
    rows += [(1, "q", 2, "p", i + 1, 3.0, " ", "y " * n) for i, n in enumerate([100, 101, 102])]
    df = spark.createDataFrame(rows, "run_id long, query string, position long, productId string, "
                                     "review_seq long, rating double, title string, reviewText string")
    df = df.withColumn("helpfulPositive", df.review_seq).withColumn("helpfulNegative", df.review_seq * 0)
    got = {r.position: r for r in R.review_features(df).collect()}
    assert got[1].average_review_rating == 2.5 and got[1].median_review_rating == 2.5
    assert (got[1].review_count_0_words, got[1].review_count_1_50_words,
            got[1].review_count_51_100_words) == (1, 2, 1)
    assert got[2].review_count_51_100_words == 1 and got[2].review_count_101_plus_words == 1
    assert got[2].percent_reviews_with_title == 0.0 and got[1].percent_reviews_with_title == 1.0


def test_review_texts_example(spark):
    pairs = [("a", "x"), ("b", "y"), ("a", "y"), ("a", "z"), ("a", "x")]
    rows = [(i + 1, 1, "q", 1, "p", i + 1, t, b) for i, (t, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "line_id long, run_id long, query string, position long, "
                                     "productId string, review_seq long, title string, reviewText string")
    got = sorted(r.review_seq for r in R.review_texts(df).collect())
    assert got == [1, 2, 4]
