"""Salted fan-out joins give the same rows as a plain join."""

from __future__ import annotations

import collections


def bag(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_attach_reviews_with_every_product_hot(spark, data_root):
    import os

    from rankscope.operators import crawl as C

    for name in ("sf0.01", "odd"):
        responses = spark.read.parquet(os.path.join(data_root, name, "crawl_responses.parquet"))
        resolved = C.resolved_requests(responses)
        ranked = C.rank_hits(C.assemble_search_pages(resolved))
        reviews = C.assemble_reviews(resolved)
        plain = C.attach_reviews(ranked, reviews)
        salted = C.attach_reviews(ranked, reviews, hot_rows=0)
        assert bag(salted, plain.columns) == bag(plain, plain.columns)
