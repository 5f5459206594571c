"""Vocabulary, IDF and TF-IDF against a plain-Python computation over the
same token counts."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from rankscope.functions.text import english_stop_words
from rankscope.operators import features as E
from rankscope.plans.model_inputs import PRODUCT_DOC, product_text_docs


@pytest.fixture(scope="module")
def product_terms(spark, small_dir):
    docs = product_text_docs(spark, small_dir)
    terms = E.document_terms(docs, PRODUCT_DOC, F.col("text"), (1, 1), english_stop_words())
    return docs.count(), terms


def test_vocabulary_and_tfidf_match_python(product_terms):
    n_docs, terms = product_terms
    per_doc = collections.defaultdict(dict)
    for r in terms.collect():
        per_doc[(r.run_id, r.query, r.position)][r.token] = r["count"]
    df, corpus = collections.Counter(), collections.Counter()
    for counts in per_doc.values():
        for t, c in counts.items():
            df[t] += 1
            corpus[t] += c
    kept = sorted((t for t in df if df[t] >= 5), key=lambda t: (-corpus[t], t))[:50]
    idf = {t: math.log((1 + n_docs) / (1 + df[t])) + 1 for t in kept}

    vocab = E.fit_vocabulary(terms, PRODUCT_DOC, n_docs, min_df=5, max_features=50)
    got = {r.term: (r["index"], r.df, r.corpus_count, r.idf) for r in vocab.collect()}
    assert set(got) == set(kept)
    for i, t in enumerate(sorted(kept)):
        assert got[t][:3] == (i, df[t], corpus[t])
        assert got[t][3] == pytest.approx(idf[t])

    weights = {}
    for key, counts in per_doc.items():
        raw = {t: c * idf[t] for t, c in counts.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            if v > 0:
                weights[(*key, t)] = v / norm
    result = E.tfidf(terms, vocab, PRODUCT_DOC)
    got_w = {(r.run_id, r.query, r.position, r.term): r.weight for r in result.collect()}
    assert got_w.keys() == weights.keys()
    assert all(got_w[k] == pytest.approx(weights[k]) for k in weights)
    sums = collections.defaultdict(float)
    for (run, query, pos, _), w in got_w.items():
        sums[(run, query, pos)] += w * w
    assert all(s == pytest.approx(1.0) for s in sums.values())


def test_vocabulary_sizes(product_terms):
    n_docs, terms = product_terms
    sizes = E.vocabulary_sizes(terms, PRODUCT_DOC, 5, 50).first()
    df = collections.Counter(r.token for r in terms.collect())
    assert sizes.distinct_terms == len(df)
    assert sizes.after_min_df == sum(v >= 5 for v in df.values())
    assert sizes.kept == min(sizes.after_min_df, 50)


def test_terms_of_repeated_keys_are_counted_without_shuffling_tokens(spark):
    # Made-up texts; two rows share a key.
    docs = spark.createDataFrame([(1, "red car red car"), (1, "red bus"), (None, "red"), (2, "a"), (3, None)],
                                 "doc long, text string")
    terms = E.document_terms(docs, ["doc"], F.col("text"), (1, 2), [])
    shuffles = [line for line in terms._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "token" not in shuffles[0]
    assert sorted(map(tuple, terms.collect()), key=str) == sorted([
        (1, 1, "red", 3), (1, 1, "car", 2), (1, 1, "bus", 1), (1, 2, "red car", 2), (1, 2, "car red", 1),
        (1, 2, "red bus", 1), (None, 1, "red", 1)], key=str)
