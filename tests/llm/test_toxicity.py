"""Tag chances against all tag sequences, and toxicity on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from rankscope.llm.chains import Chain
from rankscope.llm.toxicity import score_toxicity


def test_marginals_equal_the_sum_over_all_sequences():
    draw = np.random.default_rng(1)
    chain = Chain(draw.normal(size=(2, 2)), draw.normal(size=2))
    sizes = [1, 6, 2, 8, 1]
    starts = np.cumsum([0, *sizes[:-1]])
    odds = 2 * draw.normal(size=sum(sizes))
    single, pairs = chain.marginals(odds, starts)
    for start, size in zip(starts, sizes):
        weight, tag_sum, pair_sum = 0.0, np.zeros(size), np.zeros((2, 2, size))
        for tags in itertools.product((0, 1), repeat=size):
            mine = np.exp(chain.first[tags[0]] + odds[start:start + size] @ tags
                          + sum(chain.pairs[a, b] for a, b in zip(tags, tags[1:])))
            weight += mine
            tag_sum += mine * np.array(tags)
            for k in range(1, size):
                pair_sum[tags[k - 1], tags[k], k] += mine
        assert np.allclose(single[start:start + size], tag_sum / weight)
        assert np.allclose(pairs[..., start:start + size], pair_sum / weight)


def test_long_chains_stay_finite():
    odds = 30 * np.random.default_rng(2).normal(size=5_000)
    single, _ = Chain(np.array([[0.0, -4.0], [-4.0, 0.0]]), np.zeros(2)).marginals(odds, np.array([0]))
    assert np.isfinite(single).all()


def made_up_texts(count: int) -> list[tuple]:
    """Texts of invented words; toxic ones hold insults invented for this test."""
    draw = random.Random(7)
    usual = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 9))) for _ in range(400)]
    insults = ["grubnozzle", "wartbucket", "dimwaffle", "dimwaffling"]
    rows = []
    for k in range(count):
        words = draw.choices(usual, k=draw.randint(20, 200))
        for place in draw.sample(range(len(words)), 4 if k % 4 == 0 else 0):
            words[place] = draw.choice(insults).capitalize() + draw.choice(["", ",", "!"])
        rows.append((k, "é " + " ".join(words), int(k % 4 == 0)))
    return rows


def test_unseen_documents_and_spans(spark):
    rows = made_up_texts(800)
    long = " ".join(text for _, text, _ in rows if "waffl" not in text.lower() and "wart" not in text.lower()
                    and "grub" not in text.lower())
    odd = [(5000, None), (5001, ""), (5002, " \n"), (5003, long * 5), (5004, "Dimwaffle!"), (None, "Dimwaffle!")]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(*o, "x") for o in odd],
                                 "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 5] + [(5002, None), (None, 1)],
                                   "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == len(rows) + len(odd)
    unseen = [(found[i], text, toxic) for i, text, toxic in rows if i % 5 == 0]
    assert all(r.predicted == toxic for r, _, toxic in unseen)
    for row, text, toxic in unseen:
        marked = {text[s.start:s.end].lower() for s in row.spans}
        assert bool(marked) == bool(toxic)
        assert all(set(m.replace(",", "").replace("!", "").split()) <= {"grubnozzle", "wartbucket", "dimwaffle",
                                                                        "dimwaffling"} for m in marked)
    assert [found[i].predicted for i in (5000, 5001, 5002, 5003, 5004)] == [0, 0, 0, 0, 1]
    assert found[5000].spans == [] and 0 <= found[5000].score < 0.5


def test_few_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, 1)], "doc_id long, toxic int")
    assert [(r.score, r.spans) for r in score_toxicity(docs, labels).collect()] == [(0.5, []), (0.5, [])]
    assert [r.score for r in score_toxicity(docs, labels.limit(0)).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), labels).collect() == []
