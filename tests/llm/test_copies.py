"""Exact and near copies, repeated passages and mixing, on small tables built here."""

from __future__ import annotations

import hashlib
import random

import pytest

from rankscope.llm import linking
from rankscope.llm.exact_copies import copy_report, drop_copies
from rankscope.llm.mixing import mix_documents, mix_report
from rankscope.llm.near_copies import drop_near_copies, near_copy_report
from rankscope.llm.repeated_passages import find_repeats

SCHEMA = "doc_id long, text string, lang string, source string, slot string, digest int"


def table(spark, rows):
    """Documents with two columns more, named like the operators' own."""
    return spark.createDataFrame([(i, t, "en", s, "x", 7) for i, t, s in rows], SCHEMA)


def sentence(draw, words):
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(words)]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components_by_pairs(texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    smallest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_exact_copies(spark):
    docs = table(spark, [(1, "a b", "s"), (5, "a b", "s"), (2, "A b", "s"), (3, None, "s"), (4, "", None),
                         (None, "a b", "s"), (9, "same row", "s"), (9, "same row", "s")])
    got = copy_report(docs).collect()
    assert len(got) == 8
    groups = {r.doc_id: (r.keep_id, r.group_size) for r in got}
    assert groups[1] == groups[5] == groups[None] == (5, 3)
    assert groups[2] == (2, 1) and groups[3] == groups[4] == (4, 2) and groups[9] == (9, 2)
    assert sorted(r.doc_id for r in got if r.kept) == [2, 4, 5, 9]
    assert {r.text_sha256 for r in got if r.doc_id == 2} == {hashlib.sha256(b"A b").hexdigest()}
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 5, 9]
    assert copy_report(docs.limit(0)).collect() == drop_copies(docs.limit(0)).collect() == []


@pytest.mark.parametrize("part_sets", [192, 12])
def test_near_copies_match_all_pairs(spark, monkeypatch, part_sets):
    monkeypatch.setattr(linking, "PART_SETS", part_sets)
    draw = random.Random(4)
    texts, base = {}, sentence(draw, 120)
    for i in range(90):
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(120)] = f"n{draw.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    texts |= {100 + i: " ".join(sentence(draw, 60)) for i in range(20)}
    texts |= {200: None, 201: "", 202: " \t", 203: "One two", 204: "one TWO", 205: "one two three"}
    docs = table(spark, [(i, t, "s") for i, t in texts.items()])
    got = near_copy_report(docs, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == components_by_pairs(texts, 85)
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in got)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_copies_of_odd_rows(spark):
    docs = table(spark, [(3, "a b c d e f", "s"), (3, "a b c d e f", "s"), (None, "a b c d e f", "s"), (4, None, "s")])
    assert {(r.doc_id, r.component_id) for r in near_copy_report(docs, 85).collect()} == {
        (3, 3), (None, 3), (4, 4)}
    assert drop_near_copies(docs, 85).columns == docs.columns
    assert near_copy_report(docs.limit(0), 85).collect() == []


def test_repeated_passages(spark):
    draw = random.Random(8)
    shared, other = sentence(draw, 60), " ".join(sentence(draw, 40))
    near = " ".join(shared[:30] + ["changed"] + shared[31:])
    shared = " ".join(shared)
    docs = table(spark, [(1, f"été\n{shared}\nend", "s"), (2, f"{other}\n{shared}", "s"), (3, f"x\n{near}", "s"),
                         (4, other[:50], "s"), (5, None, "s")])
    got = {(r.doc_id, r.begin, r.length, r.keep_id, r.keep_begin) for r in find_repeats(docs, 80).collect()}
    assert got == {(2, len(other) + 1, len(shared), 1, 4), (3, 2, len(near), 1, 4)}
    assert find_repeats(docs.limit(0), 80).collect() == []


def test_mix_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(sentence(draw, draw.randrange(700))), ["a", "b", "c", None][i % 4]) for i in range(200)]
    docs = table(spark, [*rows, (900, None, "a"), (901, " ", None)])
    got = mix_report(docs, [5.0, 2.0, 1.0], 1.5, 2).collect()
    assert len(got) == 202 and dict(mix_report(docs, [5.0, 2.0, 1.0], 1.5, 2).dtypes)["target"] == "double"
    assert sorted(got) == sorted(mix_report(docs, [5.0, 2.0, 1.0], 1.5, 2).collect())
    assert all(r.taken <= 2 * r.size for r in got)
    sources, total = {}, sum(r.size for r in got)
    for r in got:
        entry = sources.setdefault(r.target, [r.source_size, 0])
        entry[1] += r.taken
    assert abs(sum(sources) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken - target) <= 1 and target <= 2 * size for target, (size, taken) in sources.items())
    mixed = mix_documents(docs, [5.0, 2.0, 1.0], 1.5, 2, 128)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in got)
    assert mix_report(docs.limit(0), [1.0], 1.5, 2).collect() == []


def test_passages_inside_longer_lines(spark):
    draw = random.Random(8)

    def prose(count):
        return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(count))

    shared = [prose(50) for _ in range(20)]
    texts = [f"é {prose(90)} {p} {prose(90)}" for p in shared for _ in range(3)] + [prose(200), "a " * 300, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_repeats(docs, 80).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(60) if i % 3]
    for r in found:
        passage = texts[r.doc_id][r.begin:r.begin + r.length]
        assert r.doc_id // 3 * 3 <= r.keep_id < r.doc_id and passage in shared[r.doc_id // 3]
        assert texts[r.keep_id][r.keep_begin:].startswith(passage) and len(passage.split()) >= 25


def test_passages_over_short_lines(spark):
    draw = random.Random(5)
    shared = "\n".join(" ".join(sentence(draw, 12)) for _ in range(12))
    texts = [f"{' '.join(sentence(draw, 9))}\n{shared}\n{' '.join(sentence(draw, 9))}" for _ in range(2)]
    found = find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80).collect()
    assert [(r.doc_id, r.keep_id) for r in found] == [(1, 0)]
    passage = texts[1][found[0].begin:found[0].begin + found[0].length]
    assert passage in shared and passage.count("\n") >= 7
    assert texts[0][found[0].keep_begin:].startswith(passage)


def test_passages_are_reported_to_their_ends(spark):
    draw = random.Random(7)
    shared = [" ".join(sentence(draw, 25 + k)) for k in range(30)]
    texts = [f"{' '.join(sentence(draw, 40))} {p} {' '.join(sentence(draw, 40))}" for p in shared for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.begin, r.length, r.keep_id, r.keep_begin) for r in find_repeats(docs, 80).collect()}
    assert found == {(i, texts[i].index(p), len(p), i - 1, texts[i - 1].index(p))
                     for i, p in zip(range(1, 60, 2), shared)}


def test_passages_beside_a_repeated_line(spark):
    draw = random.Random(9)
    line, rest = " ".join(sentence(draw, 40)), " ".join(sentence(draw, 8))
    texts = [f"{' '.join(sentence(draw, 5))}\n{line}\n{rest}" for _ in range(2)]
    found = find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80).collect()
    assert {(r.doc_id, r.begin, r.length, r.keep_id, r.keep_begin) for r in found} == {
        (1, texts[1].index(line), len(line) + 1, 0, texts[0].index(line)),
        (1, texts[1].index(rest), len(rest), 0, texts[0].index(rest))}
