"""Toxic language: spans of words, and the chance that a document is toxic.

A conditional random field tags each word as toxic or not, by the word, its beginnings and its
neighbours' tags. Only whole documents are labelled, so the words to learn from are labelled first:
a word of a toxic document is toxic if it, or one of its beginnings, is found almost only in toxic
documents. Each pair of neighbours counts once there, so copies of a document don't make its other
words suspicious. A document's chance comes from the tags' chances in its whole text: the highest
one, the sum of those over one half, and this sum's share of all words. It is fitted on documents
that the tagger didn't learn from.

The model learns from up to `TOXIC` toxic and `CLEAN` other labelled documents, drawn by a hash of
their ids, and up to `WINDOWS` stretches of `WINDOW` words from each; every document is scored.

Rules for odd input: a null or empty text has no words and no spans, but a score; a null in `toxic`
is no label; of contradicting labels, toxic wins; with under `LEAST_LABELS` documents of either
kind, every score is the share of toxic labels (0 without labels); repeated rows score alike; other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.chains import Chain
from rankscope.llm.quality import calibrate
from rankscope.llm.words import mix, span_hashes, text_chunks, word_spans

TOXIC = 4_000
CLEAN = 8_000
WINDOW = 64
WINDOWS = 4
LEAST_LABELS = 10

# Inflected words share their beginnings of so many bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
SLOTS = 1 << 20

# A telling word has at least this share of its uses in toxic documents, both kinds counting alike,
# and so much evidence (in nats) that this is no chance.
TELLING_SHARE = 0.9
TELLING_EVIDENCE = 10.0

ACCEPT = 0.5
EPOCHS = 6
BATCH = 256  # stretches of words in a training step


class Tokens(NamedTuple):
    """Words of consecutive texts. `slots` has a row for each word: its own slot and those of its
    beginnings, 0 where it is too short; text i has the words bounds[i]:bounds[i + 1]."""

    first: int
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray


def text_tokens(texts: pa.Array, characters: bool = False) -> Iterator[Tokens]:
    """Runs of letters and digits in lower case. Starts and ends count bytes, or characters."""
    for chunk in text_chunks(texts):
        data = chunk.data
        letter = (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57)
        bare = chunk._replace(data=np.where(letter, data, np.uint8(32)))
        starts, ends, bounds = word_spans(bare)
        hash_spans = span_hashes(bare)
        hashes = hash_spans(starts, ends)
        slots = np.zeros((len(starts), 1 + len(BEGINNINGS)), dtype=np.int32)
        slots[:, 0] = hashes % np.uint64(SLOTS - 1) + np.uint64(1)
        for k, size in enumerate(BEGINNINGS, 1):
            longer = ends - starts > size
            begun = starts[longer]
            slots[longer, k] = mix(hash_spans(begun, begun + size) + np.uint64(size)) % np.uint64(SLOTS - 1) \
                + np.uint64(1)
        if characters:
            place = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            text = np.repeat(place[chunk.offsets[:-1]], np.diff(bounds))
            starts, ends = place[starts] - text, place[ends] - text
        yield Tokens(chunk.first, starts, ends, bounds, hashes, slots)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of words, spread over each text, with a hash for each word and its neighbours."""
    for batch in batches:
        for tokens in text_tokens(batch["text"]):
            hashes, rows = tokens.hashes, []
            around = hashes.copy()
            around[1:] += mix(hashes[:-1] + np.uint64(1))
            around[:-1] += mix(hashes[1:] + np.uint64(2))
            for text, (first, last) in enumerate(zip(tokens.bounds[:-1], tokens.bounds[1:])):
                pieces = -(-(last - first) // WINDOW)
                for piece in np.unique(np.linspace(0, pieces - 1, min(pieces, WINDOWS)).astype(int)):
                    part = slice(first + piece * WINDOW, min(first + (piece + 1) * WINDOW, last))
                    rows.append((tokens.first + text, tokens.slots[part].tobytes(), around[part].tobytes()))
            owner = [r[0] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].take(pa.array(owner, pa.int64())), pa.array([r[1] for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.binary())], ["toxic", "slots", "around"])


def telling_slots(slots: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which slots stand for words found almost only in toxic documents."""
    bad = np.bincount(slots[toxic].ravel(), minlength=SLOTS).astype(float)
    good = np.bincount(slots[~toxic].ravel(), minlength=SLOTS).astype(float)
    usual = toxic.mean()
    share = bad / np.maximum(bad + good, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = bad * np.log(share / usual) + np.where(good > 0, good * np.log((1 - share) / (1 - usual)), 0)
    alike = bad / usual / np.maximum(bad / usual + good / (1 - usual), 1e-9)
    found = (alike >= TELLING_SHARE) & (evidence >= TELLING_EVIDENCE)
    found[0] = False
    return found


class Tagger(NamedTuple):
    weights: np.ndarray
    bias: float
    chain: Chain

    def chances(self, slots: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odds = self.weights[slots].sum(axis=1, dtype=np.float64) + self.bias
        return self.chain.marginals(np.clip(odds, -30, 30), starts)


def fit_tagger(slots: np.ndarray, bounds: np.ndarray, tags: np.ndarray, rate: float = 0.3) -> Tagger:
    """Fit by AdaGrad on the likelihood of the tags of whole stretches."""
    weights, sums = np.zeros(SLOTS, dtype=np.float32), np.full(SLOTS, 1e-4, dtype=np.float32)
    rest, rest_sums = np.zeros(7), np.full(7, 1e-4)  # bias, tag pairs, first tag
    order = np.random.default_rng(3)
    sizes = np.diff(bounds)
    for _ in range(EPOCHS):
        for part in np.array_split(order.permutation(len(sizes)), max(1, len(sizes) // BATCH)):
            starts = np.concatenate([[0], np.cumsum(sizes[part])])
            index = np.arange(starts[-1]) - np.repeat(starts[:-1] - bounds[:-1][part], sizes[part])
            mine, tag, starts = slots[index], tags[index], starts[:-1]
            tagger = Tagger(weights, rest[0], Chain(rest[1:5].reshape(2, 2), rest[5:]))
            chance, pairs = tagger.chances(mine, starts)
            error = chance - tag
            inner = np.ones(len(tag), dtype=bool)
            inner[starts] = False
            inner = np.flatnonzero(inner)
            seen = np.bincount(2 * tag[inner - 1] + tag[inner], minlength=4)
            begun = np.array([(error[starts] * -1).sum(), error[starts].sum()])
            slope = np.concatenate([[error.sum()], pairs.sum(axis=2).ravel() - seen, begun]) / len(part)
            rest_sums += slope ** 2
            rest = rest - rate * slope / np.sqrt(rest_sums)
            used, place = np.unique(mine, return_inverse=True)
            slope = np.bincount(place.ravel(), np.repeat(error, mine.shape[1])) / len(part)
            slope[used == 0] = 0
            sums[used] += slope ** 2
            weights[used] -= rate * slope / np.sqrt(sums[used])
    return Tagger(weights, rest[0], Chain(rest[1:5].reshape(2, 2), rest[5:]))


def evidence(tokens: Tokens, chance: np.ndarray) -> np.ndarray:
    """What a text's chance is drawn from: a row for each text. Small chances don't add up, or long
    texts would seem toxic."""
    filled = np.diff(tokens.bounds) > 0
    found = np.zeros((len(filled), 3))
    found[:, 0], found[:, 1] = -12.0, np.log(1e-3)
    if filled.any():
        firsts = tokens.bounds[:-1][filled]
        highest = np.clip(np.maximum.reduceat(chance, firsts), 1e-5, 1 - 1e-5)
        found[filled, 0] = np.log(highest / (1 - highest))
        found[filled, 1] = np.log(np.add.reduceat(np.where(chance >= ACCEPT, chance, 0), firsts) + 1e-3)
    found[:, 2] = found[:, 1] - np.log1p(np.diff(tokens.bounds))
    return found


def tagged(texts: pa.Array, tagger: Tagger, characters: bool = False) -> Iterator[tuple[Tokens, np.ndarray]]:
    for tokens in text_tokens(texts, characters):
        if len(tokens.starts):
            filled = np.diff(tokens.bounds) > 0
            yield tokens, tagger.chances(tokens.slots, tokens.bounds[:-1][filled])[0]
        else:
            yield tokens, np.zeros(0)


class ToxicityModel(NamedTuple):
    """Without a tagger, `usual` is every document's score."""

    tagger: Tagger | None
    blend: np.ndarray
    usual: float

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.blend[:-1] + self.blend[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample of the labelled documents."""
    spark = docs.sparkSession
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    marks = marks.join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = marks.agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("all")).first()
    usual = counts["toxic"] / max(counts["all"], 1)
    if min(counts["toxic"], counts["all"] - counts["toxic"]) < LEAST_LABELS:
        return ToxicityModel(None, np.zeros(4), usual)
    by_chance = F.xxhash64(F.lit(13), "doc_id"), F.col("doc_id")
    drawn = marks.filter("toxic").orderBy(*by_chance).limit(TOXIC).union(
        marks.filter("not toxic").orderBy(*by_chance).limit(CLEAN))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    held = F.pmod(F.xxhash64(F.lit(14), "doc_id"), F.lit(4)) == 0

    rows = sample.filter(~held).select("text", "toxic").mapInArrow(
        _stretches, "toxic boolean, slots binary, around binary").toArrow()
    width = 1 + len(BEGINNINGS)
    slots = np.frombuffer(b"".join(rows["slots"].to_pylist()), dtype=np.int32).reshape(-1, width)
    around = np.frombuffer(b"".join(rows["around"].to_pylist()), dtype=np.uint64)
    bounds = np.concatenate([[0], np.cumsum([len(b) // 8 for b in rows["around"].to_pylist()])]).astype(np.int64)
    toxic = np.repeat(rows["toxic"].to_numpy(), np.diff(bounds)).astype(bool)
    del rows
    once = np.unique(around, return_index=True)[1]
    telling = telling_slots(slots[once], toxic[once])
    tagger = fit_tagger(slots, bounds, (telling[slots].any(axis=1) & toxic).astype(np.int64))

    shared = spark.sparkContext.broadcast(tagger)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, chance in tagged(batch["text"], shared.value):
                found = evidence(tokens, chance)
                yield pa.RecordBatch.from_arrays(
                    [batch["toxic"].slice(tokens.first, len(found)), *[pa.array(c) for c in found.T]],
                    ["toxic", "highest", "sum", "share"])

    tests = sample.filter(held).select("text", "toxic").mapInArrow(
        measure, "toxic boolean, highest double, sum double, share double").toArrow()
    answers = tests["toxic"].to_numpy().astype(bool)
    if min(answers.sum(), (~answers).sum()) == 0:
        return ToxicityModel(None, np.zeros(4), usual)
    blend = calibrate(np.column_stack([tests[c].to_numpy() for c in ("highest", "sum", "share")]), answers)
    # Toxic documents are more frequent in the sample than among all.
    blend[-1] += np.log(usual / (1 - usual)) - np.log(answers.mean() / (1 - answers.mean()))
    return ToxicityModel(tagger, blend, usual)


def _spans(tokens: Tokens, chance: np.ndarray) -> pa.Array:
    """Runs of toxic words in each text, by their first and last character."""
    bad = chance >= ACCEPT
    first, last = bad.copy(), bad.copy()
    inner = np.ones(len(bad) + 1, dtype=bool)
    inner[tokens.bounds] = False
    first[1:] &= ~(bad[:-1] & inner[1:-1])
    last[:-1] &= ~(bad[1:] & inner[1:-1])
    first = np.flatnonzero(first)
    spans = pa.StructArray.from_arrays([pa.array(tokens.starts[first], pa.int32()),
                                        pa.array(tokens.ends[np.flatnonzero(last)], pa.int32())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(first, tokens.bounds), pa.int32()), spans)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id`, `score` (the chance that the text is toxic), `predicted` and `spans` (characters
    from `start` up to `end`) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if model.tagger is None:
                spans = pa.array([[]] * len(batch), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(np.full(len(batch), model.usual)), spans], ["doc_id", "score", "spans"])
                continue
            for tokens, chance in tagged(batch["text"], model.tagger, characters=True):
                scores = model.score(evidence(tokens, chance))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(tokens.first, len(scores)), pa.array(scores), _spans(tokens, chance)],
                    ["doc_id", "score", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {id_type}, score double, spans array<struct<start: int, end: int>>")
    return rows.select("doc_id", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"), "spans")
