"""Language-model scores of whole texts.

A text is its words in lower case and one end. The model writes a word in two steps: causal
self-attention over subword ids gives the chance of the word's leading subword, and counts over
all training texts give the chance of the word among those with that subword. Leading subwords
are the longest of `SUBWORDS` frequent pieces of a public vocabulary that begin the word.

The counts take in every training word. The commonest `COMMON_WORDS` are broadcast to the
scoring tasks; the others are joined, so the vocabulary may grow without bound. The attention
weights are learned from every word of every training text: each task goes on from the common
weights on its own windows, and the results are averaged, over several rounds.

Rules for odd input: a null text counts as empty and is one end; a null id counts as an empty
one when texts are held out; repeated rows are scored alike; an empty table, or one without
training texts, gives the chances of unseen words; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.attention import (WINDOW, Weights, cut_windows, flatten, score_texts, start_weights,
                                     train, unflatten)
from rankscope.llm.tables import stored
from rankscope.llm.words import TextChunk, hash_words, text_chunks, word_spans

SUBWORDS = 126
OTHER, END = SUBWORDS, SUBWORDS + 1
IDS = SUBWORDS + 2
END_HASH = np.uint64(1)

SMOOTH = 0.1
COMMON_WORDS = 1 << 17
ROUNDS = 4
LEAST_STEPS = 120
RATES = [4e-3, 3e-3, 2e-3, 1e-3]


def leading_pieces(model: bytes) -> np.ndarray:
    """The first `SUBWORDS` pieces of a vocabulary that begin a word with up to four bytes,
    as numbers; the first byte is the lowest."""
    from sentencepiece import sentencepiece_model_pb2

    pieces = sentencepiece_model_pb2.ModelProto.FromString(model).pieces
    starts = (p.piece[1:].lower().encode() for p in pieces if p.piece[0] == "▁" and p.piece[1:].isalpha())
    found = list(dict.fromkeys(int.from_bytes(s, "little") for s in starts if len(s) <= 4))
    return np.sort(np.array(found[:SUBWORDS], dtype=np.uint32))


def leading_ids(chunk: TextChunk, pieces: np.ndarray) -> np.ndarray:
    """The subword id that begins each word."""
    starts, ends, _ = word_spans(chunk)
    data = np.concatenate([chunk.data, np.zeros(4, np.uint8)]).astype(np.uint32)
    found, number = np.full(len(starts), OTHER, dtype=np.uint8), np.zeros(len(starts), dtype=np.uint32)
    for k in range(4):
        number |= data[starts + k] << np.uint32(8 * k)
        at = np.minimum(np.searchsorted(pieces, number), len(pieces) - 1)
        hit = (pieces[at] == number) & (starts + k < ends)
        found[hit] = at[hit]
    return found


def tokens(chunk: TextChunk, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and leading ids, an end after each text, and the texts' bounds."""
    words = hash_words(chunk)
    at = words.bounds[1:]
    return (np.insert(words.hashes, at, END_HASH), np.insert(leading_ids(chunk, pieces), at, END),
            words.bounds + np.arange(len(words.bounds)))


class Counts(NamedTuple):
    """What the scoring tasks know of the training words."""

    total: int
    distinct: int
    words: np.ndarray
    times: np.ndarray
    id_totals: np.ndarray
    id_distinct: np.ndarray


def count_words(texts: DataFrame, pieces: np.ndarray) -> DataFrame:
    """`word` (hash), `subword` and `times` over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [tokens(chunk, pieces)[:2] for chunk in text_chunks(batch["text"])]
            words, first, times = np.unique(np.concatenate([p[0] for p in parts]),
                                            return_index=True, return_counts=True)
            ids = np.concatenate([p[1] for p in parts])[first]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ids.astype(np.int32)),
                                              pa.array(times.astype(np.int64))], ["word", "subword", "times"])

    return (texts.select("text").mapInArrow(count, "word long, subword int, times long")
            .groupBy("word", "subword").agg(F.sum("times").alias("times")))


def summary(vocabulary: DataFrame) -> Counts:
    """Totals, and the commonest words in order of hash."""
    by_id = vocabulary.groupBy("subword").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("v")).collect()
    totals, distinct = np.zeros(IDS), np.zeros(IDS)
    for row in by_id:
        totals[row.subword], distinct[row.subword] = row.n, row.v
    common = (vocabulary.orderBy(F.desc("times"), "word").limit(COMMON_WORDS)
              .select("word", "times").toArrow().to_pydict())
    words = np.array(common["word"], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return Counts(int(totals.sum()), int(distinct.sum()), words[order],
                  np.array(common["times"], dtype=np.int64)[order], totals, distinct)


def training_windows(chunk: TextChunk, pieces: np.ndarray) -> np.ndarray:
    """Windows side by side, in which every id of every text is predicted once."""
    _, ids, bounds = tokens(chunk, pieces)
    return cut_windows(ids, bounds, END, WINDOW)[0].astype(np.int16)


def learn_attention(texts: DataFrame, pieces: np.ndarray, counts: Counts) -> Weights:
    """Weights learned from the whole of every text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                found = training_windows(chunk, pieces)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in found], pa.binary())], ["ids"])

    rows = stored(texts.select("text").mapInArrow(windows, "ids binary"), "training_windows")
    weights = start_weights((counts.id_totals + SMOOTH) / (counts.id_totals + SMOOTH).sum())
    for turn in range(ROUNDS):
        common = rows.sparkSession.sparkContext.broadcast(weights)

        def improve(batches: Iterator[pa.RecordBatch], rate: float = RATES[turn],
                    common=common) -> Iterator[pa.RecordBatch]:
            data = b"".join(b"".join(batch["ids"].to_pylist()) for batch in batches)
            mine = np.frombuffer(data, dtype=np.int16).reshape(-1, WINDOW + 1)
            if len(mine):
                values = flatten(train(common.value, mine, LEAST_STEPS, rate, len(mine)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values), dtype=np.int32)),
                     pa.array(values.astype(np.float64) * len(mine)),
                     pa.array(np.full(len(values), float(len(mine))))], ["place", "value", "weight"])

        mean = (rows.mapInArrow(improve, "place int, value double, weight double").groupBy("place")
                .agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow().sort_by("place"))
        if len(mean):
            weights = unflatten(mean["value"].to_numpy(), IDS)
    return weights


def score_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` (words drawn
    independently) and `score` (the model's) as log10 probabilities of each whole text."""
    with open(model_file, "rb") as file:
        pieces = leading_pieces(file.read())
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "text", (F.crc32(id_text) % 10 == 0).alias("held_out"))
    training = rows.filter("not held_out")
    vocabulary = stored(count_words(training, pieces), "vocabulary")
    counts = summary(vocabulary)
    model = docs.sparkSession.sparkContext.broadcast(
        (counts, learn_attention(training, pieces, counts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = model.value
        whole = np.log10(known.total + SMOOTH * (known.distinct + 1))
        per_id = np.log10(known.id_totals + SMOOTH * (known.id_distinct + 1))
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                hashes, ids, bounds = tokens(chunk, pieces)
                at = np.minimum(np.searchsorted(known.words, hashes), max(len(known.words) - 1, 0))
                common = known.words[at] == hashes if len(known.words) else np.zeros(len(hashes), bool)
                logs = np.zeros(len(hashes))
                logs[common] = np.log10(known.times[at[common]] + SMOOTH)
                sizes = np.diff(bounds)
                shared = np.add.reduceat(logs, bounds[:-1])
                attended = score_texts(weights, ids, bounds, END) / np.log(10)
                rare = np.concatenate([[0], np.cumsum(~common)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c].slice(chunk.first, len(sizes)) for c in ("line", "doc_id", "held_out")],
                     pa.array(sizes, pa.int64()), pa.array(sizes - np.diff(rare), pa.int64()),
                     pa.array(shared - sizes * whole),
                     pa.array(shared - np.add.reduceat(per_id[ids], bounds[:-1]) + attended),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()),
                                              pa.array(hashes[~common].view(np.int64)))],
                    ["line", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(
        rows.select(F.monotonically_increasing_id().alias("line"), "doc_id", "held_out", "text").mapInArrow(
            score, f"line long, doc_id {id_type}, held_out boolean, n_tokens long, n_known long, "
                   "base_score double, score double, rare array<long>"), "scored_documents")
    rare = (scored.select("line", F.explode("rare").alias("word")).join(
        vocabulary.select("word", "times").hint("merge"), "word", "left").groupBy("line").agg(
        F.sum(F.log10(F.coalesce("times", F.lit(0)) + SMOOTH)).alias("logs"), F.count("times").alias("found")))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "line", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
