"""Exact top-k search by BM25, with block-max pruning.

The documents are dealt over shards of about `SHARD_DOCUMENTS`. Each shard gets an inverted
index: postings by word, cut into blocks of `BLOCK` neighbouring documents, with the largest
contribution in each block. For a query, the sum of its words' block maxima bounds every score
in a block. Blocks are scored from the highest bound down, until the next bound is below the
k-th best score so far; what is skipped can't be among the k best. Document frequencies and the
mean length are those of all documents, so the shards' scores compare, and merging the shards'
k best gives the exact result. Equal scores are ordered by `doc_id`.

Queries are dealt over blocks of about `QUERY_BLOCK`, and every block meets every shard.

Rules for odd input: null and blank texts match nothing, as query or document; repeated rows
are hits of their own; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.linking import set_column
from rankscope.llm.tables import stored
from rankscope.llm.words import ShingleSets, hash_words, text_chunks

K1 = 1.2
B = 0.75
BLOCK = 64
SHARD_DOCUMENTS = 16_000
QUERY_BLOCK = 4_096
FIRST_BLOCKS = 4


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`doc_id`, `size`, distinct `words` and their `times`, both as packed numbers."""
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            hashes, bounds = hash_words(chunk)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            first = np.flatnonzero(np.concatenate(
                [np.ones(min(len(hashes), 1), bool), (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])]))
            times = np.diff(np.append(first, len(hashes))).astype(np.uint64)
            cuts = np.searchsorted(owner[first], np.arange(len(bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.first, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                 set_column(ShingleSets(hashes[first], cuts)), set_column(ShingleSets(times, cuts))],
                ["doc_id", "size", "words", "times"])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, times = np.unique(np.frombuffer(b"".join(batch["words"].to_pylist()), np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times)], ["word", "documents"])


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [len(w) // 8 for w in batch["words"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["query"].to_numpy(), sizes)),
             *[pa.array(np.frombuffer(b"".join(batch[c].to_pylist()), np.int64)) for c in ("words", "times")]],
            ["query", "word", "times"])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All indexes of the given ranges, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ShardIndex:
    """The inverted index of one shard's documents, which are in order of `doc_id`."""

    def __init__(self, sizes: np.ndarray, words: list[bytes], times: list[bytes], mean_size: float):
        owner = np.repeat(np.arange(len(sizes)), [len(w) // 8 for w in words])
        words, times = np.frombuffer(b"".join(words), np.int64), np.frombuffer(b"".join(times), np.uint64)
        part = times * (K1 + 1) / (times + K1 * (1 - B + B * sizes[owner] / mean_size))
        order = np.argsort(words, kind="stable")
        words, self.docs, self.parts = words[order], owner[order].astype(np.int32), part[order]
        self.words, first = np.unique(words, return_index=True)
        number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
        blocks = self.docs // BLOCK
        self.entry = np.flatnonzero(np.concatenate(
            [np.ones(min(len(words), 1), bool), (number[1:] != number[:-1]) | (blocks[1:] != blocks[:-1])]))
        self.entry_end = np.append(self.entry[1:], len(words))
        self.entry_block = blocks[self.entry]
        self.entry_most = np.maximum.reduceat(self.parts, self.entry) if len(words) else self.parts
        self.word_entry = np.searchsorted(self.entry, np.append(first, len(words)))
        self.count = len(sizes)

    def best(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents and their scores."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        held = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        at, weights = at[held], weights[held]
        entries = ranges(self.word_entry[at], self.word_entry[at + 1])
        weights = np.repeat(weights, self.word_entry[at + 1] - self.word_entry[at])
        blocks = self.entry_block[entries]
        bounds = np.bincount(blocks, weights * self.entry_most[entries], -(-self.count // BLOCK))
        by_bound, done, take = np.argsort(-bounds, kind="stable"), 0, FIRST_BLOCKS
        found, scores, least = np.zeros(0, int), np.zeros(0), 0.0
        while done < len(by_bound) and bounds[by_bound[done]] > 0 and bounds[by_bound[done]] >= least * (1 - 1e-9):
            wanted = np.zeros(len(bounds), bool)
            wanted[by_bound[done:done + take]] = True
            done, take = done + take, 2 * take
            mine = wanted[blocks]
            low, high = self.entry[entries[mine]], self.entry_end[entries[mine]]
            postings = ranges(low, high)
            sums = np.bincount(self.docs[postings], np.repeat(weights[mine], high - low) * self.parts[postings],
                               self.count)
            docs = np.flatnonzero(sums)
            found, scores = np.concatenate([found, docs]), np.concatenate([scores, sums[docs]])
            top = np.lexsort((found, -scores))[:k]
            found, scores = found[top], scores[top]
            least = scores[-1] if len(scores) == k else 0.0
        return found, scores


def search_shard(k: int, mean_size: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(docs: pa.Table, queries: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        index = ShardIndex(docs["size"].to_numpy(), docs["words"].to_pylist(), docs["times"].to_pylist(), mean_size)
        hits = [index.best(np.frombuffer(w, np.int64), np.frombuffer(v, np.float64), k)
                for w, v in zip(queries["words"].to_pylist(), queries["weights"].to_pylist())]
        return pa.table({
            "query": np.repeat(queries["query"].to_numpy(), [len(h[0]) for h in hits]),
            "doc_id": docs["doc_id"].take(pa.array(np.concatenate([np.zeros(0, int), *[h[0] for h in hits]]))),
            "score": np.concatenate([np.zeros(0), *[h[1] for h in hits]])})
    return search


def _pack_queries(group: pa.Table) -> pa.Table:
    group = group.sort_by([("query", "ascending"), ("word", "ascending")])
    query = group["query"].to_numpy()
    names, first = np.unique(query, return_index=True)
    cuts = np.append(first, len(query))
    return pa.table({"query": names, "words": set_column(ShingleSets(group["word"].to_numpy(), cuts)),
                     "weights": set_column(ShingleSets(group["weight"].to_numpy(), cuts))})


def top_matches(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """`query_id`, `rank`, `doc_id` and `score` of the k best documents for every query.
    Both tables have `doc_id` and `text`."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, size long, words binary, times binary"
    counted = stored(docs.select("doc_id", "text").mapInArrow(word_counts, columns).filter("size > 0"), "word_counts")
    whole = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("size").alias("mean")).first()
    frequencies = (counted.select("words").mapInArrow(_frequencies, "word long, documents long")
                   .groupBy("word").agg(F.sum("documents").alias("documents")))
    asked = stored(queries.select("doc_id", "text").mapInArrow(word_counts, columns).filter("size > 0")
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    shards, blocks = -(-whole.n // SHARD_DOCUMENTS), -(-asked.count() // QUERY_BLOCK)
    rarity = F.log(1 + (whole.n - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = (asked.select("query", "words", "times").mapInArrow(_query_words, "query long, word long, times long")
                .join(frequencies, "word").select("query", "word", (F.col("times") * rarity).alias("weight")))
    packed = (weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(max(blocks * 64, 1))).alias("part"))
              .applyInArrow(_pack_queries, "query long, words binary, weights binary"))
    everywhere = stored(packed, "weighted_queries").withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1)))).withColumn(
        "shard", F.explode(F.expr(f"sequence(0L, {max(shards, 1) - 1}L)")))
    dealt = counted.withColumn("shard", F.pmod(F.xxhash64("doc_id", "words"), F.lit(max(shards, 1)))).withColumn(
        "block", F.explode(F.expr(f"sequence(0L, {max(blocks, 1) - 1}L)")))
    hits = (dealt.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block"))
            .applyInArrow(search_shard(k, whole.mean or 1.0), f"query long, doc_id {id_type}, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(asked.select("query", F.col("doc_id").alias("query_id")), "query")
            .select("query_id", "rank", "doc_id", "score"))
