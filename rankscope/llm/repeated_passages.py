"""Passages that repeat, exactly or nearly, within and across documents.

A passage is a line of at least `LEAST_WORDS` words. Its set holds its distinct runs of five
words in lower case, with a MinHash signature of `HASHES` registers. The bands of the signature
are as long as a chance of `RECALL` allows for two passages at the limit to meet in one. Passages
that meet are compared on their full sets, and links form groups. The first passage of a group
stays (smallest `doc_id`, then place in the text); all others are to be removed.

A passage may also hide inside longer lines that differ around it, or go over several lines,
however short. So runs of `LEAST_WORDS` words are compared too, whatever line breaks they hold:

1. Runs of `ANCHOR_WORDS` words are compared from anchors, words chosen by their own hashes.
   `ANCHOR_SPAN` neighbouring words have at least one, the same one wherever they stand, so every
   run of `LEAST_WORDS` words holds an anchor with its short run.
2. Around the anchors that two documents share, every run of `LEAST_WORDS` words is compared.

Overlapping runs found in an earlier document are joined and reported as one passage from its first
word to its last. What lies in lines that go anyway is left out, so no two reported passages of a
text overlap.
The document named as keeping it may lose words of it to a still earlier one, where they stay.
If that document's line goes as a near copy, only the near copy's wording stays.

Rules for odd input: null and blank texts have no passages; a null `doc_id` comes first; in
repeated rows, all but one copy of a passage are reported; between runs of words, rows with the same
`doc_id`, or none, count as one document; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.linking import (band_keys, candidate_clusters, digests, fixed_binary, linked_groups,
                                   minima, set_column)
from rankscope.llm.near_copies import BROADCAST_IDS, WIDTH
from rankscope.llm.tables import stored
from rankscope.llm.words import (ShingleSets, TextChunk, Words, hash_words, mix, shingle_sets,
                                 span_hashes, text_chunks, word_spans)

LEAST_WORDS = 25
ANCHOR_SPAN = 16
ANCHOR_WORDS = LEAST_WORDS + 1 - ANCHOR_SPAN
HASHES = 48
RECALL = 0.995


def band_rows(hashes: int, limit: float, recall: float) -> int:
    """The longest bands in which two sets at the limit still meet with the wanted chance."""
    return max(r for r in range(1, hashes + 1)
               if hashes % r == 0 and 1 - (1 - limit ** r) ** (hashes // r) >= recall)


def passages(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, ShingleSets]:
    """The passages of a chunk of texts: text, first byte, end and set of each."""
    cuts = np.union1d(chunk.offsets, np.flatnonzero(chunk.data == 10) + 1)
    hashes, bounds = hash_words(chunk._replace(offsets=cuts))
    sizes = np.diff(bounds)
    long = np.flatnonzero(sizes >= LEAST_WORDS)
    inside = np.repeat(sizes >= LEAST_WORDS, sizes)
    words = Words(hashes[inside], np.concatenate([[0], np.cumsum(sizes[long])]))
    text = np.searchsorted(chunk.offsets, cuts[long], side="right") - 1
    return text, cuts[long], cuts[long + 1], shingle_sets(words, WIDTH)


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words from which short runs are compared, and a hash of each run."""
    hashes, bounds = words
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    if len(hashes) <= ANCHOR_SPAN:
        first = np.zeros(0, dtype=np.int64)
    else:
        pairs = mix(hashes[:-1] + hashes[1:] * np.uint64(3))
        spans = np.lib.stride_tricks.sliding_window_view(pairs, ANCHOR_SPAN)
        inside = np.flatnonzero(owner[:len(spans)] == owner[ANCHOR_SPAN:])
        first = np.unique(inside + spans[inside].argmin(axis=1))
        first = first[first + ANCHOR_WORDS <= len(hashes)]
        first = first[owner[first] == owner[first + ANCHOR_WORDS - 1]]
    return first, run_hashes(hashes, first, ANCHOR_WORDS)[:, 0]


def run_hashes(words: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """Two hashes of the `count` words from each place on."""
    factors = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    keys = np.zeros((len(first), 2), dtype=np.uint64)
    for k in range(count):
        found = words[first + k]
        keys[:, 0] += found * factors[2 * k]
        keys[:, 1] += found * factors[2 * k + 1]
    return mix(keys).view(np.int64)


def list_items(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a list column, and the row of each."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), sizes), column.flatten().to_numpy(zero_copy_only=False)


def runs_around(chunk: TextChunk, near: pa.Array, gone: pa.Array) -> tuple[np.ndarray, ...]:
    """All runs of `LEAST_WORDS` words that hold one of the anchors `near` (numbers of words in
    each text): text, first character, the characters from and to which the run lies outside the
    lines that begin at `gone` (equal if it doesn't), and two hashes."""
    starts, ends, bounds = word_spans(chunk)
    words = span_hashes(chunk)(starts, ends)
    text, place = list_items(near)
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, np.maximum(bounds[text] + place - (LEAST_WORDS - ANCHOR_WORDS), bounds[text]), 1)
    np.add.at(steps, bounds[text] + place + 1, -1)
    first = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = first[first + LEAST_WORDS <= bounds[owner[first] + 1]]

    chars = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    cuts = np.union1d(chunk.offsets, np.flatnonzero(chunk.data == 10) + 1)
    text, place = list_items(gone)
    place = place + chars[chunk.offsets[text]]
    lines = np.isin(chars[cuts], place[place < chars[chunk.offsets[text + 1]]])
    free = ~lines[np.searchsorted(cuts, starts, side="right") - 1]
    # A line that goes has as many words as a run at least, so a run's other words are neighbours.
    numbers = np.arange(len(words))
    after = np.minimum.accumulate(np.where(free, numbers, len(words))[::-1])[::-1][first]
    before = np.maximum.accumulate(np.where(free, numbers, -1))[first + LEAST_WORDS - 1]
    some = after <= before
    begin = chars[starts[first]]
    low, high = begin.copy(), begin.copy()
    low[some], high[some] = chars[starts[after[some]]], chars[ends[before[some]]]
    shift = chars[chunk.offsets[owner[first]]]
    return owner[first], begin - shift, low - shift, high - shift, run_hashes(words, first, LEAST_WORDS)


def repeats_of_words(texts: DataFrame, removed: DataFrame) -> DataFrame:
    """Passages that an earlier document has too, outside the lines of `removed`."""
    id_type = texts.schema["doc_id"].dataType.simpleString()
    texts = texts.withColumn("content", F.xxhash64("text"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                words = hash_words(chunk)
                first, keys = anchors(words)
                text = np.searchsorted(words.bounds, first, side="right") - 1
                row = pa.array(text + chunk.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(row), batch["content"].take(row),
                     pa.array((first - words.bounds[text]).astype(np.int32)), pa.array(keys)],
                    ["doc_id", "content", "place", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                count = len(chunk.offsets) - 1
                text, *places, keys = runs_around(chunk, batch["near"].slice(chunk.first, count),
                                                  batch["gone"].slice(chunk.first, count))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text + chunk.first)), *map(pa.array, places),
                     pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                    ["doc_id", "run", "begin", "end", "key", "key2"])

    chosen = stored(texts.mapInArrow(choose, f"doc_id {id_type}, content long, place int, key long"), "anchors")
    named = F.count("doc_id")
    shared = (chosen.groupBy("key")
              .agg((F.min("doc_id") < F.max("doc_id")).alias("differ"), named.alias("named"),
                   F.count(F.lit(1)).alias("times"))
              .filter("differ or named > 0 and named < times").select("key"))
    near = (chosen.join(shared, "key")
            .groupBy(F.col("doc_id").alias("near_id"), F.col("content").alias("near_content"))
            .agg(F.collect_set("place").alias("near")))
    gone = removed.groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("begin").alias("gone"))
    runs = stored(
        texts.join(near, F.expr("doc_id <=> near_id and content = near_content"))
        .join(gone, F.expr("doc_id <=> gone_id"), "left").select("doc_id", "text", "near", "gone")
        .mapInArrow(compare, f"doc_id {id_type}, run long, begin long, end long, key long, key2 long"), "word_runs")
    first = (runs.groupBy("key", "key2")
             .agg(F.min(F.struct("doc_id", "run")).alias("keep"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1").drop("times"))
    again = (runs.filter("begin < end").join(first, ["key", "key2"]).filter("not doc_id <=> keep.doc_id")
             .select("doc_id", "begin", "end", F.col("keep.doc_id").alias("keep_id"),
                     F.expr("keep.run + begin - run").alias("keep_begin")))
    in_text = Window.partitionBy("doc_id").orderBy("begin", "end")
    earlier = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") < earlier, 0).otherwise(1)
    return (again.withColumn("opens", opens).withColumn("passage", F.sum("opens").over(in_text))
            .groupBy("doc_id", "passage")
            .agg(F.min("begin").alias("begin"), F.max("end").alias("end"),
                 F.min(F.struct("begin", "keep_id", "keep_begin")).alias("first"))
            .select("doc_id", "begin", (F.col("end") - F.col("begin")).alias("length"),
                    "first.keep_id", "first.keep_begin"))


def find_repeats(docs: DataFrame, percent: int) -> DataFrame:
    """One row per passage to remove: `doc_id`, `begin` and `length` in characters (a whole line's
    break included), and `keep_id` and `keep_begin` of the passage that stays in its place."""
    rows = band_rows(HASHES, percent / 100, RECALL)
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                text, begin, end, sets = passages(chunk)
                signature = (minima(sets, HASHES) >> np.uint64(20)).astype(np.uint16)
                keys = band_keys(signature, rows)
                chars = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text + chunk.first)),
                     pa.array(chars[begin] - chars[chunk.offsets[text]]), pa.array(chars[end] - chars[begin]),
                     fixed_binary(digests(sets)), fixed_binary(signature),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()),
                                              pa.array(keys.ravel()))],
                    ["doc_id", "begin", "length", "digest", "registers", "bands"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                sets = passages(chunk)[3]
                yield pa.RecordBatch.from_arrays([fixed_binary(digests(sets)), set_column(sets)],
                                                 ["digest", "shingles"])

    found = stored(texts.mapInArrow(
        sketch, f"doc_id {id_type}, begin long, length long, digest binary, registers binary, "
                "bands array<long>"), "passages")
    clusters = candidate_clusters(found, percent, HASHES)
    nodes = clusters.select(F.col("node").alias("digest"))
    owners = stored(found.select("digest", "doc_id").join(nodes, "digest", "left_semi").groupBy("digest")
                    .agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "passage_documents")
    if owners.count() <= BROADCAST_IDS:
        owners = F.broadcast(owners)
    sets = (texts.join(owners, texts["doc_id"].eqNullSafe(owners["doc_id"]), "left_semi").select("text")
            .mapInArrow(full_sets, "digest binary, shingles binary").join(nodes, "digest", "left_semi")
            .dropDuplicates(["digest"]))
    groups = linked_groups(clusters, sets, percent).withColumnRenamed("node", "digest")
    placed = (found.select("doc_id", "begin", "length", "digest").join(groups, "digest", "left")
              .withColumn("component", F.coalesce("component", "digest")))
    first = (placed.groupBy("component")
             .agg(F.min(F.struct("doc_id", "begin")).alias("keep"), F.count(F.lit(1)).alias("times"))
             .filter("times > 1"))
    numbered = stored(placed.join(first, "component"), "repeated_passages")
    others = numbered.filter("not (doc_id <=> keep.doc_id and begin = keep.begin)")
    again = (numbered.filter("doc_id <=> keep.doc_id and begin = keep.begin")
             .groupBy("component", "doc_id", "begin", "length", "keep").agg(F.count(F.lit(1)).alias("copies"))
             .filter("copies > 1").withColumn("copy", F.explode(F.expr("sequence(2L, copies)"))))
    columns = ["doc_id", "begin", "length", F.col("keep.doc_id").alias("keep_id"),
               F.col("keep.begin").alias("keep_begin")]
    lines = stored(others.select(*columns).union(again.select(*columns)), "repeated_lines")
    return lines.union(repeats_of_words(texts, lines))
