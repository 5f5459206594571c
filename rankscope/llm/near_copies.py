"""Near-duplicate documents by HyperMinHash.

A document's set holds its distinct runs of five words, in lower case. Every set goes through
`HASHES` hash functions. Each has a register of 16 bits for the smallest value: its leading
zeros and the 10 bits after the first one. Bands of `BAND_ROWS` registers find candidates:
two sets that share 85 % of their union meet in at least one of the 21 bands with a chance of
99.99 %. Registers then estimate the similarity, corrected for chance agreement, and what
comes near the limit is confirmed on the full sets.

Rules for odd input: a text with fewer than five words is one run of all its words; null and
blank texts have no set and no links; repeated rows are copies of each other; a null `doc_id`
is named only if its whole group has no other; an empty table gives an empty result; extra
columns are kept or ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.linking import (band_keys, candidate_clusters, digests, fixed_binary,
                                   linked_groups, minima, set_column)
from rankscope.llm.tables import stored
from rankscope.llm.words import hash_words, shingle_sets, text_chunks

WIDTH = 5
HASHES = 126
BAND_ROWS = 6

# Documents of clusters whose ids are broadcast to the second scan; more are joined.
BROADCAST_IDS = 2_000_000


def hyperminhash(smallest: np.ndarray) -> np.ndarray:
    """16-bit registers: the position of the first bit (63 less the leading zeros), then the
    next 10 bits. Both stand side by side in the number's floating-point form."""
    bits = np.maximum(smallest, 1).astype(np.float64).view(np.uint64) >> np.uint64(42)
    return np.minimum(bits - np.uint64(1023 << 10), 65535).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "digest", "registers", "bands"]
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            sets = shingle_sets(hash_words(chunk), WIDTH)
            registers = hyperminhash(minima(sets, HASHES))
            sizes = np.diff(sets.bounds)
            keys = band_keys(registers, BAND_ROWS)
            lengths = np.where(sizes > 0, keys.shape[1], 0)
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                pa.array(keys[sizes > 0].ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.first, len(sizes)), pa.array(sizes, pa.int64()),
                 fixed_binary(digests(sets)), fixed_binary(registers), bands], names)


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            sets = shingle_sets(hash_words(chunk), WIDTH)
            yield pa.RecordBatch.from_arrays([fixed_binary(digests(sets)), set_column(sets)],
                                             ["digest", "shingles"])


def near_copy_groups(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `digest` of its set, and `component_id`,
    the smallest `doc_id` that links of at least `percent` % reach, its own included."""
    texts = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = stored(texts.mapInArrow(
        _sketch, f"doc_id {id_type}, n_shingles long, digest binary, registers binary, "
                 "bands array<long>"), "document_sketches")
    clusters = candidate_clusters(sketches, percent, HASHES)
    owners = stored(sketches.select("digest", "doc_id")
                    .join(clusters.select(F.col("node").alias("digest")), "digest", "left_semi")
                    .groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                    .select("doc_id").distinct(), "cluster_documents")
    if owners.count() <= BROADCAST_IDS:
        owners = F.broadcast(owners)
    sets = (texts.join(owners, texts["doc_id"].eqNullSafe(owners["doc_id"]), "left_semi").select("text")
            .mapInArrow(_full_sets, "digest binary, shingles binary").dropDuplicates(["digest"]))
    groups = linked_groups(clusters, sets, percent).withColumnRenamed("node", "digest")
    named = sketches.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    named = stored(named, "grouped_documents")
    smallest = (named.filter("n_shingles > 0").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return (named.filter("n_shingles > 0").join(smallest, "component")
            .select("doc_id", "n_shingles", "digest", "component_id")
            .union(named.filter("n_shingles = 0").select(
                "doc_id", "n_shingles", "digest", F.col("doc_id").alias("component_id"))))


def near_copy_report(docs: DataFrame, percent: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `component_id` and `kept` of every document."""
    return near_copy_groups(docs, percent).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int) -> DataFrame:
    """The documents with one of each group left: the one with the smallest `doc_id`. Documents
    without an id can't be told apart and stay."""
    dropped = stored(near_copy_report(docs, percent).filter("not kept and doc_id is not null")
                     .select("doc_id").distinct(), "near_copies")
    if dropped.count() <= BROADCAST_IDS:
        dropped = F.broadcast(dropped)
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
