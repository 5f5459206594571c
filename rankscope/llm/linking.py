"""Links between similar shingle sets, and the groups that they form.

Sets are known by a 16-byte digest, so equal sets are one node. Sets that share a band of
signature registers are candidates. Three steps lead from candidates to exact groups:

1. Within each band's bucket, registers estimate the similarity of its sets. Those that come
   near the limit form clusters. A bucket too large for one task is one cluster as it stands.
2. Within each cluster the full sets are compared, in parts of bounded size. Each part is
   compared within itself and with the cluster's first part.
3. Where that leaves a cluster of several parts in several pieces, everything outside its
   largest piece is compared with the whole cluster, part by part.

So every pair of a cluster that isn't joined already is compared on its full sets, while a
large group of near copies costs little more than one comparison with its first part. Only
edges that connect something are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.llm.graphs import components
from rankscope.llm.tables import stored
from rankscope.llm.words import ShingleSets, mix

DIGEST = pa.binary(16)
EDGES = pa.schema([("a", pa.binary()), ("b", pa.binary())])

# Sets of a bucket that one task compares by their registers.
BUCKET_SETS = 64

# A part of a cluster holds about this many sets and shingles.
PART_SETS = 192
PART_SHINGLES = 400_000

# Standard errors below the limit at which an estimate still counts as a candidate.
MARGIN = 5.0

COLUMNS_AT_ONCE = 8192


def minima(sets: ShingleSets, hashes: int) -> np.ndarray:
    """Smallest value of each set under each hash function; rows of empty sets are zero."""
    filled = np.flatnonzero(np.diff(sets.bounds))
    found = np.zeros((len(sets.bounds) - 1, hashes), dtype=np.uint64)
    factors = mix(np.arange(1, hashes + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
    for k in range(hashes):
        found[filled, k] = np.minimum.reduceat(sets.hashes * factors[k], sets.bounds[filled])
    return found


def band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every `rows` registers."""
    count, width = registers.shape
    bands = registers.reshape(count, width // rows, rows).astype(np.uint64)
    factors = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    place = mix(np.arange(1, width // rows + 1, dtype=np.uint64) * np.uint64(0xE7037ED1A0B428DB))
    return mix((bands * factors).sum(axis=2, dtype=np.uint64) + place).view(np.int64)


def digests(sets: ShingleSets) -> np.ndarray:
    """16 bytes per set that depend on nothing but its members."""
    found = np.zeros((len(sets.bounds) - 1, 2), dtype=np.uint64)
    filled = np.flatnonzero(np.diff(sets.bounds))
    for k, salt in enumerate((0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)):
        found[filled, k] = np.add.reduceat(mix(sets.hashes ^ np.uint64(salt)), sets.bounds[filled])
    return found


def fixed_binary(values: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array as a binary column."""
    count, width = len(values), values.shape[1] * values.itemsize
    offsets = np.arange(count + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), count, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def set_column(sets: ShingleSets) -> pa.Array:
    """Each set's sorted hashes as one binary value."""
    return pa.Array.from_buffers(pa.binary(), len(sets.bounds) - 1, [
        None, pa.py_buffer((sets.bounds * 8).astype(np.int32)), pa.py_buffer(sets.hashes)])


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """Index of the first node that each node reaches, from a matrix of links."""
    linked = linked | np.eye(len(linked), dtype=bool)
    labels = np.arange(len(linked))
    while True:
        found = np.where(linked, labels, len(labels)).min(axis=1)
        found = found[found]
        if (found == labels).all():
            return labels
        labels = found


def star_edges(names: list[bytes], labels: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """An edge from every node to the node that labels it, where that is another one."""
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return [names[i] for i in moved], [names[labels[i]] for i in moved]


def bucket_edges(limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Edges between the sets of a bucket whose estimated similarity is at least `limit`.

    Registers hold part of a minimum only, so those of different minima agree now and then.
    `chance` is how often, at most: with sets of equal size, 10 bits of mantissa and registers
    spread evenly, 0.18 in 1024.
    """
    chance = 0.18 / 1024
    least = limit * (1 - chance) + chance

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for members in batch["members"]:
                names = members.values.field("digest").to_pylist()
                registers = np.frombuffer(b"".join(members.values.field("registers").to_pylist()),
                                          dtype=np.uint16).reshape(len(names), -1)
                alike = (registers[:, None] == registers[None]).mean(axis=2) >= least
                a, b = star_edges(names, smallest_reachable(alike))
                found_a += a
                found_b += b
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.binary()),
                                              pa.array(found_b, pa.binary())], schema=EDGES)
    return compare


def candidate_clusters(sketches: DataFrame, percent: int, hashes: int) -> DataFrame:
    """`node` and `component` of all sets that may be linked with another one.

    `sketches` has `digest`, `registers` and `bands`, with one row or more per set.
    """
    rows = sketches.select("digest", F.explode("bands").alias("band")).distinct()
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("sets"), F.min("digest").alias("first"))
    rows = stored(rows.join(shared.filter("sets > 1"), "band"), "band_rows")
    registers = (sketches.select("digest", "registers")
                 .join(rows.select("digest").distinct(), "digest", "left_semi")
                 .dropDuplicates(["digest"]))
    limit = percent / 100
    limit -= MARGIN * (limit * (1 - limit) / hashes) ** 0.5
    small = (rows.filter(F.col("sets") <= BUCKET_SETS).select("band", "digest")
             .join(registers, "digest").groupBy("band")
             .agg(F.collect_list(F.struct("digest", "registers")).alias("members"))
             .select("members").mapInArrow(bucket_edges(limit), "a binary, b binary"))
    large = rows.filter(F.col("sets") > BUCKET_SETS).select(
        F.col("digest").alias("a"), F.col("first").alias("b"))
    return components(small.union(large))


def compare_sets(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Edges between the sets of one group that share at least `percent` of their union.
    With `lead` marked on some rows and not on others, only pairs with a lead row count."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        names = group["digest"].to_pylist()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        again = uses[column] > 1
        owner, column = owner[again], (np.cumsum(uses > 1) - 1)[column[again]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
        for first in range(0, int((uses > 1).sum()), COLUMNS_AT_ONCE):
            low, high = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
            holds = np.zeros((len(sets), min(COLUMNS_AT_ONCE, column[high - 1] + 1 - first)), np.float32)
            holds[owner[low:high], column[low:high] - first] = 1
            shared += (holds @ holds.T).astype(np.int64)
        union = sizes[:, None] + sizes[None] - shared
        linked = (100 * shared >= percent * union) & (union > 0)
        lead = group["lead"].to_numpy(zero_copy_only=False)
        linked &= lead[:, None] | lead[None]
        a, b = star_edges(names, smallest_reachable(linked))
        return pa.Table.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], schema=EDGES)
    return compare


def linked_groups(clusters: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`node` and `component` of all sets with a link, confirmed on the full sets.

    `sets` has `digest` and `shingles` for every node of `clusters`.
    """
    named = clusters.select(F.col("node").alias("digest"), F.col("component").alias("cluster"))
    members = stored(sets.join(named, "digest"), "cluster_sets")
    size = F.length("shingles") / 8
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART_SETS, F.sum(size) / PART_SHINGLES))
    parts = members.groupBy("cluster").agg(parts.cast("int").alias("parts"))
    members = members.join(parts, "cluster").withColumn(
        "part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int"))
    compare = compare_sets(percent)

    first = members.withColumn("part", F.explode(F.expr(
        "if(part = 0, sequence(0, parts - 1), array(part))"))).withColumn("lead", F.lit(True))
    edges = stored(first.groupBy("cluster", "part").applyInArrow(compare, "a binary, b binary"), "links")
    groups = components(edges)

    pieces = (members.filter("parts > 1").select("cluster", "digest")
              .join(groups.withColumnRenamed("node", "digest"), "digest", "left")
              .withColumn("piece", F.coalesce("component", "digest")))
    sizes = pieces.groupBy("cluster", "piece").count()
    largest = (sizes.groupBy("cluster").agg(F.max_by("piece", F.struct("count", "piece")).alias("largest"),
                                            F.count(F.lit(1)).alias("pieces")).filter("pieces > 1"))
    outside = stored(pieces.join(largest, "cluster").filter("piece <> largest").select("digest"), "outside")
    if outside.isEmpty():
        return groups
    open_clusters = members.join(largest.select("cluster"), "cluster", "left_semi")
    leads = open_clusters.join(outside, "digest", "left_semi").withColumn("lead_part", F.col("part"))
    lead_parts = leads.select("cluster", "lead_part").distinct()
    everyone = (open_clusters.join(outside, "digest", "left_anti").join(lead_parts, "cluster")
                .withColumn("lead", F.lit(False)))
    leads = leads.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn(
        "lead", F.lit(True))
    columns = ["cluster", "part", "lead_part", "digest", "shingles", "lead"]
    mixed = leads.select(columns).union(everyone.select(columns))
    pairs = _lead_pairs(leads, compare)
    more = mixed.groupBy("cluster", "part", "lead_part").applyInArrow(compare, "a binary, b binary")
    return components(edges.union(more).union(pairs))


def _lead_pairs(leads: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links among the sets outside the largest piece, part against part."""
    own = leads.filter("part = lead_part").drop("part")
    return (own.withColumn("with_part", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("low", F.least("lead_part", "with_part"))
            .withColumn("high", F.greatest("lead_part", "with_part"))
            .select("cluster", "low", "high", "digest", "shingles", "lead")
            .groupBy("cluster", "low", "high").applyInArrow(compare, "a binary, b binary"))
