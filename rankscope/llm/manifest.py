"""Merkle manifest: proof that a row of a dataset is as it was published.

Every document is a leaf. The leaves of one language form a tree, ordered by `doc_id`; the roots
of these trees form another one, ordered by language, whose root stands for the whole dataset.
A node is the SHA-256 of the digests of up to `RUN` nodes below it, as hexadecimal text. With the
siblings on the way up, anyone can recompute the root from a single row.

Proofs are made by octopus multiproof. The leaves are dealt in blocks of consecutive places. Each
block works out the fewest nodes of other blocks that its proofs need, all of them are fetched in
one join, and everything between is derived from the block's own leaves.

Rules for odd input: a null in any column is a value of its own; rows with the same `doc_id`, null
included, stand in the order of their digests; repeated rows are leaves of their own; without rows
there are no proofs; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.tables import stored

RUN = 2  # nodes that share a parent

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# A block holds the leaves below one node so many levels up, 4,096 at most.
BLOCK_LEVELS = 12

# The tree of the languages' roots; theirs are numbered from 0.
TOP = -1

NODES = "tree long, level int, place long, size long, digest string"


def leaf_digest(values: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; null as `-`."""
    parts = []
    for name in FIELDS:
        text = values[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parent(digests: Iterable[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def parents(digests: list[str]) -> list[str]:
    return [parent(digests[k:k + RUN]) for k in range(0, len(digests), RUN)]


def missing_nodes(places: np.ndarray, size: int, level: int = 0) -> list[tuple[int, int]]:
    """Level and place of the fewest nodes that give the root of a tree together with the nodes at
    `places`, in ascending order, of a level that has `size` nodes."""
    missing = []
    while size > 1:
        beside = places ^ 1
        beside = beside[(beside < size) & ~np.isin(beside, places)]
        missing += [(level, int(place)) for place in beside]
        places, size, level = np.unique(places // RUN), -(-size // RUN), level + 1
    return missing


def placed(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0, as `place`, and count them, as `size`. No group has
    to fit into one task: rows are dealt by range, and only counts are summed over the ranges."""
    dealt = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("at", F.monotonically_increasing_id()), name)
    dealt = dealt.withColumn("part", F.shiftright("at", 33))
    runs = dealt.groupBy("part", F.col(group).alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("of")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select(F.col("part").alias("in_part"), "of", "first", F.coalesce(before, F.lit(0)).alias("before"),
                       F.sum("n").over(whole).alias("size"))
    found = dealt.join(runs, (F.col("part") == F.col("in_part")) & F.col(group).eqNullSafe(F.col("of")))
    return found.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"), "size")


def _climb(table: pa.Table, levels: int, keep: bool) -> pa.Table:
    """The nodes so many levels above those given, or the root; with `keep`, all between too."""
    table = table.sort_by("place")
    tree, level, size = (table[c][0].as_py() for c in ("tree", "level", "size"))
    first, digests, found = table["place"][0].as_py(), table["digest"].to_pylist(), []
    for step in range(levels + 1):
        last = step == levels or size == 1
        if keep or last:
            found += [(tree, level, first + k, size, digest) for k, digest in enumerate(digests)]
        if last:
            break
        digests, first, size, level = parents(digests), first // RUN, -(-size // RUN), level + 1
    return pa.table(dict(zip(("tree", "level", "place", "size", "digest"), map(list, zip(*found)))),
                    pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("place", pa.int64()),
                               ("size", pa.int64()), ("digest", pa.string())]))


def climb(nodes: DataFrame, levels: int, keep: bool) -> DataFrame:
    block = F.shiftright("place", levels).alias("block")
    return nodes.groupBy("tree", block).applyInArrow(lambda t: _climb(t, levels, keep), NODES)


def nodes_above(nodes: DataFrame, first: int, largest: int, levels: int, name: str) -> DataFrame:
    """The given nodes, which are of level `first` or roots, and all above them. `largest` is the
    greatest number of them in a tree."""
    every = layer = stored(climb(nodes, levels, keep=True), name)
    while largest > 1 << levels:
        largest, first = -(-largest >> levels), first + levels
        layer = stored(climb(layer.filter((F.col("level") == first) & (F.col("size") > 1)), levels, keep=True), name)
        every = every.union(layer.filter(F.col("level") > first))
    return every


def _needs(table: pa.Table, trees: int, levels: int) -> pa.Table:
    """What the proofs of a block of leaves need from elsewhere."""
    tree, size = table["tree"][0].as_py(), table["size"][0].as_py()
    places = np.sort(table["place"].to_numpy())
    found = [(tree, level, place) for level, place in missing_nodes(places, size)]
    found += [(TOP, level, place) for level, place in missing_nodes(np.array([tree]), trees)]
    count = len(found)
    columns = list(zip(*found)) if found else [(), (), ()]
    return pa.table({"for_tree": pa.array([tree] * count, pa.int64()),
                     "for_block": pa.array([int(places[0]) >> levels] * count, pa.int64()),
                     "tree": pa.array(columns[0], pa.int64()), "level": pa.array(columns[1], pa.int32()),
                     "place": pa.array(columns[2], pa.int64())})


def _proofs(leaves: pa.Table, fetched: pa.Table, trees: int) -> pa.Table:
    """Siblings of every leaf of a block, level by level, and the root of its tree."""
    leaves = leaves.sort_by("place")
    tree, size = leaves["tree"][0].as_py(), leaves["size"][0].as_py()
    known = {(t, level, place): digest for t, level, place, digest in zip(
        *(fetched[c].to_pylist() for c in ("tree", "level", "place", "digest")))}
    places = leaves["place"].to_numpy()
    digests, first = leaves["leaf"].to_pylist(), int(places[0])
    siblings, on_left, subroot = [], [], digests[0]
    for of, at, size in ((tree, places, size), (TOP, np.full(len(places), tree), trees)):
        level = 0
        while size > 1:
            around = [known.get((of, level, first - 1), ""), *digests, known.get((of, level, first + len(digests)), "")]
            siblings.append(np.array(around, dtype=object)[(at ^ 1) - first + 1])
            on_left.append(at % 2 == 1)
            if first % 2:
                digests, first = [around[0], *digests], first - 1
            if (first + len(digests)) % 2 and around[-1]:
                digests = [*digests, around[-1]]
            digests, first, at = parents(digests), first // RUN, at // RUN
            size, level = -(-size // RUN), level + 1
        if of != TOP:
            subroot, first = digests[0], tree
    count, steps = len(places), len(siblings)
    digest = pa.array(np.column_stack(siblings).ravel() if steps else [], pa.string())
    left = pa.array(np.column_stack(on_left).ravel() if steps else [], pa.bool_())
    proof = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * steps, pa.int32()),
                                     pa.StructArray.from_arrays([left, digest], ["on_left", "digest"]))
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"], "received": leaves["received"],
                     "subroot": pa.array([subroot] * count, pa.string()), "root": pa.array(digests * count),
                     "proof": proof})


def prove_documents(docs: DataFrame, received: Mapping[str, str] | None = None,
                    levels: int = BLOCK_LEVELS) -> DataFrame:
    """`doc_id`, `leaf`, `subroot`, `root` and `proof` of every row: the siblings from the leaf up,
    each with its side; one that does not exist is empty.

    `received` names columns that hold what arrived instead of the published values, by field.
    `received` in the result is the digest of the row with these values.
    """
    values = {name: F.col(f"`{name}`") for name in FIELDS}
    arrived = values | {name: F.col(f"`{column}`") for name, column in (received or {}).items()}
    rows = docs.select("doc_id", "lang", leaf_digest(values).alias("leaf"), leaf_digest(arrived).alias("received"))
    leaves = placed(rows, "lang", ["doc_id", "leaf", "received"], "leaves")
    one = F.lit(0).alias("all")
    languages = stored(placed(leaves.filter("place = 0").select(one, "lang", F.col("size").alias("leaves")),
                              "all", ["lang"], "languages")
                       .select(F.col("lang").alias("of"), F.col("place").alias("tree"), "leaves"), "trees")
    trees, largest = languages.agg(F.count("*"), F.max("leaves")).first()
    leaves = stored(leaves.join(languages.select("of", "tree"), F.col("lang").eqNullSafe(F.col("of")))
                    .select("tree", "place", "size", "doc_id", "leaf", "received",
                            F.shiftright("place", levels).alias("block")), "placed_leaves")
    blocks = climb(leaves.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("digest")),
                   levels, keep=False)
    nodes = nodes_above(blocks, levels, -(-(largest or 0) >> levels), levels, "tree_nodes")
    subroots = nodes.filter("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"),
        F.lit(trees).cast("long").alias("size"), "digest")
    nodes = nodes.union(nodes_above(subroots, 0, trees, levels, "top_nodes"))
    needs = leaves.select("tree", "block", "place", "size").groupBy("tree", "block").applyInArrow(
        lambda t: _needs(t, trees, levels), "for_tree long, for_block long, tree long, level int, place long")
    fetched = needs.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(
        lambda mine, others: _proofs(mine, others, trees),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, received string, subroot string, "
        "root string, proof array<struct<on_left: boolean, digest: string>>")


def folded(leaf: str = "received", proof: str = "proof") -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(proof, F.col(leaf), lambda below, beside: F.sha2(
        F.when(beside["on_left"], F.concat(beside["digest"], below))
        .otherwise(F.concat(below, beside["digest"])), 256))


def check_documents(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Whether each row still is the published one, with a digest of its proof."""
    rows = prove_documents(docs, received)
    siblings = F.array_join(F.transform("proof", lambda beside: beside["digest"]), "")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded().alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
