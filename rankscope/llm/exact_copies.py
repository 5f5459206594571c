"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text to one slot of a bit table with `SLOTS_PER_ROW` slots a row
and sets the bits of the slots that two or more rows hit. The second pass tests every row: a
row whose bit is not set has no equal, and passes straight through. Only the others, the
copies and about one row in `SLOTS_PER_ROW` besides, are shuffled to be grouped by SHA-256.

Rules for odd input:

- A null text counts as an empty one, and so equals every empty text.
- Of equal texts the row with the largest `doc_id` stays, null being the smallest. Of rows
  that share that id too, one stays.
- An empty table gives an empty result.
- Extra columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.llm.tables import stored

SLOTS_PER_ROW = 32

# The filter is broadcast up to this size and joined by an ordinary join beyond it.
BROADCAST_BYTES = 64 << 20


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, as lower-case hexadecimal digits."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_slots(slots: DataFrame) -> DataFrame:
    """Bit table (`word`, `bits`) of the slots that occur more than once in column `slot`.
    Words without a set bit are left out."""
    return (slots.groupBy("slot").agg(F.count(F.lit(1)).alias("hits")).filter("hits > 1")
            .groupBy(F.shiftrightunsigned("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))


def mark_repeats(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Add `suspect` to `rows`: whether the digest may occur more than once in `digests`,
    which holds the column `digest` of the same rows."""
    count = digests.count()
    slots = max(count, 1) * SLOTS_PER_ROW
    slot = F.pmod(F.xxhash64("digest"), F.lit(slots))
    table = repeated_slots(digests.select(slot.alias("slot")))
    if count // 2 * 16 <= BROADCAST_BYTES:
        table = F.broadcast(table)
    return (rows.withColumn("slot", slot)
            .withColumn("word", F.shiftrightunsigned("slot", 6))
            .join(table, "word", "left")
            .withColumn("suspect", F.expr(
                "coalesce(getbit(bits, cast(slot & 63 as int)) = 1, false)"))
            .drop("word", "slot", "bits"))


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `keep_id` (the document that stays of its equals),
    `group_size`, `kept`, `text_sha256`."""
    digests = stored(docs.select(
        "doc_id", text_digest(F.col("text")).alias("digest"),
        F.monotonically_increasing_id().alias("line")), "text_digests")
    marked = mark_repeats(digests, digests)
    suspects = marked.filter("suspect")
    groups = suspects.groupBy("digest").agg(
        F.max(F.struct("doc_id", "line")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
    grouped = suspects.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("line") == F.col("keep.line")).alias("kept"), F.col("digest").alias("text_sha256"))
    single = marked.filter("not suspect").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns as they were."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_digest(F.col("text")).alias("digest"))
    digests = stored(rows.select("digest"), "text_digests")
    marked = mark_repeats(rows, digests)
    one_each = (marked.filter("suspect").groupBy("digest")
                .agg(F.max_by("row", F.struct("row.doc_id")).alias("row")))
    return marked.filter("not suspect").select("row.*").unionByName(one_each.select("row.*"))
