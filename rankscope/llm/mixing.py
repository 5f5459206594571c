"""Mixing sources to target weights, in fixed-length blocks.

Every source's texts, one after the other, form a stream of words that is cut into blocks of
`block_words` words. Each source has a target number of words. It gets as many slots in the
output as make up the target: full passes over its blocks first, then part of a pass, whose
last block is cut to hit the target. Each slot falls into one of the output shards by an
independent uniform draw, so the shards' source counts are multinomial while the totals stay
exact. Within a pass, slots map to blocks by a pseudorandom permutation of the source's full
blocks (multiplication by a prime and a shift, modulo their number, which must stay below
2^31); the short block at the end of the stream comes last. Slots and texts then meet in a
join on source and block.

Nothing depends on chance at run time: the draws are hashes of the slot, so reruns agree.

Rules for odd input: a null or blank text has no words and is never taken; null is a source
like any other, last in order; repeated rows are separate texts; an empty table gives an empty
result; other columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 8192

# A pass over a source never needs more rows from one explode than this.
SLOTS_PER_ROW = 65536

# Documents whose places in the stream are computed in one window group.
LINES_PER_GROUP = 16384

# The largest primes below 2^31, one of which spreads the slots of a pass over the blocks.
PRIMES = [2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549]


def word_total(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_repeats: int) -> DataFrame:
    """Target words per source.

    `sizes` has `source` and `size`. Sources in order of code points, null last, take the
    weights in turn. Together they get `share` times all words, in proportion to the weights,
    but none more than `most_repeats` times its own size; what that leaves goes to the others
    by weight. The caps bind from the smallest ratio of cap to weight upward, which gives the
    shares in one ordered pass over the sources. Its window holds one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_turn = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (totals.withColumn("place", F.row_number().over(in_turn) - 1)
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 F.pmod("place", F.lit(len(weights))) + 1))
              .withColumn("cap", F.col("source_size") * float(most_repeats))
              .withColumn("ratio", F.col("cap") / F.col("weight")))
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("cap").over(by_ratio), F.lit(0.0)))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(by_ratio), F.lit(0.0)))
    levelled = ranked.withColumn("level", left / weight_left).withColumn(
        "free_level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(everything))
    return levelled.select(
        "source", "place", "source_size",
        F.when(F.col("ratio") > F.col("level"), F.col("weight") * F.col("free_level"))
        .otherwise(F.col("cap")).alias("target"))


def stream_places(lines: DataFrame) -> DataFrame:
    """Add `start`, the first word of each text in its source's stream. The order is that of
    `line`. Sums per group of lines come first, so no window holds a whole source."""
    lines = lines.withColumn("part", F.floor(F.col("line") / LINES_PER_GROUP))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (lines.groupBy("place", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
             .drop("part_size"))
    within = (Window.partitionBy("place", "part").orderBy("line")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (lines.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, ["place", "part"])
            .withColumn("start", F.col("part_start") + F.col("inner"))
            .drop("part", "inner", "part_start"))


def deal_slots(targets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """One row per output slot: `shard`, `place`, `round`, `block` and its `length` in words."""
    passes = (targets.withColumn("words", F.round("target").cast("long"))
              .filter("source_size > 0 and words > 0")
              .withColumn("round", F.explode(F.expr(
                  "sequence(0L, (words - 1) div source_size)")))
              .withColumn("need", F.expr("least(source_size, words - round * source_size)"))
              .withColumn("slots", F.expr(f"(need + {block_words - 1}) div {block_words}")))
    draw = F.xxhash64(F.lit(seed), "place", "round")
    passes = (passes.withColumn("full", F.expr(f"source_size div {block_words}"))
              .withColumn("step", F.element_at(F.array(*[F.lit(p) for p in PRIMES]),
                                               (F.pmod(draw, F.lit(len(PRIMES))) + 1).cast("int")))
              .withColumn("shift", F.pmod(F.xxhash64(draw), F.greatest("full", F.lit(1)))))
    totals = passes.agg(F.expr(f"(sum(slots) + {SHARD_SLOTS - 1}) div {SHARD_SLOTS}").alias("shards"))
    runs = passes.withColumn("run", F.explode(F.expr(
        f"sequence(0L, (slots - 1) div {SLOTS_PER_ROW})"))).join(F.broadcast(totals))
    slots = runs.repartition("place", "round", "run").withColumn("slot", F.explode(F.expr(
        f"sequence(run * {SLOTS_PER_ROW}, least(slots, (run + 1) * {SLOTS_PER_ROW}) - 1)")))
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "place", "round", "slot"), "shards").alias("shard"),
        "place", "round",
        F.when(F.col("slot") < F.col("full"),
               F.pmod(F.col("slot") * F.col("step") + F.col("shift"), F.greatest("full", F.lit(1))))
        .otherwise(F.col("slot")).alias("block"),
        F.expr(f"least({block_words}, need - slot * {block_words})").alias("length"))


def mixed_passages(lines: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS,
                   seed: int = 1) -> DataFrame:
    """The passages that make up the mix: `shard`, `round`, `line`, `begin` (first word within
    the text) and `words`. `lines` has `line`, `source` and `size`."""
    placed = stream_places(lines.join(
        F.broadcast(targets.select("source", "place")),
        lines["source"].eqNullSafe(targets["source"])).select("line", "place", "size"))
    pieces = placed.filter("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.col("block") * block_words
    pieces = pieces.select("line", "place", "block", "start",
                           F.greatest(F.col("start") - first, F.lit(0)).alias("low"),
                           (F.col("start") + F.col("size") - first).alias("high"))
    return (pieces.join(deal_slots(targets, block_words, seed).hint("merge"), ["place", "block"])
            .withColumn("words", F.least("high", "length") - F.col("low")).filter("words > 0")
            .select("shard", "round", "line",
                    (first + F.col("low") - F.col("start")).alias("begin"), "words"))


def mix_report(docs: DataFrame, weights: list[float], share: float, most_repeats: int) -> DataFrame:
    """One row per document: `doc_id`, `size`, `source_size` and `target` of its source, and
    `taken`, the words that the mix takes from it, repeats counted."""
    lines = stored(docs.select("doc_id", "source", word_total(F.col("text")).alias("size"),
                               F.monotonically_increasing_id().alias("line")), "document_sizes")
    targets = stored(source_targets(lines, weights, share, most_repeats), "source_targets")
    taken = mixed_passages(lines, targets).groupBy("line").agg(F.sum("words").alias("taken"))
    return (lines.join(taken, "line", "left").alias("d")
            .join(F.broadcast(targets).alias("t"), F.expr("d.source <=> t.source"))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mix_documents(docs: DataFrame, weights: list[float], share: float, most_repeats: int,
                  block_words: int) -> DataFrame:
    """The mix as documents, columns as in `docs`: one row per text and pass. A text taken
    whole is unchanged; otherwise its taken passages follow each other in order, with single
    spaces between words. `n_chars`, if there is one, is that of the new text."""
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                              word_total(F.col("text")).alias("size"),
                              F.monotonically_increasing_id().alias("line")), "numbered_documents")
    lines = rows.select("line", F.col("row.source").alias("source"), "size")
    targets = stored(source_targets(lines, weights, share, most_repeats), "source_targets")
    taken = (mixed_passages(lines, targets, block_words).groupBy("line", "round")
             .agg(F.sort_array(F.collect_list(F.struct("begin", "words"))).alias("passages"),
                  F.sum("words").alias("taken")))
    passages = F.expr(f"""array_join(flatten(transform(array(split(trim(BOTH '\\t\\n\\u000B\\f\\r '
        FROM row.text), '[\\\\x20\\\\x09-\\\\x0D]+')), words -> flatten(transform(passages,
        p -> slice(words, cast(p.begin + 1 as int), cast(p.words as int)))))), ' ')""")
    text = F.when(F.col("taken") == F.col("size"), F.col("row.text")).otherwise(passages)
    mixed = rows.join(taken, "line").withColumn("mixed", text)
    changed = {"text": F.col("mixed"), "n_chars": F.length("mixed").cast("long")}
    return mixed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
