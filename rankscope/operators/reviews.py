"""Review feature and text tables, and review-line maintenance.

Review lines carry ``query``, ``position``, ``productId``, ``review_seq`` and
the review fields; ``run_id`` and ``line_id`` are carried when present.  A
product's reviews repeat under every ranked (run, query, position), so the
hot product spreads over many groups; each group holds one product's list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.dates import parse_iso_date
from rankscope.functions.text import clean_text, is_blank, word_count


def _group_keys(df: DataFrame) -> list[str]:
    lead = [c for c in ("run_id",) if c in df.columns]
    return lead + ["query", "position", "productId"]


def review_line_values(reviews: DataFrame) -> DataFrame:
    """The per-line inputs of the review aggregates, next to the group keys:
    rating and votes with null as 0, word count of the body, titled flag."""
    rating = F.coalesce(F.col("rating"), F.lit(0.0)).cast("double")
    up = F.coalesce(F.col("helpfulPositive"), F.lit(0)).cast("long")
    down = F.coalesce(F.col("helpfulNegative"), F.lit(0)).cast("long")
    return reviews.select(
        *_group_keys(reviews), rating.alias("_r"), up.alias("_up"), down.alias("_down"),
        word_count(F.col("reviewText")).alias("_w"),
        (~is_blank(F.col("title"))).alias("_titled"),
    )


def review_features(reviews: DataFrame, close_gap: bool = False) -> DataFrame:
    """Thirteen aggregates per ranked product with reviews, in one pass.

    Every line counts, repeated lines included; a null rating or vote counts
    as 0.  The median is exact (mean of the two middle values).  Word buckets
    are 0, 1-50, 51-100 and over 101 words; a review of exactly 101 words
    falls in no bucket unless ``close_gap`` puts it in the last one.
    """
    keys = _group_keys(reviews)
    lined = review_line_values(reviews)
    w = F.col("_w")
    top_floor = 101 if close_gap else 102
    return lined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("_r").alias("average_review_rating"),
        F.median("_r").alias("median_review_rating"),
        F.sum("_up").alias("positive_votes_sum"),
        F.sum("_down").alias("negative_votes_sum"),
        F.avg("_up").alias("avg_positive_votes"),
        F.avg("_down").alias("avg_negative_votes"),
        F.avg(F.when(w == 0, 1.0).otherwise(0.0)).alias("percent_empty_reviews"),
        F.avg(F.when(F.col("_titled"), 1.0).otherwise(0.0)).alias("percent_reviews_with_title"),
        F.count_if(w == 0).alias("review_count_0_words"),
        F.count_if(w.between(1, 50)).alias("review_count_1_50_words"),
        F.count_if(w.between(51, 100)).alias("review_count_51_100_words"),
        F.count_if(w >= top_floor).alias("review_count_101_plus_words"),
    )


def clean_review_text(reviews: DataFrame) -> DataFrame:
    """Cleaned title and body of every review line."""
    return reviews.select(
        "line_id",
        clean_text(F.col("title")).alias("title_clean"),
        clean_text(F.col("reviewText")).alias("text_clean"),
    )


def review_texts(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews, dropping a line only when both its cleaned title and
    its cleaned body already appeared earlier in its group.

    A dropped line adds nothing new to either seen-set, so a line is kept
    exactly when it is the first with its title or the first with its body
    (by review_seq, then line_id).  Both tests are windows over the same
    group partitioning, so they share a single shuffle.
    """
    keys = _group_keys(reviews)
    order = ["review_seq"] + (["line_id"] if "line_id" in reviews.columns else [])
    cleaned = reviews.select(
        *keys, *order,
        clean_text(F.col("title")).alias("title"),
        clean_text(F.col("reviewText")).alias("reviewText"),
    )
    group = Window.partitionBy(*keys)
    prev_title = F.lag("title").over(group.orderBy("title", *order))
    prev_body = F.lag("reviewText").over(group.orderBy("reviewText", *order))
    first_title = prev_title.isNull() | (prev_title != F.col("title"))
    first_body = prev_body.isNull() | (prev_body != F.col("reviewText"))
    marked = cleaned.withColumn("_t", first_title).withColumn("_b", first_body)
    return marked.filter(F.col("_t") | F.col("_b")).select(
        *keys, "review_seq", "title", "reviewText")


def distinct_review_lines(reviews: DataFrame) -> DataFrame:
    """Whole-row de-duplication: the lowest line_id of each set of identical
    lines (all columns but line_id, null equal to null) and the set size.

    The aggregate is partial before the shuffle, so landed-twice copies that
    sit in the same input split collapse before they move.
    """
    value_cols = [c for c in reviews.columns if c != "line_id"]
    dedup = reviews.groupBy(*value_cols).agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies"))
    return dedup.select("line_id", *value_cols, "copies")


def profile_table(df: DataFrame, date_columns: dict[str, str] | None = None) -> DataFrame:
    """Rows, nulls and type per column, in one aggregate.

    ``date_columns`` maps an extra profile row name to a text column that is
    parsed as an ISO date; those rows also report the earliest and latest
    date as yyyy-MM-dd.
    """
    date_columns = date_columns or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"_n{i}"))
    for j, (label, source) in enumerate(date_columns.items()):
        day = parse_iso_date(F.col(source))
        aggs += [F.count_if(day.isNull()).alias(f"_dn{j}"),
                 F.min(day).alias(f"_dmin{j}"), F.max(day).alias(f"_dmax{j}")]
    totals = df.agg(*aggs)
    null_date = F.lit(None).cast("string")
    entries = [
        F.struct(F.lit(name).alias("column"), F.lit(df.schema[name].dataType.simpleString()).alias("type"),
                 F.col(f"_n{i}").alias("nulls"), null_date.alias("min_value"),
                 null_date.alias("max_value"))
        for i, name in enumerate(df.columns)
    ]
    entries += [
        F.struct(F.lit(label).alias("column"), F.lit("date").alias("type"),
                 F.col(f"_dn{j}").alias("nulls"),
                 F.date_format(f"_dmin{j}", "yyyy-MM-dd").alias("min_value"),
                 F.date_format(f"_dmax{j}", "yyyy-MM-dd").alias("max_value"))
        for j, label in enumerate(date_columns)
    ]
    rows = totals.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
    return rows.select(
        F.col("e.column").alias("column"), F.col("e.type").alias("type"),
        F.col("_rows").alias("rows"), F.col("e.nulls").alias("nulls"),
        F.col("e.min_value").alias("min_value"), F.col("e.max_value").alias("max_value"),
    )
