"""Model inputs: target, category codes, the tabular matrix, tokens,
vocabularies, TF-IDF weights, holdout split and group eligibility.

Matrices are produced in long form, one row per (input row, feature): this
is what SQL can check and what the tree trainer assembles into vectors.
The only driver-side data are vocabularies and category code tables, whose
sizes are bounded by ``max_features`` and by the number of distinct
categories; every join with them checks that bound before broadcasting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.text import bigrams, clean_text, tokens

# Largest small side that is broadcast; above it the join shuffles.
BROADCAST_ROW_LIMIT = 2_000_000

# Columns of the product feature table that are not model inputs.
PRODUCT_DROP = ("productId", "language", "releaseDateUtc", "lastUpdateDateUtc")

PRODUCT_CATEGORICAL = ("query", "categoryId")

# Keys identifying one product feature row.
ROW_ID = ("run_id", "query", "position")


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join with ``small`` broadcast only when its row count is within
    ``limit``; otherwise let the planner shuffle both sides."""
    if small.count() <= limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def prepare_target(df: DataFrame, target: str = "position", log: bool = True) -> DataFrame:
    """Rows with a target, labelled ln(1 + target) (or the raw target)."""
    label = F.log1p(F.col(target).cast("double")) if log else F.col(target).cast("double")
    return df.filter(F.col(target).isNotNull()).withColumn("label", label)


def clean_feature_name(name: str) -> str:
    """Every run of non-word characters becomes _, repeats collapse, and
    leading and trailing _ are removed."""
    return re.sub(r"_+", "_", re.sub(r"\W+", "_", name)).strip("_")


def category_codes(df: DataFrame, col: str) -> DataFrame:
    """Code table ``(value, code)``: distinct non-null values numbered from 0
    in code-point order.  The numbering window runs over distinct values
    only, whose count is the number of categories, not of rows."""
    values = df.select(F.col(col).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return values.select("value", (F.row_number().over(Window.orderBy("value")) - 1)
                         .cast("int").alias("code"))


def encode_categories(df: DataFrame, cols=PRODUCT_CATEGORICAL) -> DataFrame:
    """Adds ``<col>_code`` per column; null gets the unseen slot (the number
    of distinct values).  Codes preserve the order of values."""
    out = df
    for col in cols:
        codes = category_codes(df, col).cache()
        unseen = codes.count()
        renamed = codes.select(F.col("value").alias(col), F.col("code").alias(f"{col}_code"))
        out = join_small(out, renamed, col, "left").withColumn(
            f"{col}_code", F.coalesce(F.col(f"{col}_code"), F.lit(unseen)).cast("int"))
    return out


def model_columns(df: DataFrame, drop=PRODUCT_DROP, target: str = "position",
                  keys=ROW_ID) -> list[str]:
    """Input columns of the model, in table order. The label is made from the target, so it is
    no input either."""
    skip = set(drop) | {target, "label"} | set(keys) - {"query"}
    return [c for c in df.columns if c not in skip]


def tabular_columns(df: DataFrame, categorical=PRODUCT_CATEGORICAL, drop=PRODUCT_DROP,
                    target: str = "position", keys=ROW_ID) -> list[tuple[str, Column]]:
    """(feature name, value expression) of every model input: numeric nulls
    as 0, categorical columns as their codes (``encode_categories`` first)."""
    feats = []
    for c in model_columns(df, drop, target, keys):
        if c.endswith("_code") and c[:-5] in categorical:
            continue
        if c in categorical:
            expr = F.col(f"{c}_code").cast("double")
        else:
            expr = F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))
        feats.append((clean_feature_name(c), expr))
    return feats


def tabular_matrix(features: DataFrame, categorical=PRODUCT_CATEGORICAL) -> DataFrame:
    """Long model input: one row per (row, feature) with its value."""
    coded = encode_categories(features, categorical)
    cols = tabular_columns(coded, categorical)
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), expr.alias("value"))
                      for name, expr in cols])
    keys = [k for k in ROW_ID if k in features.columns]
    return coded.select(*keys, F.inline(cells))


def training_rows(review_texts: DataFrame) -> DataFrame:
    """Review-text rows with a position and a non-empty body; title and body
    joined by one space."""
    kept = review_texts.filter(F.col("position").isNotNull() & F.col("reviewText").isNotNull()
                               & (F.col("reviewText") != ""))
    keys = [k for k in ("run_id", "query", "position", "review_seq") if k in review_texts.columns]
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("reviewText", F.lit("")))
    return kept.select(*keys, text.alias("text"))


def concat_text(fields: list[str]) -> Column:
    """Fields joined by one space, null as ''."""
    return F.concat_ws(" ", *[F.coalesce(F.col(f), F.lit("")) for f in fields])


def document_terms(docs: DataFrame, doc_keys: list[str], text: Column,
                   ngrams: tuple[int, int] = (1, 1), stop_words: list[str] | None = None,
                   clean: bool = True) -> DataFrame:
    """Term counts per document: ``(*doc_keys, n, token, count)``.

    Tokens are runs of two or more word characters of the cleaned text,
    stop words removed; bigrams join consecutive remaining tokens.  With
    ``clean`` off, the text is taken as clean already.  Only the texts are
    shuffled, not their tokens, and each document's tokens are counted in an
    array of its own, so a task needs memory for words, not for a table of
    (document, token) pairs.  Rows with equal keys are one document, but no
    bigram goes over two rows.
    """
    # Cleaning may call a Python UDF, which Spark does not allow inside the
    # lambdas below, so the cleaned text is its own projection first.
    docs = docs.select(*doc_keys, (clean_text(text) if clean else text).alias("_clean")).repartition(*doc_keys)
    docs = docs.select(*doc_keys, tokens(F.col("_clean"), stop_words).alias("_words"))
    docs = docs.groupBy(*doc_keys).agg(F.collect_list("_words").alias("_texts"))

    def grams(words: Column) -> Column:
        found = []
        if ngrams[0] <= 1 <= ngrams[1]:
            found.append(F.transform(words, lambda t: F.struct(F.lit(1).alias("n"), t.alias("token"))))
        if ngrams[0] <= 2 <= ngrams[1]:
            found.append(F.transform(bigrams(words), lambda t: F.struct(F.lit(2).alias("n"), t.alias("token"))))
        return found[0] if len(found) == 1 else F.concat(*found)

    docs = docs.select(*doc_keys, F.sort_array(F.flatten(F.transform("_texts", grams))).alias("_grams"))
    # Equal grams are neighbours now: a count is the way from one's first place to the next one's.
    docs = docs.filter(F.size("_grams") > 0).select(*doc_keys, "_grams", F.filter(
        F.sequence(F.lit(0), F.size("_grams") - 1),
        lambda i: ~F.get("_grams", i).eqNullSafe(F.get("_grams", i - 1))).alias("_first"))
    return docs.select(*doc_keys, F.inline(F.transform("_first", lambda at, k: F.struct(
        F.get("_grams", at)["n"].alias("n"), F.get("_grams", at)["token"].alias("token"),
        (F.coalesce(F.get("_first", k + 1), F.size("_grams")) - at).cast("long").alias("count")))))


def term_stats(terms: DataFrame, doc_keys: list[str]) -> DataFrame:
    """Per term: documents containing it and total occurrences."""
    return terms.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").alias("corpus_count"))


def fit_vocabulary(terms: DataFrame, doc_keys: list[str], n_docs: int, min_df: int = 2,
                   max_features: int | None = 2000) -> DataFrame:
    """Terms in at least ``min_df`` documents, the ``max_features`` most
    frequent by corpus count (ties: term), with smoothed IDF
    ln((1+n)/(1+df)) + 1 and an index in ascending term order.

    The cut is a top-k (``TakeOrderedAndProject``: per-partition top-k,
    then a merge of k rows per partition), never a global sort.
    """
    stats = term_stats(terms, doc_keys).filter(F.col("df") >= min_df)
    if max_features is not None:
        stats = stats.orderBy(F.desc("corpus_count"), "token").limit(max_features)
    idf = F.log((1.0 + F.lit(n_docs)) / (1.0 + F.col("df"))) + 1.0
    return stats.select(
        F.col("token").alias("term"),
        (F.row_number().over(Window.orderBy("token")) - 1).cast("int").alias("index"),
        "df", "corpus_count", idf.alias("idf"))


def vocabulary_sizes(terms: DataFrame, doc_keys: list[str], min_df: int,
                     max_features: int | None) -> DataFrame:
    """Distinct terms before any filter, after the document-frequency floor,
    and kept after the cap."""
    stats = term_stats(terms, doc_keys)
    sizes = stats.agg(F.count(F.lit(1)).alias("distinct_terms"),
                      F.count_if(F.col("df") >= min_df).alias("after_min_df"))
    cap = F.col("after_min_df") if max_features is None else F.least(
        F.col("after_min_df"), F.lit(max_features))
    return sizes.select("distinct_terms", "after_min_df", cap.cast("long").alias("kept"))


def tfidf(terms: DataFrame, vocabulary: DataFrame, doc_keys: list[str]) -> DataFrame:
    """L2-normalised count x IDF weights over the vocabulary's terms.

    The vocabulary is at most ``max_features`` rows and is broadcast; the
    norm is a window per document, whose rows are already co-located.
    """
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("token"), "idf"))
    raw = terms.filter(F.col("n") == 1).join(vocab, "token").select(
        *doc_keys, F.col("token").alias("term"), (F.col("count") * F.col("idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*doc_keys)))
    weighted = raw.withColumn("weight", F.col("_raw") / norm)
    return weighted.filter(F.col("weight") > 0).select(*doc_keys, "term", "weight")


def holdout_fraction(keys: list[str], seed: int = 42) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the row keys; it
    depends only on the keys, not on partitioning or row order."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return (F.pmod(h, F.lit(1_000_003)).cast("double")) / 1_000_003.0


def holdout_split(df: DataFrame, keys: list[str], test_size: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Adds ``split``: ``validation`` for about ``test_size`` of the rows."""
    return df.withColumn("split", F.when(holdout_fraction(keys, seed) < test_size, "validation")
                         .otherwise("train"))


def eligible_groups(df: DataFrame, group: str = "query", min_samples: int = 10) -> DataFrame:
    """Groups with at least ``min_samples`` rows; a null key is a group."""
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("samples"))
    return counts.filter(F.col("samples") >= min_samples)


def align_features(df: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """Long rows in the model's feature order: ``(*keys, idx, feature,
    value)``; absent or null features are 0, other columns dropped."""
    present = set(df.columns)
    cells = F.array(*[
        F.struct(F.lit(i).alias("idx"), F.lit(n).alias("feature"),
                 (F.coalesce(F.col(n).cast("double"), F.lit(0.0)) if n in present
                  else F.lit(0.0)).alias("value"))
        for i, n in enumerate(names)])
    return df.select(*keys, F.inline(cells))
