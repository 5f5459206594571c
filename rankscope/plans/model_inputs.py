"""Jobs that prepare model inputs from the snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.text import english_stop_words
from rankscope.operators import features as E
from rankscope.operators import products as P
from rankscope.operators import reviews as R
from rankscope.session import new_output_dir
from rankscope.sources.tables import read_table

PRODUCT_TEXT_FIELDS = ["title", "shortTitle", "description", "shortDescription"]

PRODUCT_DOC = ["run_id", "query", "position"]
REVIEW_DOC = ["run_id", "query", "position", "review_seq"]

# Text presets: (min_df, max_features) of the global text models.
PRODUCT_TEXT_PRESET = (5, 2000)
REVIEW_TEXT_PRESET = (5, 200)

# Features of the review model that align_features demonstrates.
ALIGN_EXAMPLE = ["review_count", "average_review_rating", "avg_positive_votes",
                 "ratingCount", "percent_empty_reviews"]


def product_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_features(read_table(spark, data_dir, "product_records"))


def product_text_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts made of cleaned fields; cleaning them again changes nothing."""
    texts = P.product_texts(read_table(spark, data_dir, "product_records"))
    return texts.select(*PRODUCT_DOC, E.concat_text(PRODUCT_TEXT_FIELDS).alias("text"))


def review_text_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts made of cleaned fields; cleaning them again changes nothing."""
    texts = R.review_texts(read_table(spark, data_dir, "review_records"))
    return texts.select(*REVIEW_DOC, E.concat_text(["title", "reviewText"]).alias("text"))


def _written(docs: DataFrame, name: str) -> DataFrame:
    """The documents written once, as counting and tokenising both read them
    and cleaning is the costly step."""
    path = new_output_dir(docs.sparkSession, name)
    docs.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def prepare_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + position) label per product feature row."""
    return E.prepare_target(product_feature_rows(spark, data_dir)).select(
        "run_id", "query", "position", "label")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes of query and categoryId per product feature row."""
    coded = E.encode_categories(product_feature_rows(spark, data_dir))
    return coded.select("run_id", "query", "position", "query_code", "categoryId_code")


def tabular_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long model input of the product-feature preset."""
    return E.tabular_matrix(product_feature_rows(spark, data_dir))


def tokenize_review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram counts of each kept review text."""
    docs = review_text_docs(spark, data_dir)
    return E.document_terms(docs, REVIEW_DOC, F.col("text"), (1, 2), english_stop_words(), clean=False).select(
        *REVIEW_DOC, F.col("n").cast("int").alias("n"), "token", "count")


def _product_vocabulary(spark: SparkSession, data_dir: str):
    """Term counts of the product-text documents and their vocabulary.

    The term counts are persisted: cleaning and tokenising long
    descriptions is the costly step, and both the vocabulary and the
    TF-IDF weights read them."""
    docs = _written(product_text_docs(spark, data_dir), "product_documents")
    terms = E.document_terms(docs, PRODUCT_DOC, F.col("text"), (1, 1), english_stop_words(), clean=False)
    terms = terms.persist()
    min_df, cap = PRODUCT_TEXT_PRESET
    vocab = E.fit_vocabulary(terms, PRODUCT_DOC, docs.count(), min_df, cap)
    return terms, vocab


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the product-text model with smoothed IDF."""
    return _product_vocabulary(spark, data_dir)[1]


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of every product-text document."""
    terms, vocab = _product_vocabulary(spark, data_dir)
    return E.tfidf(terms, vocab, PRODUCT_DOC)


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary sizes of the two text presets."""
    stops = english_stop_words()
    out = []
    for preset, docs, keys, (min_df, cap) in (
            ("product_texts", product_text_docs(spark, data_dir), PRODUCT_DOC, PRODUCT_TEXT_PRESET),
            ("review_texts", review_text_docs(spark, data_dir), REVIEW_DOC, REVIEW_TEXT_PRESET)):
        docs = _written(docs, f"{preset}_documents")
        terms = E.document_terms(docs, keys, F.col("text"), (1, 1), stops, clean=False)
        sizes = E.vocabulary_sizes(terms, keys, min_df, cap)
        out.append(sizes.select(
            F.lit(preset).alias("preset"), F.lit(docs.count()).cast("long").alias("documents"),
            "distinct_terms", "after_min_df", "kept"))
    return out[0].unionByName(out[1])


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of product feature rows by their keys."""
    rows = E.prepare_target(product_feature_rows(spark, data_dir))
    return E.holdout_split(rows, ["run_id", "query", "position"]).select(
        "run_id", "query", "position", "productId", "split")


def eligible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries with at least 10 product feature rows."""
    rows = E.prepare_target(product_feature_rows(spark, data_dir))
    return E.eligible_groups(rows, "query", 10)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review feature rows aligned to a model's feature list."""
    rows = R.review_features(read_table(spark, data_dir, "review_records"))
    return E.align_features(rows, ALIGN_EXAMPLE, ["run_id", "query", "position", "productId"])


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-text rows usable for the review-text model."""
    texts = R.review_texts(read_table(spark, data_dir, "review_records"))
    return E.training_rows(texts)
