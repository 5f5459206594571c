"""Corpus operators applied to the tables of a data folder, with production settings.

Every job takes `(spark, data_dir)` and works on its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.exact_copies import copy_report
from rankscope.llm.mixing import mix_report
from rankscope.llm.near_copies import near_copy_report
from rankscope.llm.packing import pack_documents
from rankscope.llm.pieces import with_pieces
from rankscope.llm.quality import score_quality
from rankscope.llm.repeated_passages import find_repeats
from rankscope.llm.scoring import score_documents
from rankscope.llm.search import top_matches
from rankscope.llm.tables import documents
from rankscope.llm.toxicity import score_toxicity
from rankscope.llm.url_rules import SITE_RULES, WORD_RULES, judge_urls
from rankscope.llm.whitening import whitened_components
from rankscope.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5
MOST_REPEATS = 2
NEAR_PERCENT = 85
PASSAGE_PERCENT = 80
MATCHES = 10

# Files of the tokenizer folder, which the environment variable TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    return mix_report(documents(spark, data_dir), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and its text decoded from them."""
    return with_pieces(documents(spark, data_dir), tokenizer_file(PIECE_MODEL))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, packed into training matrices."""
    return pack_documents(documents(spark, data_dir), tokenizer_file(BYTE_RANKS))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text to remove because an earlier one says the same."""
    return find_repeats(documents(spark, data_dir), PASSAGE_PERCENT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones."""
    return score_quality(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model of the corpus."""
    return score_documents(documents(spark, data_dir), tokenizer_file(PIECE_MODEL))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every twentieth one."""
    docs = documents(spark, data_dir)
    return top_matches(docs, docs.filter("doc_id % 20 = 0"), MATCHES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word runs."""
    return near_copy_report(documents(spark, data_dir), NEAR_PERCENT)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow each crawled page, by the rules for its URL."""
    return judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES + WORD_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return copy_report(documents(spark, data_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return whitened_components(read_table(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity learned from four fifths of the labels; `held_out` marks the other documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_toxicity(documents(spark, data_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
