"""From raw documents to token ids for training.

Low-quality and toxic documents go, then exact copies, then near copies. What is left is mixed
by source weight and encoded. Every stage takes `(spark, docs, data_dir)`, works on all that the
one before kept, and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.llm import jobs
from rankscope.llm.exact_copies import drop_copies
from rankscope.llm.mixing import mix_documents
from rankscope.llm.near_copies import drop_near_copies
from rankscope.llm.pieces import with_pieces
from rankscope.llm.quality import keep_good
from rankscope.llm.tables import documents, stored
from rankscope.sources.tables import read_table

NEAR_PERCENT = 80

# Long blocks leave most documents whole.
BLOCK_WORDS = 2048


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each set of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return drop_near_copies(docs, NEAR_PERCENT)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages from every source by its weight; some come twice."""
    return mix_documents(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS, BLOCK_WORDS)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of the mixed texts."""
    return with_pieces(docs, jobs.tokenizer_file(jobs.PIECE_MODEL))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_by_source),
    ("encode", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
