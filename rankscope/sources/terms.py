"""The search-term file: one JSON object whose list ``queries`` holds the wanted terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.operators.terms import NoSearchTerms


def read_term_file(spark: SparkSession, path: str) -> DataFrame:
    """``(entry, term)`` for every list entry, numbered from 1, with the term as it stands.

    A missing file fails as any missing input does; a file without terms raises ``NoSearchTerms``."""
    lists = spark.read.schema("queries array<string>").json(path, multiLine=True)
    terms = lists.select(F.posexplode("queries").alias("place", "term"))
    if terms.isEmpty():
        raise NoSearchTerms(f"{path} has no search terms")
    return terms.select((F.col("place") + 1).cast("long").alias("entry"), "term")
