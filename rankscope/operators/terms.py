"""Search terms: normalisation, request keys and syncing the stored set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class NoSearchTerms(ValueError):
    """Raised when a wanted term list has no usable term."""


def normalize_term(col: Column) -> Column:
    """Trim space, tab, new line and carriage return at both ends; lower-case.

    Terms that are null or empty after trimming become null.
    """
    trimmed = F.lower(F.regexp_replace(col, r"^[ \t\n\r]+|[ \t\n\r]+$", ""))
    return F.when(trimmed != "", trimmed)


def query_key(term: Column) -> Column:
    """Request key of a term: every single space becomes '+', no collapsing."""
    return F.replace(term, F.lit(" "), F.lit("+"))


def normalize_terms(terms: DataFrame) -> DataFrame:
    """Distinct normalised terms of all rows."""
    norm = normalize_term(F.col("term"))
    return terms.select(norm.alias("term")).filter(F.col("term").isNotNull()).distinct()


def _wanted(terms: DataFrame) -> DataFrame:
    return normalize_terms(terms.filter(F.col("origin") == "file"))


def _require_terms(df: DataFrame) -> None:
    if df.isEmpty():
        raise NoSearchTerms("the wanted search-term list has no usable term")


def search_keys(terms: DataFrame) -> DataFrame:
    """Distinct wanted terms with their request keys; fails when none remain."""
    wanted = _wanted(terms)
    _require_terms(wanted)
    return wanted.select("term", query_key(F.col("term")).alias("query_key"))


def sync_terms(terms: DataFrame) -> DataFrame:
    """Label each normalised term add (only wanted), delete (only stored) or
    keep (both), so that the stored set can be made equal to the wanted one.
    """
    wanted = _wanted(terms).withColumn("_w", F.lit(True))
    _require_terms(wanted)
    stored = normalize_terms(terms.filter(F.col("origin") == "stored")).withColumn("_s", F.lit(True))
    both = wanted.join(stored, "term", "full_outer")
    action = (F.when(F.col("_w").isNull(), "delete")
              .when(F.col("_s").isNull(), "add").otherwise("keep"))
    return both.select("term", query_key(F.col("term")).alias("query_key"), action.alias("action"))


def stored_after_sync(synced: DataFrame) -> DataFrame:
    """The stored term table once a sync is applied: every wanted term."""
    return synced.filter(F.col("action") != "delete").select("term", "query_key")
