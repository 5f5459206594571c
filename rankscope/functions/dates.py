"""Lenient ISO 8601 parsing to UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_timestamp(col: Column) -> Column:
    """ISO 8601 text, in the extended or the basic form, to a timestamp;
    anything unparseable or without a full date gives null.

    Fractions finer than microseconds (seven digits are common in store
    payloads) are cut to six digits before the cast.
    """
    text = F.regexp_replace(F.trim(col), r"(\.[0-9]{6})[0-9]+", "$1")
    text = F.regexp_replace(text, r"^([0-9]{4})([0-9]{2})([0-9]{2})(?=T|$)", "$1-$2-$3")
    text = F.regexp_replace(text, r"T([0-9]{2})([0-9]{2})", "T$1:$2")
    text = F.regexp_replace(text, r"T([0-9]{2}:[0-9]{2})([0-9]{2})", "T$1:$2")
    text = F.regexp_replace(text, r"T([0-9]{2}:[0-9]{2})(?![:0-9])", "T$1:00")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]"), text.try_cast("timestamp"))


def parse_iso_date(col: Column) -> Column:
    """ISO 8601 text to its UTC calendar date (session time zone UTC)."""
    return F.to_date(parse_iso_timestamp(col))
