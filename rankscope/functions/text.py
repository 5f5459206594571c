"""Text functions: the eight-step cleaner, word counts and tokens.

All of them are column expressions evaluated in the JVM.  The only Python
step is decoding HTML entities, which Spark has no function for: rows whose
text contains an entity-like sequence are sent through an Arrow-batched UDF
around ``html.unescape``; every other row never leaves the JVM.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A run of Unicode letters, digits and underscore: one "word".
WORD_RUN = r"[\p{L}\p{N}_]+"

# A token is a run of two or more word characters.
TOKEN_RUN = r"([\p{L}\p{N}_]{2,})"

# Anything that could be an HTML character reference (&name, &#10, &#x1F).
_ENTITY_HINT = r"&[#A-Za-z]"


@F.pandas_udf(T.StringType())
def _unescape_html(text: pd.Series) -> pd.Series:
    return text.map(html.unescape, na_action="ignore")


def decode_entities(col: Column) -> Column:
    """Decode HTML character references once (``&amp;lt;`` gives ``&lt;``)."""
    needs_decoding = F.when(col.rlike(_ENTITY_HINT), col)
    return F.coalesce(_unescape_html(needs_decoding), col)


def clean_text(col: Column) -> Column:
    """Normalise text for the text models; null gives the empty string.

    In order: decode entities once; lower-case; replace tags, links, runs of
    non-ASCII characters, runs of CR/LF/TAB and every character other than
    word characters, white space and . , ! ? " ' - with one space; collapse
    white space and trim.
    """
    text = F.lower(decode_entities(col))
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"(?U)(?:http[^\s\x1c-\x1f]+|www\.[^\s\x1c-\x1f]+)", " ")
    # Non-ASCII runs, CR/LF/TAB runs and other characters all become spaces
    # and white space then collapses to one space, so a single pass that
    # turns each maximal run of characters outside the kept set into one
    # space gives the same text.
    text = F.regexp_replace(text, r"[^A-Za-z0-9_.,!?\"'\-]+", " ")
    return F.coalesce(F.trim(text), F.lit(""))


def word_count(col: Column) -> Column:
    """Number of maximal runs of Unicode letters, digits and underscore."""
    return F.coalesce(F.regexp_count(col, F.lit(WORD_RUN)), F.lit(0)).cast("long")


def is_blank(col: Column) -> Column:
    """True when the text is null or only white space (Unicode-aware)."""
    return col.isNull() | col.rlike(r"(?U)^[\s\x1c-\x1f]*$")


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (the tokenizer's default)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("english"))


def tokens(col: Column, stop_words: list[str] | None = None) -> Column:
    """Unigram tokens of already-cleaned text, stop words removed, in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(col, F.lit(""))), F.lit(TOKEN_RUN), 1)
    if stop_words:
        # A long literal list becomes a hash-set lookup (InSet) per token.
        stops = sorted(set(stop_words))
        words = F.filter(words, lambda w: ~w.isin(stops))
    return words


def bigrams(token_array: Column) -> Column:
    """Pairs of consecutive tokens joined by one space."""
    pairs = F.transform(
        F.sequence(F.lit(0), F.size(token_array) - 2),
        lambda i: F.concat(token_array[i], F.lit(" "), token_array[i + 1]),
    )
    return F.when(F.size(token_array) >= 2, pairs).otherwise(F.array().cast("array<string>"))
