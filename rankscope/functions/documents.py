"""Stored JSON documents: packing, unpacking, lenient casts, fingerprints.

A stored feature row is one flat JSON object with sorted keys and explicit
nulls.  Documents are read as ``map<string,string>`` (each value the JSON
text of the scalar, without quotes for strings); a value that is not an
object reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOC_MAP = "map<string,string>"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = (*_INTEGRAL, T.FloatType, T.DoubleType, T.DecimalType)

# Whole numbers are compared exactly, fractions to this many significant digits, which absorbs
# last-bit differences between math libraries that produced stored values.
SIGNIFICANT_DIGITS = 14

_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_NULL = "\u0000"
_SEP = "\u0001"


def parse_document(data: Column) -> Column:
    """JSON object text to a map of key to value text; non-objects give null."""
    return F.from_json(data, DOC_MAP)


def pack_document(columns: list[str]) -> Column:
    """Columns as one JSON object with sorted keys and explicit nulls."""
    ordered = sorted(columns)
    return F.to_json(F.struct(*[F.col(c) for c in ordered]),
                     {"ignoreNullFields": "false"})


def json_value(doc: Column, key: str) -> Column:
    """Value text of one key; a stored NaN reads as the text NaN."""
    raw = doc[key]
    return F.when(raw == '"NaN"', F.lit("NaN")).otherwise(raw)


def lenient_double(text: Column) -> Column:
    """Decimal number text to double, and a stored NaN as it is; anything else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL) | (trimmed == "NaN"), trimmed.try_cast("double"))


def _whole(number: Column) -> Column:
    """A double without a fraction as long, else null."""
    return F.when(number == F.floor(number), number.try_cast("long"))


def lenient_long(text: Column) -> Column:
    """Integral number or text to long; integral doubles such as 3.0 too."""
    return F.coalesce(F.trim(text).try_cast("long"), _whole(lenient_double(text)))


def lenient_boolean(text: Column) -> Column:
    """1/true/t/yes/y give true, 0/false/f/no/n false (trimmed, any case);
    any other non-empty text true; empty or null gives null."""
    v = F.lower(F.trim(text))
    return (F.when(v.isin("1", "true", "t", "yes", "y"), True)
            .when(v.isin("0", "false", "f", "no", "n"), False)
            .when(v != "", True))


def lenient_date(text: Column) -> Column:
    from rankscope.functions.dates import parse_iso_date

    return parse_iso_date(text)


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """Value text cast leniently to the declared type."""
    if isinstance(data_type, T.BooleanType):
        return lenient_boolean(text)
    if isinstance(data_type, _INTEGRAL):
        return lenient_long(text).cast(data_type)
    if isinstance(data_type, _NUMERIC):
        return lenient_double(text).cast(data_type)
    if isinstance(data_type, T.DateType):
        return lenient_date(text)
    return text


def unpack_document(doc: Column, schema: T.StructType) -> list[Column]:
    """Typed columns of a parsed document; missing or unparseable give null."""
    return [typed_value(json_value(doc, f.name), f.dataType).alias(f.name) for f in schema.fields]


def _number_tokens(numbers: list[Column]) -> Column:
    """Canonical texts of numbers, as an array: equal for equal numbers, null and NaN as a marker.

    Each number is a struct of ``number`` (a double), ``whole`` (its exact value, if whole) and
    ``raw`` (the text that stands there if it is no number).  One expression over an array keeps the
    generated code small, however many columns a table has."""
    return _number_tokens_of(F.array(*numbers))


def _number_tokens_of(numbers: Column) -> Column:
    fraction = f"%.{SIGNIFICANT_DIGITS}g"
    return F.transform(numbers, lambda v: (
        F.when(v["number"].isNotNull() & ~F.isnan(v["number"]), F.concat(
            F.lit("n"), F.coalesce(v["whole"].cast("string"), F.format_string(fraction, v["number"]))))
        .when(v["raw"].isNull() | (v["raw"] == "NaN"), F.lit(_NULL)).otherwise(F.concat(F.lit("s"), v["raw"]))))


def _fingerprint(numbers: list[Column], others: list[Column]) -> Column:
    tokens = F.array(*others).cast("array<string>") if others else F.array().cast("array<string>")
    return F.sha2(F.array_join(F.concat(_number_tokens(numbers), tokens) if numbers else tokens, _SEP), 256)


def _numbers_first(schema: T.StructType) -> tuple[list[T.StructField], list[T.StructField]]:
    numeric = [f for f in schema.fields if isinstance(f.dataType, _NUMERIC)]
    return numeric, [f for f in schema.fields if f not in numeric]


def row_fingerprint(schema: T.StructType) -> Column:
    """Fingerprint of a typed row over the schema's columns."""
    numeric, others = _numbers_first(schema)
    numbers, tokens = [], []
    for f in numeric:
        number = F.col(f.name).cast("double")
        whole = F.col(f.name).cast("long") if isinstance(f.dataType, _INTEGRAL) else _whole(number)
        numbers.append(F.struct(number.alias("number"), whole.alias("whole"), F.lit(None).cast("string").alias("raw")))
    for f in others:
        kind, text = "s", F.col(f.name).cast("string")
        if isinstance(f.dataType, T.BooleanType):
            kind = "b"
        elif isinstance(f.dataType, T.DateType):
            text = F.date_format(f.name, "yyyy-MM-dd")
        tokens.append(F.coalesce(F.concat(F.lit(kind), text), F.lit(_NULL)))
    return _fingerprint(numbers, tokens)


def document_fingerprints(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """``_fp`` of every document in ``data`` that has all of the schema's keys.

    Equal fingerprints mean the document holds every column of the row with an equal value; extra
    keys in the document are ignored."""
    numeric, others = _numbers_first(schema)
    names = [f.name for f in schema.fields]
    texts = T.StructType([T.StructField(n, T.StringType()) for n in names])
    complete = F.size(F.array_intersect(F.json_object_keys("data"), F.array(*[F.lit(n) for n in names]))) == len(names)
    # Taking fields from a parsed object would parse it once for each of them; inline does it once.
    rows = docs.filter(complete).select(F.inline(F.array(F.from_json("data", texts))))
    raw = {n: F.when(F.col(n) == '"NaN"', F.lit("NaN")).otherwise(F.col(n)) for n in names}
    parsed = F.transform(F.array(*[F.struct(raw[f.name].alias("raw"), F.lit(isinstance(f.dataType, _INTEGRAL)).alias("exact"))
                                   for f in numeric]),
                         lambda v: F.struct(v["raw"].alias("raw"), v["exact"].alias("exact"), lenient_double(v["raw"]).alias("number")))
    tokens = []
    for f in others:
        boolean = isinstance(f.dataType, T.BooleanType)
        text = F.lower(raw[f.name]) if boolean else raw[f.name]
        tokens.append(F.coalesce(F.concat(F.lit("b" if boolean else "s"), text), F.lit(_NULL)))
    if not numeric:
        return rows.select(_fingerprint([], tokens).alias("_fp"))
    rows = rows.select(F.inline(F.array(F.struct(parsed.alias("parsed"), F.array(*tokens).cast("array<string>").alias("texts")))))
    numbers = F.transform("parsed", lambda v: F.struct(
        v["number"].alias("number"),
        F.coalesce(F.when(v["exact"], F.trim(v["raw"]).try_cast("long")), _whole(v["number"])).alias("whole"), v["raw"].alias("raw")))
    return rows.select(F.sha2(F.array_join(F.concat(_number_tokens_of(numbers), F.col("texts")), _SEP), 256).alias("_fp"))


def json_values(data: Column) -> Column:
    """JSON object text to a map of key to the value's JSON text, which keeps text and numbers
    apart; non-objects give null."""
    return F.transform_values(F.from_json(data, "map<string,variant>"), lambda _, v: F.to_json(v))


def json_token(raw: Column) -> Column:
    """Canonical text of a JSON value: equal for equal numbers, whatever their form; NaN is null."""
    number = raw.try_cast("double")
    whole = F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("decimal(38,0)")).otherwise(
        F.when((number == F.floor(number)) & (F.abs(number) < 1e18), number.try_cast("decimal(38,0)")))
    return (F.when(raw.isNull() | raw.isin("null", '"NaN"'), F.lit(_NULL))
            .when(raw.rlike("^-?[0-9]"), F.concat(F.lit("n"), F.coalesce(whole.cast("string"), number.cast("string"))))
            .otherwise(raw))


def canonical_document(data: Column) -> Column:
    """Key-order-free text of a whole document."""
    entries = F.array_sort(F.map_entries(json_values(data)))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), json_token(e["value"]))), _SEP)


def with_value(data: Column, key: Column, value: Column) -> Column:
    """A flat JSON object's text with one value replaced, or added as the last one, and all else as
    it was. ``key`` and ``value`` are JSON text."""
    old = F.concat(F.lit("("), F.regexp_replace(key, r"([^A-Za-z0-9_\"])", r"\\$1"),
                   F.lit(r"\s*:\s*)(\"(?:[^\"\\]|\\.)*\"|[^,}\]\s]+)"))
    new = F.regexp_replace(value, r"([\\$])", r"\\$1")
    return F.when(F.regexp_like(data, old), F.regexp_replace(data, old, F.concat(F.lit("$1"), new))).otherwise(
        F.regexp_replace(data, F.lit(r"\s*}\s*$"), F.concat(F.lit(", "), key, F.lit(": "), new, F.lit("}"))))
