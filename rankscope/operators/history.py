"""The append-only feature history: appends without repeats, upserts,
deletes, containment probes, lookups and version comparison.

The history is a table ``(row_id, kind, data, stored_at)`` where ``data`` is
one JSON document per stored feature row.  Plain Parquet has no MERGE, so
every operator that changes the table returns the new table (or the rows to
add) and the caller writes it to a new location.

Containment ("does a stored document hold this row?") is decided by one
equi-join on a fingerprint of the row's values (see
``rankscope.functions.documents``), never by probing documents one by one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankscope.functions.documents import (
    canonical_document,
    document_fingerprints,
    json_token,
    json_value,
    json_values,
    lenient_long,
    pack_document,
    parse_document,
    row_fingerprint,
    unpack_document,
    with_value,
)

DOC_KEY_TYPES = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("productId", T.StringType()),
])


def with_document(history: DataFrame) -> DataFrame:
    """History rows with ``doc`` (parsed map) and the row keys read from it."""
    doc = parse_document(F.col("data"))
    return history.withColumn("doc", doc).select(
        "*",
        json_value(F.col("doc"), "query").alias("d_query"),
        lenient_long(json_value(F.col("doc"), "position")).alias("d_position"),
        json_value(F.col("doc"), "productId").alias("d_productId"),
    )


def _batch_schema(batch: DataFrame, exclude: tuple[str, ...]) -> T.StructType:
    return T.StructType([f for f in batch.schema.fields if f.name not in exclude])


def batch_schema(batch: DataFrame, order_col: str | None = None,
                 exclude: tuple[str, ...] = ("run_id",)) -> T.StructType:
    """The columns of a batch that its stored documents hold."""
    return _batch_schema(batch, exclude + ((order_col,) if order_col else ()))


def stored_fingerprints(history: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """``_fp`` of every stored document of ``kind`` that has all of the
    schema's keys (see ``document_fingerprints``)."""
    return document_fingerprints(history.filter(F.col("kind") == kind), schema)


def mark_new_rows(history: DataFrame, batch: DataFrame, kind: str,
                  order_col: str | None = None,
                  exclude: tuple[str, ...] = ("run_id",),
                  fingerprints: DataFrame | None = None) -> DataFrame:
    """Every batch row, flagged ``is_new`` when no stored document of
    ``kind`` contains it, packed as ``data``, with its fingerprint ``_fp``
    (the fingerprint its stored document will have).

    Contains means: the document has every batch column as a key with an
    equal value (numbers as numbers, null equal to null, a missing key not
    equal to null); extra keys are ignored.  Repeated rows inside one batch
    are all new.  With ``order_col`` (such as run_id) the batch is applied in
    ascending order of that column: a row equal to a row of an earlier value
    is not new, exactly as if the earlier rows had been appended first.
    Stored documents are reduced to distinct fingerprints, so the join adds
    at most one match per batch row; the window that finds the first value
    partitions by the same fingerprint and reuses the join's shuffle.
    ``fingerprints`` (an ``_fp`` column) replaces the scan of ``history``
    when the caller keeps the stored fingerprints itself.
    """
    schema = batch_schema(batch, order_col, exclude)
    names = [f.name for f in schema.fields]
    if fingerprints is None:
        fingerprints = stored_fingerprints(history, kind, schema)
    stored = fingerprints.select("_fp").distinct().withColumn("_stored", F.lit(True))
    keep = [order_col] if order_col else []
    # A fingerprint uses each column several times; inline keeps the optimizer from copying the work
    # behind a column to all of them.
    rows = batch.select(F.inline(F.array(F.struct(*keep, *names)))).withColumn("_fp", row_fingerprint(schema))
    flagged = rows.join(stored, "_fp", "left")
    is_new = F.col("_stored").isNull()
    if order_col:
        first = F.min(order_col).over(Window.partitionBy("_fp"))
        is_new = is_new & (F.col(order_col) == first)
    return flagged.select(*keep, *names, is_new.alias("is_new"),
                          pack_document(names).alias("data"), "_fp")


def new_rows(history: DataFrame, batch: DataFrame, kind: str,
             order_col: str | None = None, exclude: tuple[str, ...] = ("run_id",),
             fingerprints: DataFrame | None = None) -> DataFrame:
    """Batch rows that no stored document of ``kind`` contains (see
    ``mark_new_rows``), with their packed documents."""
    marked = mark_new_rows(history, batch, kind, order_col, exclude, fingerprints)
    return marked.filter(F.col("is_new")).drop("is_new", "_fp")


def stored_rows(history: DataFrame, inserted: DataFrame, kind: str) -> DataFrame:
    """History rows for newly inserted documents.

    Row ids continue after the largest stored id.  They are unique and
    increasing but not dense: a global dense numbering would need one task.
    """
    base = history.agg(F.coalesce(F.max("row_id"), F.lit(0))).first()[0]
    return inserted.select(
        (F.lit(base) + F.monotonically_increasing_id() + 1).alias("row_id"),
        F.lit(kind).alias("kind"),
        "data",
        F.current_timestamp().alias("stored_at"),
    )


@dataclass(frozen=True)
class AppendReport:
    kind: str
    inserted: int
    skipped: int


def append_report(batch_rows: int, inserted_rows: int, kind: str) -> AppendReport:
    return AppendReport(kind=kind, inserted=inserted_rows, skipped=batch_rows - inserted_rows)


def latest_rows(history: DataFrame) -> DataFrame:
    """Insert-or-replace by (kind, query, position, productId) in row_id order.

    One row per key with the newest document and the number of versions.
    Grouping treats null key parts as equal; documents that are not JSON
    objects are ignored.
    """
    docs = with_document(history).filter(F.col("doc").isNotNull())
    return docs.groupBy(
        "kind", F.col("d_query").alias("query"), F.col("d_position").alias("position"),
        F.col("d_productId").alias("productId"),
    ).agg(
        F.max(F.struct("row_id", "data")).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    ).select("kind", "query", "position", "productId",
             F.col("_last.row_id").alias("row_id"), F.col("_last.data").alias("data"),
             "versions")


def delete_matches(history: DataFrame, query: str | None):
    """Split the history by whether a document's ``query`` equals ``query``.

    Returns ``(kept, counts)``: the table without the matching documents, and
    per kind the deleted and remaining counts.  Null never matches a
    non-null query.
    """
    doc_query = json_value(parse_document(F.col("data")), "query")
    hit = F.coalesce(doc_query.eqNullSafe(F.lit(query)), F.lit(False))
    marked = history.withColumn("_hit", hit)
    counts = marked.groupBy("kind").agg(
        F.count_if(F.col("_hit")).alias("deleted"),
        F.count_if(~F.col("_hit")).alias("remaining"),
    )
    return marked.filter(~F.col("_hit")).drop("_hit"), counts


def match_probes(history: DataFrame, probes: DataFrame) -> DataFrame:
    """For each (query, position, productId) probe, whether a stored document
    contains it, the first such row_id and how many kinds contain it.

    Stored documents are reduced to one row per key triple before the join,
    so the join carries at most one row per probe.
    """
    docs = with_document(history).filter(
        F.col("doc").isNotNull()
        & F.map_contains_key("doc", "query") & F.map_contains_key("doc", "position")
        & F.map_contains_key("doc", "productId"))
    per_key = docs.groupBy("d_query", "d_position", "d_productId").agg(
        F.min("row_id").alias("first_row_id"), F.countDistinct("kind").alias("kinds"))
    cond = ((probes["query"].eqNullSafe(per_key["d_query"]))
            & (probes["position"].eqNullSafe(per_key["d_position"]))
            & (probes["productId"].eqNullSafe(per_key["d_productId"])))
    joined = probes.join(per_key, cond, "left")
    return joined.select(
        "query", "position", "productId",
        F.col("first_row_id").isNotNull().alias("found"),
        "first_row_id",
        F.coalesce(F.col("kinds"), F.lit(0)).cast("long").alias("kinds"),
    )


def find_documents(history: DataFrame, probes: DataFrame) -> DataFrame:
    """Every pair of a stored document and a probe that it contains, as the columns of both.

    ``probes`` has ``wanted``: keys and the JSON text of their values, any keys.  A document, of any
    kind, contains a probe if it has all its keys with equal values: null equals a stored null, not
    a missing key, and text never equals a number.  Probes are looked up by their keys and values at
    once: documents are indexed for each set of keys that some probe asks for, of which there are
    few, so one equi-join finds all pairs."""
    keys = F.array_sort(F.map_keys("wanted"))
    shapes = sorted(tuple(r[0]) for r in probes.select(keys).distinct().collect())
    if not shapes:
        probes, shapes = probes.limit(0), [()]

    def print_of(values, wanted: tuple[str, ...]):
        parts = [F.concat(F.to_json(F.array(F.lit(k))), json_token(values[k])) for k in wanted]
        return F.sha2(F.concat_ws("\u0001", F.lit(str(len(wanted))), *parts), 256)

    def has(values, wanted: tuple[str, ...]):
        return reduce(lambda a, k: a & F.map_contains_key(values, k), wanted, values.isNotNull())

    values = F.col("_values")
    asked = F.coalesce(*[F.when(keys == F.array(*[F.lit(k) for k in s]).cast("array<string>"), print_of(F.col("wanted"), s))
                         for s in shapes])
    held = F.array_compact(F.array(*[F.when(has(values, s), print_of(values, s)) for s in shapes]))
    docs = history.withColumn("_values", json_values(F.col("data"))).withColumn("_print", F.explode(held)).drop("_values")
    return docs.join(probes.withColumn("_print", asked), "_print").drop("_print")


def repaired(history: DataFrame, repairs: DataFrame) -> DataFrame:
    """The documents that some repair hits: ``row_id``, ``kind``, ``action`` (delete or set),
    ``changes`` (all new values by key, as JSON text) and the new ``data``, null if deleted.

    ``repairs`` has ``wanted`` (see ``find_documents``) and ``changes``; null changes delete the
    document.  Deletion wins; of two values for one key, the smaller text does."""
    hits = find_documents(history.select("row_id", "kind", "data"), repairs)
    found = hits.groupBy("row_id", "kind", "data").agg(
        F.bool_or(F.col("changes").isNull()).alias("gone"),
        F.array_distinct(F.flatten(F.collect_list(F.map_entries("changes")))).alias("all"))
    # Of each key's entries, in order, the first stays.
    entries = F.array_sort("all")
    first = F.filter(entries, lambda e, i: (i == 0) | (F.get(entries, i - 1)["key"] != e["key"]))
    data = F.aggregate("first", F.col("data"), lambda text, e: with_value(
        text, F.regexp_replace(F.to_json(F.array(e["key"])), r"^\[|\]$", ""), e["value"]))
    return found.withColumn("first", F.when(~F.col("gone"), first)).select(
        "row_id", "kind", F.when(F.col("gone"), "delete").otherwise("set").alias("action"),
        F.map_from_entries("first").alias("changes"), F.when(~F.col("gone"), data).alias("data"))


class UnknownField(KeyError):
    """Raised when a lookup names a field the documents do not have."""


def lookup(history: DataFrame, fields: list[str], limit: int | None = None, **equals) -> DataFrame:
    """Documents whose fields equal the given values (null-safe), in row_id
    order, at most ``limit`` of them.  ``kind`` filters the table column;
    every other name must be one of ``fields``."""
    cond = F.lit(True)
    doc = parse_document(F.col("data"))
    for name, value in equals.items():
        if name == "kind":
            cond = cond & F.col("kind").eqNullSafe(F.lit(value))
        elif name in fields:
            cond = cond & json_value(doc, name).eqNullSafe(
                F.lit(None if value is None else str(value)))
        else:
            raise UnknownField(name)
    found = history.filter(cond).orderBy("row_id")
    return found.limit(limit) if limit is not None else found


def versions(history: DataFrame) -> DataFrame:
    """Keys with several stored documents: how many, and how many really
    differ (keys in any order, NaN as null, numbers as numbers)."""
    docs = with_document(history).filter(F.col("doc").isNotNull())
    docs = docs.withColumn("_canon", F.sha2(canonical_document(F.col("data")), 256))
    grouped = docs.groupBy(
        "kind", F.col("d_query").alias("query"), F.col("d_position").alias("position"),
        F.col("d_productId").alias("productId"),
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct("_canon").alias("distinct_versions"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return grouped.filter(F.col("documents") > 1)


def conform(history: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    """Typed rows of one kind's documents with lenient casts; keys outside
    ``schema`` are dropped and missing keys give null."""
    doc = parse_document(F.col("data"))
    return history.filter(F.col("kind") == kind).select("row_id", *unpack_document(doc, schema))


def key_presence(history: DataFrame) -> DataFrame:
    """Per (kind, key): documents of the kind, documents having the key, and
    documents where it is missing or null."""
    docs = history.select("kind", parse_document(F.col("data")).alias("doc"))
    per_kind = docs.groupBy("kind").agg(F.count(F.lit(1)).alias("documents"))
    entries = docs.select("kind", F.explode("doc").alias("key_name", "value"))
    per_key = entries.groupBy("kind", "key_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(F.col("value").isNull()).alias("_null_values"),
    )
    return per_key.join(per_kind, "kind").select(
        "kind", "key_name", "documents", "present",
        (F.col("documents") - F.col("present") + F.col("_null_values")).alias("nulls"),
    )
