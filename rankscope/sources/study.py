"""Study files: importance and RMSE tables stored as CSV text.

A study writes one file per (model, scope, query, kind); each file's CSV
text sits in ``content``.  The text is parsed on the executors: each file's
header line names the columns and every data line becomes a map of column
name to value text, so files with different headers share one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.functions.documents import lenient_double

# A cell is quoted, with quotes inside doubled, or runs to the next comma or line end.
_CELL = r'(?:[ \t]*+"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'
_RECORD = rf"\n({_CELL}(?:,{_CELL})*+)"

FILE_KEYS = ["file_id", "study_id", "model", "scope", "query", "kind"]


def _cells(record: Column) -> Column:
    """The cell texts of a CSV record, without their quotes; empty cells are null."""
    def text(cell: Column) -> Column:
        cell = F.trim(cell)
        quoted = F.regexp_replace(F.regexp_extract(cell, r'(?s)^"(.*)"$', 1), '""', '"')
        return F.nullif(F.when(cell.startswith('"') & (quoted != ""), quoted).otherwise(
            F.when(cell != '""', cell)), F.lit(""))

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})")), text)


def csv_rows(files: DataFrame, lower_names: bool = False) -> DataFrame:
    """One row per non-blank data record: file keys, ``header`` (array of
    column names), ``line`` (1-based) and ``cells`` (name -> value text).

    Quoted cells may hold commas, line breaks and doubled quotes. A column
    without a name is called ``""``; of columns with one name, the first
    counts. ``lower_names`` puts the names in lower case first.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace("content", "\r\n?", "\n"))
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD)), lambda r: F.trim(r) != "")
    header = F.transform(_cells(F.get("_records", F.lit(0))), lambda c: F.coalesce(c, F.lit("")))
    if lower_names:
        header = F.transform(header, F.lower)
    rows = (files.select(*FILE_KEYS, records.alias("_records"))
            .select(*FILE_KEYS, header.alias("header"), F.posexplode("_records").alias("line", "_record"))
            .filter("line > 0").withColumn("_values", _cells(F.col("_record"))))
    names = F.array_distinct("header")
    values = F.transform(names, lambda n: F.get(
        "_values", (F.array_position("header", n) - 1).cast("int")))
    return rows.select(*FILE_KEYS, "header", "line", F.map_from_arrays(names, values).alias("cells"))


def number(text: Column) -> Column:
    """Value text to double; unparseable text and NaN give null."""
    v = lenient_double(text)
    return F.when(~F.isnan(v), v)
