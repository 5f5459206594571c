"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            path = os.path.join(data_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-12:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list, list]:
    """Both results as sorted, normalised row lists in the Spark column order."""
    cols = spark_df.columns
    got = normalised_rows(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    quoted = ", ".join(f'"{c}"' for c in cols)
    want = normalised_rows(con.sql(f"SELECT {quoted} FROM rel").fetchall())
    return got, want
