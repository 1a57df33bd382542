"""Test helpers: run SQL on DuckDB over Parquet tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        path = f"{folder}/{f}"
        name = f[: -len(".parquet")] if f.endswith(".parquet") else f
        if os.path.isdir(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        elif f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(folder).execute(sql)
    return [d[0] for d in res.description], bag(res.fetchall())


def assert_matches_sql(df, folder: str, sql: str) -> None:
    """Same column names and the same bag of rows as the SQL on DuckDB."""
    cols, expected = sql_rows(folder, sql)
    assert df.columns == cols
    got = bag(df.collect())
    assert len(got) == len(expected)
    assert got == expected


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small test tables (name -> (rows, DDL schema)) as ``{name}.parquet`` files."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def plan_text(df, mode: str = "simple") -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
