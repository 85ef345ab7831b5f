"""Helpers comparing DataFrames with DuckDB SQL statements of their results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{_files(path)}')")
    return con


def _files(path: str) -> str:
    return path if os.path.isfile(path) else os.path.join(path, "*.parquet")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_matches_sql(df, sql: str, folder: str) -> None:
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    got, want = rows(df.collect()), rows(res.fetchall())
    assert len(got) == len(want)
    assert got == want
