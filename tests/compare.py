"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from cratedig.schemas import LANDING_TABLES

REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LANDING_TABLES:
        path = os.path.join(root, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("d", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if isinstance(value, datetime.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return ("date", value.isoformat())
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return ("v", value)


def _key(row):
    return repr(tuple(_rounded(v) for v in row))


def _rounded(v):
    if isinstance(v, tuple) and v and v[0] == "f":
        return ("f", float(f"{v[1]:.6g}"))
    if isinstance(v, tuple) and v and v[0] in ("l", "d"):
        return (v[0], tuple(_rounded(x) for x in v[1]))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if a and b and a[0] == "f" and b[0] == "f":
            return math.isclose(a[1], b[1], rel_tol=REL_TOL, abs_tol=ABS_TOL)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    assert sorted(got) == sorted(columns), f"columns differ: duckdb {got} vs spark {columns}"
    rows = con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(left: list[tuple], right: list[tuple]) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    left = sorted(left, key=_key)
    right = sorted(right, key=_key)
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
