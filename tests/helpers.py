"""Helpers shared by tests: DuckDB over the project tables and tolerant row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

PROJECT_TABLES = ["readings", "sensors", "registry_offers", "messages", "api_responses", "city_devices",
                  "etl_runs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every project table of ``data_dir`` registered by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple(round(x, 6) if isinstance(x, float) else x for x in row)


def assert_rows_equal(got: list, expected: list, rel: float = 1e-9) -> None:
    """Multiset equality of rows, with floats equal up to ``rel`` relative difference."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_key(r)))
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: repr(_key(r)))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if Counter(map(repr, g)) == Counter(map(repr, e)):
        return
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
