"""Comparing query results row by row, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

TABLES = ["grocery_small", "grocery_mid", "area_lookup", "districts", "deliveries"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row: Sequence) -> tuple:
    key = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 4)))
        elif isinstance(v, bool):
            key.append((2, int(v)))
        elif isinstance(v, (int,)):
            key.append((1, float(v)))
        else:
            key.append((3, str(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(
    actual: Sequence[Sequence],
    expected: Sequence[Sequence],
    rel: float = 1e-9,
    abs_tol: float = 1e-6,
    label: str = "",
) -> None:
    """Same multiset of rows; floats compared with a tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel, abs_tol), f"{label}: row {i} column {j}: {u!r} != {v!r}\n  got {x}\n  want {y}"
