"""Compare Spark results with DuckDB reference SQL as multisets, doubles within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("yellow_trips", "taxi_zones", "rate_codes", "payment_types", "trip_corrections")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(v):
    """Sort key: type-stable, floats coarsened so near-equal values sort alike."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (1, f"{round(v, 4):+.4f}")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int, dt.date, dt.datetime)):
        return (2, repr(v) if not isinstance(v, int) else f"{v:+030d}")
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (2, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    a, e = normalize(actual), normalize(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_key(v) for v in r))
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i} differs:\n  spark : {x}\n  duckdb: {y}"
