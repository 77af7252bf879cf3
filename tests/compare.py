"""Bag comparison of Spark and DuckDB results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

RAW_TABLES = ("ny_fire_incidents", "sf_fire_calls", "ny_traffic_counts", "ny_firehouses", "sf_fire_stations", "sf_station_sites",
              "zip_areas")


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", f"{v:.5g}"))
        else:
            out.append((type(v).__name__, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-7)
    return a == b


def assert_same_bag(actual_rows, expected_rows, columns=None) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {len(ra)} != {len(re_)}"
        for i, (x, y) in enumerate(zip(ra, re_)):
            name = columns[i] if columns else i
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\n  actual   {ra}\n  expected {re_}"


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).fetchall()
