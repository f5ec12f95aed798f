"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("cab_trips", "hire_trips", "taxi_zones", "zone_shapes", "trip_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, sql: str, data_dir: str) -> int:
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = rows_of([dict(zip(names, row)) for row in res.fetchall()], cols)
    assert len(got) == len(want), f"{len(got)} rows, DuckDB {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"{g} != {w}"
    return len(got)
