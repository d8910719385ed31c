"""Comparing Spark results with DuckDB statements or Python values."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["bar_ticks", "daily_ohlc", "bar_csv_lines", "bar_files", "tickers"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def collected(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, dict):
        return ("map", tuple((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return ("val", v)


def close_enough(a, b) -> bool:
    """Equal, with numbers compared to a relative 1e-9."""
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 2 and a[0] == b[0] == "num":
            return abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]))
        return all(close_enough(x, y) for x, y in zip(a, b))
    return False


def assert_same(got, want, ordered: bool = False) -> None:
    cols = want[0]
    assert sorted(got[0]) == sorted(cols), (got[0], cols)
    gi = [got[0].index(c) for c in cols]
    a = [tuple(norm(r[i]) for i in gi) for r in got[1]]
    b = [tuple(norm(x) for x in r) for r in want[1]]
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    if not ordered:
        a, b = sorted(a, key=repr), sorted(b, key=repr)
    bad = [(x, y) for x, y in zip(a, b) if not close_enough(x, y)]
    assert not bad, f"{len(bad)} rows differ; first {bad[0]}"
