"""Joins on series keys, where a NULL key is a series of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    extra: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, and on ``extra`` columns by
    plain equality; the right side's copies of the join columns are dropped.

    Spark plans NULL-safe equality as an ordinary equi-join, so this is a
    hash or sort-merge join (or a broadcast when AQE finds a side small)."""
    alias = {k: f"_jk_{i}" for i, k in enumerate([*keys, *extra])}
    r = right.select(*[F.col(c).alias(alias.get(c, c)) for c in right.columns])
    cond = [left[k].eqNullSafe(F.col(alias[k])) for k in keys]
    cond += [left[c] == F.col(alias[c]) for c in extra]
    return left.join(r, cond, how).drop(*alias.values())
