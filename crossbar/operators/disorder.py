"""Dropping rows that arrive out of time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossbar.operators.keyed import join_on_keys


def drop_disorder(df: DataFrame, keys: Sequence[str] = (), time: str = "tick", arrival: str = "batch") -> DataFrame:
    """Drop each row that arrives after a row of the same key with a strictly
    later time has already arrived. Rows of one arrival never drop one another;
    equal times are kept.

    The high-water mark is computed on one row per key and arrival (the latest
    time of that arrival), so the window runs over deliveries, not over rows."""
    per_arrival = df.groupBy(*keys, arrival).agg(F.max(time).alias("_latest"))
    earlier = Window.partitionBy(*keys).orderBy(arrival).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_arrival.select(*keys, arrival, F.max("_latest").over(earlier).alias("_mark"))
    joined = join_on_keys(df, marks, keys, [arrival])
    return joined.where(F.col("_mark").isNull() | (F.col(time) >= F.col("_mark"))).drop("_mark")
