"""Sums over sliding time windows as a sweep over change points.

A bar at time ``t`` counts towards every output point in a half-open range
``[start(t), end(t))``: ticks ``t .. t+19`` for a 20-tick window, days
``d+1 .. d+50`` for a 50-day window ending at midnight. Instead of copying each
bar into every window it belongs to, a sweep emits ``+value`` at ``start`` and
``-value`` at ``end``, sums the deltas per point, and keeps a running total. The
total at a change point holds until the next change point, so every window's
sum is known from O(bars) events rather than O(bars x window) copies.

The running total is computed in two passes so that no key and no stretch of
time is processed in a single task: points are cut into buckets of
``bucket_width``; one small aggregate carries each bucket's opening total (the
sum of all earlier buckets), and the running sum inside a bucket adds to it.
Work per task is bounded by the bucket width, not by the number of bars, since
events are merged per point first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.config import shuffle_partitions
from crossbar.operators.keyed import join_on_keys

DEFAULT_BUCKET_WIDTH = 1 << 14


@dataclass
class Span:
    """One window measure: each row adds ``values`` to the points in
    ``[start, end)``. ``values`` maps output column names to expressions."""

    start: Column
    end: Column
    values: dict[str, Column] = field(default_factory=dict)


def _measures(spans: Sequence[Span]) -> list[str]:
    measures = [m for s in spans for m in s.values]
    if len(set(measures)) != len(measures):
        raise ValueError("span value names must be distinct")
    return measures


def _deltas(rows: DataFrame, keys: Sequence[str], spans: Sequence[Span], point: str) -> DataFrame:
    """What is added to each measure at every start and end of a span."""
    measures = _measures(spans)
    events = []
    for s in spans:
        plus = {m: F.lit(0).cast("long") for m in measures}
        minus = dict(plus)
        for m, v in s.values.items():
            plus[m] = v.cast("long")
            minus[m] = -v.cast("long")
        events.append(F.struct(s.start.cast("long").alias(point), *[c.alias(m) for m, c in plus.items()]))
        events.append(F.struct(s.end.cast("long").alias(point), *[c.alias(m) for m, c in minus.items()]))
    exploded = rows.select(*keys, F.explode(F.array(*events)).alias("_e")).select(*keys, "_e.*")
    return exploded.groupBy(*keys, point).agg(*[F.sum(m).alias(m) for m in measures])


def change_points(
    rows: DataFrame,
    keys: Sequence[str],
    spans: Sequence[Span],
    *,
    point: str = "point",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Running window totals at every change point.

    Returns ``keys, point, next_point`` and one column per span value: the sum of
    that value over the rows whose span covers the half-open interval
    ``[point, next_point)``. ``next_point`` is the following change point of the
    same key (NULL after the last one, where every total is back to zero).
    Every start and end of a span is a change point, even where the deltas cancel.
    """
    keys = list(keys)
    measures = _measures(spans)
    deltas = _deltas(rows, keys, spans, point)
    deltas = deltas.withColumn("_bk", F.floor(F.col(point) / bucket_width).cast("long"))

    totals = deltas.groupBy(*keys, "_bk").agg(
        *[F.sum(m).alias(f"_tot_{m}") for m in measures], F.min(point).alias("_first")
    )
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carries = totals.select(
        *keys,
        "_bk",
        *[F.coalesce(F.sum(f"_tot_{m}").over(before), F.lit(0)).alias(f"_carry_{m}") for m in measures],
        F.lead("_first").over(by_bucket).alias("_next_first"),
    )
    joined = join_on_keys(deltas, carries, keys, ["_bk"])
    local = Window.partitionBy(*keys, "_bk").orderBy(point)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *keys,
        point,
        F.coalesce(F.lead(point).over(local), F.col("_next_first")).alias("next_point"),
        *[(F.col(f"_carry_{m}") + F.sum(m).over(upto)).alias(m) for m in measures],
    )


def short_span_points(
    rows: DataFrame, keys: Sequence[str], spans: Sequence[Span], *, point: str = "point", bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """As ``change_points``, for spans that are short against ``bucket_width``.

    Each row goes, once, to every bucket that its spans touch, nearly always a single one. A
    bucket then holds all that counts in it, needs no opening total, and rows move only once.
    Intervals also end where a bucket does; those after the last span of a bucket are left out."""
    keys, measures = list(keys), _measures(spans)
    first, last = (F.floor(c / bucket_width).cast("long") for c in (_extreme(F.least, [s.start for s in spans]), _extreme(F.greatest, [s.end for s in spans]) - 1))
    placed = rows.withColumn("_bk", F.explode(F.sequence(first, last))).repartition(shuffle_partitions(rows.sparkSession), *keys, "_bk")
    local = Window.partitionBy(*keys, "_bk").orderBy(point)
    upto = local.rowsBetween(Window.unboundedPreceding, 0)
    running = _deltas(placed, [*keys, "_bk"], spans, point).select(
        *keys, "_bk", point, F.lead(point).over(local).alias("next_point"), *[F.sum(m).over(upto).alias(m) for m in measures]
    )
    inside = running.select(
        *keys,
        F.greatest(point, F.col("_bk") * bucket_width).alias(point),
        F.least("next_point", (F.col("_bk") + 1) * bucket_width).alias("next_point"),
        *measures,
    )
    return inside.where(F.col(point) < F.col("next_point"))


def _extreme(of, columns: list[Column]) -> Column:
    return of(*columns) if len(columns) > 1 else columns[0]


def expand_points(intervals: DataFrame, point: str = "point", out: str = "point") -> DataFrame:
    """One row per integer point of each ``[point, next_point)`` interval."""
    points = F.explode(F.sequence(F.col(point), F.col("next_point") - 1)).alias(out)
    rest = [c for c in intervals.columns if c not in (point, "next_point")]
    return intervals.select(*rest, points)
