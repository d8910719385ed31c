"""Random bars for load tests: consecutive dates and prices from an even grid.

Prices are a hash of (seed, name, date, field), so a seed always gives the same
rows however the job is partitioned, and the four prices of a bar are drawn
independently (high below low can occur, as in the source generator).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The price grid: 1,500 evenly spaced values from 10 to 25 inclusive.
GRID_STEPS = 1500
GRID_LOW, GRID_HIGH = 10.0, 25.0
VOLUME = 100_000


def grid_price(seed: int, name, date, field: str):
    k = F.pmod(F.xxhash64(F.lit(seed), F.lit(field), name, date), F.lit(GRID_STEPS))
    return F.lit(GRID_LOW) + F.lit(GRID_HIGH - GRID_LOW) * k / F.lit(GRID_STEPS - 1)


def synthetic_bars(names: DataFrame, n: int, *, seed: int = 42, name: str = "name", slice_rows: int = 10_000) -> DataFrame:
    """``n`` bars (dates ``0 .. n-1``) for every row of ``names``.

    Each name's dates are cut into slices of ``slice_rows``; the small table of
    (name, slice) pairs is spread over the shuffle partitions before the dates
    are generated, so no name is generated by a single task."""
    slices = F.sequence(F.lit(0), F.lit((n - 1) // slice_rows))
    starts = names.select(F.col(name).alias("name"), F.explode(slices).alias("_slice"))
    starts = starts.repartition("name", "_slice")
    first = F.col("_slice") * slice_rows
    last = F.least(first + (slice_rows - 1), F.lit(n - 1))
    dates = starts.select("name", F.explode(F.sequence(first, last)).alias("date"))
    prices = {f: grid_price(seed, F.col("name"), F.col("date"), f) for f in ("open", "high", "low", "close")}
    return dates.select(
        "name", F.col("date").cast("long").alias("date"), *[c.alias(f) for f, c in prices.items()], F.lit(VOLUME).cast("long").alias("volume")
    )
