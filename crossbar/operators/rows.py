"""Row-count windows over ordered series.

A row window ("the last 50 bars") needs every bar next to its predecessors. The
plain way, ``Window.partitionBy(symbol)``, sends a whole symbol to one task, and
one symbol can hold a third of all bars; an un-keyed series would run entirely
in one task. Instead:

1. ``dense_index`` sorts all rows globally by ``keys + order``. Spark range
   partitions the sort from a sample, so a hot symbol is spread over many
   partitions. The sorted rows are checkpointed once, and each row gets its
   dense position ``_g`` in that order from its partition's offset and its
   place inside the partition.
2. ``rolling_sums`` cuts the positions into buckets of ``B`` rows and copies the
   last ``max(size) - 1`` rows of each bucket into the next one, so every row
   sees all of its predecessors inside its own bucket. The window then runs per
   bucket, in parallel, and a lag on the key tells whether the whole frame
   belongs to the row's own series.

Positions within a series (needed to skip, pair or step rows) come from the
first position of each series (``series_positions``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.config import checkpoint_root, shuffle_partitions

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33
# Upper bound on rows per bucket, so a window partition always fits a task.
MAX_BUCKET_ROWS = 4_000_000
# Largest partition-offset table (12 bytes a row) sent to every executor.
MAX_BROADCAST_PARTITIONS = 100_000


def _sort_cols(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def dense_index(df: DataFrame, order: Sequence[str], index_col: str = "_g") -> tuple[DataFrame, int]:
    """Add ``index_col``, the 0-based position of each row in the total order
    ``order`` (NULLs first), and return it with the row count.

    The sorted rows, tagged with their partition and place, are checkpointed
    (written once, in the same job that computes them) to the session's
    checkpoint folder before partitions are counted. That cuts the lineage:
    positions stay fixed even if an executor is lost and a later stage is
    recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = df.columns
    tagged = (
        df.orderBy(*_sort_cols(order))
        .select(
            *cols,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .checkpoint(eager=True)
    )
    # One row per partition of the sort: bounded by the partition count, not the data.
    sizes = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    if not offsets:
        offsets = [(0, 0)]
    off = spark.createDataFrame(offsets, "_part int, _off long")
    # One row per partition; broadcast only while that is small, else a plain join.
    off = F.broadcast(off) if len(offsets) <= MAX_BROADCAST_PARTITIONS else off
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), _PARTITION_SHIFT)
    out = tagged.join(off, "_part").select(
        *cols, (F.col("_off") + local).alias(index_col)
    )
    return out, total


def bucket_rows_for(spark, total: int, halo: int, bucket_rows: int | None = None) -> int:
    """Rows per bucket: enough buckets to use every shuffle partition a few times
    over, at least eight halos (so copied rows add at most an eighth), never
    more than ``MAX_BUCKET_ROWS``."""
    if bucket_rows:
        return max(bucket_rows, halo + 1)
    target = max(1, math.ceil(total / (4 * shuffle_partitions(spark))))
    return max(halo + 1, 8 * halo, min(MAX_BUCKET_ROWS, target))


def with_halo(indexed: DataFrame, halo: int, bucket_rows: int, index_col: str = "_g") -> DataFrame:
    """Assign bucket ``_b = _g div B``; the last ``halo`` rows of each bucket are
    also copied into the next bucket with ``_copy = 1``."""
    g = F.col(index_col)
    bucket = F.expr(f"{index_col} div {bucket_rows}")
    in_tail = F.pmod(g, F.lit(bucket_rows)) >= F.lit(bucket_rows - halo)
    copies = (
        F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        if halo > 0
        else F.array(F.lit(0))
    )
    return indexed.withColumn("_copy", F.explode(copies)).withColumn(
        "_b", bucket + F.col("_copy")
    )


def same_series_back(keys: Sequence[str], back: int, w) -> Column:
    """True when the row ``back`` places earlier in the bucket has the same key."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.lag(F.col(k), back).over(w).eqNullSafe(F.col(k))
    return cond


def rolling_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    sizes: Sequence[int],
    *,
    bucket_rows: int | None = None,
    index_col: str = "_g",
) -> DataFrame:
    """Per series (``keys``, possibly none) in ``order``, add for each ``n`` in
    ``sizes`` the sum of ``value`` over the row and its ``n - 1`` predecessors
    (``sum_<n>``) and whether that many rows exist (``full_<n>``). Rows keep their
    columns plus ``index_col``, the position in the global order."""
    sizes = sorted(set(sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("window sizes must be positive")
    keys, order = list(keys), list(order)
    halo = sizes[-1] - 1
    indexed, total = dense_index(df, keys + order, index_col)
    b_rows = bucket_rows_for(df.sparkSession, total, halo, bucket_rows)
    spread = with_halo(indexed, halo, b_rows, index_col)
    w = Window.partitionBy("_b").orderBy(index_col)
    cols = {}
    for n in sizes:
        frame = w.rowsBetween(-(n - 1), 0)
        cols[f"sum_{n}"] = F.sum(value).over(frame)
        cols[f"full_{n}"] = (F.count(F.lit(1)).over(frame) == n) & same_series_back(keys, n - 1, w)
    return spread.withColumns(cols).where(F.col("_copy") == 0).drop("_copy", "_b")


def series_positions(indexed: DataFrame, keys: Sequence[str], index_col: str = "_g", pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``, the 0-based position of each row within its series, from
    the series' first global position. NULL keys form a series of their own."""
    g = F.col(index_col)
    if not keys:
        return indexed.withColumn(pos_col, g)
    alias = {k: f"_start_{i}" for i, k in enumerate(keys)}
    starts = indexed.groupBy(*keys).agg(F.min(index_col).alias("_g0"))
    starts = starts.select(*[F.col(k).alias(a) for k, a in alias.items()], "_g0")
    cond = [indexed[k].eqNullSafe(starts[a]) for k, a in alias.items()]
    return (
        indexed.join(starts, cond, "inner")
        .withColumn(pos_col, g - F.col("_g0"))
        .drop("_g0", *alias.values())
    )


def positioned(df: DataFrame, keys: Sequence[str], order: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Rows with their 0-based position within their series."""
    indexed, _ = dense_index(df, list(keys) + list(order))
    return series_positions(indexed, list(keys), pos_col=pos_col).drop("_g")
