"""Moving means, row skipping, pairing, merging and zipping over row-ordered series.

All operators take the series key columns (``keys``, empty for one series over
the whole table) and the order columns as arguments, so they work on any table
with an order and a numeric value. Rows must be totally ordered within a series
by ``order``; ties give an arbitrary but fixed order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.functions.exact import exceeds, is_finite, mean_of, to_units
from crossbar.operators.rows import bucket_rows_for, dense_index, rolling_sums, series_positions, with_halo


def finite_rows(df: DataFrame, value: str = "close") -> DataFrame:
    """Drop rows whose value is NULL, NaN or infinite; every other row counts."""
    return df.where(is_finite(value))


def moving_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    sizes: Sequence[int],
    *,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Exact moving sums of ``value`` (as micro-units) for each size, with
    ``full_<n>`` telling whether the window holds ``n`` rows of the same series.
    Rows with a non-finite value are dropped first."""
    base = finite_rows(df, value).withColumn("_units", to_units(value))
    return rolling_sums(base, keys, order, "_units", sizes, bucket_rows=bucket_rows).drop("_units")


def sma_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "close",
    n: int = 20,
    *,
    out: str = "ma",
    bucket_rows: int | None = None,
) -> DataFrame:
    """Mean of the last ``n`` rows of each series, for full windows only,
    labelled with the window's last row."""
    r = moving_sums(df, keys, order, value, [n], bucket_rows=bucket_rows)
    return (
        r.where(F.col(f"full_{n}"))
        .withColumn(out, mean_of(F.col(f"sum_{n}"), F.lit(n)))
        .drop(f"sum_{n}", f"full_{n}", "_g")
    )


def sma_aligned(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "close",
    sizes: Sequence[int] = (20, 50),
    *,
    bucket_rows: int | None = None,
) -> DataFrame:
    """Moving means ``ma_<n>`` for several sizes from one sort and one window
    pass, starting at the first row where the longest window is full."""
    sizes = sorted(set(sizes))
    longest = sizes[-1]
    r = moving_sums(df, keys, order, value, sizes, bucket_rows=bucket_rows)
    r = r.where(F.col(f"full_{longest}"))
    r = r.withColumns({f"ma_{n}": mean_of(F.col(f"sum_{n}"), F.lit(n)) for n in sizes})
    return r.drop(*[f"sum_{n}" for n in sizes], *[f"full_{n}" for n in sizes], "_g")


def row_crossover(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str = "close",
    short: int = 20,
    long: int = 50,
    *,
    bucket_rows: int | None = None,
    keep_sums: bool = False,
) -> DataFrame:
    """Flag rows where the mean of the last ``short`` rows exceeds the mean of
    the last ``long`` rows, one row per row with a full long window.

    Adds ``ma_short``, ``ma_long`` (doubles of the exact means) and ``buy``
    (strict, decided on exact sums; a tie is false). With ``keep_sums`` the
    exact window sums in micro-units stay as ``sum_short`` and ``sum_long``."""
    if not 0 < short <= long:
        raise ValueError("need 0 < short <= long")
    r = moving_sums(df, keys, order, value, [short, long], bucket_rows=bucket_rows)
    s, l_ = F.col(f"sum_{short}"), F.col(f"sum_{long}")
    cols = {
        "ma_short": mean_of(s, F.lit(short)),
        "ma_long": mean_of(l_, F.lit(long)),
        "buy": exceeds(s, F.lit(short), l_, F.lit(long)),
    }
    if keep_sums:
        cols.update({"sum_short": s, "sum_long": l_})
    return (
        r.where(F.col(f"full_{long}"))
        .withColumns(cols)
        .drop(*{f"sum_{short}", f"sum_{long}", f"full_{short}", f"full_{long}"}, "_g")
    )


def skip_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """Drop the first ``n`` rows of each series."""
    if n <= 0:
        return df
    indexed, _ = dense_index(df, list(keys) + list(order))
    return series_positions(indexed, keys).where(F.col("pos") >= n).drop("pos", "_g")


def tumble_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    size: int,
    fields: Sequence[str],
    *,
    skip: int = 0,
) -> DataFrame:
    """Combine non-overlapping runs of ``size`` consecutive rows per series; an
    incomplete last run gives nothing. With ``skip``, the first ``skip`` rows of
    each series are dropped first and runs start after them.

    One row per run: ``run`` counts from 1, and for every field ``f`` and member
    ``i`` (1-based) a column ``f_<i>`` holds that member's value."""
    indexed, _ = dense_index(df, list(keys) + list(order))
    pos = series_positions(indexed, keys).where(F.col("pos") >= skip)
    rel = F.col("pos") - skip
    run = F.floor(rel / size).cast("long") + 1
    member = (F.pmod(rel, F.lit(size)) + 1).cast("int")
    grouped = pos.withColumns({"run": run, "_member": member}).groupBy(*keys, "run")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(1, size + 1):
        for f in fields:
            aggs.append(F.max_by(F.col(f), F.when(F.col("_member") == i, F.col("pos"))).alias(f"{f}_{i}"))
    return grouped.agg(*aggs).where(F.col("_n") == size).drop("_n")


def merge_branches(
    branches: Sequence[DataFrame],
    keys: Sequence[str],
    order: Sequence[str],
    branch_col: str = "branch",
    *,
    ordered: bool = True,
) -> DataFrame:
    """Union the branch outputs, keeping every row, tagged with its branch index;
    delivered in ``(keys, order, branch)`` order unless ``ordered`` is false."""
    tagged = [b.withColumn(branch_col, F.lit(i)) for i, b in enumerate(branches)]
    merged = tagged[0]
    for t in tagged[1:]:
        merged = merged.unionByName(t)
    if not ordered:
        return merged
    return merged.orderBy(*[F.col(c).asc_nulls_first() for c in [*keys, *order, branch_col]])


def zip_series(
    first: DataFrame,
    second: DataFrame,
    keys: Sequence[str],
    pos_col: str = "pos",
) -> DataFrame:
    """Pair the k-th row of ``first`` with the k-th row of ``second`` per series.

    Both sides carry ``keys`` and a position ``pos_col``; the second side's other
    columns must already be renamed apart from the first's."""
    alias = {k: f"_zip_{i}" for i, k in enumerate([*keys, pos_col])}
    right = second.select(*[F.col(c).alias(alias.get(c, c)) for c in second.columns])
    cond = [first[k].eqNullSafe(F.col(alias[k])) for k in keys]
    cond.append(first[pos_col] == F.col(alias[pos_col]))
    return first.join(right, cond, "inner").drop(*alias.values())


def count_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    size: int,
    step: int,
    fn: Callable[[Column], Column],
    *,
    out: str = "value",
) -> DataFrame:
    """Apply ``fn`` to the list of values of every run of ``size`` rows, the runs
    ending at the ``size``-th row of each series and every ``step`` rows after.

    ``fn`` receives an array column; it may be a built-in expression or an
    Arrow-backed UDF. Rows with a non-finite value are dropped first."""
    base = finite_rows(df, value)
    indexed, total = dense_index(base, list(keys) + list(order))
    pos = series_positions(indexed, keys)
    halo = size - 1
    spread = with_halo(pos, halo, bucket_rows_for(df.sparkSession, total, halo))
    w = Window.partitionBy("_b").orderBy("_g")
    frame = w.rowsBetween(-(size - 1), 0)
    ends = (F.col("pos") >= size - 1) & (F.pmod(F.col("pos") - (size - 1), F.lit(step)) == 0)
    windows = (
        spread.withColumn("_vals", F.when(ends, F.collect_list(value).over(frame)))
        .where((F.col("_copy") == 0) & ends)
    )
    return windows.withColumn(out, fn(F.col("_vals"))).drop("_vals", "_copy", "_b", "_g", "pos")
