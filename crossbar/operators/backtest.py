"""Judging moving-average signals by what prices did next.

Rows are sorted once (``crossbar.operators.rows``) and cut into buckets of rows. In each
bucket one running sum is kept; the sum of the last ``n`` values is the difference of two of
its entries, so any number of window sizes costs one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossbar.functions.exact import exceeds, to_units
from crossbar.operators.rows import bucket_rows_for, dense_index, same_series_back, with_halo


def _bucket() -> WindowSpec:
    return Window.partitionBy("_b").orderBy("_g")


def _buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, halo: int, bucket_rows: int | None
) -> tuple[DataFrame, int]:
    """Sorted rows in buckets, each with copies of the ``halo`` rows before it, and the running sum ``_sum``."""
    indexed, total = dense_index(df, [*keys, *order])
    size = bucket_rows_for(df.sparkSession, total, halo, bucket_rows)
    running = F.sum(to_units(value)).over(_bucket().rowsBetween(Window.unboundedPreceding, 0))
    return with_halo(indexed, halo, size).withColumn("_sum", running), size


def _in_series(keys: Sequence[str], back: int) -> Column:
    """Whether there is a row ``back`` places earlier that belongs to the same series."""
    return F.lag("_g", back).over(_bucket()).isNotNull() & same_series_back(keys, back, _bucket())


def _last(n: int, back: int = 0) -> Column:
    """The sum of ``n`` values, the last of them ``back`` rows ago."""
    end = F.lag("_sum", back).over(_bucket()) if back else F.col("_sum")
    return end - F.coalesce(F.lag("_sum", back + n).over(_bucket()), F.lit(0))


def next_returns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sizes: Sequence[int],
    judged_from: int,
    value: str = "close",
    *,
    bucket_rows: int | None = None,
) -> DataFrame:
    """One row for every step from a bar to the next of its series, the first bar being at
    least the ``judged_from``-th of the series and not priced 0.

    Rows carry the columns of the next bar, ``step_return`` (the next price over the bar's,
    less 1) and for each size ``n`` the exact sum ``last_<n>`` of the ``n`` values up to the bar."""
    if max(sizes) > judged_from:
        raise ValueError("a bar is judged once its longest window is full")
    rows, _ = _buckets(df, keys, order, value, judged_from, bucket_rows)
    before = F.lag(value).over(_bucket())
    steps = rows.withColumns(
        {
            "_judged": _in_series(keys, judged_from) & (before != 0),
            "step_return": F.when(before != 0, F.col(value) / before - 1),
            **{f"last_{n}": _last(n, back=1) for n in sizes},
        }
    )
    return steps.where((F.col("_copy") == 0) & F.col("_judged")).drop("_copy", "_b", "_g", "_sum", "_judged")


def returns_by_sizes(steps: DataFrame, pairs: Sequence[tuple[int, int]], by: Sequence[str] = ()) -> DataFrame:
    """For each pair of a short and a long size, how the steps of ``next_returns`` went after a buy
    flag (short mean above long mean) and otherwise, from one aggregation.

    Columns: ``by, short_size, long_size, bars, buys, buy_sum, other_sum``, the last two adding up
    returns (NULL when there were none)."""
    aggs, results = [F.count(F.lit(1)).alias("_bars")], []
    for short, long in pairs:
        flag, at = exceeds(f"last_{short}", F.lit(short), f"last_{long}", F.lit(long)), f"{short}_{long}"
        aggs += [
            F.count_if(flag).alias(f"_n_{at}"),
            F.sum(F.when(flag, F.col("step_return"))).alias(f"_buy_{at}"),
            F.sum(F.when(~flag, F.col("step_return"))).alias(f"_other_{at}"),
        ]
        results.append(
            F.struct(
                F.lit(short).alias("short_size"),
                F.lit(long).alias("long_size"),
                F.col("_bars").alias("bars"),
                F.col(f"_n_{at}").alias("buys"),
                F.col(f"_buy_{at}").alias("buy_sum"),
                F.col(f"_other_{at}").alias("other_sum"),
            )
        )
    return steps.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*results)))


def signal_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    short: int,
    long: int,
    value: str = "close",
    *,
    bucket_rows: int | None = None,
) -> DataFrame:
    """The longest unbroken runs of bars whose short mean exceeds their long mean.

    Columns: ``entry`` (keys and ``fields`` of a run's first bar), ``exit`` (the same of the bar
    right after it, NULL where the series ends first) and ``bars``, the run's length.

    Runs are found bucket by bucket. Only a bucket's first and last run can go on in another
    bucket; those, at most two for each bucket, are joined afterwards."""
    rows, size = _buckets(df, keys, order, value, long, bucket_rows)
    rows = rows.withColumn(
        "_buy", _in_series(keys, long - 1) & exceeds(_last(short), F.lit(short), _last(long), F.lit(long))
    )
    rows = rows.withColumn("_held", F.lag("_buy").over(_bucket()) & _in_series(keys, 1)).where("_copy = 0")
    buy, held = F.coalesce("_buy", F.lit(False)), F.coalesce("_held", F.lit(False))
    starts = buy & ~held
    run = F.count_if(starts).over(_bucket().rowsBetween(Window.unboundedPreceding, 0))
    bar = F.struct(*keys, *fields)
    pieces = (
        rows.withColumn("_run", run)
        .where(buy | held)
        .groupBy("_b", "_run")
        .agg(
            F.max(F.when(starts, bar)).alias("entry"),
            F.max(F.when(~buy, bar)).alias("exit"),
            F.count_if(buy).alias("bars"),
            F.max("_g").alias("_end"),
        )
        .checkpoint()
    )
    at_edge = F.col("entry").isNull() | (F.col("exit").isNull() & (F.pmod("_end", F.lit(size)) == size - 1))
    whole = F.count("entry").over(Window.orderBy("_b", "_run").rowsBetween(Window.unboundedPreceding, 0))
    joined = (
        pieces.where(at_edge)
        .withColumn("_whole", whole)
        .groupBy("_whole")
        .agg(F.max("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("bars").alias("bars"))
    )
    return pieces.where(~at_edge).select("entry", "exit", "bars").unionByName(joined.drop("_whole"))
