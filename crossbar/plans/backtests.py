"""Jobs that judge the daily crossover: trades, window sizes, portfolios and how the readings agree.

Unless said otherwise, bars are the standing bars of ``daily_ohlc`` (one per cleaned name and time)
and each name is one series by date.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossbar.functions import scalar
from crossbar.functions.exact import exceeds
from crossbar.operators import backtest
from crossbar.operators.cleaning import standing_bars
from crossbar.operators.keyed import join_on_keys
from crossbar.plans import daily_signals
from crossbar.sources.tables import daily_ohlc

SHORT, LONG = 20, 50
SHORT_SIZES, LONG_SIZES = (5, 10, 20, 30, 40), (50, 75, 100)
SIZE_PAIRS = list(product(SHORT_SIZES, LONG_SIZES))
# Mean returns closer than this count as equal when window sizes are chosen.
TIE = 1e-12


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return standing_bars(daily_ohlc(spark, root, ["row_id", "name", "date", "close", "batch"]))


def signal_trades(spark: SparkSession, root: str) -> DataFrame:
    """Hold each name while its 20/50-bar flag says buy: one row per trade with its return.

    A trade without an exit, or bought at 0, has no return. There are no costs."""
    runs = backtest.signal_runs(_bars(spark, root), ["name"], ["date"], ["date", "close"], SHORT, LONG)
    entry, exit_ = F.col("entry.close"), F.col("exit.close")
    return runs.select(
        "entry.name",
        F.col("entry.date").alias("entry_date"),
        entry.alias("entry_close"),
        F.col("exit.date").alias("exit_date"),
        exit_.alias("exit_close"),
        "bars",
        F.when(entry != 0, exit_ / entry - 1).alias("trade_return"),
    )


def _steps(spark: SparkSession, root: str) -> DataFrame:
    sizes = sorted({*SHORT_SIZES, *LONG_SIZES})
    return backtest.next_returns(_bars(spark, root), ["name"], ["date"], sizes, judged_from=max(sizes))


def window_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    """For 15 pairs of window sizes, the mean return to the next bar after a buy flag and otherwise.

    All pairs are judged on the same bars: from the 100th of a series on, with a next bar."""
    found = backtest.returns_by_sizes(_steps(spark, root), SIZE_PAIRS)
    return found.select(
        "short_size",
        "long_size",
        "bars",
        "buys",
        F.try_divide("buy_sum", "buys").alias("buy_return"),
        F.try_divide("other_sum", F.col("bars") - F.col("buys")).alias("other_return"),
    )


def walk_forward_sizes(spark: SparkSession, root: str) -> DataFrame:
    """For each year, the window sizes with the best mean return after buy flags in all earlier
    years, and how they did in the year itself. A step belongs to the year in which it ends.

    Equal pairs are decided by the smaller short size, then the smaller long size."""
    steps = _steps(spark, root).withColumn("year", F.year(scalar.day_to_date(scalar.epoch_day("date"))))
    years = backtest.returns_by_sizes(steps, SIZE_PAIRS, by=["year"])
    # From here on there are 15 rows a year.
    before = Window.partitionBy("short_size", "long_size").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    past = F.try_divide(F.sum("buy_sum").over(before), F.sum("buys").over(before))
    judged = years.withColumn("past_return", past).where("past_return is not null")
    best = F.max("past_return").over(Window.partitionBy("year"))
    place = F.row_number().over(Window.partitionBy("year").orderBy("short_size", "long_size"))
    chosen = judged.withColumn("_best", best).where(F.col("past_return") >= F.col("_best") - TIE).withColumn("_place", place)
    market = F.coalesce("buy_sum", F.lit(0.0)) + F.coalesce("other_sum", F.lit(0.0))
    return chosen.where("_place = 1").select(
        "year",
        "short_size",
        "long_size",
        "past_return",
        "bars",
        "buys",
        F.try_divide("buy_sum", "buys").alias("buy_return"),
        (market / F.col("bars")).alias("market_return"),
    )


def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    """A portfolio that holds every name flagged buy, day by day, beside one that holds all names.

    Only a name's latest bar of each day counts. There are no costs."""
    day = scalar.epoch_day("date")
    latest = _bars(spark, root).groupBy("name", day.alias("day")).agg(F.max_by("close", "date").alias("close"))
    steps = backtest.next_returns(latest, ["name"], ["day"], [SHORT, LONG], judged_from=LONG)
    held = exceeds(f"last_{SHORT}", F.lit(SHORT), f"last_{LONG}", F.lit(LONG))
    days = steps.groupBy("day").agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(held).alias("held"),
        F.coalesce(F.avg(F.when(held, F.col("step_return"))), F.lit(0.0)).alias("strategy_return"),
        F.avg("step_return").alias("market_return"),
    )
    # One row a day from here on, so the running values fit one task.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    values = days.withColumns(
        {f"{side}_value": F.product(F.col(f"{side}_return") + 1).over(so_far) for side in ("strategy", "market")}
    )
    highest = F.greatest(F.max("strategy_value").over(so_far), F.lit(1.0))
    return values.select(
        scalar.day_to_date("day").alias("day"),
        "judged",
        "held",
        "strategy_return",
        "market_return",
        "strategy_value",
        "market_value",
        (F.col("strategy_value") / highest - 1).alias("drawdown"),
    )


def signal_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How often the three readings of "20 and 50 periods" agree, per name as delivered: bars,
    calendar days up to the day, and ticks of one day. Days are compared where a name has a bar flag."""
    day = scalar.day_to_date(scalar.epoch_day("date"))
    by_bars = (
        daily_signals.daily_row_crossover(spark, root)
        .groupBy("name", day.alias("day"))
        .agg(F.max_by("buy", F.struct("date", "row_id")).alias("bar_buy"))
    )
    by_days = daily_signals.crossover_calendar(spark, root).select(
        "name", F.date_sub("result_date", 1).alias("day"), F.col("buy").alias("calendar_buy")
    )
    by_ticks = daily_signals.crossover_snapshot_daily(spark, root).select(
        "name", F.col("result_date").alias("day"), F.col("buy").alias("tick_buy")
    )
    flags = join_on_keys(join_on_keys(by_bars, by_days, ["name"], ["day"]), by_ticks, ["name"], ["day"])
    agree = (F.col("bar_buy") == F.col("calendar_buy")) & (F.col("bar_buy") == F.col("tick_buy"))
    return flags.groupBy("name").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.count_if(F.col(f"{kind}_buy")).alias(f"{kind}_buys") for kind in ("bar", "calendar", "tick")],
        F.count_if(agree).alias("all_agree"),
    )
