"""Jobs over ``daily_ohlc``: end-of-day bars with epoch-second dates (UTC).

Calendar jobs use 50-day windows sliding by one day and aligned to UTC
midnight; the window ending at midnight ``E`` covers ``[E - 50 days, E)`` and its
recent part ``(E - 21 days, E)``. Rows with a NULL, NaN or infinite close are
dropped before windowing; copies and corrections count as extra bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossbar.config import scratch_dir, shuffle_partitions
from crossbar.functions import scalar
from crossbar.functions.exact import exceeds, ieee_greater, is_finite, mean_of, to_units
from crossbar.operators import calendar, intervals, moving, udfs
from crossbar.operators.keyed import join_on_keys
from crossbar.sources import sinks
from crossbar.sources.csv_files import read_bar_csv, write_bar_csv
from crossbar.sources.tables import DAILY_COLUMNS, daily_ohlc

KEYS = ["name"]
SHORT_DAYS, LONG_DAYS = 20, 50
CALENDAR_COLUMNS = ["name", "result_date", "ma_short", "ma_long", "buy"]
# Cut-off of the recent-bars filter: 2025-07-01 00:00:00 UTC.
RECENT_CUTOFF = 1_751_328_000


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return daily_ohlc(spark, root, ["row_id", "name", "date", "close"])


def calendar_signals(bars: DataFrame, short_bound: str = calendar.OPEN) -> DataFrame:
    """Per-name 20/50-day calendar crossover over any frame with name, date, close."""
    return calendar.calendar_crossover(
        bars, KEYS, "date", "close", long_days=LONG_DAYS, short_days=SHORT_DAYS, short_bound=short_bound
    ).select(*CALENDAR_COLUMNS)


def crossover_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per name and UTC day: mean close of the previous 20 and 50 days, and the flag."""
    return calendar_signals(_bars(spark, root))


def crossover_calendar_closed(spark: SparkSession, root: str) -> DataFrame:
    """The calendar crossover with the recent part closed: the last 20 whole days."""
    return calendar_signals(_bars(spark, root), calendar.CLOSED)


def sorted_signals(bars: DataFrame) -> DataFrame:
    return calendar_signals(bars).orderBy(F.col("result_date").asc(), F.col("name").asc_nulls_first())


def sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar crossover ordered by result date, then name (NULL first)."""
    return sorted_signals(_bars(spark, root))


def console_sink(spark: SparkSession, root: str) -> DataFrame:
    """Print the first 600 calendar crossover rows in date order, and return them."""
    return sinks.show_rows(sorted_signals(_bars(spark, root)), 600)


def head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first 600 daily bars by ``(date, row_id)``, all columns."""
    return daily_ohlc(spark, root, DAILY_COLUMNS).orderBy("date", "row_id").limit(600)


def crossover_snapshot_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the snapshot crossover with a one-day tick: means of bars whose
    day lies in the last 20 and the last 50 days up to and including day T."""
    bars = _bars(spark, root).withColumn("day", scalar.epoch_day("date"))
    s = intervals.snapshot_crossover(bars, KEYS, "day", "close", short=SHORT_DAYS, long=LONG_DAYS)
    return s.select("name", scalar.day_to_date("day").alias("result_date"), "ma_short", "ma_long", "buy")


def hopping_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per name, mean close and bar count of every 50-day window sliding by a day."""
    return calendar.hopping_means(_bars(spark, root), KEYS, "date", "close", days=LONG_DAYS)


def window_end_date(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty 50-day window per name, with its end and the end's date."""
    h = calendar.hopping_means(_bars(spark, root), KEYS, "date", "close", days=LONG_DAYS)
    return h.select("name", "window_end", scalar.window_end_date("window_end").alias("result_date"))


def subwindow_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per name and 50-day window, the mean close of its recent part (after the
    end minus 21 days), NULL when that part is empty."""
    sums = calendar.calendar_sums(_bars(spark, root), KEYS, "date", "close", long_days=LONG_DAYS, short_days=SHORT_DAYS)
    return sums.select(
        "name",
        scalar.day_to_timestamp("end_day").alias("window_end"),
        mean_of("short_units", "short_n").alias("ma_short"),
    )


def collected_windows(bars: DataFrame) -> DataFrame:
    """Per name and 50-day window: the window's bars as a sorted list of (date, close)."""
    return calendar.hopping_lists(bars.where(is_finite("close")), KEYS, "date", ["date", "close"], days=LONG_DAYS)


def window_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per name and 50-day window, all its bars as a sorted list of (date, close)."""
    return collected_windows(_bars(spark, root))


def time_window_udf(spark: SparkSession, root: str) -> DataFrame:
    """A user function over each 50-day window's rows: here the recent-part mean."""
    fn = udfs.window_udf(udfs.recent_mean)
    w = collected_windows(_bars(spark, root))
    return w.select("name", "window_end", fn(F.col("bars"), F.col("window_end")).alias("value"))


def array_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per 50-day window: size, first, last and exact mean of its recent closes."""
    w = collected_windows(_bars(spark, root))
    recent = F.transform(calendar.recent_part(F.col("bars"), F.col("window_end")), lambda b: b["close"])
    stats = scalar.list_stats(recent)
    return w.select(
        "name",
        "window_end",
        stats["n"].alias("n"),
        stats["first"].alias("first_close"),
        stats["last"].alias("last_close"),
        stats["mean"].alias("mean_close"),
    )


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's epoch-second date as a timestamp."""
    return daily_ohlc(spark, root, ["row_id", "date"]).select("row_id", scalar.epoch_to_timestamp("date").alias("ts"))


def shift_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's time and that time minus exactly 21 days."""
    ts = scalar.epoch_to_timestamp("date")
    return daily_ohlc(spark, root, ["row_id", "date"]).select(
        "row_id", ts.alias("ts"), scalar.shift_timestamp(ts, days=21).alias("cutoff")
    )


def filter_recent(spark: SparkSession, root: str) -> DataFrame:
    """The bars strictly after 2025-07-01 00:00 UTC, all columns unchanged."""
    return daily_ohlc(spark, root, DAILY_COLUMNS).where(F.col("date") > RECENT_CUTOFF)


def buy_signal(spark: SparkSession, root: str) -> DataFrame:
    """Per bar, whether the close is strictly above the open (NaN compares false)."""
    return daily_ohlc(spark, root, ["row_id", "name", "open", "close"]).select(
        "row_id", "name", ieee_greater("close", "open").alias("buy")
    )


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily bars as CSV files with a header, then read them back."""
    out = scratch_dir(spark, "csv_sink")
    write_bar_csv(daily_ohlc(spark, root), out)
    return read_bar_csv(spark, out)


def row_signals(bars: DataFrame) -> DataFrame:
    """Per-name 20/50-bar crossover over daily bars ordered by (date, row_id)."""
    return moving.row_crossover(bars, KEYS, ["date", "row_id"], "close", SHORT_DAYS, LONG_DAYS)


def daily_row_crossover(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the 20/50-bar crossover over daily bars ordered by (date, row_id)."""
    return row_signals(_bars(spark, root)).select("row_id", "name", "date", "ma_short", "ma_long", "buy")


def daily_signals_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compute the per-name 20/50-bar crossover over daily bars and write it as
    a Parquet signal table; the table is returned as read back."""
    out = out or scratch_dir(spark, "daily_signals")
    signals = daily_row_crossover(spark, root)
    signals.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def calendar_changes(bars: DataFrame, delivery: str = "batch") -> DataFrame:
    """For every delivery, the calendar crossover rows it creates or changes,
    valued over all bars delivered up to and including it.

    A delivered bar on day ``d`` changes the windows ending on days
    ``d + 1 .. d + 50``. Bars are summed per name, day, midnight flag and
    delivery; each affected window's sums are then accumulated over deliveries
    in order, giving one row per (window, delivery that touched it)."""
    finite = bars.where(is_finite("close") & F.col("date").isNotNull())
    day = scalar.epoch_day("date")
    midnight = F.col("date") == day * scalar.DAY_SECONDS
    panes = (
        finite.select(*KEYS, day.alias("day"), midnight.alias("at_midnight"), delivery, to_units("close").alias("_u"))
        .groupBy(*KEYS, "day", "at_midnight", delivery)
        .agg(F.sum("_u").alias("units"), F.count(F.lit(1)).alias("n"))
    )
    # Windows that end within the same 100 days are summed in one task: panes go there, not their copies.
    block = F.array_distinct(F.array(F.floor((F.col("day") + 1) / 100), F.floor((F.col("day") + LONG_DAYS) / 100)))
    placed = panes.withColumn("_block", F.explode(block)).repartition(shuffle_partitions(bars.sparkSession), *KEYS, "_block")
    ends = F.sequence(F.greatest(F.col("day") + 1, F.col("_block") * 100), F.least(F.col("day") + LONG_DAYS, F.col("_block") * 100 + 99))
    touched = placed.withColumn("end_day", F.explode(ends)).withColumn("_k", F.col("end_day") - F.col("day"))
    in_short = (F.col("_k") <= SHORT_DAYS) | ((F.col("_k") == SHORT_DAYS + 1) & ~F.col("at_midnight"))
    per_delivery = touched.groupBy(*KEYS, "_block", "end_day", delivery).agg(
        F.sum("units").alias("long_units"),
        F.sum("n").alias("long_n"),
        F.sum(F.when(in_short, F.col("units")).otherwise(0)).alias("short_units"),
        F.sum(F.when(in_short, F.col("n")).otherwise(0)).alias("short_n"),
    )
    upto = Window.partitionBy(*KEYS, "_block", "end_day").orderBy(delivery).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_delivery.select(
        *KEYS, "end_day", delivery, *[F.sum(c).over(upto).alias(c) for c in ("long_units", "long_n", "short_units", "short_n")]
    )
    return cum.select(
        *KEYS,
        scalar.day_to_date("end_day").alias("result_date"),
        mean_of("short_units", "short_n").alias("ma_short"),
        mean_of("long_units", "long_n").alias("ma_long"),
        exceeds("short_units", "short_n", "long_units", "long_n").alias("buy"),
        F.col(delivery).alias("_version"),
    )


def delivery_changes(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """The calendar crossover rows one new delivery creates or changes.

    ``history`` holds every bar delivered so far, the new delivery included. A
    bar on day ``d`` changes the windows ending on days ``d + 1 .. d + 50``; only
    those windows, of the delivery's names, are recomputed, over ``history``."""
    finite = delivery.where(is_finite("close") & F.col("date").isNotNull())
    touched = finite.select(
        "name", F.explode(F.sequence(scalar.epoch_day("date") + 1, scalar.epoch_day("date") + LONG_DAYS)).alias("end_day")
    ).distinct().select("name", scalar.day_to_date("end_day").alias("result_date"))
    names = finite.select("name").distinct()
    recomputed = calendar_signals(join_on_keys(history, names, ["name"], how="left_semi"))
    return join_on_keys(recomputed, touched, ["name"], ["result_date"], how="left_semi")


def apply_delivery(table: sinks.UpsertTable, history: DataFrame, delivery: DataFrame, version: int) -> None:
    """Upsert the rows a delivery changes into the signal table as ``version``;
    applying the same delivery again leaves the table unchanged."""
    table.merge(delivery_changes(history, delivery), version)


def calendar_signal_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep a daily signal table current by upserting, delivery by delivery, the
    calendar crossover rows each delivery changes; return the final table."""
    table = sinks.UpsertTable(spark, out or scratch_dir(spark, "calendar_signals"), ["name", "result_date"])
    changes = calendar_changes(daily_ohlc(spark, root, ["name", "date", "close", "batch"]))
    table.merge_versions(changes)
    return table.read().select(*CALENDAR_COLUMNS)
