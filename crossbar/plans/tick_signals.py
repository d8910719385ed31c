"""Jobs over ``bar_ticks``: intraday bars on a one-second tick clock.

Each job takes the Spark session and the folder holding the tables and returns
its result as a DataFrame. Series are per ``name`` (exact text, NULL being a
series of its own) ordered by ``(tick, bar_id)``, or the whole table as one
series. Signals compare the mean close of the last 20 and the last 50 bars (or
ticks); rows with a NULL, NaN or infinite close are dropped before windowing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossbar.config import scratch_dir
from crossbar.functions import scalar
from crossbar.functions.exact import exceeds, ieee_greater, mean_of, to_units
from crossbar.operators import disorder, intervals, moving, rows, udfs
from crossbar.sources import sinks
from crossbar.sources.tables import bar_ticks

KEYS = ["name"]
ORDER = ["tick", "bar_id"]
SHORT, LONG = 20, 50
SIGNAL_COLUMNS = ["bar_id", "name", "tick", "ma_short", "ma_long", "buy"]


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return bar_ticks(spark, root, ["bar_id", "name", "tick", "close"])


def keyed_signals(bars: DataFrame, *, keep_sums: bool = False) -> DataFrame:
    """Per-name 20/50-bar crossover over any frame with bar_id, name, tick, close."""
    return moving.row_crossover(bars, KEYS, ORDER, "close", SHORT, LONG, keep_sums=keep_sums)


def global_signals(bars: DataFrame, *, keep_sums: bool = False) -> DataFrame:
    """20/50-bar crossover over all bars as one series, names ignored."""
    return moving.row_crossover(bars.drop("name"), [], ORDER, "close", SHORT, LONG, keep_sums=keep_sums)


def crossover_rows_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Per name, flag each bar whose last-20 mean close exceeds its last-50 mean."""
    return keyed_signals(_bars(spark, root)).select(*SIGNAL_COLUMNS)


def crossover_rows_global(spark: SparkSession, root: str) -> DataFrame:
    """Over all bars as one series, flag bars whose last-20 mean exceeds the last-50 mean."""
    return global_signals(_bars(spark, root)).select("bar_id", "tick", "ma_short", "ma_long", "buy")


def sma_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the mean close of the last 20 bars, full windows only."""
    return moving.sma_rows(_bars(spark, root), KEYS, ORDER, "close", SHORT).select("bar_id", "name", "tick", "ma")


def sma_rows_global(spark: SparkSession, root: str) -> DataFrame:
    """Over all bars as one series, the mean close of the last 50 bars."""
    bars = _bars(spark, root).drop("name")
    return moving.sma_rows(bars, [], ORDER, "close", LONG).select("bar_id", "tick", "ma")


def sma_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the 20- and 50-bar means from one window pass, from the 50th bar."""
    out = moving.sma_aligned(_bars(spark, root), KEYS, ORDER, "close", [SHORT, LONG])
    return out.select("bar_id", "name", "tick", "ma_20", "ma_50")


def _one_series_crossover(df: DataFrame, keys: list[str]) -> DataFrame:
    """The un-keyed row crossover, written for one series; ``keys`` partitions it."""
    return moving.row_crossover(df, keys, ORDER, "close", SHORT, LONG)


def per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Run the one-series row crossover separately on each name's bars."""
    return udfs.per_key(_bars(spark, root), KEYS, _one_series_crossover).select(*SIGNAL_COLUMNS)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Each per-name row signal as a line: ``Date: <tick>, Name: <name>, Buy: <flag>``."""
    s = keyed_signals(_bars(spark, root))
    return s.select("bar_id", scalar.signal_report("tick", "name", "buy").alias("report"))


def format_means(spark: SparkSession, root: str) -> DataFrame:
    """Each one-series signal as a line with its tick and both means (six places)."""
    s = global_signals(_bars(spark, root), keep_sums=True)
    report = scalar.means_report("tick", "sum_short", F.lit(SHORT), "sum_long", F.lit(LONG))
    return s.select("bar_id", report.alias("report"))


def noop_sink(spark: SparkSession, root: str) -> DataFrame:
    """Compute the one-series crossover in full, discard it, report its row count."""
    seen = sinks.discard(global_signals(_bars(spark, root)), {"rows": F.count(F.lit(1))})
    return spark.createDataFrame([(int(seen["rows"]),)], "rows long")


def callback_sink(spark: SparkSession, root: str) -> DataFrame:
    """Hand every per-name signal to user code, then run the end hook once.

    The user code here answers with the row it received; the result is its answers."""
    ended = []
    signals = keyed_signals(_bars(spark, root)).select(*SIGNAL_COLUMNS)
    received = sinks.deliver(signals, lambda row: row, scratch_dir(spark, "callback_sink"), lambda: ended.append(True))
    if ended != [True]:
        raise RuntimeError("end hook must run exactly once")
    return received


def cache_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read bar_ticks once, keep it, and serve the per-name and one-series
    crossovers from the kept copy; the kept table is returned."""
    kept = bar_ticks(spark, root).persist()
    kept.count()
    branch = kept.select("bar_id", "name", "tick", "close")
    for result in (keyed_signals(branch), global_signals(branch)):
        sinks.discard(result, {"rows": F.count(F.lit(1))})
    return kept


def skip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per name, drop the first 30 bars (long minus short); every row counts."""
    return moving.skip_rows(_bars(spark, root), KEYS, ORDER, LONG - SHORT).select("bar_id", "name", "tick", "close")


def tumble_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per name, pair consecutive bars 1-2, 3-4, ...; an odd last bar gives nothing."""
    runs = moving.tumble_rows(_bars(spark, root), KEYS, ORDER, 2, ["bar_id", "close"])
    return runs.select(
        "name",
        "run",
        F.col("bar_id_1").alias("first_bar_id"),
        F.col("bar_id_2").alias("second_bar_id"),
        F.col("close_1").alias("first_close"),
        F.col("close_2").alias("second_close"),
        ieee_greater("close_1", "close_2").alias("first_greater"),
    )


def _branch_sums(bars: DataFrame) -> DataFrame:
    """20- and 50-bar exact sums per name from one sort and one window pass."""
    return moving.moving_sums(bars, KEYS, ORDER, "close", [SHORT, LONG])


def merge_branches(spark: SparkSession, root: str) -> DataFrame:
    """The 20-bar (branch 0) and 50-bar (branch 1) means merged, ordered by bar then branch."""
    sums = _branch_sums(_bars(spark, root))
    branches = [
        sums.where(F.col(f"full_{n}")).select(
            "name", "bar_id", "tick", mean_of(F.col(f"sum_{n}"), F.lit(n)).alias("ma")
        )
        for n in (SHORT, LONG)
    ]
    merged = moving.merge_branches(branches, KEYS, ORDER)
    return merged.select("name", "bar_id", "tick", F.col("branch").cast("int"), "ma")


def zip_series(spark: SparkSession, root: str) -> DataFrame:
    """Per name, the k-th 20-bar mean paired with the k-th 50-bar mean."""
    bars = _bars(spark, root)
    indexed, _ = rows.dense_index(moving.finite_rows(bars).withColumn("_u", to_units("close")), KEYS + ORDER)
    positioned = rows.series_positions(indexed, KEYS)
    sums = rows.rolling_sums(positioned.drop("_g"), KEYS, ORDER, "_u", [SHORT, LONG])
    first = sums.where(F.col(f"full_{SHORT}")).select(
        "name",
        (F.col("pos") - (SHORT - 2)).alias("pos"),
        "bar_id",
        "tick",
        mean_of(F.col(f"sum_{SHORT}"), F.lit(SHORT)).alias("ma_first"),
    )
    second = sums.where(F.col(f"full_{LONG}")).select(
        "name", (F.col("pos") - (LONG - 2)).alias("pos"), mean_of(F.col(f"sum_{LONG}"), F.lit(LONG)).alias("ma_second")
    )
    return moving.zip_series(first, second, KEYS).select("name", "pos", "bar_id", "tick", "ma_first", "ma_second")


def count_window_udf(spark: SparkSession, root: str) -> DataFrame:
    """Per name, a user function (the mean) over every 50 bars, stepping by 10."""
    mean_udf = udfs.array_udf(udfs.arithmetic_mean)
    out = moving.count_windows(_bars(spark, root), KEYS, ORDER, "close", LONG, 10, mean_udf)
    return out.select("name", "bar_id", "tick", "value")


def crossover_rows_composed(spark: SparkSession, root: str) -> DataFrame:
    """The per-name row crossover built as the two moving means merged in bar
    order (short first at a shared bar), the first 30 merged rows skipped and
    the rest taken in pairs (short, long)."""
    sums = _branch_sums(_bars(spark, root))
    branches = [
        sums.where(F.col(f"full_{n}")).select(
            "name", "tick", "bar_id", F.col(f"sum_{n}").alias("units"), F.lit(n).alias("n")
        )
        for n in (SHORT, LONG)
    ]
    merged = moving.merge_branches(branches, KEYS, ORDER, ordered=False)
    pairs = moving.tumble_rows(
        merged, KEYS, [*ORDER, "branch"], 2, ["tick", "bar_id", "units", "n"], skip=LONG - SHORT
    )
    return pairs.select(
        "name",
        F.col("tick_1").alias("tick"),
        F.col("bar_id_1").alias("bar_id"),
        exceeds("units_1", "n_1", "units_2", "n_2").alias("buy"),
    )


def project_bars(spark: SparkSession, root: str) -> DataFrame:
    """Keep the date (tick), close and name of each bar, keyed by bar_id."""
    return bar_ticks(spark, root, ["bar_id", "tick", "close", "name"]).select(
        "bar_id", F.col("tick").alias("date"), "close", "name"
    )


def event_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Each bar valid for one tick from its tick."""
    bars = bar_ticks(spark, root, ["bar_id", "name", "close", "tick"])
    return intervals.event_lifetime(bars, "tick", 1).select("bar_id", "name", "close", "valid_from", "valid_to")


def hopping_lifetime(spark: SparkSession, root: str) -> DataFrame:
    """Each bar valid for 50 ticks from its tick (hop 1)."""
    bars = bar_ticks(spark, root, ["bar_id", "tick"])
    return intervals.hopping_lifetime(bars, LONG, 1).select("bar_id", "valid_from", "valid_to")


def snapshot_avg(spark: SparkSession, root: str) -> DataFrame:
    """Mean close of the bars valid at each instant (50-tick lifetimes), as
    intervals between change points."""
    return intervals.snapshot_avg(_bars(spark, root), [], LONG).select("valid_from", "valid_to", "n", "mean_close")


def _snapshot_join(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The 50- and 20-tick snapshot sums joined on overlap, and the bin width used."""
    bars = _bars(spark, root)
    width = intervals.step_bin_width(bars, "tick", LONG)
    long_ = intervals.snapshot_sums(bars, [], LONG).select(
        "valid_from", "valid_to", F.col("units").alias("long_units"), F.col("n").alias("long_n")
    )
    short = intervals.snapshot_sums(bars, [], SHORT).select(
        "valid_from", "valid_to", F.col("units").alias("short_units"), F.col("n").alias("short_n")
    )
    return intervals.interval_join(long_, short, bin_width=width), width


def interval_join(spark: SparkSession, root: str) -> DataFrame:
    """The 50-tick and 20-tick snapshot means joined where their intervals overlap."""
    j, _ = _snapshot_join(spark, root)
    return j.select(
        "valid_from",
        "valid_to",
        mean_of("long_units", "long_n").alias("ma_long"),
        mean_of("short_units", "short_n").alias("ma_short"),
    )


def interval_self_join(spark: SparkSession, root: str) -> DataFrame:
    """The joined snapshot intervals with the buy flag attached by joining the
    stream with its own projection."""
    j, width = _snapshot_join(spark, root)
    flagged = intervals.interval_self_join(
        j, {"buy": exceeds("short_units", "short_n", "long_units", "long_n")}, bin_width=width
    )
    return flagged.select(
        "valid_from",
        "valid_to",
        mean_of("long_units", "long_n").alias("ma_long"),
        mean_of("short_units", "short_n").alias("ma_short"),
        "buy",
    )


def snapshot_signals(bars: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Tick snapshot crossover (tick length 1, windows of 20 and 50 ticks)."""
    return intervals.snapshot_crossover(bars, keys or [], "tick", "close", short=SHORT, long=LONG)


def crossover_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """At every tick, the means of bars from the last 20 and 50 ticks, all names together."""
    return snapshot_signals(_bars(spark, root)).select("tick", "ma_short", "ma_long", "buy")


def crossover_snapshot_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Per name, at every tick, the means of its bars from the last 20 and 50 ticks."""
    return snapshot_signals(_bars(spark, root), KEYS).select("name", "tick", "ma_short", "ma_long", "buy")


def struct_fields(spark: SparkSession, root: str) -> DataFrame:
    """The tick snapshot crossover as the nested record ``{left: {ma50, ma20}, buy}``."""
    s = snapshot_signals(_bars(spark, root))
    return s.select("tick", scalar.snapshot_record("ma_long", "ma_short", "buy").alias("result"))


def cached_snapshot_signals(spark: SparkSession, root: str) -> DataFrame:
    """Keep the tick bars, run the snapshot crossover in full, discard its rows
    and report how many rows and buys it produced."""
    kept = _bars(spark, root).persist()
    kept.count()
    seen = sinks.discard(
        snapshot_signals(kept),
        {"rows": F.count(F.lit(1)), "buys": F.count(F.when(F.col("buy"), 1))},
    )
    kept.unpersist()
    return spark.createDataFrame([(int(seen["rows"]), int(seen["buys"]))], "rows long, buys long")


def drop_disorder(spark: SparkSession, root: str) -> DataFrame:
    """Per name, drop bars delivered after a later-ticked bar of that name."""
    bars = bar_ticks(spark, root, ["bar_id", "name", "tick", "batch"])
    return disorder.drop_disorder(bars, KEYS, "tick", "batch").select("bar_id", "name", "tick", "batch")
