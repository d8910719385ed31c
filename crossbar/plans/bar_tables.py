"""Jobs that turn raw deliveries into tables of usable bars and report what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossbar.config import checkpoint_root, scratch_dir
from crossbar.functions import scalar
from crossbar.functions.exact import is_finite
from crossbar.operators import cleaning
from crossbar.sources.tables import bar_ticks, daily_ohlc

PRICES = ["open", "high", "low", "close"]


def clean_daily_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one bar per cleaned name and time, and every other row with its reason; return the bars.

    One pass writes both tables under ``out``: bars in ``status=bar``, the rows set aside in
    ``status=invalid`` and ``status=replaced``."""
    out = out or scratch_dir(spark, "clean_bars")
    cleaning.judge_deliveries(daily_ohlc(spark, root)).write.partitionBy("status").parquet(out)
    return spark.read.parquet(out).where(F.col("status") == cleaning.BAR).drop("status")


def hourly_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write a table of hourly bars per name, re-delivered bars counted once, and return it.

    Bars are sent to their name and hour once; copies are removed and hours are summed there."""
    out = out or scratch_dir(spark, "hourly_bars")
    hour = F.floor(F.col("tick") / 3600).cast("long")
    rows = bar_ticks(spark, root).drop("batch").where(is_finite("close")).withColumn("hour", hour).repartition("name", "hour")
    bars = rows.groupBy(*[c for c in rows.columns if c != "bar_id"]).agg(F.min("bar_id").alias("bar_id"))
    place = F.struct("tick", "bar_id")
    finite = [F.when(is_finite(c), F.col(c)) for c in PRICES]
    hours = bars.groupBy("name", "hour").agg(
        F.min_by("open", F.when(is_finite("open"), place)).alias("open"),
        F.max(F.greatest(*finite)).alias("high"),
        F.min(F.least(*finite)).alias("low"),
        F.max_by("close", place).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
    )
    hours.write.parquet(out)
    return spark.read.parquet(out)


def missing_bars(spark: SparkSession, root: str) -> DataFrame:
    """Runs of trading days on which a name lacks a usable bar between two days on which it has one.

    A trading day is one on which any name has a bar. ``unusable`` counts the invalid rows delivered
    for the name on the run's trading days."""
    checkpoint_root(spark)
    raw = daily_ohlc(spark, root, ["row_id", "name", "date", "close", "batch"]).withColumn("day", scalar.epoch_day("date"))
    present = raw.where(cleaning.is_valid()).select(cleaning.clean_name("name").alias("name"), "day").distinct()
    # One row per trading day: thousands, however many names there are.
    days = present.select("day").distinct().withColumn("no", F.row_number().over(Window.orderBy("day"))).checkpoint()
    numbered = present.join(F.broadcast(days), "day")
    after = F.lead("no").over(Window.partitionBy("name").orderBy("no"))
    gaps = numbered.withColumn("_next", after).where(F.col("_next") > F.col("no") + 1)
    runs = gaps.select("name", (F.col("no") + 1).alias("_from"), (F.col("_next") - 1).alias("_to"))
    unusable = (
        raw.where(~cleaning.is_valid())
        .select(cleaning.clean_name("name").alias("_name"), "day")
        .where("_name is not null")
        .join(F.broadcast(days), "day")
        .groupBy("_name", "no")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    inside = (F.col("name") == F.col("_name")) & F.col("no").between(F.col("_from"), F.col("_to"))
    found = runs.join(unusable, inside, "left").groupBy("name", "_from", "_to").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("unusable"))
    first = days.select(F.col("no").alias("_from"), scalar.day_to_date("day").alias("first_day"))
    last = days.select(F.col("no").alias("_to"), scalar.day_to_date("day").alias("last_day"))
    return (
        found.join(F.broadcast(first), "_from")
        .join(F.broadcast(last), "_to")
        .select("name", "first_day", "last_day", (F.col("_to") - F.col("_from") + 1).cast("long").alias("days"), "unusable")
    )
