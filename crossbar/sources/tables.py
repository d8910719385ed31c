"""Reading the bar tables.

Tables are Parquet, one folder or file per table under a data root. Readers
select only the columns a job needs, so Spark prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossbar.config import use_utc

# Column layout of each bar table, in storage order.
TICK_COLUMNS = ["bar_id", "name", "tick", "open", "high", "low", "close", "volume", "batch"]
DAILY_COLUMNS = ["row_id", "name", "date", "open", "high", "low", "close", "volume", "batch"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; the session zone is set to UTC first."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def bar_ticks(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Intraday bars on a tick clock: ``bar_id, name, tick, open, high, low, close, volume, batch``."""
    return read_table(spark, root, "bar_ticks", columns)


def daily_ohlc(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """End-of-day bars with epoch-second dates: ``row_id, name, date, ...``."""
    return read_table(spark, root, "daily_ohlc", columns)


def bar_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of bar files: ``file_name, line_no, line``."""
    return read_table(spark, root, "bar_csv_lines")


def bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of bar files: ``file_name, arrived_at, feed``."""
    return read_table(spark, root, "bar_files")


def tickers(spark: SparkSession, root: str) -> DataFrame:
    """The fixed ticker list: ``name, title``."""
    return read_table(spark, root, "tickers")
