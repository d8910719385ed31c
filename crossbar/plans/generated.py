"""Jobs that generate random bars for the listed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossbar.config import scratch_dir
from crossbar.sources.csv_files import read_bar_csv, write_bar_csv
from crossbar.sources.synthetic import synthetic_bars as generate
from crossbar.sources.tables import tickers

BARS_PER_NAME = 25_000
SEED = 42
COLUMNS = ["name", "date", "open", "high", "low", "close", "volume"]


def synthetic_bars(spark: SparkSession, root: str) -> DataFrame:
    """25,000 random bars per listed ticker, dates 0 .. 24,999."""
    return generate(tickers(spark, root).select("name"), BARS_PER_NAME, seed=SEED).select(*COLUMNS)


def generate_bar_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Generate the random bars, write them as CSV files with a header, read them back."""
    out = out or scratch_dir(spark, "generated_bars")
    write_bar_csv(generate(tickers(spark, root).select("name"), BARS_PER_NAME, seed=SEED), out)
    return read_bar_csv(spark, out).select(*COLUMNS)
