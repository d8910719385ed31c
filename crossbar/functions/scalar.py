"""Scalar column functions: times, dates, records, lists and report lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from crossbar.functions.exact import SCALE, col, plain_decimal, round_half_up_div

DAY_SECONDS = 86_400


def epoch_to_timestamp(seconds) -> Column:
    """Epoch seconds to a timestamp; independent of the session zone."""
    return F.timestamp_seconds(col(seconds))


def shift_timestamp(ts, days: int = 0, seconds: int = 0) -> Column:
    """``ts`` minus an exact duration, with no calendar or zone arithmetic."""
    return F.timestamp_seconds(F.unix_seconds(col(ts)) - (days * DAY_SECONDS + seconds))


def epoch_day(seconds) -> Column:
    """Whole UTC days since the epoch for epoch seconds."""
    return F.floor(col(seconds) / DAY_SECONDS).cast("long")


def day_to_date(day) -> Column:
    """UTC calendar date of an epoch day number."""
    return F.date_from_unix_date(col(day).cast("int"))


def day_to_timestamp(day) -> Column:
    """UTC midnight of an epoch day number."""
    return F.timestamp_seconds(col(day) * DAY_SECONDS)


def window_end_date(end_ts) -> Column:
    """Calendar date (UTC) of a window end, the day after the last day covered."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(end_ts)) / DAY_SECONDS).cast("int"))


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text) -> Column:
    """Midnight UTC of a ``yyyy-MM-dd`` date; NULL for any other text or an
    impossible date. Never raises, and does not depend on the session zone."""
    text = col(text)
    day = F.try_to_date(text, "yyyy-MM-dd")
    valid = text.rlike(ISO_DATE) & day.isNotNull()
    return F.when(valid, F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS))


def snapshot_record(ma_long, ma_short, buy) -> Column:
    """The nested result record ``{left: {ma50, ma20}, buy}``."""
    return F.struct(
        F.struct(col(ma_long).alias("ma50"), col(ma_short).alias("ma20")).alias("left"),
        col(buy).alias("buy"),
    )


def list_stats(values) -> dict[str, Column]:
    """Length, first, last and exact mean of an array of doubles.

    The mean sums the values as six-place decimals; first, last and mean are
    NULL for an empty list."""
    arr = col(values)
    n = F.size(arr)
    dec = DecimalType(38, SCALE)
    total = F.aggregate(arr, F.lit(0).cast(dec), lambda acc, x: acc + x.cast(DecimalType(18, SCALE)))
    units = (total * F.lit(10**SCALE)).cast("long")
    mean = F.when(n > 0, units.cast("double") / (n.cast("double") * float(10**SCALE)))
    return {
        "n": n,
        "first": F.when(n > 0, F.try_element_at(arr, F.lit(1))),
        "last": F.when(n > 0, F.try_element_at(arr, F.lit(-1))),
        "mean": mean,
    }


def bool_text(b) -> Column:
    return F.when(col(b), F.lit("true")).when(~col(b), F.lit("false"))


def signal_report(date, name, buy) -> Column:
    """``Date: <date>, Name: <name>, Buy: <true|false>``; a NULL name prints as null."""
    return F.concat(
        F.lit("Date: "),
        col(date).cast("string"),
        F.lit(", Name: "),
        F.coalesce(col(name), F.lit("null")),
        F.lit(", Buy: "),
        F.coalesce(bool_text(buy), F.lit("null")),
    )


def means_report(date, sum_short, n_short, sum_long, n_long) -> Column:
    """``date: <d> short_average: <m> long average: <m>``, each mean the exact
    mean rounded half up to six places in plain notation."""
    short = plain_decimal(round_half_up_div(col(sum_short), col(n_short)))
    long_ = plain_decimal(round_half_up_div(col(sum_long), col(n_long)))
    return F.concat(
        F.lit("date: "),
        col(date).cast("string"),
        F.lit(" short_average: "),
        short,
        F.lit(" long average: "),
        long_,
    )
