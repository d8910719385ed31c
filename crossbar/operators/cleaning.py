"""One usable bar per name and time out of raw deliveries.

A name loses its outer spaces and its letters a-z become upper case. A row without a
name or without a finite close is invalid. Of the valid rows of a name and time the one
delivered last stands: the highest batch, then the highest row id.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossbar.functions.exact import col, is_finite

BAR, INVALID, REPLACED = "bar", "invalid", "replaced"


def clean_name(name) -> Column:
    """The name without outer spaces and with a-z in upper case; NULL when nothing is left."""
    upper = F.translate(F.trim(col(name)), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(upper != "", upper)


def is_valid(name="name", value="close") -> Column:
    return clean_name(name).isNotNull() & F.coalesce(is_finite(value), F.lit(False))


def judge_deliveries(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Every row with its ``status``: ``bar`` for standing rows, which get their cleaned
    name, else ``invalid`` or ``replaced``, unchanged.

    One shuffle by name and time. Invalid rows form groups of their own, so that no
    number of rows without a name meets in one task."""
    name = F.when(is_valid(), clean_name("name"))
    alone = F.when(~is_valid(), F.col("row_id"))
    last_first = Window.partitionBy(name, "date", alone).orderBy(F.col("batch").desc(), F.col("row_id").desc())
    ranked = df.withColumn("_place", F.row_number().over(last_first))
    status = F.when(~is_valid(), INVALID).when(F.col("_place") == 1, BAR).otherwise(REPLACED)
    ranked = ranked.withColumn(status_col, status).drop("_place")
    return ranked.withColumn("name", F.when(F.col(status_col) == BAR, clean_name("name")).otherwise(F.col("name")))


def standing_bars(df: DataFrame, columns: Sequence[str] = ("close",)) -> DataFrame:
    """``name, date`` and ``columns`` of the standing rows only. Rows are combined before
    they are shuffled, and only the named columns are read."""
    latest = F.max_by(F.struct(*columns), F.struct("batch", "row_id")).alias("_bar")
    valid = df.where(is_valid()).withColumn("name", clean_name("name"))
    return valid.groupBy("name", "date").agg(latest).select("name", "date", "_bar.*")
