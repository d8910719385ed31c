"""User functions over windows, run as Arrow-batched pandas UDFs.

The built-in operators cover the shipped signals; these entry points let a user
apply their own Python function to each window's rows. Each call receives one
Arrow batch of windows, never a whole series or table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from crossbar.functions.scalar import DAY_SECONDS

# Functions defined here run in Python workers; ship them by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def per_key(df: DataFrame, keys: Sequence[str], query: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """Run a one-series query separately on each key's rows.

    ``query(df, keys)`` is written for one series and takes the key columns as
    its partitioning, so no group sees another's rows and no group has to fit
    in one task. The result must carry the key columns."""
    out = query(df, list(keys))
    missing = [k for k in keys if k not in out.columns]
    if missing:
        raise ValueError(f"per-key query dropped key columns {missing}")
    return out


def per_key_pandas(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a pandas function on each key's rows (``groupBy(keys).applyInPandas``).
    Only for keys whose rows are known to fit one task."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def window_udf(fn: Callable[[np.ndarray, np.ndarray, int], float | None]) -> Callable[..., Column]:
    """Wrap ``fn(dates, closes, window_end_seconds) -> float | None`` as a
    vectorised UDF over ``(array<long>, array<double>, long)`` columns."""

    @pandas_udf("double")
    def apply(dates: pd.Series, closes: pd.Series, ends: pd.Series) -> pd.Series:
        out = [fn(np.asarray(d, dtype="int64"), np.asarray(c, dtype="float64"), int(e)) for d, c, e in zip(dates, closes, ends)]
        return pd.Series(out, dtype="float64")

    def call(bars: Column, end: Column) -> Column:
        return apply(F.transform(bars, lambda b: b["date"]), F.transform(bars, lambda b: b["close"]), F.unix_seconds(end))

    return call


def recent_mean(dates: np.ndarray, closes: np.ndarray, end: int, cutoff_days: int = 21) -> float | None:
    """Mean close of the rows strictly after ``end - cutoff_days``; None if none."""
    recent = closes[dates > end - cutoff_days * DAY_SECONDS]
    return math.fsum(recent) / len(recent) if len(recent) else None


def array_udf(fn: Callable[[np.ndarray], float | None]) -> Callable[[Column], Column]:
    """Wrap ``fn(values) -> float | None`` as a vectorised UDF over ``array<double>``."""

    @pandas_udf("double")
    def apply(values: pd.Series) -> pd.Series:
        return pd.Series([fn(np.asarray(v, dtype="float64")) for v in values], dtype="float64")

    return apply


def arithmetic_mean(values: np.ndarray) -> float | None:
    return math.fsum(values) / len(values) if len(values) else None
