"""Exact arithmetic on prices.

Averages of doubles drift: fifty closes of 0.1 give a 20-bar mean above the
50-bar mean. Prices are therefore summed as whole numbers of micro-units
(``close`` as a decimal with six places), comparisons are made on those exact
sums, and a double mean is produced only for display, by one correctly rounded
division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept from each price; closes in the bar tables carry at most two.
SCALE = 6


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-NULL, non-NaN, non-infinite double."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def to_units(c, scale: int = SCALE) -> Column:
    """The price as a whole number of ``10**-scale`` units (half-up rounding)."""
    return (col(c).cast(DecimalType(18, scale)) * F.lit(10**scale)).cast("long")


def mean_of(units_sum, n, scale: int = SCALE) -> Column:
    """Exact mean ``units_sum / n`` as the nearest double; NULL when ``n`` is 0 or NULL."""
    n = col(n)
    return F.when(
        n > 0, col(units_sum).cast("double") / (n.cast("double") * float(10**scale))
    )


def exceeds(sum_a, n_a, sum_b, n_b) -> Column:
    """``mean_a > mean_b`` decided exactly: ``sum_a * n_b > sum_b * n_a``.

    NULL when either side is empty, false on a tie.
    """
    big = DecimalType(38, 0)
    return F.when(
        (col(n_a) > 0) & (col(n_b) > 0),
        col(sum_a).cast(big) * col(n_b) > col(sum_b).cast(big) * col(n_a),
    )


def ieee_greater(a, b) -> Column:
    """``a > b`` as IEEE floating point orders it: NaN on either side gives false.

    Spark orders NaN above every number; a price comparison should not.
    """
    a, b = col(a), col(b)
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.isnan(a) & ~F.isnan(b) & (a > b)
    )


def plain_decimal(units, scale: int = SCALE) -> Column:
    """Render a whole number of units as plain decimal text, trailing zeros dropped
    but one digit kept after the point: 64500000 -> '64.5', 62000000 -> '62.0'."""
    text = (col(units).cast(DecimalType(38, 0)) / F.lit(10**scale)).cast(
        DecimalType(38, scale)
    ).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", ".0")


def round_half_up_div(num, den) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    ``den`` must be positive. Works on longs through an exactly divisible decimal
    quotient, so no double rounding creeps in.
    """
    num, den = col(num), col(den)
    x = F.abs(num) * 2 + den
    y = den * 2
    whole = ((x - F.pmod(x, y)).cast(DecimalType(38, 0)) / y).cast("long")
    return F.signum(num).cast("long") * whole
