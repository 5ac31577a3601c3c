"""Money expressions.

Money is exact: ``decimal(15,2)`` per line and ``decimal(38,2)`` for sums, so
totals never depend on row order. The cold tier stores doubles; they are
conformed to cents before they meet decimal data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpoint.schema import MONEY, SUM_MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(col: Column | str) -> Column:
    """Cast to line money, ``decimal(15,2)``, rounding half up."""
    return _col(col).cast(MONEY)


def conform_money(col: Column | str) -> Column:
    """Cold-tier double to ``decimal(15,2)``: nearest cent, half away from zero.

    Equal to ``cast(x as decimal(15,2))`` for every double. A decimal cast of a
    double goes through its text form, which is slow on the largest table, so
    the common case is computed in floating point: ``x * 100`` rounded half
    away from zero. That can only differ from the cast when ``x * 100`` lies
    within a few units in the last place of a half cent (or is too large to be
    exact); those rows, and only those, take the cast. NaN and infinities are
    not amounts and become null, like a missing amount; so does an amount too large
    for the column.
    """
    x = _col(col)
    cents = x * F.lit(100.0)
    magnitude = F.abs(cents)
    whole = F.floor(magnitude)
    near_half = F.abs(magnitude - whole - F.lit(0.5)) <= magnitude * F.lit(1e-15) + F.lit(1e-9)
    rounded = (F.signum(x) * F.floor(magnitude + F.lit(0.5))).cast("long")
    fast = (rounded.cast("decimal(17,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(MONEY)
    not_amount = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return (
        F.when(not_amount, F.lit(None).cast(MONEY))
        .when(near_half | (F.abs(x) >= F.lit(1e12)), x.try_cast(MONEY))
        .otherwise(fast)
    )


def sum_money(col: Column | str) -> Column:
    """Exact money sum as ``decimal(38,2)``; null when nothing is summed."""
    return F.sum(_col(col)).cast(SUM_MONEY)


def mean_rounded_half_even(total: Column | str, count: Column | str) -> Column:
    """Exact mean of money ``total / count`` rounded to a whole number, ties to even.

    Computed in integer cents so an exact half is detected exactly; null when
    ``count`` is zero or null. Returned as a double.
    """
    cents = (_col(total) * 100).cast("decimal(38,0)")
    divisor = (_col(count) * 100).cast("decimal(38,0)")
    truncated = F.when(divisor > 0, F.floor(cents / divisor))
    # floor(cents / divisor) can be off by one when the decimal quotient was
    # rounded at its last digit; correct it with the exact remainder.
    rem = cents - truncated * divisor
    floor_q = (
        F.when(rem < 0, truncated - 1).when(rem >= divisor, truncated + 1).otherwise(truncated)
    )
    exact_rem = cents - floor_q * divisor
    twice = exact_rem * 2
    rounded = (
        F.when(twice > divisor, floor_q + 1)
        .when((twice == divisor) & (F.pmod(floor_q, F.lit(2)) != 0), floor_q + 1)
        .otherwise(floor_q)
    )
    return F.when(divisor > 0, rounded.cast("double"))
