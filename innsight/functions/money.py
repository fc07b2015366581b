"""Exact money arithmetic.

Amounts are decimals. Ratios such as ADR, occupancy and means are rounded to a
fixed number of places with halves away from zero, computed in integer
arithmetic so that no intermediate rounding can move a half-cent tie: Spark's
decimal division may cut the quotient to six places first, which is not safe
for very large groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions._util import col

MONEY = "decimal(18,2)"
AMOUNT = "decimal(18,6)"


def round_money(c, digits: int = 2) -> Column:
    """Round a decimal to ``digits`` places, halves away from zero, as ``decimal(18, digits)``."""
    return F.round(col(c), digits).cast(f"decimal(18,{digits})")


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def _as_integer(c: Column, scale: int) -> Column:
    """Decimal with at most ``scale`` places, times 10**scale, as an exact integral decimal."""
    return (c.cast("decimal(38,%d)" % scale) * F.lit(10**scale).cast("decimal(38,0)")).cast("decimal(38,0)")


def ratio(num, den, digits: int = 2, num_scale: int = 2, den_scale: int = 0) -> Column:
    """``round(num / den, digits)`` exactly, halves away from zero.

    ``num`` may have up to ``num_scale`` decimal places and ``den`` up to
    ``den_scale``. Returns NULL when ``den`` is 0 or either side is NULL; use
    ``ratio_or_zero`` for the KPI convention.
    """
    n = _as_integer(col(num), num_scale)
    d = _as_integer(col(den), den_scale)
    top = F.abs(n) * F.lit(2 * 10 ** (den_scale + digits)).cast("decimal(38,0)") + F.abs(d) * F.lit(
        10**num_scale
    ).cast("decimal(38,0)")
    bottom = F.abs(d) * F.lit(2 * 10**num_scale).cast("decimal(38,0)")
    units = _int_div(top, bottom)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -units).otherwise(units)
    result = (signed.cast("decimal(38,0)") / F.lit(10**digits).cast("decimal(38,0)")).cast(f"decimal(18,{digits})")
    return F.when(d != 0, result)


def ratio_or_zero(num, den, digits: int = 2, num_scale: int = 2, den_scale: int = 0) -> Column:
    """``ratio`` when the denominator is positive, else 0."""
    return F.when(col(den) > 0, ratio(num, den, digits, num_scale, den_scale)).otherwise(
        F.lit(0).cast(f"decimal(18,{digits})")
    )


def per_unit(amount, count) -> Column:
    """``ratio`` of a ``decimal(18,2)`` amount and a whole number of units when there are any, else 0.

    With these types the quotient keeps 22 places, too many for its rounding to
    make or move a half-cent tie, so plain division is exact and needs fewer steps.
    """
    units = col(count).cast("decimal(19,0)")
    return F.when(units > 0, F.round(col(amount).cast(MONEY) / units, 2).cast(MONEY)).otherwise(zero_money())


def mean(c, digits: int = 2, num_scale: int = 2) -> Column:
    """Exactly rounded mean of a decimal column (an aggregate)."""
    return ratio(F.sum(col(c)), F.count(col(c)), digits, num_scale, 0)


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral division of two integral decimals (truncates toward zero)."""
    return F.call_function("div", a, b)
