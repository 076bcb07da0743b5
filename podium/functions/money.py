"""Money is decimal up to the last ratio; ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(14,2)"
CENT_SUM = "decimal(24,2)"
CENT_DIFF = "decimal(25,2)"


def to_cents(col: Column) -> Column:
    """Round a double or decimal half-up to cents as ``decimal(14,2)``; overflow gives NULL."""
    return col.try_cast(CENTS)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def even_share(prize: Column, slots: Column) -> Column:
    """One slot's share of a prize, computed in decimal and rounded half-up to cents.

    100 over 3 slots pays 33.33 each.
    """
    exact = prize.try_cast("decimal(20,6)") / slots.cast("decimal(10,0)")
    return F.round(exact, 2).try_cast(CENTS)
