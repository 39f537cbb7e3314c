"""Money arithmetic.

Amounts stay decimal end to end.  A rouble amount is ``Amount * Rate`` at full
precision (``decimal(31,6)``); sums are exact and are rounded half-up to two
decimals once, by the cast to :data:`MONEY`.  With ANSI mode on, a sum that
does not fit raises instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(28, 2)
RATE = DecimalType(12, 4)
EXACT_RUB = DecimalType(31, 6)


def to_money(value: Column) -> Column:
    """Round half-up to two decimals."""
    return value.cast(MONEY)


def money_sum(amount: Column, condition: Column | None = None) -> Column:
    """Exact sum of ``amount`` over rows meeting ``condition``, rounded once; 0 if none."""
    term = amount if condition is None else F.when(condition, amount)
    return F.coalesce(F.sum(term), F.lit(0)).cast(MONEY)


def rouble_amount(amount: Column, rate: Column) -> Column:
    """Amount in roubles, exact (``decimal(31,6)``), not rounded per row."""
    return (amount.cast("decimal(18,2)") * rate.cast(RATE)).cast(EXACT_RUB)
