"""Exact means and exact 2-decimal rounding.

Spark averages a ``decimal(15,2)`` to 6 decimals and rounding that result again
can move a value that sits just below a half (100/20001 would give 0.01). These
helpers round once, from the exact ratio, in integer arithmetic: the mean of
``S`` hundredths over ``n`` rows, rounded half away from zero, is
``sign(S) * ((2*|S| + n) div (2*n))`` hundredths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def rounded_ratio_cents(numerator_hundredths: Column, count: Column) -> Column:
    """``numerator / count`` (numerator in hundredths) rounded half away from zero,
    returned in units as a double; NULL when ``count`` is 0 or NULL."""
    s = numerator_hundredths.cast(_WIDE)
    n = count.cast(_WIDE)
    a = F.abs(s) * 2 + n
    b = n * 2
    q = ((a - a % b) / b).cast(_WIDE)  # exact: a - a % b is a multiple of b
    signed = F.when(s < 0, -q).otherwise(q)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0))


def rounded_mean(amount_sum: Column, count: Column) -> Column:
    """Mean of a 2-decimal (or integer) column from its exact sum and row count,
    rounded to 2 decimals half away from zero."""
    return rounded_ratio_cents(amount_sum.cast("decimal(38,2)") * 100, count)


def rounded_percent(flag_sum: Column, count: Column) -> Column:
    """100 times the mean of a 0/1 flag, rounded to 2 decimals half away from zero."""
    return rounded_ratio_cents(flag_sum.cast(_WIDE) * 10000, count)


def exact_mean(total: Column, count: Column) -> Column:
    """The exact sum divided by the count as doubles; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
