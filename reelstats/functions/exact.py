"""Exact integer rounding for report figures.

Averages and percentages are rounded half away from zero from exact integer
sums and counts.  Floating point would misround ties (23 of 160 is 14.375 %,
which a double stores just below the tie) and decimal division rounds twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integral division of BIGINTs (SQL ``a div b``), truncating toward zero."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero, as BIGINT.

    The denominator must be positive; NULL in either gives NULL.
    """
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    magnitude = int_div(F.abs(num) * 2 + den, den * 2)
    return F.signum(num).cast("bigint") * magnitude


def mean_whole(total: Column, count: Column) -> Column:
    """Mean rounded to a whole number as DECIMAL(10,0); NULL when count is 0."""
    return F.when(count > 0, round_half_away(total, count)).cast("decimal(10,0)")


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole to two places as DECIMAL(5,2); 0.00 when whole is 0."""
    hundredths = round_half_away(part.cast("bigint") * 10000, whole)
    value = hundredths.cast("decimal(12,0)") * F.lit(0.01).cast("decimal(3,2)")
    return F.when(whole != 0, value).otherwise(F.lit(0)).cast("decimal(5,2)")
