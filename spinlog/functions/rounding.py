"""Rounding half away from zero, exact for ratios of integers.

``F.round`` on a double rounds the double's shortest decimal form, which is
not always the exact value of the ratio it came from. Percentages and means of
counts are therefore rounded in integer arithmetic: the result is the nearest
double to the exactly rounded rational.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(num: Column, den: Column, digits: int = 0) -> Column:
    """round(num / den, digits), half away from zero, for integer num and den > 0.

    Null when den is 0 or either side is null.
    """
    scale = 10 ** digits
    n = num.cast("long") * F.lit(2 * scale)
    d = den.cast("long")
    mag = F.abs(n) + d
    whole = (mag - F.pmod(mag, d * 2)) / (d * 2)
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed / F.lit(float(scale)))


def round_half_away(x: Column, digits: int = 0) -> Column:
    """round(x, digits) half away from zero for a double, as Spark rounds decimals."""
    return F.round(x, digits)
