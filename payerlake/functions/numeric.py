"""Rounded ratios in exact arithmetic.

Spark's ``/`` on integers returns a double, and decimal division of wide sums
drops scale, so a half-up rounding can go the wrong way once groups hold tens
of millions of rows. These helpers round with integer division instead:
for a >= 0 and b > 0, round_half_up(a / b) = (2a + b) div 2b.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_rounded(numerator: Column, denominator: Column, places: int, target: str) -> Column:
    """numerator / denominator, rounded half up (away from zero) to ``places``.

    Both inputs must be exact numbers (integers or decimals). NULL when the
    denominator is zero or either input is NULL.
    """
    scale = F.lit(Decimal(10) ** places)
    a = numerator * scale
    b = denominator
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    top = F.lit(2) * F.abs(a) + F.abs(b)
    bottom = F.lit(2) * F.abs(b)
    # top - (top mod bottom) is a multiple of bottom, so this division is exact.
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    value = (quotient * sign).cast("decimal(38,0)") / scale
    return F.when(b != 0, value).cast(target)


def percent(count: Column, total: Column, places: int = 1, target: str = "decimal(10,1)") -> Column:
    """count x 100 / total, half up to ``places``; NULL on a zero total."""
    return ratio_rounded(count.cast("decimal(28,0)") * F.lit(Decimal(100)), total.cast("decimal(28,0)"), places, target)
