"""Exact one-decimal arithmetic.

Readings carry one decimal.  Summing them as doubles drifts in the last
bits, and the drift decides ties when the result is rounded to one decimal.
These helpers work in integer tenths instead: sums are exact, and a ratio is
rounded half away from zero with integer division, so no result is
ever a negative zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_tenths(c="value") -> Column:
    """A value as whole tenths (BIGINT): its nearest one-decimal number times ten."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col * 10).cast("long")


def from_tenths(c) -> Column:
    """Whole tenths back to the double nearest the one-decimal number."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double") / F.lit(10.0)


def ratio_half_away(numerator_tenths: str, divisor) -> Column:
    """``numerator / divisor`` rounded half away from zero to one decimal.

    ``numerator_tenths`` names a BIGINT column of tenths; ``divisor`` is a
    positive integer literal or column name.  The rounding is done on
    integers: sign(S) * ((2|S| + n) div 2n) tenths.
    """
    n = str(divisor) if isinstance(divisor, int) else f"`{divisor}`"
    s = f"`{numerator_tenths}`"
    magnitude = f"((2 * abs({s}) + {n}) div (2 * {n}))"
    rounded = F.expr(f"CASE WHEN {s} < 0 THEN -{magnitude} ELSE {magnitude} END")
    return rounded.cast("double") / F.lit(10.0)
