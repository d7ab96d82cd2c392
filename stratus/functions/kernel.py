"""Gap and weight expressions of the Gaussian-kernel forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, (int, float)):
        return F.lit(c)
    return F.col(c)


def day_gap(obs_date, target_date, circular: bool = False) -> Column:
    """``|days between| mod 365``; with ``circular`` the shorter way round the year."""
    g = F.abs(F.datediff(_col(target_date), _col(obs_date))) % 365
    if circular:
        g = F.least(g, 365 - g)
    return g


def hour_gap(obs_hour, target_hour) -> Column:
    """Distance on a 24-hour clock, 0 to 12."""
    d = F.abs(_col(obs_hour) - _col(target_hour))
    return F.least(d, 24 - d)


def gaussian_weight(gap, bandwidth) -> Column:
    """``exp(-(gap / h)^2)``: the kernel used by the forecasts (no factor 1/2)."""
    return F.exp(-F.pow(_col(gap).cast("double") / _col(bandwidth), 2))
