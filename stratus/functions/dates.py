"""Calendar keys and observation instants."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(c="obs_date") -> Column:
    """Calendar year as BIGINT."""
    return F.year(_col(c)).cast("bigint")


def month_of(c="obs_date") -> Column:
    """Calendar month 1-12 as BIGINT."""
    return F.month(_col(c)).cast("bigint")


def year_bounds(first_year: int, last_year: int, c="obs_date") -> Column:
    """Inclusive year range written as date bounds.

    ``year(obs_date) BETWEEN a AND b`` is not pushed into a Parquet scan,
    plain date bounds are, so row groups outside the range are skipped.
    """
    return _col(c).between(F.lit(_dt.date(first_year, 1, 1)), F.lit(_dt.date(last_year, 12, 31)))


def epoch_day(c="obs_date") -> Column:
    """Days since 1970-01-01, as INT."""
    return F.unix_date(_col(c))


def hour_of(time_col="obs_time") -> Column:
    """Hour from an ``HH:MM:SS`` text, minutes ignored; NULL when unreadable."""
    return F.substring(_col(time_col), 1, 2).try_cast("int")


def seconds_of_day(time_col="obs_time") -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text; NULL when unreadable."""
    t = _col(time_col)
    return (
        F.substring(t, 1, 2).try_cast("long") * 3600
        + F.substring(t, 4, 2).try_cast("long") * 60
        + F.substring(t, 7, 2).try_cast("long")
    )


def observation_epoch_seconds(date_col="obs_date", time_col="obs_time") -> Column:
    """Observation instant as UTC epoch seconds; a NULL time means midnight."""
    return epoch_day(date_col).cast("long") * 86400 + F.coalesce(seconds_of_day(time_col), F.lit(0))


def days_in_year(year_col) -> Column:
    """365 or 366 for a BIGINT/INT year column."""
    y = _col(year_col)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def season_of(month_col) -> Column:
    """Meteorological season label of a month: DJF, MAM, JJA or SON."""
    m = _col(month_col)
    return (
        F.when(m.isin(12, 1, 2), "DJF")
        .when(m.isin(3, 4, 5), "MAM")
        .when(m.isin(6, 7, 8), "JJA")
        .otherwise("SON")
    )


def season_year_of(date_col="obs_date") -> Column:
    """Year a season belongs to: December counts toward the next winter."""
    d = _col(date_col)
    return (F.year(d) + F.when(F.month(d) == 12, 1).otherwise(0)).cast("bigint")
