"""Filters, joins and orderings over readings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_bounds


def in_years(df: DataFrame, first: int, last: int, date_col: str = "obs_date") -> DataFrame:
    """Keep rows whose date lies in the inclusive year range (pushed to the scan)."""
    return df.where(year_bounds(first, last, date_col))


def at_least(df: DataFrame, threshold: float, column: str = "value") -> DataFrame:
    """Keep rows with ``column >= threshold``; NULL values never qualify."""
    return df.where(F.col(column) >= F.lit(float(threshold)))


def within(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows whose ``column`` lies in the closed band [low, high]."""
    return df.where(F.col(column).between(F.lit(float(low)), F.lit(float(high))))


def up_to(df: DataFrame, date, inclusive: bool = True, date_col: str = "obs_date") -> DataFrame:
    """Keep rows observed on or before ``date`` (strictly before unless inclusive)."""
    d = F.lit(date) if isinstance(date, _dt.date) else F.to_date(F.lit(date))
    c = F.col(date_col)
    return df.where(c <= d if inclusive else c < d)


def exclude_days(df: DataFrame, rule: str = "february_and_29th", date_col: str = "obs_date") -> DataFrame:
    """Drop calendar days by rule.

    ``february_and_29th`` drops all of February and every 29th of any month
    (the forecast's default filter); ``leap_day`` drops only 29 February;
    ``none`` keeps everything.
    """
    d = F.col(date_col)
    if rule == "february_and_29th":
        return df.where((F.month(d) != 2) & (F.dayofmonth(d) != 29))
    if rule == "leap_day":
        return df.where(~((F.month(d) == 2) & (F.dayofmonth(d) == 29)))
    if rule == "none":
        return df
    raise ValueError(f"unknown day rule {rule!r}")


def only_stations(df: DataFrame, stations: DataFrame, on: str = "station") -> DataFrame:
    """Keep rows whose station appears in ``stations`` (a semi-join).

    A station listed several times still keeps each row once.  The planner
    broadcasts the list when its measured size is under the broadcast
    threshold and otherwise shuffles both sides.
    """
    return df.join(stations.select(on), on, "left_semi")


def join_stations(df: DataFrame, stations: DataFrame, on: str = "station") -> DataFrame:
    """Inner equi-join of readings to a station list; a repeated id repeats rows."""
    return df.join(stations, on, "inner")


def join_summaries(left: DataFrame, right: DataFrame, on: str = "station") -> DataFrame:
    """Inner equi-join of two per-key summaries."""
    return left.join(right, on, "inner")


def stack(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union by column name keeping duplicates."""
    return left.unionByName(right)


def by_measure(df: DataFrame, measure: str, ties: list[str]) -> DataFrame:
    """Order by ``measure`` descending, then the tie columns ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties])


def by_keys_desc(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order by the keys, all descending."""
    return df.orderBy(*[F.col(k).desc() for k in keys])


def top(df: DataFrame, order: list[Column], k: int = 20) -> DataFrame:
    """First ``k`` rows by ``order``: a top-k report (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The bound is checked with ``limit(max_rows + 1).count()``, which stops
    reading once the bound is exceeded; a larger input is returned as is
    and the planner falls back to a partitioned join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_distance(df: DataFrame, distances: DataFrame) -> DataFrame:
    """Attach each reading's station distance; ``distances`` is reduced to one row (the smallest) per station first."""
    one = distances.groupBy("station").agg(F.min("distance_km").alias("distance_km"))
    return df.join(one, "station")


def for_hours(df: DataFrame, hours) -> DataFrame:
    """One copy of each row per target hour (a generator over a literal array, no join)."""
    return df.withColumn("target_hour", F.explode(F.array(*[F.lit(int(h)) for h in hours])))
