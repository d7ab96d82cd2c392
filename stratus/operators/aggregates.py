"""Keyed aggregates shared by the analyses.

All of them are hash aggregates with a partial (map-side) stage, so a
station holding a large share of the rows is reduced inside each map task
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.exact import from_tenths, to_tenths


def non_null(df: DataFrame, column: str = "value") -> DataFrame:
    return df.where(F.col(column).isNotNull())


def max_by_key(df: DataFrame, keys: list[str], column: str = "value", name: str = "max_value") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(column).alias(name))


def min_by_key(df: DataFrame, keys: list[str], column: str = "value", name: str = "min_value") -> DataFrame:
    return df.groupBy(*keys).agg(F.min(column).alias(name))


def count_by_key(df: DataFrame, keys: list[str], column: str | None = None, name: str = "count") -> DataFrame:
    expr = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(*keys).agg(expr.alias(name))


def stations_by_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Exact distinct stations per key.

    Written as two aggregates: (keys, station) first, which partial
    aggregation shrinks before the shuffle, then a plain count per key.
    """
    pairs = df.select(*keys, "station").distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Lowest and highest non-null value per station and day, with the row count."""
    return (
        non_null(readings)
        .groupBy("station", "obs_date")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.count(F.lit(1)).alias("n_readings"),
        )
    )


def daily_tenths_totals(readings: DataFrame) -> DataFrame:
    """Exact daily sums per station in whole tenths (``total_t``), with row counts."""
    return (
        non_null(readings)
        .groupBy("station", "obs_date")
        .agg(F.sum(to_tenths("value")).alias("total_t"), F.count(F.lit(1)).alias("n_readings"))
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Total of non-null values per station and day, exact to one decimal."""
    return daily_tenths_totals(readings).select(
        "station", "obs_date", from_tenths("total_t").alias("total"), "n_readings"
    )


def with_year_month(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    return df.withColumn("year", year_of(date_col)).withColumn("month", month_of(date_col))


def mean_by_key(df: DataFrame, keys: list[str], column: str = "value", name: str = "mean_value") -> DataFrame:
    """Arithmetic mean per key as sum over count of non-null values; NULL for a key with none."""
    return df.groupBy(*keys).agg(F.try_divide(F.sum(column), F.count(column)).alias(name))


def weighted_mean(df: DataFrame, value: str, weight: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """sum(w * v) / sum(w) per key; NULL when no rows or the weights sum to zero."""
    agg = F.try_divide(F.sum(F.col(weight) * F.col(value)), F.sum(weight)).alias("weighted_mean")
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def station_months(df: DataFrame) -> DataFrame:
    """Distinct (year, month, station) triples."""
    return with_year_month(df).select("year", "month", "station").distinct()


def first_station(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Per key, the station of the first row by ``order_by`` (then the smallest station id)."""
    first = F.min_by("station", F.struct(*order_by, "station"))
    return df.groupBy(*keys).agg(first.alias("station_id"))


def monthly_totals(daily: DataFrame, column: str = "total_t") -> DataFrame:
    """Re-aggregate daily totals to station, year and month."""
    return with_year_month(daily).groupBy("station", "year", "month").agg(F.sum(column).alias(column))
