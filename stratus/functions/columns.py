"""Column jobs: each adds derived columns to a whole table.

They wrap the expressions of ``dates``, ``exact``, ``geo`` and ``kernel``
for callers who want to compose analyses step by step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dates import hour_of, month_of, year_of
from .geo import EARTH_RADIUS_KM, haversine_km
from .kernel import day_gap, gaussian_weight, hour_gap


def as_readings(df: DataFrame, station: str, date: str, value: str, hour: str | None = None) -> DataFrame:
    """Pick, rename and cast columns into the readings layout (station, obs_date, value[, obs_hour])."""
    cols = [
        F.col(station).cast("string").alias("station"),
        F.col(date).cast("date").alias("obs_date"),
        F.col(value).cast("double").alias("value"),
    ]
    if hour is not None:
        cols.append(F.col(hour).cast("int").alias("obs_hour"))
    return df.select(*cols)


def with_period_keys(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Add ``year_key`` (YYYY) and ``month_key`` (YYYY-MM) text keys."""
    return df.withColumn("year_key", F.date_format(date_col, "yyyy")).withColumn(
        "month_key", F.date_format(date_col, "yyyy-MM")
    )


def with_date_parts(df: DataFrame, date_col: str = "obs_date", time_col: str | None = "obs_time") -> DataFrame:
    """Add BIGINT year, month and day, and the INT hour of the time text when present."""
    out = (
        df.withColumn("year", year_of(date_col))
        .withColumn("month", month_of(date_col))
        .withColumn("day", F.dayofmonth(date_col).cast("bigint"))
    )
    if time_col is not None and time_col in df.columns:
        out = out.withColumn("hour", hour_of(time_col))
    return out


def with_ratio(df: DataFrame, numerator: str, denominator: str, name: str = "ratio", digits: int = 1, rounding: str = "half_up") -> DataFrame:
    """``numerator / denominator`` rounded to ``digits`` decimals, computed on decimals.

    ``half_up`` rounds ties away from zero; ``half_even`` to the even digit.
    NULL when the denominator is zero.
    """
    if rounding not in ("half_up", "half_even"):
        raise ValueError(f"unknown rounding {rounding!r}")
    num = F.col(numerator).cast("decimal(38,10)")
    den = F.col(denominator).cast("decimal(38,10)")
    q = F.try_divide(num, den)
    r = F.round(q, digits) if rounding == "half_up" else F.bround(q, digits)
    return df.withColumn(name, r.cast("double"))


def with_distance(
    stations: DataFrame, latitude: float, longitude: float, radius_km: float = EARTH_RADIUS_KM, swap_axes: bool = False, name: str = "distance_km"
) -> DataFrame:
    """Add the haversine distance (km) from each station's position to a point."""
    if swap_axes:
        d = haversine_km(longitude, latitude, F.col("longitude"), F.col("latitude"), radius_km)
    else:
        d = haversine_km(latitude, longitude, F.col("latitude"), F.col("longitude"), radius_km)
    return stations.withColumn(name, d)


def with_day_gap(df: DataFrame, date, circular: bool = False, date_col: str = "obs_date", name: str = "day_gap") -> DataFrame:
    """Add ``|days between obs_date and date| mod 365`` (optionally the shorter way round)."""
    target = date if isinstance(date, Column) else F.to_date(F.lit(str(date)))
    return df.withColumn(name, day_gap(date_col, target, circular))


def with_hour_gap(df: DataFrame, target_hour, hour_col: str = "obs_hour", name: str = "hour_gap") -> DataFrame:
    """Add the distance on a 24-hour clock between ``hour_col`` and ``target_hour``."""
    return df.withColumn(name, hour_gap(hour_col, target_hour))


def with_weight(df: DataFrame, gap: str, bandwidth: float, name: str) -> DataFrame:
    """Add the Gaussian weight ``exp(-(gap / bandwidth)^2)`` of a gap column."""
    return df.withColumn(name, gaussian_weight(gap, bandwidth))


def with_combined_weights(df: DataFrame, weights: list[str]) -> DataFrame:
    """Add ``w_sum`` and ``w_product`` of the given weight columns."""
    total, product = F.lit(0.0), F.lit(1.0)
    for w in weights:
        total, product = total + F.col(w), product * F.col(w)
    return df.withColumn("w_sum", total).withColumn("w_product", product)
