"""The monthly climate record, and how its published means changed as readings came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.exact import from_tenths, to_tenths
from ..operators.relational import broadcast_if_small
from ..session import work_folder
from ..sources import tables
from ..sources.published import publish
from ..streaming.jobs import READING_KEY, latest_versions
from .stations import merge_station_updates

MONTH = ["station", "year", "month"]


def _monthly(readings: DataFrame, *measures: Column, days: str) -> DataFrame:
    """Measures of every station and month, from the good latest versions of its readings.

    The days are bits of one number, so distinct days need no shuffle of their own.
    """
    good = latest_versions(readings).where(F.col("value").isNotNull() & (F.col("quality") == "G"))
    seen = F.bit_or(F.expr("shiftleft(1L, day(obs_date))"))
    groups = good.groupBy("station", year_of().alias("year"), month_of().alias("month"))
    return groups.agg(*measures, F.bit_count(seen).cast("bigint").alias(days))


def monthly_record(temperature: DataFrame, precipitation: DataFrame, stations: DataFrame) -> DataFrame:
    """Temperature and precipitation of every station and month that has either, with the station's details.

    The readings may hold several versions of an observation; the last
    delivered one counts, and none replaces it if it is empty or not flagged good.
    ``stations`` has one row per station (see ``merge_station_updates``); a
    station missing there has null details.
    """
    warm = _monthly(
        temperature, F.avg("value").alias("mean_temperature"), F.min("value").alias("min_temperature"), F.max("value").alias("max_temperature"), days="temperature_days"
    )
    wet = _monthly(precipitation, from_tenths(F.sum(to_tenths("value"))).alias("precipitation"), days="precipitation_days")
    details = stations.select("station", "name", "latitude", "longitude")
    return (
        warm.join(wet, MONTH, "full").fillna(0, subset=["temperature_days", "precipitation_days"])
        .join(broadcast_if_small(details), "station", "left")
        .select(
            *MONTH, "name", "latitude", "longitude", "mean_temperature", "min_temperature", "max_temperature",
            "temperature_days", "precipitation", "precipitation_days",
        )
    )


def _good_sql(table: str) -> str:
    return f"""(SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month, obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY station, obs_date, obs_time ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC) AS n FROM {table})
  WHERE n = 1 AND value IS NOT NULL AND quality = 'G')"""


MONTHLY_CLIMATE_DATASET_SQL = f"""
WITH t AS (SELECT station, year, month, avg(value) AS mean_temperature, min(value) AS min_temperature, max(value) AS max_temperature,
                  count(DISTINCT obs_date) AS temperature_days FROM {_good_sql('temperature_readings')} GROUP BY 1, 2, 3),
p AS (SELECT station, year, month, CAST(sum(CAST(round(value * 10) AS BIGINT)) AS DOUBLE) / 10 AS precipitation,
             count(DISTINCT obs_date) AS precipitation_days FROM {_good_sql('precipitation_readings')} GROUP BY 1, 2, 3),
listed AS (SELECT station, name, latitude, longitude, NULL AS updated_at, -1 AS update_id, 'upsert' AS action FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY readings_from DESC, latitude DESC, longitude DESC, name DESC NULLS LAST) AS n FROM weather_stations) WHERE n = 1
  UNION ALL SELECT station, name, latitude, longitude, updated_at, update_id, action FROM station_updates WHERE action IN ('upsert', 'delete')),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY updated_at DESC NULLS LAST, update_id DESC) AS n FROM listed) WHERE n = 1 AND action = 'upsert')
SELECT station, year, month, s.name, s.latitude, s.longitude, mean_temperature, min_temperature, max_temperature,
       coalesce(temperature_days, 0) AS temperature_days, precipitation, coalesce(precipitation_days, 0) AS precipitation_days
FROM t FULL JOIN p USING (station, year, month) LEFT JOIN s USING (station)
"""


def mean_revisions(readings: DataFrame) -> DataFrame:
    """Monthly means as published on the first of every month in UTC, from the readings loaded until then.

    A station's month is published again whenever readings of it were loaded in
    the calendar month just ended.  Each publication counts the versions of
    observations that were the latest by then.  They are found from what each load month
    changes: a new version adds its own value and takes the replaced one away.
    """
    published_on = F.add_months(F.trunc("loaded_at", "month"), 1).alias("published_on")
    versions = readings.groupBy(*READING_KEY, published_on).agg(F.max(F.struct("loaded_at", "value", "quality")).alias("v"))
    replaced = F.lag("v.value").over(Window.partitionBy(*READING_KEY).orderBy("published_on"))
    changes = versions.select("station", "obs_date", "published_on", F.col("v.value").alias("new"), replaced.alias("old"))
    count = lambda c: F.col(c).isNotNull().cast("bigint")
    monthly = changes.groupBy("station", year_of().alias("year"), month_of().alias("month"), "published_on").agg(
        F.sum(F.coalesce("new", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))).alias("total"), F.sum(count("new") - count("old")).alias("n")
    )
    by_time = Window.partitionBy(*MONTH).orderBy("published_on")
    known = monthly.select(*MONTH, "published_on", F.sum("total").over(by_time).alias("total"), F.sum("n").over(by_time).alias("n_readings"))
    means = known.select(*MONTH, "published_on", F.when(F.col("n_readings") > 0, F.try_divide("total", "n_readings")).alias("mean_value"), "n_readings")
    return means.withColumn("previous_mean", F.lag("mean_value").over(by_time))


MONTHLY_MEAN_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT *, CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS DATE) AS published_on FROM temperature_readings),
p AS (SELECT DISTINCT station, year(obs_date) AS year, month(obs_date) AS month, published_on FROM r),
known AS (
  SELECT p.station, p.year, p.month, p.published_on, r.value,
         row_number() OVER (PARTITION BY p.station, p.published_on, r.obs_date, r.obs_time ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC) AS n
  FROM p JOIN r ON r.station = p.station AND year(r.obs_date) = p.year AND month(r.obs_date) = p.month AND r.published_on <= p.published_on),
m AS (SELECT station, year, month, published_on, avg(value) AS mean_value, count(value) AS n_readings FROM known WHERE n = 1 GROUP BY 1, 2, 3, 4)
SELECT station, year, month, published_on, mean_value, n_readings,
       lag(mean_value) OVER (PARTITION BY station, year, month ORDER BY published_on) AS previous_mean FROM m
"""


def run_monthly_climate_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the monthly record at ``out`` (default: a new folder under the shared work folder)."""
    stations = merge_station_updates(tables.stations(spark, root), tables.station_updates(spark, root))
    record = monthly_record(tables.temperature(spark, root), tables.precipitation(spark, root), stations)
    return publish(record, out or work_folder(spark, "monthly-climate"))


def run_monthly_mean_revisions(spark: SparkSession, root: str) -> DataFrame:
    return mean_revisions(tables.temperature(spark, root))
