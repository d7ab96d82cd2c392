"""Readings with the station details that held when they were taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import observation_epoch_seconds
from ..operators.relational import broadcast_if_small
from ..sources import tables
from .stations import initial_dimension

DETAILS = ["name", "latitude", "longitude", "elevation"]


def station_versions(weather_stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every listed station with the time from which it held and the time it ended.

    ``valid_from`` is null for the starting list and ``valid_to`` for the last
    version.  Times in which a station was deleted have no row.  Of several
    updates at one time, the one with the greatest id holds.
    """
    start = initial_dimension(weather_stations).withColumnsRenamed({"updated_at": "valid_from"}).withColumns({"update_id": F.lit(None).cast("bigint"), "action": F.lit("upsert")})
    changes = updates.where(F.col("action").isin("upsert", "delete")).withColumnRenamed("updated_at", "valid_from")
    columns = ["station", *DETAILS, "valid_from", "update_id", "action"]
    by_time = Window.partitionBy("station").orderBy(F.col("valid_from").asc_nulls_first(), F.col("update_id").asc_nulls_first())
    versions = start.select(*columns).unionByName(changes.select(*columns)).withColumn("valid_to", F.lead("valid_from").over(by_time))
    empty = F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False))
    return versions.where((F.col("action") == "upsert") & ~empty).drop("update_id", "action")


def at_station_position(readings: DataFrame, weather_stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Each reading with its station's name and position at that time, all null if the station wasn't listed then.

    A version is copied to every year of the readings in which it held, and
    readings meet only the versions of their own year.  A station with very many readings or
    changes is thereby spread over its years.
    """
    span = readings.agg(F.year(F.min("obs_date")).alias("first"), F.year(F.max("obs_date")).alias("last")).first()
    first, last = (F.lit(y if y is not None else 0) for y in span)
    versions = station_versions(weather_stations, updates)
    since = F.greatest(first, F.coalesce(F.year("valid_from"), first))
    until = F.least(last, F.coalesce(F.year("valid_to"), last))
    versions = versions.where(since <= until).withColumn("year", F.explode(F.sequence(since, until))).withColumnRenamed("station", "listed")
    instant = F.timestamp_seconds(observation_epoch_seconds())
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= instant)) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    same = (F.col("station") == F.col("listed")) & (F.year("obs_date") == F.col("year"))
    rows = readings.select("station", "obs_date", "obs_time", "value").join(broadcast_if_small(versions), same & held, "left")
    return rows.select("station", "obs_date", "obs_time", "value", *DETAILS, "valid_from")


READINGS_AT_STATION_POSITION_SQL = """
WITH start AS (
  SELECT station, name, latitude, longitude, elevation FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY readings_from DESC, latitude DESC, longitude DESC, name DESC NULLS LAST, elevation DESC NULLS LAST) AS n
    FROM weather_stations) WHERE n = 1),
changes AS (
  SELECT station, name, latitude, longitude, elevation, NULL::TIMESTAMP AS valid_from, -1 AS update_id, 'upsert' AS action FROM start
  UNION ALL SELECT station, name, latitude, longitude, elevation, updated_at, update_id, action FROM station_updates WHERE action IN ('upsert', 'delete')),
readings AS (
  SELECT row_number() OVER () AS row_id, station, obs_date, obs_time, value,
         obs_date + CAST(coalesce(obs_time, '00:00:00') AS TIME) AS instant FROM temperature_readings),
held AS (
  SELECT r.row_id, arg_max(c, (coalesce(c.valid_from, TIMESTAMP '0001-01-01'), c.update_id)) AS v
  FROM readings r JOIN changes c ON c.station = r.station AND (c.valid_from IS NULL OR c.valid_from <= r.instant) GROUP BY 1)
SELECT r.station, r.obs_date, r.obs_time, r.value, h.v.name AS name, h.v.latitude AS latitude, h.v.longitude AS longitude,
       h.v.elevation AS elevation, h.v.valid_from AS valid_from
FROM readings r LEFT JOIN held h ON h.row_id = r.row_id AND h.v.action = 'upsert'
"""


def run_readings_at_station_position(spark: SparkSession, root: str) -> DataFrame:
    return at_station_position(tables.temperature(spark, root), tables.stations(spark, root), tables.station_updates(spark, root))
