"""Typed readers for the weather tables.

Each table is one Parquet dataset under a root folder, named after the
table.  Readers pin a fixed schema, so column types never depend on
inference, and return the scan lazily: Catalyst prunes columns and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS_SCHEMA = (
    "station string, obs_date date, obs_time string, value double, "
    "quality string, loaded_at timestamp"
)

SCHEMAS = {
    "temperature_readings": READINGS_SCHEMA,
    "precipitation_readings": READINGS_SCHEMA,
    "weather_stations": (
        "station string, name string, measurement_height double, latitude double, "
        "longitude double, readings_from timestamp, readings_to timestamp, elevation double"
    ),
    "county_stations": "station string, name string",
    "station_updates": (
        "update_id bigint, station string, updated_at timestamp, action string, "
        "name string, latitude double, longitude double, elevation double"
    ),
    "reading_lines": "line_id bigint, feed string, line_no bigint, line string",
    "forecast_requests": (
        "request_id bigint, latitude double, longitude double, target_date date, "
        "target_hours array<int>, requested_at timestamp"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def temperature(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "temperature_readings")


def precipitation(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "precipitation_readings")


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_stations")


def county_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "county_stations")


def station_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "station_updates")


def reading_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reading_lines")


def forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_requests")
