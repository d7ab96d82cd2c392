"""Readers for ``;``-separated text files without header, by field position.

These load station data delivered as plain text folders (one reading per
line: ``station;YYYY-MM-DD;HH:MM:SS;value``, fields after the last used one
ignored) into the typed tables the jobs use.  Lines are read with
``spark.read.text`` and split with Spark expressions; the CSV reader is not
used because it rejects lines with extra fields and treats quotes
specially.  ``on_error="fail"`` raises on the first malformed line;
``"drop"`` skips malformed lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .lines import parse_feed, typed_county, typed_readings, typed_stations


def text_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """The lines of text files as raw lines of ``feed``; only a line feed ends a line.  Lines have no numbers in their file."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.monotonically_increasing_id().alias("line_id"), F.lit(feed).alias("feed"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))


def _checked(parsed: DataFrame, on_error: str) -> DataFrame:
    if on_error == "drop":
        return parsed.where(F.col("reason").isNull())
    if on_error != "fail":
        raise ValueError(f"unknown on_error {on_error!r}")
    bad = parsed.where(F.col("reason").isNotNull()).select("line", "reason").limit(1).collect()
    if bad:
        raise ValueError(f"malformed line ({bad[0]['reason']}): {bad[0]['line']!r}")
    return parsed


def read_temperature(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed temperature readings (station, obs_date, obs_time, obs_hour, value) from text files."""
    parsed = parse_feed(text_lines(spark, path, "temperature"), "temperature")
    return typed_readings(_checked(parsed, on_error)).drop("line_id")


def read_precipitation(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed precipitation readings from text files; the time field may be empty."""
    parsed = parse_feed(text_lines(spark, path, "precipitation"), "precipitation")
    return typed_readings(_checked(parsed, on_error)).drop("line_id")


def read_stations(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Station id, name, latitude (field 4) and longitude (field 5) from text files."""
    parsed = parse_feed(text_lines(spark, path, "stations"), "stations")
    return typed_stations(_checked(parsed, on_error)).drop("line_id")


def read_region_stations(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """A region's station list (id and name) from text files."""
    parsed = parse_feed(text_lines(spark, path, "county_stations"), "county_stations")
    return typed_county(_checked(parsed, on_error)).drop("line_id")


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Name DataFrames as temporary views so ``spark.sql`` can query them; a reused name is replaced."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
