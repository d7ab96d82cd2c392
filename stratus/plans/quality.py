"""Data-quality jobs over the delivered temperature rows: exact repeats,
conflicting deliveries, late arrivals, quality flags, coverage and
reporting gaps, and a text export that round-trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import days_in_year, observation_epoch_seconds, year_of
from ..session import work_folder
from ..sources import tables
from ..sources.text import read_text, write_text

EXPORT_SCHEMA = "station string, obs_date date, obs_time string, value double, quality string"


# Repeated rows are looked for among so many at a time before they are shuffled by content.
ROWS_PER_TASK = 1_000_000


def dedupe(readings: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULLs equal to NULLs.

    Nearly all rows differ, so a task keeps all it reads in memory.  Rows are
    dealt out evenly first, so that this doesn't depend on the size of files.
    """
    n = 1 + readings.count() // ROWS_PER_TASK
    dealt = readings.withColumn("_task", (F.monotonically_increasing_id() % n).cast("int")).repartitionById(n, "_task")
    return dealt.drop("_task").distinct()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


DEDUPE_TEMPERATURE_READINGS_SQL = """
SELECT DISTINCT station, obs_date, obs_time, value, quality, loaded_at FROM temperature_readings
"""


def conflicts(readings: DataFrame) -> DataFrame:
    """Observations (station, date, time) delivered with more than one distinct non-null value."""
    keyed = readings.where(
        F.col("station").isNotNull() & F.col("obs_date").isNotNull() & F.col("obs_time").isNotNull()
    )
    per_value = keyed.groupBy("station", "obs_date", "obs_time", "value").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_value.groupBy("station", "obs_date", "obs_time")
        .agg(
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("k").alias("n_rows"),
        )
        .where(F.col("n_values") > 1)
    )


READING_CONFLICTS_SQL = """
SELECT station, obs_date, obs_time, count(DISTINCT value) AS n_values, min(value) AS min_value,
       max(value) AS max_value, count(*) AS n_rows
FROM temperature_readings
WHERE station IS NOT NULL AND obs_date IS NOT NULL AND obs_time IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT value) > 1
"""


def late_arrivals(readings: DataFrame, late_days: int = 7) -> DataFrame:
    """Rows loaded more than ``late_days`` after observation, to the microsecond, per station and year."""
    delay = F.unix_micros("loaded_at") - observation_epoch_seconds() * 1_000_000
    return (
        readings.withColumn("delay", delay)
        .groupBy("station", year_of().alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > late_days * 86_400_000_000, 1)).alias("late_rows"),
            F.floor(F.max("delay") / 86_400_000_000).cast("bigint").alias("max_delay_days"),
        )
    )


_INSTANT_SQL = (
    "(epoch(loaded_at)::BIGINT - ((obs_date - DATE '1970-01-01') * 86400 + "
    "coalesce(CAST(substr(obs_time, 1, 2) AS BIGINT) * 3600 + CAST(substr(obs_time, 4, 2) AS BIGINT) * 60 "
    "+ CAST(substr(obs_time, 7, 2) AS BIGINT), 0)))"
)

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE {_INSTANT_SQL} > 7 * 86400) AS late_rows,
       CAST(floor(max({_INSTANT_SQL}) / 86400) AS BIGINT) AS max_delay_days
FROM temperature_readings GROUP BY 1, 2
"""


def quality_summary(readings: DataFrame) -> DataFrame:
    """Share of rows whose quality is not exactly 'G', per station and year."""
    suspect = F.when(F.col("quality") == "G", 0).otherwise(1)
    return (
        readings.groupBy("station", year_of().alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(suspect).cast("bigint").alias("suspect_rows"))
        .withColumn("suspect_share", F.col("suspect_rows") / F.col("n_rows"))
    )


QUALITY_FLAG_SUMMARY_SQL = """
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE quality IS NULL OR quality <> 'G') AS suspect_rows,
       (count(*) FILTER (WHERE quality IS NULL OR quality <> 'G'))::DOUBLE / count(*) AS suspect_share
FROM temperature_readings GROUP BY 1, 2
"""


def coverage(readings: DataFrame) -> DataFrame:
    """Rows, distinct days, first and last day and share of the year's days per station and year."""
    days = readings.groupBy("station", "obs_date").agg(F.count(F.lit(1)).alias("k"))
    return (
        days.groupBy("station", year_of().alias("year"))
        .agg(
            F.sum("k").alias("n_rows"),
            F.count(F.lit(1)).alias("n_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
        .withColumn("share_days", F.col("n_days") / days_in_year("year"))
    )


STATION_COVERAGE_SQL = """
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, count(*) AS n_rows, count(DISTINCT obs_date) AS n_days,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT obs_date)::DOUBLE / (CASE WHEN (year(obs_date) % 4 = 0 AND year(obs_date) % 100 <> 0)
            OR year(obs_date) % 400 = 0 THEN 366 ELSE 365 END) AS share_days
FROM temperature_readings GROUP BY station, year(obs_date)
"""


def reporting_gaps(readings: DataFrame, min_gap_days: int = 30) -> DataFrame:
    """Pairs of consecutive reporting days of a station more than ``min_gap_days`` apart."""
    days = readings.select("station", "obs_date").distinct()
    w = Window.partitionBy("station").orderBy("obs_date")
    return (
        days.withColumn("gap_end", F.lead("obs_date").over(w))
        .withColumn("gap_days", F.datediff("gap_end", "obs_date"))
        .where(F.col("gap_days") > min_gap_days)
        .select("station", F.col("obs_date").alias("gap_start"), "gap_end", F.col("gap_days").cast("int"))
    )


STATION_REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT station, obs_date FROM temperature_readings),
p AS (SELECT station, obs_date AS gap_start, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS gap_end FROM d)
SELECT station, gap_start, gap_end, CAST(gap_end - gap_start AS INTEGER) AS gap_days FROM p WHERE gap_end - gap_start > 30
"""


def export_text(readings: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write readings as ``station;date;time;value;quality`` lines and return the folder read back.

    NULLs are written as empty fields and read back as NULL; doubles are
    written in Java's shortest round-trip form, so they read back equal.
    """
    out = readings.select("station", "obs_date", "obs_time", "value", "quality")
    write_text(out, path, mode=mode)
    return read_text(readings.sparkSession, path, EXPORT_SCHEMA)


EXPORT_TEMPERATURE_TEXT_SQL = """
SELECT station, obs_date, obs_time, value, quality FROM temperature_readings
"""


# --- runners ---------------------------------------------------------------------------------


def run_dedupe_temperature_readings(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "dedupe-temperature")
    return write_table(dedupe(tables.temperature(spark, root)), out)


def run_reading_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return conflicts(tables.temperature(spark, root))


def run_late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return late_arrivals(tables.temperature(spark, root))


def run_quality_flag_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality_summary(tables.temperature(spark, root))


def run_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage(tables.temperature(spark, root))


def run_station_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reporting_gaps(tables.temperature(spark, root))


def run_export_temperature_text(spark: SparkSession, root: str) -> DataFrame:
    return export_text(tables.temperature(spark, root), work_folder(spark, "temperature-text"))
