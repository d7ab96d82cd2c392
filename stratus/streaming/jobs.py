"""Streaming jobs: incremental keyed loads, live daily extremes, load
volumes, line ingestion, forecast answering and watermarked monthly counts.

Every job takes the landing folder(s) to read, a table folder to write and
a checkpoint folder, runs until the available input is consumed
(``availableNow``) unless told otherwise, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, observation_epoch_seconds, year_bounds, year_of
from ..plans.kernel import ForecastSpec, forecast_cells, forecast_requests, station_histories
from ..session import materialize
from ..sources.lines import FEEDS, line_reasons
from ..sources.tables import READINGS_SCHEMA, SCHEMAS
from . import keyed_table
from .sink import commit, last_update_per_key, read_batches, write_batch

READING_KEY = ["station", "obs_date", "obs_time"]


def _stream(spark: SparkSession, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query_df: DataFrame, checkpoint: str, handler, output_mode: str = "append", available_now: bool = True, state_partitions: int | None = None):
    """Start the stream; ``state_partitions`` divides the state of its aggregates (by default as many as a shuffle has)."""
    writer = query_df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # A stream takes its settings from the session when it starts, and its checkpoint keeps this one.
    conf, name = query_df.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, state_partitions or usual)
    try:
        q = writer.start()
    finally:
        conf.set(name, usual)
    if available_now:
        q.awaitTermination()
    return q


# --- keyed incremental load ------------------------------------------------------------------

def latest_versions(readings: DataFrame, keys: list[str] = READING_KEY) -> DataFrame:
    """One row per (station, obs_date, obs_time): its latest delivered version.

    The greatest loaded_at wins, then the greatest value (NULL lowest),
    then the greatest quality text: exactly the order of the struct
    (loaded_at, value, quality), whose maximum an aggregate finds with a
    map-side partial stage, so a key delivered very many times is reduced
    before the shuffle.  Those three columns and the key are the whole row.
    """
    best = readings.groupBy(*keys).agg(F.max(F.struct("loaded_at", "value", "quality")).alias("v"))
    return best.select(
        *keys,
        F.col("v.value").alias("value"),
        F.col("v.quality").alias("quality"),
        F.col("v.loaded_at").alias("loaded_at"),
    )


def load_incremental(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True, slices: int = 1
):
    """Stream readings from ``landing`` into the keyed table at ``table``, which keeps the latest version of each.

    See ``keyed_table.upsert`` for ``slices``.
    """
    return _keep(_stream(spark, landing, READINGS_SCHEMA, files_per_batch), table, checkpoint, READING_KEY, latest_versions, available_now, slices)


def _keep(stream: DataFrame, table: str, checkpoint: str, keys: list[str], merge, available_now: bool, slices: int):
    """Merge a stream into a keyed table."""
    query = _run(stream, checkpoint, lambda batch, batch_id: keyed_table.upsert(batch, table, batch_id, keys, merge, slices), available_now=available_now)
    if available_now:
        keyed_table.tidy(stream.sparkSession, table)
    return query


def read_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a keyed readings table."""
    return keyed_table.read(spark, table, READINGS_SCHEMA)


# --- live daily extremes --------------------------------------------------------------------------

DAILY_EXTREMES_SCHEMA = "station string, obs_date date, min_value double, max_value double, n_readings bigint"


def merged_extremes(days: DataFrame, keys: list[str]) -> DataFrame:
    """One row per station and day from several that each cover a part of its readings."""
    return days.groupBy(*keys).agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.sum("n_readings").alias("n_readings"))


def daily_extremes_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True, slices: int = 1
):
    """Keep daily lowest/highest temperature per station up to date as readings stream in.

    Each batch is merged into the days it has readings for, late ones
    included.  The keyed table is the only state, so memory doesn't grow with the record.
    """
    stream = _stream(spark, landing, READINGS_SCHEMA, files_per_batch).where(F.col("value").isNotNull())
    days = stream.select("station", "obs_date", F.col("value").alias("min_value"), F.col("value").alias("max_value"), F.lit(1).cast("bigint").alias("n_readings"))
    return _keep(days, table, checkpoint, ["station", "obs_date"], merged_extremes, available_now, slices)


def read_daily_extremes(spark: SparkSession, table: str) -> DataFrame:
    return keyed_table.read(spark, table, DAILY_EXTREMES_SCHEMA)


# --- load volume ---------------------------------------------------------------------------------

LOAD_VOLUME_SCHEMA = "feed string, load_date date, n_rows bigint, late_rows bigint"


def load_volume_stream(
    spark: SparkSession,
    landings: dict[str, str],
    table: str,
    checkpoint: str,
    late_days: int = 7,
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Rows loaded per feed and UTC load day, and how many arrived more than ``late_days`` late.

    Each batch is counted on its own and adds its counts to the table; ``read_load_volume``
    sums them.  The stream keeps no state of its own, so a batch costs what its rows cost.
    """
    parts = []
    for feed, path in landings.items():
        s = _stream(spark, path, READINGS_SCHEMA, files_per_batch)
        delay = F.unix_micros("loaded_at") - observation_epoch_seconds() * 1_000_000
        parts.append(
            s.select(
                F.lit(feed).alias("feed"),
                F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int")).alias("load_date"),
                (delay > late_days * 86_400_000_000).alias("late"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    def handle(batch: DataFrame, batch_id: int):
        counts = batch.groupBy("feed", "load_date").agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("late"), 1)).alias("late_rows"))
        write_batch(counts, table, batch_id)

    return _run(rows, checkpoint, handle, available_now=available_now)


def read_load_volume(spark: SparkSession, table: str) -> DataFrame:
    batches = read_batches(spark, table, LOAD_VOLUME_SCHEMA)
    return batches.groupBy("feed", "load_date").agg(F.sum("n_rows").alias("n_rows"), F.sum("late_rows").alias("late_rows"))


# --- line ingestion ---------------------------------------------------------------------------------


def ingest_lines_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True
):
    """Parse raw lines as they arrive; append typed rows per feed and rejected lines to a quarantine.

    Each batch is parsed once, into the shared work folder, then committed to
    ``<out>/<feed>`` for each feed and to ``<out>/quarantine``.
    """
    stream = _stream(spark, landing, SCHEMAS["reading_lines"], files_per_batch)

    def handle(batch: DataFrame, batch_id: int):
        parsed = materialize(line_reasons(batch), "parsed-lines")
        for feed, (_, typed) in FEEDS.items():
            ok = parsed.where((F.col("feed") == feed) & F.col("reason").isNull())
            write_batch(typed(ok), f"{out}/{feed}", batch_id)
        bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "feed", "line_no", "line", "reason")
        write_batch(bad, f"{out}/quarantine", batch_id)

    return _run(stream, checkpoint, handle, available_now=available_now)


def ingest_summary(spark: SparkSession, out: str) -> DataFrame:
    """Lines per feed and outcome ('valid' or 'quarantined') in an ingest output folder."""
    parts = []
    for feed in FEEDS:
        parts.append(
            spark.read.parquet(f"{out}/{feed}").select(F.lit(feed).alias("feed"), F.lit("valid").alias("outcome"))
        )
    parts.append(spark.read.parquet(f"{out}/quarantine").select("feed", F.lit("quarantined").alias("outcome")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("feed", "outcome").agg(F.count(F.lit(1)).alias("n_lines"))


# --- forecast requests ---------------------------------------------------------------------------------

FORECAST_SCHEMA = "request_id bigint, target_hour int, prediction_sum double, prediction_product double"


def forecast_requests_stream(
    spark: SparkSession,
    landing: str,
    temperature: DataFrame,
    stations: DataFrame,
    table: str,
    checkpoint: str,
    spec: ForecastSpec = ForecastSpec(),
    files_per_batch: int | None = 1,
    available_now: bool = True,
    snapshot: str | None = None,
):
    """Answer forecast requests as they arrive, against a fixed snapshot of readings and stations.

    The readings are reduced to forecast cells once and written with the
    station list to ``snapshot`` (or, without it, to the shared work
    folder): every batch reads that same snapshot instead of scanning the
    readings again, and a restart that passes the same ``snapshot`` answers
    from the same rows, also after a stop while it was being written.  The
    cells are gathered by station once too.  A batch still goes through all of
    them, so large batches (``files_per_batch=None``: all waiting requests) cost least.
    """
    stream = _stream(spark, landing, SCHEMAS["forecast_requests"], files_per_batch)
    cells = forecast_cells(temperature, spec.day_rule)
    if snapshot is None:
        histories = materialize(station_histories(cells, stations), "forecast-histories")
    else:
        commit(stations, snapshot, "stations")
        commit(cells, snapshot, "cells")
        cells, stations = spark.read.parquet(f"{snapshot}/cells"), spark.read.parquet(f"{snapshot}/stations")
        commit(station_histories(cells, stations), snapshot, "histories")
        histories = spark.read.parquet(f"{snapshot}/histories")

    def handle(batch: DataFrame, batch_id: int):
        write_batch(forecast_requests(temperature, stations, batch, spec, histories=histories), table, batch_id)

    return _run(stream, checkpoint, handle, available_now=available_now)


def read_forecasts(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, FORECAST_SCHEMA).drop("batch_id")


# --- watermarked monthly counts ----------------------------------------------------------------------

WARM_COUNTS_SCHEMA = "month_start timestamp, year bigint, month bigint, count bigint"


def warm_counts_watermark_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    lateness: str = "60 days",
    threshold: float = 10.0,
    years: tuple[int, int] = (1950, 2014),
    files_per_batch: int | None = 1,
    available_now: bool = True,
):
    """Warm-reading counts per month with a lateness watermark on the observation month.

    The event time is the start of the reading's calendar month; once the
    watermark (latest month seen minus ``lateness``) passes a month, its
    state is dropped and rows for it that arrive later are ignored.
    Update mode commits each month's count as it changes.  The state holds one
    number for each open month, so few partitions keep it.
    """
    stream = _stream(spark, landing, READINGS_SCHEMA, files_per_batch)
    warm = stream.where(year_bounds(*years) & (F.col("value") >= F.lit(float(threshold))))
    months = warm.select(F.to_timestamp(F.trunc("obs_date", "month")).alias("month_start"))
    agg = (
        months.withWatermark("month_start", lateness)
        .groupBy("month_start")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("month_start", year_of("month_start").alias("year"), month_of("month_start").alias("month"), "count")
    )

    def handle(batch: DataFrame, batch_id: int):
        write_batch(batch, table, batch_id)

    return _run(agg, checkpoint, handle, output_mode="update", available_now=available_now, state_partitions=4)


def read_warm_counts(spark: SparkSession, table: str) -> DataFrame:
    df = last_update_per_key(read_batches(spark, table, WARM_COUNTS_SCHEMA), ["month_start"])
    return df.select("year", "month", "count")


def compact_keyed_table(spark: SparkSession, table: str, out: str) -> DataFrame:
    """Write the current rows of a keyed readings table as one merged Parquet snapshot at ``out``."""
    read_keyed_table(spark, table).write.mode("errorifexists").parquet(out)
    return spark.read.schema(READINGS_SCHEMA).parquet(out)
