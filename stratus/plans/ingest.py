"""Ingestion of raw delivered lines into typed tables, with a quarantine.

Each feed's lines are parsed by field position (see ``sources.lines``).
Valid lines become typed rows of the feed's table; every other line goes to
the quarantine with its feed, line number, text and the first rule it
broke.  A target folder is created once and never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_folder
from ..sources import tables
from ..sources.lines import line_reasons, parse_feed, rejected_lines, FEEDS
from ..streaming.sink import commit


def ingest_to_table(lines: DataFrame, feed: str, path: str, resume: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse a feed's lines in one pass and write them to one table; returns its typed rows and its quarantine.

    The table at ``path`` is split by ``outcome``: ``valid`` lines have typed
    columns, ``rejected`` ones keep their text, position and the first rule they
    broke.  It appears under its name only when complete, so a run can be
    repeated after a stop.  A complete table is refused, or with ``resume``
    taken as it is.
    """
    bad = F.col("reason").isNotNull()
    outcome = F.when(bad, "rejected").otherwise("valid").alias("outcome")
    rows = FEEDS[feed][1](parse_feed(lines, feed), F.when(bad, F.struct("feed", "line_no", "line", "reason")).alias("rejected"), outcome)
    folder, _, name = path.rstrip("/").rpartition("/")
    if not commit(rows, folder, name, ("outcome",)) and not resume:
        raise FileExistsError(f"{path} already exists")
    table = lines.sparkSession.read.schema(rows.schema).parquet(path)
    return table.where("outcome = 'valid'").drop("rejected", "outcome"), table.where("outcome = 'rejected'").select("line_id", "rejected.*")


def quarantine_all(lines: DataFrame) -> DataFrame:
    """Every line that no ingest job accepts (all feeds, one pass)."""
    return rejected_lines(lines)


def route_all(lines: DataFrame) -> DataFrame:
    """Every line with its outcome ('valid' or 'quarantined'), from one pass."""
    return line_reasons(lines).select(
        "line_id",
        "feed",
        F.when(F.col("reason").isNull(), "valid").otherwise("quarantined").alias("outcome"),
    )


def _run(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return ingest_to_table(tables.reading_lines(spark, root), feed, work_folder(spark, f"ingest-{feed}"))[0]


def run_ingest_temperature_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "temperature")


def run_ingest_precipitation_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "precipitation")


def run_ingest_station_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stations")


def run_ingest_county_station_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "county_stations")


def run_quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "quarantine")
    quarantine_all(tables.reading_lines(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# --- the same rules as DuckDB SQL -------------------------------------------------------------

_FIELDS = (
    "SELECT line_id, feed, line_no, line, "
    "list_transform(string_split(line, ';'), lambda x: regexp_replace(x, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')) AS f "
    "FROM reading_lines"
)
_DIGITS = "regexp_full_match(coalesce(f[1], ''), '[0-9]+')"
_NUM = "regexp_full_match(coalesce({x}, ''), '[+-]?[0-9]+(\\.[0-9]+)?')"
_TIME = "regexp_full_match(coalesce({x}, ''), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')"
_DATE = (
    "(regexp_full_match(coalesce(f[2], ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL)"
)
_TEMP_OK = f"len(f) >= 4 AND {_DIGITS} AND {_DATE} AND {_TIME.format(x='f[3]')} AND {_NUM.format(x='f[4]')}"
_PREC_OK = (
    f"len(f) >= 4 AND {_DIGITS} AND {_DATE} AND ({_TIME.format(x='f[3]')} OR f[3] = '') AND {_NUM.format(x='f[4]')}"
)
_STATION_OK = f"len(f) >= 5 AND {_DIGITS} AND {_NUM.format(x='f[4]')} AND {_NUM.format(x='f[5]')}"
_COUNTY_OK = f"len(f) >= 2 AND {_DIGITS}"

INGEST_TEMPERATURE_LINES_SQL = f"""
SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS obs_date, f[3] AS obs_time,
       TRY_CAST(substr(f[3], 1, 2) AS INTEGER) AS obs_hour, TRY_CAST(f[4] AS DOUBLE) AS value
FROM ({_FIELDS}) WHERE feed = 'temperature' AND {_TEMP_OK}
"""

INGEST_PRECIPITATION_LINES_SQL = f"""
SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS obs_date, nullif(f[3], '') AS obs_time,
       TRY_CAST(substr(nullif(f[3], ''), 1, 2) AS INTEGER) AS obs_hour, TRY_CAST(f[4] AS DOUBLE) AS value
FROM ({_FIELDS}) WHERE feed = 'precipitation' AND {_PREC_OK}
"""

INGEST_STATION_LINES_SQL = f"""
SELECT line_id, f[1] AS station, nullif(f[2], '') AS name, TRY_CAST(f[4] AS DOUBLE) AS latitude,
       TRY_CAST(f[5] AS DOUBLE) AS longitude
FROM ({_FIELDS}) WHERE feed = 'stations' AND {_STATION_OK}
"""

INGEST_COUNTY_STATION_LINES_SQL = f"""
SELECT line_id, f[1] AS station, nullif(f[2], '') AS name
FROM ({_FIELDS}) WHERE feed = 'county_stations' AND {_COUNTY_OK}
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, feed, line_no, line, 'rejected' AS reason FROM ({_FIELDS})
WHERE NOT coalesce(CASE feed WHEN 'temperature' THEN {_TEMP_OK} WHEN 'precipitation' THEN {_PREC_OK}
                             WHEN 'stations' THEN {_STATION_OK} WHEN 'county_stations' THEN {_COUNTY_OK}
                             ELSE false END, false)
"""
