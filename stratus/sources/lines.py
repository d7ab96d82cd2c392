"""Parsing of raw ``;``-separated lines by field position.

Lines are split at every ``;`` (quotes are ordinary characters, trailing
empty fields are kept), each field is trimmed of spaces, tabs and carriage
returns, and the fields are validated with anchored regular expressions.
Everything runs as Spark SQL expressions; no line is parsed in Python.

Patterns end in ``\\z`` (end of input) rather than ``$``, which in Java
regular expressions also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field rules shared by the feeds.
STATION_ID = r"^[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
EDGE_BLANKS = r"^[ \t\r]+|[ \t\r]+\z"


def trimmed_fields(line: str = "line") -> Column:
    """The line split at every ``;`` with each field trimmed of spaces, tabs and CRs."""
    return F.transform(F.split(F.col(line), ";", -1), lambda f: F.regexp_replace(f, EDGE_BLANKS, ""))


def split_fields(df: DataFrame, names: list[str], line: str = "line") -> DataFrame:
    """Add one string column per name, taken from the trimmed fields by position (NULL when missing)."""
    fields = trimmed_fields(line)
    out = df.withColumn("_fields", fields).withColumn("n_fields", F.size("_fields"))
    for i, name in enumerate(names):
        out = out.withColumn(name, F.get(F.col("_fields"), i))
    return out.drop("_fields")


def _matches(c: str, pattern: str) -> Column:
    return F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def valid_date(c: str) -> Column:
    """``YYYY-MM-DD`` naming a real calendar day."""
    return _matches(c, ISO_DATE) & F.try_to_date(F.col(c), "yyyy-MM-dd").isNotNull()


def first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, NULL when all pass."""
    expr = None
    for ok, label in reversed(checks):
        expr = F.when(~ok, F.lit(label)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


# Field names by position in each feed's line layout.
READING_FIELDS = ["f_station", "f_date", "f_time", "f_value"]
STATION_FIELDS = ["f_station", "f_name", "f_height", "f_latitude", "f_longitude"]
COUNTY_FIELDS = ["f_station", "f_name"]


def all_named_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Split once and name every position under each feed's name for it."""
    fields = trimmed_fields(line)
    out = df.withColumn("_fields", fields).withColumn("n_fields", F.size("_fields"))
    positions = {}
    for names in (READING_FIELDS, STATION_FIELDS, COUNTY_FIELDS):
        for i, name in enumerate(names):
            positions[name] = i
    for name, i in positions.items():
        out = out.withColumn(name, F.get(F.col("_fields"), i))
    return out.drop("_fields")


def reading_reason(time_optional: bool) -> Column:
    """Why a reading line is invalid (NULL when valid)."""
    time_ok = _matches("f_time", CLOCK_TIME)
    if time_optional:
        time_ok = time_ok | (F.col("f_time") == "")
    return first_failure(
        [
            (F.col("n_fields") >= 4, "too few fields"),
            (_matches("f_station", STATION_ID), "bad station id"),
            (valid_date("f_date"), "bad date"),
            (time_ok, "bad time"),
            (_matches("f_value", DECIMAL), "bad value"),
        ]
    )


def station_reason() -> Column:
    return first_failure(
        [
            (F.col("n_fields") >= 5, "too few fields"),
            (_matches("f_station", STATION_ID), "bad station id"),
            (_matches("f_latitude", DECIMAL), "bad latitude"),
            (_matches("f_longitude", DECIMAL), "bad longitude"),
        ]
    )


def county_reason() -> Column:
    return first_failure(
        [
            (F.col("n_fields") >= 2, "too few fields"),
            (_matches("f_station", STATION_ID), "bad station id"),
        ]
    )


def _null_if_empty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def typed_readings(parsed: DataFrame, *also: Column) -> DataFrame:
    """Typed reading rows from parsed reading lines, with the columns in ``also`` added."""
    time = _null_if_empty("f_time")
    return parsed.select(
        "line_id",
        F.col("f_station").alias("station"),
        F.try_to_date(F.col("f_date"), "yyyy-MM-dd").alias("obs_date"),
        time.alias("obs_time"),
        F.substring(time, 1, 2).try_cast("int").alias("obs_hour"),
        F.col("f_value").try_cast("double").alias("value"),
        *also,
    )


def typed_stations(parsed: DataFrame, *also: Column) -> DataFrame:
    return parsed.select(
        "line_id",
        F.col("f_station").alias("station"),
        _null_if_empty("f_name").alias("name"),
        F.col("f_latitude").try_cast("double").alias("latitude"),
        F.col("f_longitude").try_cast("double").alias("longitude"),
        *also,
    )


def typed_county(parsed: DataFrame, *also: Column) -> DataFrame:
    return parsed.select("line_id", F.col("f_station").alias("station"), _null_if_empty("f_name").alias("name"), *also)


FEEDS = {
    "temperature": (lambda: reading_reason(False), typed_readings),
    "precipitation": (lambda: reading_reason(True), typed_readings),
    "stations": (station_reason, typed_stations),
    "county_stations": (county_reason, typed_county),
}


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed with their fields and a ``reason`` (NULL for a valid line)."""
    reason, _ = FEEDS[feed]
    return all_named_fields(lines.where(F.col("feed") == feed)).withColumn("reason", reason())


def valid_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the valid lines of ``feed``."""
    _, typed = FEEDS[feed]
    return typed(parse_feed(lines, feed).where(F.col("reason").isNull()))


def line_reasons(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason``: NULL when its feed's parser accepts it.

    One pass over all feeds; a line of any other feed gets 'unknown feed'.
    """
    reason = F.lit("unknown feed")
    for feed, (rule, _) in FEEDS.items():
        reason = F.when(F.col("feed") == feed, rule()).otherwise(reason)
    return all_named_fields(lines).withColumn("reason", reason)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that no ingest parser accepts, with feed, position, text and a reason."""
    return line_reasons(lines).where(F.col("reason").isNotNull()).select("line_id", "feed", "line_no", "line", "reason")
