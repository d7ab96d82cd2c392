"""Monthly temperature records corrected for moves and sensor changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..operators.aggregates import non_null
from ..operators.relational import only_stations
from ..session import materialize
from ..sources import tables
from .neighbours import likely_breaks, relative_departures


def unbroken_parts(series: DataFrame, least_statistic: float = 9.0) -> DataFrame:
    """Each row of yearly values ``q`` with its ``part``: 0 for a station's first years, else the last year before the part.

    All parts of all stations are tested at once, and split where the test's
    statistic exceeds ``least_statistic``, until no part splits.  Every round
    only sees the stations' yearly values.
    """
    parts = materialize(series.select("station", "year", "q", F.lit(0).cast("bigint").alias("part")), "station-parts")
    while True:
        breaks = likely_breaks(parts, ["station", "part"]).where(F.col("statistic") > least_statistic).select("station", "part", "break_year")
        breaks = materialize(breaks, "station-breaks")
        if breaks.isEmpty():
            return parts
        after = F.when(F.col("year") > F.col("break_year"), F.col("break_year")).otherwise(F.col("part"))
        parts = materialize(parts.join(breaks, ["station", "part"], "left").select("station", "year", "q", after.alias("part")), "station-parts")


def homogenized(temperature: DataFrame, stations: DataFrame) -> DataFrame:
    """Monthly means of listed stations, raw and shifted to the level of the station's last unbroken part.

    Levels are compared by ``relative_departures``.  A year without one belongs to the part before it,
    or to the first part; stations without any keep their means.
    """
    by_time = Window.partitionBy("station").orderBy("part")
    whole = Window.partitionBy("station")
    levels = unbroken_parts(relative_departures(temperature, stations)).groupBy("station", "part").agg(F.avg("q").alias("level"), F.min("year").alias("first"))
    levels = levels.select(
        F.col("station").alias("of"), F.when(F.col("part") > 0, F.col("first")).otherwise(0).alias("since"), F.lead("first").over(by_time).alias("until"),
        (F.max_by("level", "part").over(whole) - F.col("level")).alias("adjustment"), (F.count(F.lit(1)).over(whole) - 1).alias("n_breaks"),
    )
    monthly = only_stations(non_null(temperature), stations).groupBy("station", year_of().alias("year"), month_of().alias("month")).agg(F.avg("value").alias("mean_value"))
    held = (F.col("station") == F.col("of")) & (F.col("since") <= F.col("year")) & (F.col("until").isNull() | (F.col("year") < F.col("until")))
    adjusted = F.col("mean_value") + F.coalesce("adjustment", F.lit(0.0))
    return monthly.join(levels, held, "left").select("station", "year", "month", "mean_value", adjusted.alias("adjusted_value"), F.coalesce("n_breaks", F.lit(0)).cast("bigint").alias("n_breaks"))


def run_homogenized_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return homogenized(tables.temperature(spark, root), tables.stations(spark, root))
