"""Runs of consecutive calendar days (gaps and islands).

Inputs are daily series, one row per station and day, so a window
partition holds at most one row per calendar day of one station, however
many raw readings the station delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(
    days: DataFrame,
    qualifies: Column,
    min_length: int,
    measures: dict[str, Column],
    key: str = "station",
    date_col: str = "obs_date",
) -> DataFrame:
    """Maximal runs of consecutive qualifying days per key.

    ``days`` has one row per key and day with data.  A day without a row or
    a non-qualifying day ends a run.  Within a run, ``date - row_number`` is
    constant, which gives the run id without any self-join.  Returns key,
    start_date, end_date, days and one column per entry of ``measures``
    (aggregate expressions over the run's days).
    """
    q = days.where(qualifies)
    w = Window.partitionBy(key).orderBy(date_col)
    island = F.date_sub(F.col(date_col), F.row_number().over(w).cast("int"))
    runs = (
        q.withColumn("_island", island)
        .groupBy(key, "_island")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
        .where(F.col("days") >= min_length)
    )
    return runs.select(key, "start_date", "end_date", "days", *measures.keys())
