"""Precipitation statistics per station: daily, monthly and yearly totals,
wet days, rolling sums, dry spells, regional means, percentiles and a
first-order wet/dry Markov occurrence model.

Totals are exact: values are summed as whole tenths and converted back to
doubles only at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import epoch_day, month_of, year_of
from ..functions.exact import from_tenths
from ..operators.aggregates import daily_tenths_totals, daily_totals
from ..operators.relational import only_stations
from ..operators.runs import consecutive_runs
from ..sources import tables

WET_MM_TENTHS = 10  # a wet day has at least 1.0 mm
RAIN_DAY_TENTHS = 1  # occurrence model: a wet day has at least 0.1 mm


def daily_precipitation_totals(precipitation: DataFrame) -> DataFrame:
    """Exact total and reading count per station and day."""
    return daily_totals(precipitation)


_DAILY_T = """
SELECT station, obs_date, sum(CAST(round(value * 10) AS BIGINT)) AS t, count(*) AS n_readings
FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

DAILY_PRECIPITATION_TOTALS_SQL = f"""
SELECT station, obs_date, CAST(t AS DOUBLE) / 10 AS total, n_readings FROM ({_DAILY_T})
"""


def station_monthly_totals(precipitation: DataFrame) -> DataFrame:
    """Exact total and number of reporting days per station and month."""
    return (
        daily_tenths_totals(precipitation)
        .groupBy("station", year_of().alias("year"), month_of().alias("month"))
        .agg(F.sum("total_t").alias("t"), F.count(F.lit(1)).alias("n_days"))
        .select("station", "year", "month", from_tenths("t").alias("total"), "n_days")
    )


STATION_MONTHLY_PRECIPITATION_SQL = f"""
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       CAST(sum(t) AS DOUBLE) / 10 AS total, count(*) AS n_days
FROM ({_DAILY_T}) GROUP BY 1, 2, 3
"""


def yearly_totals(precipitation: DataFrame) -> DataFrame:
    """Yearly total, reporting days and wettest day (earliest on ties) per station."""
    return (
        daily_tenths_totals(precipitation)
        .groupBy("station", year_of().alias("year"))
        .agg(
            F.sum("total_t").alias("t"),
            F.count(F.lit(1)).alias("n_days"),
            F.min(F.struct(F.negate("total_t").alias("k"), F.col("obs_date").alias("d"))).alias("w"),
        )
        .select(
            "station",
            "year",
            from_tenths("t").alias("total"),
            "n_days",
            F.col("w.d").alias("wettest_date"),
            from_tenths(F.negate("w.k")).alias("wettest_total"),
        )
    )


YEARLY_PRECIPITATION_TOTALS_SQL = f"""
WITH d AS ({_DAILY_T})
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(sum(t) AS DOUBLE) / 10 AS total, count(*) AS n_days,
       arg_min(obs_date, (-t, obs_date)) AS wettest_date, CAST(max(t) AS DOUBLE) / 10 AS wettest_total
FROM d GROUP BY 1, 2
"""


def wet_days(precipitation: DataFrame, wet_tenths: int = WET_MM_TENTHS) -> DataFrame:
    """Days with a total of at least 1.0 mm, and days with any total, per station and month."""
    return (
        daily_tenths_totals(precipitation)
        .groupBy("station", year_of().alias("year"), month_of().alias("month"))
        .agg(
            F.count(F.when(F.col("total_t") >= wet_tenths, 1)).alias("wet_days"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


MONTHLY_WET_DAYS_SQL = f"""
SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       count(*) FILTER (WHERE t >= 10) AS wet_days, count(*) AS n_days
FROM ({_DAILY_T}) GROUP BY 1, 2, 3
"""


def rolling_7day(precipitation: DataFrame) -> DataFrame:
    """Sum of a station's daily totals over the seven days ending on each reported day."""
    daily = daily_tenths_totals(precipitation).withColumn("day", epoch_day())
    w = Window.partitionBy("station").orderBy("day").rangeBetween(-6, 0)
    return daily.select(
        "station",
        "obs_date",
        from_tenths(F.sum("total_t").over(w)).alias("total_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


ROLLING_PRECIPITATION_7DAY_SQL = f"""
SELECT station, obs_date,
       CAST(sum(t) OVER w AS DOUBLE) / 10 AS total_7d, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM ({_DAILY_T})
WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def dry_spells(precipitation: DataFrame, dry_below_tenths: int = WET_MM_TENTHS, min_days: int = 10) -> DataFrame:
    """Runs of at least ``min_days`` consecutive reported days with under 1.0 mm each."""
    runs = consecutive_runs(
        daily_tenths_totals(precipitation),
        F.col("total_t") < dry_below_tenths,
        min_days,
        {"total_t": F.sum("total_t")},
    )
    return runs.select("station", "start_date", "end_date", "days", from_tenths("total_t").alias("total"))


DRY_SPELLS_SQL = f"""
WITH q AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS isl
           FROM ({_DAILY_T}) WHERE t < 10)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(max(obs_date) - min(obs_date) + 1 AS INTEGER) AS days, CAST(sum(t) AS DOUBLE) / 10 AS total
FROM q GROUP BY station, isl HAVING max(obs_date) - min(obs_date) + 1 >= 10
"""


def regional_daily(precipitation: DataFrame, region: DataFrame) -> DataFrame:
    """Mean daily total over the region's stations that reported that day."""
    daily = daily_tenths_totals(only_stations(precipitation, region))
    return daily.groupBy("obs_date").agg(
        (F.sum("total_t").cast("double") / F.count(F.lit(1)) / F.lit(10.0)).alias("avg_total"),
        F.count(F.lit(1)).alias("n_stations"),
    )


REGIONAL_DAILY_PRECIPITATION_SQL = """
WITH d AS (SELECT station, obs_date, sum(CAST(round(value * 10) AS BIGINT)) AS t
           FROM precipitation_readings
           WHERE value IS NOT NULL AND station IN (SELECT station FROM county_stations) GROUP BY 1, 2)
SELECT obs_date, avg(CAST(t AS DOUBLE) / 10) AS avg_total, count(*) AS n_stations FROM d GROUP BY 1
"""


def approx_daily_percentiles(precipitation: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each station's daily totals."""
    daily = daily_totals(precipitation)
    return daily.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "station", "n_days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def occurrence_markov(precipitation: DataFrame, wet_tenths: int = RAIN_DAY_TENTHS) -> DataFrame:
    """Wet/dry transition probabilities per station and calendar month of the first day.

    A transition is a pair of consecutive calendar days that both have a
    total; a day is wet at 0.1 mm or more.
    """
    daily = daily_tenths_totals(precipitation).select(
        "station", "obs_date", (F.col("total_t") >= wet_tenths).alias("wet")
    )
    w = Window.partitionBy("station").orderBy("obs_date")
    pairs = (
        daily.withColumn("next_date", F.lead("obs_date").over(w))
        .withColumn("next_wet", F.lead("wet").over(w))
        .where(F.col("next_date") == F.date_add("obs_date", 1))
    )
    dry_start, wet_start = ~F.col("wet"), F.col("wet")
    return pairs.groupBy("station", month_of().alias("month")).agg(
        F.count(F.when(dry_start, 1)).alias("n_dry"),
        F.count(F.when(wet_start, 1)).alias("n_wet"),
        F.try_divide(F.count(F.when(dry_start & F.col("next_wet"), 1)), F.count(F.when(dry_start, 1)).cast("double")).alias("p_wet_after_dry"),
        F.try_divide(F.count(F.when(wet_start & F.col("next_wet"), 1)), F.count(F.when(wet_start, 1)).cast("double")).alias("p_wet_after_wet"),
    )


PRECIPITATION_OCCURRENCE_MARKOV_SQL = f"""
WITH d AS (SELECT station, obs_date, t >= 1 AS wet FROM ({_DAILY_T})),
p AS (SELECT *, lead(obs_date) OVER w AS next_date, lead(wet) OVER w AS next_wet FROM d
      WINDOW w AS (PARTITION BY station ORDER BY obs_date))
SELECT station, CAST(month(obs_date) AS BIGINT) AS month,
       count(*) FILTER (WHERE NOT wet) AS n_dry, count(*) FILTER (WHERE wet) AS n_wet,
       CASE WHEN count(*) FILTER (WHERE NOT wet) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE NOT wet AND next_wet))::DOUBLE / count(*) FILTER (WHERE NOT wet) END AS p_wet_after_dry,
       CASE WHEN count(*) FILTER (WHERE wet) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE wet AND next_wet))::DOUBLE / count(*) FILTER (WHERE wet) END AS p_wet_after_wet
FROM p WHERE next_date = obs_date + 1 GROUP BY 1, 2
"""


EULER_GAMMA = 0.5772156649


def return_levels(precipitation: DataFrame, periods: tuple[int, ...] = (10, 50, 100), min_years: int = 20) -> DataFrame:
    """Daily total (mm) that each station exceeds once in 10, 50 and 100 years on average.

    A Gumbel distribution is fitted to the largest daily total of every year
    by the method of moments.  Stations with fewer than ``min_years`` years
    get no row.
    """
    yearly = daily_tenths_totals(precipitation).groupBy("station", year_of().alias("year")).agg(F.max("total_t").alias("t"))
    fitted = (
        yearly.groupBy("station")
        .agg(F.count(F.lit(1)).alias("n_years"), F.avg(from_tenths("t")).alias("mean"), F.stddev_samp(from_tenths("t")).alias("deviation"))
        .where(F.col("n_years") >= min_years)
    )
    scale = F.col("deviation") * (math.sqrt(6) / math.pi)
    level = lambda years: F.col("mean") - scale * (EULER_GAMMA + math.log(-math.log(1 - 1 / years)))
    return fitted.select("station", "n_years", *[level(years).alias(f"level_{years}") for years in periods])


PRECIPITATION_RETURN_LEVELS_SQL = f"""
WITH m AS (SELECT station, year(obs_date) AS year, CAST(max(t) AS DOUBLE) / 10 AS x FROM ({_DAILY_T}) GROUP BY 1, 2),
f AS (SELECT station, count(*) AS n_years, avg(x) AS mean, stddev_samp(x) * sqrt(6) / pi() AS scale FROM m GROUP BY 1 HAVING count(*) >= 20),
g AS (SELECT *, mean - {EULER_GAMMA} * scale AS location FROM f)
SELECT station, n_years, location - scale * ln(-ln(1 - 1 / 10.0)) AS level_10,
       location - scale * ln(-ln(1 - 1 / 50.0)) AS level_50, location - scale * ln(-ln(1 - 1 / 100.0)) AS level_100
FROM g
"""


# --- runners --------------------------------------------------------------------------------


def run_daily_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    return daily_precipitation_totals(tables.precipitation(spark, root))


def run_station_monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return station_monthly_totals(tables.precipitation(spark, root))


def run_yearly_precipitation_totals(spark: SparkSession, root: str) -> DataFrame:
    return yearly_totals(tables.precipitation(spark, root))


def run_monthly_wet_days(spark: SparkSession, root: str) -> DataFrame:
    return wet_days(tables.precipitation(spark, root))


def run_rolling_precipitation_7day(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day(tables.precipitation(spark, root))


def run_dry_spells(spark: SparkSession, root: str) -> DataFrame:
    return dry_spells(tables.precipitation(spark, root))


def run_regional_daily_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return regional_daily(tables.precipitation(spark, root), tables.county_stations(spark, root))


def run_approx_daily_precipitation_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_percentiles(tables.precipitation(spark, root))


def run_precipitation_occurrence_markov(spark: SparkSession, root: str) -> DataFrame:
    return occurrence_markov(tables.precipitation(spark, root))


def run_precipitation_return_levels(spark: SparkSession, root: str) -> DataFrame:
    return return_levels(tables.precipitation(spark, root))
