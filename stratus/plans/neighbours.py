"""Checks of stations against their neighbours: breaks in the record, and days that disagree.

The readings are reduced to monthly or daily means first.  What is compared with the
neighbours then grows with stations and calendar, not with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..operators.aggregates import non_null
from ..operators.relational import only_stations
from ..operators.spatial import distinct_positions, pairs_within
from ..session import materialize
from ..sources import tables
from .daily_series import far_from_neighbours, station_blocks
from .stations import NEIGHBOUR_DISTANCE_SQL


def neighbour_pairs(stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """Every listed station with each other one at most ``radius_km`` away, by their closest listed positions."""
    positions = distinct_positions(stations)
    here = positions.toDF("station", "l_lat", "l_lon")
    there = positions.toDF("neighbor", "r_lat", "r_lon")
    return pairs_within(here, there, radius_km).where("station != neighbor").select("station", "neighbor").distinct()


def relative_departures(temperature: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """``q`` of every listed station and year: how much warmer it was than usual, compared with its neighbours.

    A year's departure is the mean of its readings, each less the station's mean of
    that calendar month.  Years in which no neighbour has readings are left out.
    """
    monthly = only_stations(non_null(temperature), stations).groupBy("station", year_of().alias("year"), month_of().alias("month"))
    monthly = materialize(monthly.agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")), "monthly-sums")
    usual = monthly.groupBy("station", "month").agg((F.sum("total") / F.sum("n")).alias("usual"))
    departures = monthly.join(usual, ["station", "month"]).groupBy("station", "year")
    departures = materialize(departures.agg((F.sum(F.col("total") - F.col("n") * F.col("usual")) / F.sum("n")).alias("departure")), "departures")
    near = departures.select(F.col("station").alias("neighbor"), "year", F.col("departure").alias("near"))
    around = neighbour_pairs(stations, radius_km).join(near, "neighbor").groupBy("station", "year").agg(F.avg("near").alias("near"))
    return departures.join(around, ["station", "year"]).select("station", "year", (F.col("departure") - F.col("near")).alias("q"))


def likely_breaks(series: DataFrame, keys: list[str], least_years: int = 10) -> DataFrame:
    """The most likely break in each series of yearly values ``q``, by the standard normal homogeneity test.

    Returns the keys, ``n_years``, ``break_year`` (the last year before the break), ``statistic``
    and ``shift`` (mean after the break minus mean before it).  Series of fewer than ``least_years`` values
    or of equal values are left out.  Each split is scored from running sums, so a
    series is sorted once.
    """
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    rows = series.select(
        *keys, "year", F.count(F.lit(1)).over(whole).alias("n_years"), F.avg("q").over(whole).alias("mean"), F.stddev_pop("q").over(whole).alias("spread"),
        (F.max("q").over(whole) > F.min("q").over(whole)).alias("varies"), F.count(F.lit(1)).over(so_far).alias("k"), F.sum("q").over(so_far).alias("before"), F.sum("q").over(whole).alias("total"),
    ).where((F.col("n_years") >= least_years) & F.col("varies") & (F.col("k") < F.col("n_years")))
    low, high = F.col("before") / F.col("k"), (F.col("total") - F.col("before")) / (F.col("n_years") - F.col("k"))
    a, b = (low - F.col("mean")) / F.col("spread"), (high - F.col("mean")) / F.col("spread")
    split = F.struct(
        # Equal splits may differ in their last digits; the earliest of them counts.
        F.round(F.col("k") * a * a + (F.col("n_years") - F.col("k")) * b * b, 9).alias("rank"), (-F.col("year")).alias("order"),
        (F.col("k") * a * a + (F.col("n_years") - F.col("k")) * b * b).alias("statistic"), (high - low).alias("shift"),
    )
    best = rows.groupBy(*keys, "n_years").agg(F.max(split).alias("best"))
    return best.select(*keys, "n_years", (-F.col("best.order")).alias("break_year"), "best.statistic", "best.shift")


def inconsistent_days(temperature: DataFrame, stations: DataFrame, radius_km: float = 100.0, degrees: float = 10.0, least_neighbours: int = 3) -> DataFrame:
    """Station-days whose mean is more than ``degrees`` from the median of the neighbours' means on that day."""
    readings = only_stations(non_null(temperature), stations)
    return far_from_neighbours(readings, neighbour_pairs(stations, radius_km), station_blocks(stations, radius_km), degrees, least_neighbours)


_NEAR_SQL = f"near AS (SELECT station, neighbor FROM ({NEIGHBOUR_DISTANCE_SQL}) WHERE distance_km <= 100)"

STATION_HOMOGENEITY_TEST_SQL = f"""
WITH {_NEAR_SQL},
r AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, value - avg(value) OVER (PARTITION BY station, month(obs_date)) AS d
      FROM temperature_readings WHERE value IS NOT NULL AND station IN (SELECT station FROM weather_stations)),
y AS (SELECT station, year, avg(d) AS d FROM r GROUP BY 1, 2),
q AS (SELECT y.station, y.year, any_value(y.d) - avg(o.d) AS q FROM y JOIN near USING (station) JOIN y o ON o.station = near.neighbor AND o.year = y.year GROUP BY 1, 2),
z AS (SELECT *, (q - avg(q) OVER s) / nullif(stddev_pop(q) OVER s, 0) AS z, count(*) OVER s AS n, row_number() OVER (s ORDER BY year) AS k FROM q WINDOW s AS (PARTITION BY station)),
t AS (SELECT a.station, a.n, a.year, a.k,
             a.k * pow(avg(b.z) FILTER (WHERE b.k <= a.k), 2) + (a.n - a.k) * pow(avg(b.z) FILTER (WHERE b.k > a.k), 2) AS t,
             avg(b.q) FILTER (WHERE b.k > a.k) - avg(b.q) FILTER (WHERE b.k <= a.k) AS shift
      FROM z a JOIN z b USING (station) WHERE a.n >= 10 AND a.k < a.n AND a.z IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT station, n AS n_years, year AS break_year, t AS statistic, shift
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY round(t, 9) DESC, year) AS place FROM t) WHERE place = 1
"""

NEIGHBOR_CONSISTENCY_CHECK_SQL = f"""
WITH {_NEAR_SQL},
d AS (SELECT station, obs_date, avg(value) AS m FROM temperature_readings
      WHERE value IS NOT NULL AND station IN (SELECT station FROM weather_stations) GROUP BY 1, 2)
SELECT d.station, d.obs_date, d.m AS mean_value, median(o.m) AS neighbor_median, count(*) AS n_neighbors
FROM d JOIN near USING (station) JOIN d o ON o.station = near.neighbor AND o.obs_date = d.obs_date
GROUP BY 1, 2, 3 HAVING count(*) >= 3 AND abs(d.m - median(o.m)) > 10.000001
"""


def run_station_homogeneity_test(spark: SparkSession, root: str) -> DataFrame:
    return likely_breaks(relative_departures(tables.temperature(spark, root), tables.stations(spark, root)), ["station"])


def run_neighbor_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return inconsistent_days(tables.temperature(spark, root), tables.stations(spark, root))
