"""Temperature departures of a whole area, with every part of it weighing by its size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..operators.aggregates import non_null, stations_by_key
from ..operators.relational import broadcast_if_small
from ..session import materialize
from ..sources import tables
from .stations import first_positions


def area_index(temperature: DataFrame, stations: DataFrame, normal_years: tuple[int, int] = (1961, 1990)) -> DataFrame:
    """Yearly mean departure from the normal of ``normal_years``, over the area of all listed stations.

    A station's anomaly is its monthly mean less the plain mean of its monthly
    means for that calendar month in the normal years.  Stations are averaged
    within boxes of one degree first, so a dense network counts no more than a
    sparse one, and boxes weigh by the cosine of their middle latitude.
    Stations without a position or without a normal don't count.
    """
    places = broadcast_if_small(first_positions(stations).select("station", F.floor("latitude").alias("south"), F.floor("longitude").alias("west")))
    monthly = non_null(temperature).groupBy("station", year_of().alias("year"), month_of().alias("month")).agg(F.avg("value").alias("mean"))
    monthly = materialize(monthly.join(places, "station"), "monthly-means")
    normals = monthly.where(F.col("year").between(*normal_years)).groupBy("station", "month").agg(F.avg("mean").alias("normal"))
    anomalies = monthly.join(normals, ["station", "month"]).withColumn("anomaly", F.col("mean") - F.col("normal"))
    boxes = anomalies.groupBy("year", "month", "south", "west").agg(F.avg("anomaly").alias("anomaly"))
    size = F.cos(F.radians(F.col("south") + 0.5))
    months = boxes.groupBy("year", "month").agg((F.sum(F.col("anomaly") * size) / F.sum(size)).alias("anomaly"))
    years = months.groupBy("year").agg(F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("n_months"))
    return years.join(stations_by_key(anomalies, ["year"], "n_stations"), "year")


AREA_TEMPERATURE_INDEX_SQL = """
WITH p AS (SELECT station, floor(min(latitude)) AS south, floor(arg_min(longitude, (latitude, longitude))) AS west
           FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1),
m AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, month(obs_date) AS month, avg(value) AS mean
      FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT station, month, avg(mean) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY 1, 2),
a AS (SELECT station, year, month, south, west, mean - normal AS anomaly FROM m JOIN n USING (station, month) JOIN p USING (station)),
b AS (SELECT year, month, south, cos(radians(south + 0.5)) AS size, avg(anomaly) AS anomaly FROM a GROUP BY year, month, south, west),
y AS (SELECT year, month, sum(anomaly * size) / sum(size) AS anomaly FROM b GROUP BY 1, 2)
SELECT year, avg(anomaly) AS anomaly, count(*) AS n_months, (SELECT count(DISTINCT station) FROM a WHERE a.year = y.year) AS n_stations
FROM y GROUP BY year
"""


def run_area_temperature_index(spark: SparkSession, root: str) -> DataFrame:
    return area_index(tables.temperature(spark, root), tables.stations(spark, root))
