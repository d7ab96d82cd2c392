"""Station geometry and the station dimension.

Distances from a point, stations near each forecast request, nearest
neighbours, correlated neighbour pairs, inverse-distance interpolation onto
a grid, and the merge of station change records into the current station
list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_of
from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..operators.aggregates import non_null
from ..operators.spatial import distinct_positions, pairs_within
from ..session import materialize
from ..sources import tables
from .daily_series import correlated, station_blocks

POINT = (55.9, 12.7166)


def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
        f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )


# --- distances from a point ------------------------------------------------------------------


def distances_from(stations: DataFrame, latitude: float = POINT[0], longitude: float = POINT[1]) -> DataFrame:
    """True great-circle distance from a point to each station id (smallest over its positions)."""
    pos = distinct_positions(stations)
    return pos.groupBy("station").agg(
        F.min(haversine_km(latitude, longitude, "latitude", "longitude")).alias("distance_km")
    )


STATION_DISTANCES_SQL = f"""
SELECT station, min({_hav_sql('55.9', '12.7166', 'latitude', 'longitude')}) AS distance_km
FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1
"""


def stations_near_requests(requests: DataFrame, stations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Stations within ``radius_km`` (inclusive) of each request's place, each id once at its smallest distance."""
    req = requests.select("request_id", F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"))
    pos = distinct_positions(stations).select(
        "station", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon")
    )
    near = pairs_within(req, pos, radius_km)
    return near.groupBy("request_id", "station").agg(F.min("distance_km").alias("distance_km"))


STATIONS_WITHIN_RADIUS_SQL = f"""
SELECT q.request_id, s.station, min({_hav_sql('q.latitude', 'q.longitude', 's.latitude', 's.longitude')}) AS distance_km
FROM forecast_requests q, weather_stations s
WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
  AND {_hav_sql('q.latitude', 'q.longitude', 's.latitude', 's.longitude')} <= 50
GROUP BY 1, 2
"""


# --- nearest neighbours ------------------------------------------------------------------------


def _neighbour_distances(positions: DataFrame, targets: DataFrame, radius_km: float) -> DataFrame:
    """(station, neighbor, distance_km) for target stations and other ids within ``radius_km``."""
    lhs = positions.join(targets, "station", "left_semi").select(
        "station", F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon")
    )
    rhs = positions.select(
        F.col("station").alias("neighbor"), F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon")
    )
    near = pairs_within(lhs, rhs, radius_km).where(F.col("station") != F.col("neighbor"))
    return near.groupBy("station", "neighbor").agg(F.min("distance_km").alias("distance_km"))


def _usual_radius_km(box, k: int) -> float:
    """Radius of a circle with about ``2 * k`` ids if all ids were spread evenly over their bounding box."""
    if not box.n_ids:
        return 1.0
    height = math.radians(box.north - box.south) * EARTH_RADIUS_KM
    width = math.radians(box.east - box.west) * EARTH_RADIUS_KM * math.cos(math.radians((box.north + box.south) / 2))
    return max(1.0, math.sqrt(2 * k * height * width / (math.pi * box.n_ids)))


def nearest_neighbours(stations: DataFrame, k: int = 5, start_radius_km: float | None = None) -> DataFrame:
    """The ``k`` nearest other station ids of every station id, ranked by distance then id.

    Exact k-nearest search by widening radius: every station whose k-th
    neighbour lies within the current radius is final, since all ids within
    the radius are found; the others are searched again at twice the
    radius, until the radius covers the whole sphere.  The first radius
    follows from how dense the stations are, so a dense network does not
    pair each station with hundreds of others.  Each round handles only the
    unresolved stations, and the unresolved set is written to the shared
    work folder so lineage stays short.
    """
    positions = distinct_positions(stations)
    ids = positions.select("station").distinct()
    box = positions.agg(
        F.count_distinct("station").alias("n_ids"),
        F.min("latitude").alias("south"), F.max("latitude").alias("north"),
        F.min("longitude").alias("west"), F.max("longitude").alias("east"),
    ).first()
    n_ids = box.n_ids
    half_circumference = math.pi * EARTH_RADIUS_KM
    radius = start_radius_km or _usual_radius_km(box, k)
    pending = ids
    done = []
    w = Window.partitionBy("station").orderBy("distance_km", "neighbor")
    while True:
        covers_all = radius >= half_circumference
        cand = _neighbour_distances(positions, pending, radius).withColumn("rank", F.row_number().over(w))
        found = cand.groupBy("station").agg(F.count(F.lit(1)).alias("n_found"))
        if covers_all:
            ready = pending
        else:
            ready = found.where((F.col("n_found") >= k) | (F.col("n_found") >= n_ids - 1)).select("station")
        done.append(cand.where(F.col("rank") <= k).join(ready, "station", "left_semi"))
        if covers_all:
            break
        pending = materialize(pending.join(ready, "station", "left_anti"), "nearest-pending")
        if pending.isEmpty():
            break
        radius *= 2
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("station", F.col("rank").cast("int").alias("rank"), "neighbor", "distance_km")


NEIGHBOUR_DISTANCE_SQL = f"""
WITH p AS (SELECT DISTINCT station, latitude, longitude FROM weather_stations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.station, b.station AS neighbor,
       min({_hav_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) AS distance_km
FROM p a, p b WHERE a.station <> b.station GROUP BY 1, 2
"""

NEAREST_STATIONS_SQL = f"""
WITH d AS ({NEIGHBOUR_DISTANCE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbor) AS rank FROM d)
SELECT station, CAST(rank AS INTEGER) AS rank, neighbor, distance_km FROM r WHERE rank <= 5
"""


# --- correlated neighbour pairs ------------------------------------------------------------------


def pair_correlation(
    temperature: DataFrame, stations: DataFrame, max_km: float = 100.0, min_days: int = 30
) -> DataFrame:
    """Pearson correlation of daily mean temperature for station pairs under ``max_km`` apart."""
    pos = distinct_positions(stations)
    lhs = pos.select(F.col("station").alias("station_a"), F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"))
    rhs = pos.select(F.col("station").alias("station_b"), F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon"))
    pairs = (
        pairs_within(lhs, rhs, max_km, inclusive=False)
        .where(F.col("station_a") < F.col("station_b"))
        .groupBy("station_a", "station_b")
        .agg(F.min("distance_km").alias("distance_km"))
    )
    return correlated(non_null(temperature), pairs, station_blocks(stations, max_km), min_days)


STATION_PAIR_CORRELATION_SQL = f"""
WITH p AS (SELECT DISTINCT station, latitude, longitude FROM weather_stations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pr AS (SELECT a.station AS station_a, b.station AS station_b,
              min({_hav_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) AS distance_km
       FROM p a, p b WHERE a.station < b.station GROUP BY 1, 2 HAVING min({_hav_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')}) < 100),
d AS (SELECT station, obs_date, avg(value) AS m FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT pr.station_a, pr.station_b, pr.distance_km, count(*) AS n_days, corr(x.m, y.m) AS correlation
FROM pr JOIN d x ON x.station = pr.station_a JOIN d y ON y.station = pr.station_b AND y.obs_date = x.obs_date
GROUP BY 1, 2, 3 HAVING count(*) >= 30 AND var_pop(x.m) > 0 AND var_pop(y.m) > 0
"""


# --- inverse-distance grid ------------------------------------------------------------------------


def half_degree_grid(spark: SparkSession, lat_range=(55.0, 69.0), lon_range=(11.0, 24.0), step: float = 0.5) -> DataFrame:
    """Grid points (latitude, longitude) over the ranges, inclusive, in steps of ``step``."""
    n_lat = int(round((lat_range[1] - lat_range[0]) / step)) + 1
    n_lon = int(round((lon_range[1] - lon_range[0]) / step)) + 1
    ids = spark.range(n_lat * n_lon)
    return ids.select(
        (F.lit(lat_range[0]) + F.floor(F.col("id") / n_lon) * step).alias("latitude"),
        (F.lit(lon_range[0]) + (F.col("id") % n_lon) * step).alias("longitude"),
    )


def first_positions(stations: DataFrame) -> DataFrame:
    """One position per station: its listed row with the smallest latitude, then longitude; rows without either are ignored."""
    placed = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    first = placed.groupBy("station").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return first.select("station", "p.latitude", "p.longitude")


def idw_grid(temperature: DataFrame, stations: DataFrame, grid: DataFrame, radius_km: float = 100.0, near_km: float = 0.001) -> DataFrame:
    """Inverse-distance-weighted monthly means on grid points.

    A station's position is its listed row with the smallest latitude, then
    longitude.  For each grid point and month, stations with a monthly mean
    within ``radius_km`` contribute m / d^2 over 1 / d^2; a station closer
    than ``near_km`` gives its own mean (several such: their plain mean).
    """
    pos = first_positions(stations).toDF("station", "r_lat", "r_lon")
    points = grid.select(F.col("latitude").alias("l_lat"), F.col("longitude").alias("l_lon"))
    links = pairs_within(points, pos, radius_km)
    monthly = (
        non_null(temperature)
        .groupBy("station", year_of().alias("year"), month_of().alias("month"))
        .agg(F.avg("value").alias("m"))
    )
    near = F.col("distance_km") < near_km
    inv = F.lit(1.0) / (F.col("distance_km") * F.col("distance_km"))
    return (
        links.join(monthly, "station")
        .groupBy("l_lat", "l_lon", "year", "month")
        .agg(
            F.sum(F.when(~near, F.col("m") * inv)).alias("num"),
            F.sum(F.when(~near, inv)).alias("den"),
            F.avg(F.when(near, F.col("m"))).alias("near_mean"),
            F.count(F.lit(1)).alias("n_stations"),
        )
        .select(
            F.col("l_lat").alias("latitude"),
            F.col("l_lon").alias("longitude"),
            "year",
            "month",
            F.coalesce(F.col("near_mean"), F.col("num") / F.col("den")).alias("estimate"),
            "n_stations",
        )
    )


IDW_MONTHLY_GRID_SQL = f"""
WITH g AS (SELECT 55.0 + 0.5 * i AS latitude, 11.0 + 0.5 * j AS longitude
           FROM range(29) a(i), range(27) b(j)),
p AS (SELECT station, arg_min(latitude, (latitude, longitude)) AS lat, arg_min(longitude, (latitude, longitude)) AS lon
      FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1),
l AS (SELECT g.latitude, g.longitude, p.station, {_hav_sql('g.latitude', 'g.longitude', 'p.lat', 'p.lon')} AS d FROM g, p),
m AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month, avg(value) AS m
      FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3)
SELECT l.latitude, l.longitude, m.year, m.month,
       coalesce(avg(m.m) FILTER (WHERE l.d < 0.001),
                sum(m.m / (l.d * l.d)) FILTER (WHERE l.d >= 0.001) / sum(1 / (l.d * l.d)) FILTER (WHERE l.d >= 0.001)) AS estimate,
       count(*) AS n_stations
FROM l JOIN m USING (station) WHERE l.d <= 100 GROUP BY 1, 2, 3, 4
"""


# --- station dimension -----------------------------------------------------------------------------

DIMENSION_SCHEMA = "station string, name string, latitude double, longitude double, elevation double, updated_at timestamp"
HISTORY_SCHEMA = DIMENSION_SCHEMA + ", update_id bigint, present boolean"


def initial_dimension(weather_stations: DataFrame) -> DataFrame:
    """One row per station id: the listed row with the latest readings_from, then greatest latitude, longitude."""
    best = weather_stations.groupBy("station").agg(
        F.max(F.struct("readings_from", "latitude", "longitude", "name", "elevation")).alias("r")
    )
    return best.select(
        "station",
        F.col("r.name").alias("name"),
        F.col("r.latitude").alias("latitude"),
        F.col("r.longitude").alias("longitude"),
        F.col("r.elevation").alias("elevation"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )


def apply_changes(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The last known version of every station, deleted ones included (``HISTORY_SCHEMA``).

    Changes count in (updated_at, update_id) order, whenever they arrive, so
    the last one decides: an upsert sets all four attributes (NULLs
    included), a delete leaves a row with ``present`` false.  Because of
    that row, an older upsert that arrives in a later batch can't bring a
    deleted station back.  Other actions are ignored, and applying the same
    changes again leaves the result unchanged.
    """
    versions = ["updated_at", "update_id", "present", "name", "latitude", "longitude", "elevation"]
    changes = updates.where(F.col("action").isin("upsert", "delete")).withColumn("present", F.col("action") == "upsert")
    both = history.select("station", *versions).unionByName(changes.select("station", *versions))
    last = both.groupBy("station").agg(F.max(F.struct(*versions)).alias("v"))
    return last.select("station", "v.name", "v.latitude", "v.longitude", "v.elevation", "v.updated_at", "v.update_id", "v.present")


def as_history(dimension: DataFrame) -> DataFrame:
    """A current station dimension as the start of a history: no update ids, every station present."""
    return dimension.select("*", F.lit(None).cast("bigint").alias("update_id"), F.lit(True).alias("present"))


def current_stations(history: DataFrame) -> DataFrame:
    """The stations of a history that aren't deleted, with the columns of the dimension."""
    return history.where("present").drop("update_id", "present")


def apply_updates(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a current station dimension (see ``apply_changes``)."""
    return current_stations(apply_changes(as_history(dimension), updates))


def merge_station_updates(weather_stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Current station dimension: the station list with all change records applied."""
    return apply_updates(initial_dimension(weather_stations), updates)


MERGE_STATION_UPDATES_SQL = """
WITH base AS (
  SELECT station, arg_max(name, (readings_from, latitude, longitude)) AS name,
         arg_max(latitude, (readings_from, latitude, longitude)) AS latitude,
         arg_max(longitude, (readings_from, latitude, longitude)) AS longitude,
         arg_max(elevation, (readings_from, latitude, longitude)) AS elevation
  FROM weather_stations GROUP BY 1),
u AS (SELECT * FROM station_updates WHERE action IN ('upsert', 'delete')),
last AS (SELECT station, arg_max(action, (updated_at, update_id)) AS action, arg_max(name, (updated_at, update_id)) AS name,
                arg_max(latitude, (updated_at, update_id)) AS latitude, arg_max(longitude, (updated_at, update_id)) AS longitude,
                arg_max(elevation, (updated_at, update_id)) AS elevation, max(updated_at) AS updated_at
         FROM u GROUP BY 1)
SELECT station, name, latitude, longitude, elevation, CAST(NULL AS TIMESTAMP) AS updated_at
FROM base WHERE station NOT IN (SELECT station FROM last)
UNION ALL
SELECT station, name, latitude, longitude, elevation, CAST(updated_at AS TIMESTAMP) FROM last WHERE action = 'upsert'
"""


def merge_into_table(spark: SparkSession, table_path: str, updates: DataFrame, out_path: str) -> DataFrame:
    """Apply ``updates`` to the station table at ``table_path``, write its next version to ``out_path`` and return the current stations.

    Both tables hold the last version of every station, deleted ones
    included.  A table with the columns of the dimension only is read as one
    without deleted stations.
    """
    history = spark.read.schema(HISTORY_SCHEMA).parquet(table_path).fillna(True, subset=["present"])
    apply_changes(history, updates).write.mode("errorifexists").parquet(out_path)
    return current_stations(spark.read.schema(HISTORY_SCHEMA).parquet(out_path))


# --- runners -------------------------------------------------------------------------------------------


def run_station_distances(spark: SparkSession, root: str) -> DataFrame:
    return distances_from(tables.stations(spark, root))


def run_stations_within_radius(spark: SparkSession, root: str) -> DataFrame:
    return stations_near_requests(tables.forecast_requests(spark, root), tables.stations(spark, root))


def run_nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    return nearest_neighbours(tables.stations(spark, root))


def run_station_pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    return pair_correlation(tables.temperature(spark, root), tables.stations(spark, root))


def run_idw_monthly_grid(spark: SparkSession, root: str) -> DataFrame:
    return idw_grid(tables.temperature(spark, root), tables.stations(spark, root), half_degree_grid(spark))


def run_merge_station_updates(spark: SparkSession, root: str) -> DataFrame:
    """Write the station list as a station table, merge all updates into it and return the current stations."""
    table = materialize(as_history(initial_dimension(tables.stations(spark, root))), "station-table")
    merged = materialize(apply_changes(table, tables.station_updates(spark, root)), "station-table")
    return current_stations(merged)
