"""Gaussian-kernel (Nadaraya-Watson) temperature forecasts.

A forecast for a place, a date and an hour is the weighted mean of all
earlier readings, where each reading's weight combines three Gaussian
kernels ``exp(-(gap / h)^2)``: the station's distance from the place, the
day gap ``|days between| mod 365`` and the hour gap on a 24-hour clock.
The weights are either added (sum kernel) or multiplied (product kernel).

Plan.  Readings are first reduced to cells (station, day, hour) holding
the count and sum of values; with fixed stations and calendar this table is
bounded however many readings are delivered.  Many requests are answered
blockwise: groups of stations meet blocks of requests (``_sums_by_hour``), each
station is summed up to every request date once and weighted by its distance
from the request's place (the smallest distance of a repeated id wins), and only sums over
the group's stations leave the task.  No row is ever formed per request and
cell or per date and station.  Because the hour weight
depends only on the observed and target hour, sums are grouped per request
and observed hour before the target hours are applied, so nothing is
multiplied by the number of target hours.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import hour_of
from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..functions.kernel import day_gap, gaussian_weight, hour_gap
from ..operators.aggregates import non_null
from ..operators.relational import exclude_days, up_to
from ..sources import tables
from ..session import materialize, work_folder
from ..sources.text import read_text, write_text

# Default forecast: place, day, bandwidths (distance in km, days, hours) and
# the hours to predict, in output order.
DEFAULT_LATITUDE = 55.9
DEFAULT_LONGITUDE = 12.7166
DEFAULT_DATE = "2014-07-10"
DEFAULT_BANDWIDTHS = (500000.0, 100.0, 5.0)
DEFAULT_HOURS = (0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4)

# Stations are dealt to groups of about so many cells and requests to blocks
# of about so many; a task holds one of each.  A station is summed up once for
# every block, so blocks are large.  A task keeps about so many sums by station
# and date at a time.
CELLS_PER_GROUP = 1_000_000
REQUESTS_PER_BLOCK = 20_000
SUMS_AT_ONCE = 1 << 23

# What the predictions need of the history: counts and value sums, plain, with
# distance and day weights added, and with both multiplied.
HOUR_SUMS = ("n", "sv", "a_w", "a_wv", "m_w", "m_wv")


@dataclass(frozen=True)
class ForecastSpec:
    """Parameters of a kernel forecast.

    ``swap_axes=True`` computes station distances with each point's latitude
    and longitude exchanged, the default convention of this forecast;
    ``False`` uses true geographic distance.
    """

    h_distance_km: float = DEFAULT_BANDWIDTHS[0]
    h_days: float = DEFAULT_BANDWIDTHS[1]
    h_hours: float = DEFAULT_BANDWIDTHS[2]
    swap_axes: bool = True
    day_rule: str = "february_and_29th"
    inclusive: bool = True
    circular_days: bool = False


def forecast_cells(temperature: DataFrame, day_rule: str = "february_and_29th") -> DataFrame:
    """Readings usable by a forecast, reduced to (station, obs_date, hour) with count and value sum."""
    rows = exclude_days(non_null(temperature).where(F.col("obs_time").isNotNull()), day_rule)
    return (
        rows.withColumn("hour", hour_of())
        .where(F.col("hour").isNotNull())
        .groupBy("station", "obs_date", "hour")
        .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("value").alias("sv"))
    )


def station_histories(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per listed station with all its forecast cells, their number and its positions."""
    cell = F.struct(F.unix_date("obs_date").alias("day"), "hour", "n", "sv")
    history = cells.groupBy("station").agg(F.collect_list(cell).alias("cells"), F.count(F.lit(1)).alias("n_cells"))
    return history.join(station_positions(stations), "station")


def forecast_requests(
    temperature: DataFrame,
    stations: DataFrame,
    requests: DataFrame,
    spec: ForecastSpec = ForecastSpec(),
    key: str = "request_id",
    cells: DataFrame | None = None,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Sum- and product-kernel predictions for each request and distinct valid target hour.

    ``requests`` has ``key`` (default request_id), latitude, longitude,
    target_date and target_hours (array of int).  Hours outside 0-23 are
    ignored and a repeated hour is answered once.  A prediction is NULL when
    no reading qualifies or its weights sum to zero.  ``cells`` may pass a
    precomputed (for example snapshotted) ``forecast_cells`` table, and
    ``histories`` a written ``station_histories`` table, which spares jobs that
    answer requests again and again from gathering the cells each time.
    """
    if key != "request_id":
        renamed = requests.withColumnRenamed(key, "request_id")
        out = forecast_requests(temperature, stations, renamed, spec, cells=cells, histories=histories)
        return out.withColumnRenamed("request_id", key)
    req = requests.select("request_id", "latitude", "longitude", "target_date", "target_hours")
    targets = (
        req.select("request_id", F.explode(F.array_distinct("target_hours")).alias("target_hour"))
        .where(F.col("target_hour").between(0, 23))
        .distinct()
    )
    if histories is None:
        n_cells = (temperature if cells is None else cells).count()
        histories = station_histories(forecast_cells(temperature, spec.day_rule) if cells is None else cells, stations)
    else:
        n_cells = histories.agg(F.sum("n_cells")).first()[0] or 0
    n_groups = 1 + n_cells // CELLS_PER_GROUP

    # Each group of stations meets each block of requests once, and what leaves
    # it are sums over its stations: one row per request and observed hour.
    n_blocks = 1 + req.count() // REQUESTS_PER_BLOCK
    groups, blocks = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_groups, n_blocks))
    group = F.pmod(F.xxhash64("station"), F.lit(n_groups)).cast("int")
    history = histories.select("cells", "positions", group.alias("stations"), blocks.alias("requests"))
    places = (
        req.dropna(subset=["latitude", "longitude", "target_date"])
        .withColumn("requests", F.pmod(F.xxhash64("request_id"), F.lit(n_blocks)).cast("int"))
        .select("request_id", "latitude", "longitude", F.unix_date("target_date").alias("day"), "requests", groups.alias("stations"))
    )
    keys = ("stations", "requests")
    schema = f"request_id {dict(req.dtypes)['request_id']}, hour int, " + ", ".join(f"{c} double" for c in HOUR_SUMS)
    sums = history.groupBy(*keys).cogroup(places.groupBy(*keys)).applyInArrow(_sums_by_hour(spec), schema)
    return _answers(sums.groupBy("request_id", "hour").agg(*[F.sum(c).alias(c) for c in HOUR_SUMS]), targets, spec)


def _sums_by_hour(spec: ForecastSpec):
    """For a group of stations and a block of requests: ``HOUR_SUMS`` by request and observed hour.

    Write epoch days as e = 365 p + c (0 <= c < 365).  For a reading on or
    before the date T = 365 P + C, the day gap (T - e) mod 365 equals
    (C - c) mod 365, and "on or before" means p < P, or p = P and c <= C.
    So a station's cells are summed by c over all periods before P, and a date
    reads those sums and the days of its own period, whatever the length of the history.
    """
    import numpy as np
    import pyarrow as pa

    gap = (np.arange(365)[:, None] - np.arange(365)) % 365
    day_weight = np.exp(-((np.minimum(gap, 365 - gap) if spec.circular_days else gap) / spec.h_days) ** 2)
    reached = np.tril(np.ones((365, 365)), 0 if spec.inclusive else -1)
    reached_weight = reached * day_weight

    def up_to_dates(cells, hours, period, number):
        """Counts and value sums up to each date by hour: plain, then weighted by day gap."""
        day, hour, n, sv = (cells.field(c).to_numpy() for c in ("day", "hour", "n", "sv"))
        order = np.argsort(day, kind="stable")
        day, column, both = day[order], np.searchsorted(hours, hour)[order], np.column_stack([n, sv])[order]
        plain, weighted = np.zeros((2, len(period), len(hours) * 2))
        earlier = np.zeros((365, len(hours) * 2))
        seen, begin = np.unique(day // 365, return_index=True)
        first, second = np.searchsorted(period, seen), np.searchsorted(period, seen + 1)
        for i, rows in enumerate(map(slice, begin, [*begin[1:], len(day)])):
            own, later = slice(first[i], second[i]), slice(second[i], first[i + 1] if i + 1 < len(seen) else len(period))
            days, row = np.unique(day[rows] % 365, return_inverse=True)
            daily = np.zeros((len(days), len(hours), 2))
            np.add.at(daily, (row, column[rows]), both[rows])
            daily = daily.reshape(len(days), -1)
            if own.start < own.stop:
                plain[own] = earlier.sum(axis=0) + reached[number[own, None], days] @ daily
                weighted[own] = day_weight[number[own]] @ earlier + reached_weight[number[own, None], days] @ daily
            earlier[days] += daily
            if later.start < later.stop:
                plain[later] = earlier.sum(axis=0)
                weighted[later] = day_weight[number[later]] @ earlier
        return np.hstack([plain, weighted])

    def distance_km(lat1, lon1, lat2, lon2):
        if spec.swap_axes:
            lat1, lon1, lat2, lon2 = lon1, lat1, lon2, lat2
        chord = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(chord), 1))

    def add_up(history: pa.Table, places: pa.Table) -> pa.Table:
        places = places.sort_by("day")
        lists, positions = history["cells"].combine_chunks(), history["positions"].to_pylist()
        hours = np.unique(lists.flatten().field("hour").to_numpy()) if history.num_rows else np.zeros(0, np.int32)
        days, begin, count = np.unique(places["day"].to_numpy(), return_index=True, return_counts=True)
        q_lat, q_lon = (np.radians(places[c].to_numpy())[:, None] for c in ("latitude", "longitude"))
        everywhere = np.zeros((len(days), len(hours) * 4))
        near = np.zeros((places.num_rows, len(hours) * 4))
        # Several stations at a time, so that all requests of a date are weighted by one matrix product.
        at_once = min(64, 1 + SUMS_AT_ONCE // (1 + everywhere.size))
        for a in range(0, len(lists), at_once):
            sums = np.stack([up_to_dates(cells.values, hours, *np.divmod(days, 365)) for cells in lists[a : a + at_once]], axis=1)
            everywhere += sums.sum(axis=1)
            ks = np.empty((places.num_rows, sums.shape[1]))
            for i, listed in enumerate(positions[a : a + at_once]):
                lat, lon = np.radians([[p["lat"], p["lon"]] for p in listed]).T
                ks[:, i] = np.exp(-((distance_km(q_lat, q_lon, lat, lon).min(axis=1) / spec.h_distance_km) ** 2))
            for rows, part in zip(map(slice, begin, begin + count), sums, strict=True):
                near[rows] += ks[rows] @ part
        plain, weighted = np.hsplit(np.repeat(everywhere, count, axis=0), 2)
        near_plain, near_weighted = np.hsplit(near, 2)
        columns = np.stack([plain, near_plain + weighted, near_weighted]).reshape(3, -1, 2).transpose(0, 2, 1).reshape(6, -1)
        ids = places["request_id"].take(pa.array(np.repeat(np.arange(places.num_rows), len(hours))))
        hour = pa.array(np.tile(hours, places.num_rows), pa.int32())
        return pa.table({"request_id": ids, "hour": hour, **dict(zip(HOUR_SUMS, map(pa.array, columns), strict=True))})

    return add_up


def _predictions(weighted: DataFrame, targets: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Both predictions for each target hour, from sums by request, station and observed hour."""
    by_hour = weighted.groupBy("request_id", "hour").agg(
        F.sum("n").alias("n"),
        F.sum("sv").alias("sv"),
        F.sum(F.col("ks") * F.col("n") + F.col("kd_n")).alias("a_w"),
        F.sum(F.col("ks") * F.col("sv") + F.col("kd_sv")).alias("a_wv"),
        F.sum(F.col("ks") * F.col("kd_n")).alias("m_w"),
        F.sum(F.col("ks") * F.col("kd_sv")).alias("m_wv"),
    )
    return _answers(by_hour, targets, spec)


def _answers(by_hour: DataFrame, targets: DataFrame, spec: ForecastSpec) -> DataFrame:
    """Both predictions for each target hour, from ``HOUR_SUMS`` by request and observed hour."""
    kh = gaussian_weight(hour_gap("hour", "target_hour"), spec.h_hours)
    combined = (
        by_hour.join(targets, "request_id")
        .withColumn("kh", kh)
        .groupBy("request_id", "target_hour")
        .agg(
            F.sum(F.col("a_wv") + F.col("kh") * F.col("sv")).alias("sum_num"),
            F.sum(F.col("a_w") + F.col("kh") * F.col("n")).alias("sum_den"),
            F.sum(F.col("kh") * F.col("m_wv")).alias("prod_num"),
            F.sum(F.col("kh") * F.col("m_w")).alias("prod_den"),
        )
    )
    return targets.join(combined, ["request_id", "target_hour"], "left").select(
        "request_id",
        F.col("target_hour").cast("int").alias("target_hour"),
        _safe_ratio("sum_num", "sum_den").alias("prediction_sum"),
        _safe_ratio("prod_num", "prod_den").alias("prediction_product"),
    )


def _day_weight(gap, spec: ForecastSpec):
    g = F.least(gap, 365 - gap) if spec.circular_days else gap
    return gaussian_weight(g, spec.h_days)


def _history_sums(rows: DataFrame, kd) -> DataFrame:
    return (
        rows.select("target_date", "station", "hour", "n", "sv", kd.alias("kd"))
        .groupBy("target_date", "station", "hour")
        .agg(
            F.sum("n").alias("n"),
            F.sum("sv").alias("sv"),
            F.sum(F.col("kd") * F.col("n")).alias("kd_n"),
            F.sum(F.col("kd") * F.col("sv")).alias("kd_sv"),
        )
    )


def _safe_ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def station_positions(stations: DataFrame) -> DataFrame:
    """One row per station id with the array of its listed positions (NULL coordinates ignored)."""
    s = stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return s.groupBy("station").agg(
        F.collect_set(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))).alias("positions")
    )


def nearest_position_km(swap_axes: bool):
    """Distance from the request place (q_lat, q_lon) to the closest position of the station."""

    def dist(p):
        if swap_axes:
            return haversine_km(F.col("q_lon"), F.col("q_lat"), p["lon"], p["lat"])
        return haversine_km(F.col("q_lat"), F.col("q_lon"), p["lat"], p["lon"])

    return F.array_min(F.transform("positions", dist))


def single_request(spark: SparkSession, latitude: float, longitude: float, date, hours) -> DataFrame:
    """One forecast request as a one-row DataFrame (request id 0)."""
    d = date if isinstance(date, _dt.date) else _dt.date.fromisoformat(date)
    return spark.range(1).select(
        F.lit(0).cast("bigint").alias("request_id"),
        F.lit(float(latitude)).alias("latitude"),
        F.lit(float(longitude)).alias("longitude"),
        F.lit(d).alias("target_date"),
        F.array(*[F.lit(int(h)) for h in hours]).cast("array<int>").alias("target_hours"),
    )


def forecast(
    temperature: DataFrame,
    stations: DataFrame,
    latitude: float = DEFAULT_LATITUDE,
    longitude: float = DEFAULT_LONGITUDE,
    date=DEFAULT_DATE,
    hours=DEFAULT_HOURS,
    spec: ForecastSpec = ForecastSpec(),
) -> DataFrame:
    """Both kernel predictions for one place and date, one row per hour in ``hours`` order.

    Columns: ordinal (position in ``hours``), target_hour, prediction_sum,
    prediction_product.
    """
    spark = temperature.sparkSession
    day = date if isinstance(date, _dt.date) else _dt.date.fromisoformat(date)
    # With one date, the day weight is an expression and the readings are summed to stations and hours at once.
    rows = exclude_days(up_to(non_null(temperature).where(F.col("obs_time").isNotNull()), day, spec.inclusive), spec.day_rule)
    kd = _day_weight(day_gap("obs_date", "target_date"), spec)
    rows = rows.withColumn("hour", hour_of()).where(F.col("hour").isNotNull()).withColumn("target_date", F.lit(day))
    sums = _history_sums(rows.withColumn("n", F.lit(1.0)).withColumnRenamed("value", "sv"), kd)
    place = {"request_id": F.lit(0).cast("bigint"), "q_lat": F.lit(float(latitude)), "q_lon": F.lit(float(longitude))}
    located = station_positions(stations).withColumns(place).withColumn("ks", gaussian_weight(nearest_position_km(spec.swap_axes), spec.h_distance_km))
    targets = single_request(spark, latitude, longitude, date, hours).select("request_id", F.explode(F.array_distinct("target_hours")).alias("target_hour"))
    preds = _predictions(sums.join(located, "station"), targets.where(F.col("target_hour").between(0, 23)), spec).drop("request_id")
    order = spark.range(1).select(
        F.posexplode(F.array(*[F.lit(int(h)) for h in hours])).alias("ordinal", "target_hour")
    ).dropDuplicates(["target_hour"])
    return order.join(preds, "target_hour", "left").select(
        "ordinal", "target_hour", "prediction_sum", "prediction_product"
    )


def write_predictions(predictions: DataFrame, path: str, column: str, mode: str = "error") -> str:
    """Write one line per target hour (``target_hour;prediction``) in the forecast's hour order."""
    ordered = predictions.orderBy("ordinal").select("target_hour", column)
    return write_text(ordered, path, mode=mode)


def _single(spark: SparkSession, root: str, spec: ForecastSpec) -> DataFrame:
    return forecast(tables.temperature(spark, root), tables.stations(spark, root), spec=spec)


# --- runners -----------------------------------------------------------------------------------


def _saved(spark: SparkSession, predictions: DataFrame, column: str) -> DataFrame:
    """Write one kind of prediction as a text folder in hour order and return its lines."""
    folder = write_predictions(predictions, work_folder(spark, column), column)
    return read_text(spark, folder, "target_hour int, prediction double")


def run_kernel_forecast_sum(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, _single(spark, root, ForecastSpec()), "prediction_sum")


def run_kernel_forecast_product(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, _single(spark, root, ForecastSpec()), "prediction_product")


CORRECTED_SPEC = replace(ForecastSpec(), swap_axes=False, h_distance_km=500.0)


def run_kernel_forecast_corrected(spark: SparkSession, root: str) -> DataFrame:
    f = _single(spark, root, CORRECTED_SPEC)
    return f.orderBy("ordinal").select("target_hour", "prediction_sum", "prediction_product")


def run_kernel_forecast_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the predictions of all stored requests to a table, one row per request and hour, and return it."""
    answers = forecast_requests(
        tables.temperature(spark, root), tables.stations(spark, root), tables.forecast_requests(spark, root)
    )
    return materialize(answers, "forecast-requests")


# --- SQL statements of the same forecasts ----------------------------------------------------------


def _forecast_sql(requests_sql: str, swap_axes: bool, h_distance: float) -> str:
    if swap_axes:
        a = ("q.longitude", "q.latitude", "s.longitude", "s.latitude")
    else:
        a = ("q.latitude", "q.longitude", "s.latitude", "s.longitude")
    lat1, lon1, lat2, lon2 = a
    hav = (
        f"2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
        f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"
    )
    return f"""
WITH q AS ({requests_sql}),
h AS (SELECT DISTINCT request_id, CAST(u AS INTEGER) AS target_hour FROM (SELECT request_id, unnest(target_hours) AS u FROM q)
      WHERE u BETWEEN 0 AND 23),
d AS (SELECT q.request_id, s.station, min({hav}) AS dist
      FROM q, weather_stations s WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL GROUP BY 1, 2),
r AS (SELECT d.request_id, t.value, CAST(substr(t.obs_time, 1, 2) AS INTEGER) AS hour,
             exp(-pow(d.dist / {h_distance}, 2)) AS ks,
             exp(-pow((abs(q.target_date - t.obs_date) % 365) / 100.0, 2)) AS kd
      FROM temperature_readings t JOIN d ON t.station = d.station JOIN q ON q.request_id = d.request_id
      WHERE t.value IS NOT NULL AND t.obs_time IS NOT NULL AND t.obs_date <= q.target_date
        AND month(t.obs_date) <> 2 AND day(t.obs_date) <> 29),
w AS (SELECT h.request_id, h.target_hour, r.value,
             exp(-pow(least(abs(r.hour - h.target_hour), 24 - abs(r.hour - h.target_hour)) / 5.0, 2)) AS kh, r.ks, r.kd
      FROM h JOIN r ON r.request_id = h.request_id),
a AS (SELECT request_id, target_hour, sum((ks + kd + kh) * value) AS sn, sum(ks + kd + kh) AS sd,
             sum(ks * kd * kh * value) AS pn, sum(ks * kd * kh) AS pd FROM w GROUP BY 1, 2)
SELECT h.request_id, h.target_hour,
       CASE WHEN a.sd <> 0 THEN a.sn / a.sd END AS prediction_sum,
       CASE WHEN a.pd <> 0 THEN a.pn / a.pd END AS prediction_product
FROM h LEFT JOIN a USING (request_id, target_hour)
"""


_DEFAULT_REQUEST_SQL = (
    "SELECT 0 AS request_id, 55.9 AS latitude, 12.7166 AS longitude, DATE '2014-07-10' AS target_date, "
    "[0, 22, 20, 18, 16, 14, 12, 10, 8, 6, 4] AS target_hours"
)

KERNEL_FORECAST_REQUESTS_SQL = _forecast_sql(
    "SELECT request_id, latitude, longitude, target_date, target_hours FROM forecast_requests", True, 500000.0
)
KERNEL_FORECAST_SUM_SQL = (
    f"SELECT target_hour, prediction_sum AS prediction FROM ({_forecast_sql(_DEFAULT_REQUEST_SQL, True, 500000.0)})"
)
KERNEL_FORECAST_PRODUCT_SQL = (
    f"SELECT target_hour, prediction_product AS prediction FROM ({_forecast_sql(_DEFAULT_REQUEST_SQL, True, 500000.0)})"
)
KERNEL_FORECAST_CORRECTED_SQL = (
    f"SELECT target_hour, prediction_sum, prediction_product FROM ({_forecast_sql(_DEFAULT_REQUEST_SQL, False, 500.0)})"
)
