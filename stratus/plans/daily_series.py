"""Daily means of stations, compared with those of all stations nearby.

Near stations are dealt to blocks, and a block's daily means travel as whole
series.  Every comparison of two stations on a day is made inside a task, so the
rows that Spark moves grow with the readings and not with the pairs of stations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import cell_of
from ..operators.spatial import distinct_positions
from ..session import materialize

BLOCK_STATIONS = 512
DAYS_AT_ONCE = 1024
# Below this variance, sums over the common days are too coarse to tell whether a series varies.
SMALL_VARIANCE = 0.01


def station_blocks(stations: DataFrame, edge_km: float) -> DataFrame:
    """The ``block`` of every listed station: at most ``BLOCK_STATIONS`` stations of one cube of the given edge."""
    cells = distinct_positions(stations).groupBy("station").agg(F.min(cell_of("latitude", "longitude", edge_km)).alias("cell"))
    place = F.row_number().over(Window.partitionBy("cell").orderBy("station")) - 1
    return cells.select("station", F.concat_ws(",", "cell.cx", "cell.cy", "cell.cz", F.floor(place / BLOCK_STATIONS)).alias("block"))


def daily_series(readings: DataFrame, *period: Column) -> DataFrame:
    """One row per station (and period) with its reported ``days`` since 1970 and their mean ``values``."""
    daily = readings.groupBy("station", "obs_date").agg(F.avg("value").alias("value"))
    listed = daily.groupBy("station", *period).agg(F.collect_list(F.struct(F.unix_date("obs_date").alias("day"), "value")).alias("s"))
    keys = [c for c in listed.columns if c != "s"]
    return materialize(listed.select(*keys, F.col("s.day").alias("days"), F.col("s.value").alias("values")), "daily-series")


class _Series:
    """The series of a group's stations, by place in ``names``."""

    def __init__(self, table: pa.Table):
        self.names = table["station"].combine_chunks() if len(table) else pa.array([], pa.string())
        sizes = pc.list_value_length(table["days"]).to_numpy()
        self.ends = np.append(0, np.cumsum(sizes))
        self.station = np.repeat(np.arange(len(table)), sizes)
        self.day, self.value = (pc.list_flatten(table[c]).to_numpy() for c in ("days", "values"))

    def places(self, names) -> np.ndarray:
        """Where the stations are in ``names``; -1 for those without a series."""
        return pc.fill_null(pc.index_in(names, value_set=self.names), -1).to_numpy().astype(np.int64)

    def of(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.ends[place], self.ends[place + 1])
        return self.day[own], self.value[own]


# --- correlation of pairs ---------------------------------------------------------------------------


def _common_sums(series: _Series, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For every row and column station, over their common days: the number, sums of x, y, xx, yy and xy.

    Values count from each station's own mean, which keeps the sums exact enough.
    """
    n = len(series.names)
    mean = np.bincount(series.station, series.value, n) / np.maximum(np.diff(series.ends), 1)
    value = series.value - mean[series.station]
    order = np.argsort(series.day, kind="stable")
    days, at = np.unique(series.day[order], return_inverse=True)
    total = np.zeros((6, len(rows), len(columns)))
    for first in range(0, len(days), DAYS_AT_ONCE):
        own = slice(*np.searchsorted(at, [first, first + DAYS_AT_ONCE]))
        has, x = np.zeros((2, n, min(DAYS_AT_ONCE, len(days) - first)))
        cells = series.station[order[own]], at[own] - first
        has[cells], x[cells] = 1, value[order[own]]
        (a, b), (x, y) = (has[rows], has[columns].T), (x[rows], x[columns].T)
        for k, (left, right) in enumerate([(a, b), (x, b), (a, y), (x * x, b), (a, y * y), (x, y)]):
            total[k] += left @ right
    return total


def correlated(readings: DataFrame, pairs: DataFrame, blocks: DataFrame, min_days: int) -> DataFrame:
    """Add to ``pairs`` (station_a, station_b, distance_km) the ``n_days`` with means of both stations and their ``correlation``.

    Pairs with fewer than ``min_days`` such days, or without variance on them, are left out.
    """

    def correlate(near: pa.Table, rows: pa.Table) -> pa.Table:
        series = _Series(rows)
        a, b = series.places(near["first"]), series.places(near["second"])
        near = near.filter(pa.array((a >= 0) & (b >= 0)))
        a, b = a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
        (left, i), (right, j) = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True)
        n, x, y, xx, yy, xy = _common_sums(series, left, right)[:, i, j]
        size = np.maximum(n, 1)
        covariance, vx, vy = xy / size - x * y / size**2, xx / size - (x / size) ** 2, yy / size - (y / size) ** 2
        for k in np.flatnonzero((n >= min_days) & (np.minimum(vx, vy) < SMALL_VARIANCE)):
            (days, p), (others, q) = series.of(a[k]), series.of(b[k])
            _, here, there = np.intersect1d(days, others, assume_unique=True, return_indices=True)
            p, q = p[here], q[there]
            vx[k], vy[k] = np.var(p) * (np.ptp(p) > 0), np.var(q) * (np.ptp(q) > 0)
            covariance[k] = np.mean((p - p.mean()) * (q - q.mean()))
        kept = (n >= min_days) & (vx > 0) & (vy > 0)
        found = near.select(["station_a", "station_b", "distance_km"]).filter(pa.array(kept))
        return found.append_column("n_days", pa.array(n[kept].astype(np.int64))).append_column("correlation", pa.array(covariance[kept] / np.sqrt(vx[kept] * vy[kept])))

    series = daily_series(readings)
    one, other = blocks.toDF("station_a", "block_a"), blocks.toDF("station_b", "block_b")
    ordered = F.col("block_a") <= F.col("block_b")
    dealt = pairs.join(one, "station_a").join(other, "station_b").select(
        "station_a", "station_b", "distance_km", F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high"),
        F.when(ordered, F.col("station_a")).otherwise(F.col("station_b")).alias("first"), F.when(ordered, F.col("station_b")).otherwise(F.col("station_a")).alias("second"),
    )
    dealt = materialize(dealt, "dealt-pairs")
    needed = dealt.select("low", "high").distinct().select("low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    sent = series.join(needed.join(blocks, "block"), "station").select("low", "high", "station", "days", "values").toDF("low", "high", "station", "days", "values")
    schema = "station_a string, station_b string, distance_km double, n_days bigint, correlation double"
    return dealt.groupBy("low", "high").cogroup(sent.groupBy("low", "high")).applyInArrow(correlate, schema)


# --- days that disagree -----------------------------------------------------------------------------


def far_from_neighbours(readings: DataFrame, pairs: DataFrame, blocks: DataFrame, degrees: float, least_neighbours: int) -> DataFrame:
    """Station-days whose mean is more than ``degrees`` from the median of the neighbours' means on that day.

    ``pairs`` holds each ``station`` with each ``neighbor`` once.
    """

    def compare(targets: pa.Table, rows: pa.Table) -> pa.Table:
        series, found = _Series(rows), []
        own, lists = series.places(targets["station"]), pc.list_value_length(targets["neighbors"]).to_numpy()
        near = np.split(series.places(pc.list_flatten(targets["neighbors"])), np.cumsum(lists))[:-1]
        first = series.day.min() if len(series.day) else 0
        for start in range(first, series.day.max(initial=first) + 1, DAYS_AT_ONCE // 4):
            now = (series.day >= start) & (series.day < start + DAYS_AT_ONCE // 4)
            grid = np.full((DAYS_AT_ONCE // 4, len(series.names)), np.nan)
            grid[series.day[now] - start, series.station[now]] = series.value[now]
            for place, others in zip(own, near, strict=True):
                days = np.flatnonzero(~np.isnan(grid[:, place]))
                mean, around = grid[days, place], grid[days[:, None], others[others >= 0]]
                # The median can only be far off if half of the neighbours are.
                off = np.maximum((around < mean[:, None] - degrees).sum(axis=1), (around > mean[:, None] + degrees).sum(axis=1))
                some = np.flatnonzero(2 * off >= least_neighbours - 1)
                n = (~np.isnan(around[some])).sum(axis=1)
                some, n = (v[(n >= least_neighbours) & (2 * off[some] >= n)] for v in (some, n))
                if len(some):
                    ranked, line = np.sort(around[some], axis=1), np.arange(len(some))
                    median = (ranked[line, (n - 1) // 2] + ranked[line, n // 2]) / 2
                    far = np.abs(mean[some] - median) > degrees + 1e-6
                    found.append((np.full(far.sum(), place), days[some][far] + start, mean[some][far], median[far], n[far]))
        place, day, mean, median, n = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 5
        columns = [series.names.take(pa.array(place)), pa.array(day.astype(np.int32)).cast(pa.date32()), pa.array(mean.astype(float)), pa.array(median.astype(float)), pa.array(n)]
        return pa.table(columns, names=["station", "obs_date", "mean_value", "neighbor_median", "n_neighbors"])

    series = daily_series(readings, F.floor(F.year("obs_date") / 10).alias("decade"))
    near = materialize(pairs.join(blocks, "station"), "near-stations")
    targets = near.groupBy("block", "station").agg(F.collect_list("neighbor").alias("neighbors")).join(series.select("station", "decade"), "station")
    needed = near.select("block", F.explode(F.array("station", "neighbor")).alias("station")).distinct()
    sent = series.join(needed, "station").toDF("station", "decade", "days", "values", "block")
    schema = "station string, obs_date date, mean_value double, neighbor_median double, n_neighbors bigint"
    return targets.groupBy("block", "decade").cogroup(sent.groupBy("block", "decade")).applyInArrow(compare, schema)
