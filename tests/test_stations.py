import datetime as dt
import math

import pytest

from stratus.plans import stations as S
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (S.run_station_distances, S.STATION_DISTANCES_SQL),
    (S.run_stations_within_radius, S.STATIONS_WITHIN_RADIUS_SQL),
    (S.run_nearest_stations, S.NEAREST_STATIONS_SQL),
    (S.run_station_pair_correlation, S.STATION_PAIR_CORRELATION_SQL),
    (S.run_idw_monthly_grid, S.IDW_MONTHLY_GRID_SQL),
    (S.run_merge_station_updates, S.MERGE_STATION_UPDATES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_grid_size(spark):
    g = S.half_degree_grid(spark)
    assert g.count() == 29 * 27
    assert g.agg({"latitude": "max"}).collect()[0][0] == 69.0


def test_nearest_widens_radius_for_isolated_station(spark):
    st = spark.createDataFrame(
        [("1", 0.0, 0.0), ("2", 0.0, 0.5), ("3", 0.0, 1.0), ("4", 10.0, 10.0), ("4", 0.0, 0.1), ("5", -40.0, 100.0)],
        "station string, latitude double, longitude double",
    )
    got = S.nearest_neighbours(st, k=2, start_radius_km=10.0).collect()
    by = {}
    for r in got:
        by.setdefault(r.station, []).append((r.rank, r.neighbor))
    pts = [tuple(r) for r in st.collect()]

    def hav(a1, o1, a2, o2):
        p1, p2 = math.radians(a1), math.radians(a2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
        return 2 * 6367 * math.asin(min(1.0, math.sqrt(a)))

    ids = sorted({p[0] for p in pts})
    for s in ids:
        d = {}
        for a in pts:
            for b in pts:
                if a[0] == s and b[0] != s:
                    d[b[0]] = min(d.get(b[0], 1e9), hav(a[1], a[2], b[1], b[2]))
        want = [n for n, _ in sorted(d.items(), key=lambda kv: (kv[1], kv[0]))][:2]
        assert [n for _, n in sorted(by[s])] == want
    assert sorted(by["1"]) == [(1, "4"), (2, "2")]


def test_merge_is_idempotent_and_deletes(spark):
    base = spark.createDataFrame(
        [("1", "A", 1.0, 60.0, 15.0, dt.datetime(2000, 1, 1), None, 10.0),
         ("1", "A2", 1.0, 61.0, 15.0, dt.datetime(2001, 1, 1), None, 11.0),
         ("2", "B", 1.0, 62.0, 16.0, dt.datetime(2000, 1, 1), None, None)],
        "station string, name string, measurement_height double, latitude double, longitude double, "
        "readings_from timestamp, readings_to timestamp, elevation double",
    )
    t = dt.datetime(2010, 1, 1)
    upd = spark.createDataFrame(
        [(1, "2", t, "delete", None, None, None, None),
         (2, "3", t, "upsert", "C", 63.0, 17.0, None),
         (3, "2", t, "upsert", "B2", 62.5, 16.5, 5.0),
         (4, "1", t, "rename", "X", 0.0, 0.0, 0.0)],
        "update_id bigint, station string, updated_at timestamp, action string, name string, "
        "latitude double, longitude double, elevation double",
    )
    once = S.merge_station_updates(base, upd)
    rows = {r.station: r for r in once.collect()}
    assert rows["1"].name == "A2" and rows["1"].updated_at is None
    assert rows["2"].name == "B2"  # the upsert with the larger id comes after the delete
    assert rows["3"].elevation is None
    twice = S.apply_updates(once, upd)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_late_upsert_does_not_revive_a_deleted_station(spark, scratch_dir):
    # Made-up changes: the delete of 2010 arrives before an upsert of 2009.
    fields = "update_id bigint, station string, updated_at timestamp, action string, name string, latitude double, longitude double, elevation double"

    def change(number, year, action):
        return spark.createDataFrame([(number, "1", dt.datetime(year, 1, 1), action, "A", 60.0, 15.0, 1.0)], fields)

    start, second, third, fourth = (f"{scratch_dir}/v{i}" for i in range(4))
    spark.createDataFrame([("1", "A", 60.0, 15.0, 1.0, None, None, True)], S.HISTORY_SCHEMA).write.parquet(start)
    assert S.merge_into_table(spark, start, change(2, 2010, "delete"), second).count() == 0
    assert S.merge_into_table(spark, second, change(1, 2009, "upsert"), third).count() == 0
    assert S.merge_into_table(spark, third, change(3, 2011, "upsert"), fourth).count() == 1


def test_nearest_starts_from_the_density_of_the_network(spark):
    dense = spark.range(400).selectExpr("CAST(id AS STRING) AS station", "60 + (id DIV 20) * 0.01 AS latitude", "15 + (id % 20) * 0.01 AS longitude")
    got = S.nearest_neighbours(dense.selectExpr("station", "CAST(latitude AS DOUBLE) AS latitude", "CAST(longitude AS DOUBLE) AS longitude"))
    assert got.groupBy("station").count().where("count = 5").count() == 400
    assert got.agg({"distance_km": "max"}).first()[0] < 3
