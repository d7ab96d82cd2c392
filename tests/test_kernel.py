import datetime as dt
import math

import pytest

from stratus.functions.geo import haversine_km
from stratus.plans import kernel as K
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (K.run_kernel_forecast_sum, K.KERNEL_FORECAST_SUM_SQL),
    (K.run_kernel_forecast_product, K.KERNEL_FORECAST_PRODUCT_SQL),
    (K.run_kernel_forecast_corrected, K.KERNEL_FORECAST_CORRECTED_SQL),
    (K.run_kernel_forecast_requests, K.KERNEL_FORECAST_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


# Made-up readings for the forecast checks.
TEMPS = """100;1949-12-31;12:00:00;35.0
100;1950-01-01;06:00:00;10.0
100;1950-01-01;18:00:00;9.9
100;1950-01-02;06:00:00;11.0
200;1950-01-02;12:00:00;11.0
200;2014-02-10;06:00:00;-6.2
200;2014-06-29;12:00:00;20.0
200;2014-07-10;04:00:00;12.0
200;2014-07-10;14:00:00;25.0
300;2013-07-11;23:00:00;15.0
300;2014-07-11;14:00:00;30.0
300;2015-01-01;00:00:00;-3.0
900;2014-07-09;12:00:00;30.1"""


def _small(spark):
    rows = []
    for line in TEMPS.splitlines():
        s, d, t, v = line.split(";")
        rows.append((s, dt.date.fromisoformat(d), t, float(v), "G", dt.datetime(2020, 1, 1)))
    temp = spark.createDataFrame(rows, "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp")
    st = spark.createDataFrame(
        [("100", 59.33, 18.07), ("200", 55.9, 12.7166), ("300", 67.85, 20.23)],
        "station string, latitude double, longitude double",
    )
    return temp, st


def _brute(temp_rows, st, spec, lat, lon, date, hours):
    """Direct per-reading formula, in plain Python."""
    def hav(a1, o1, a2, o2):
        p1, p2 = math.radians(a1), math.radians(a2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
        return 2 * 6367 * math.asin(min(1.0, math.sqrt(a)))
    dist = {}
    for s, a, o in st:
        d = hav(lon, lat, o, a) if spec.swap_axes else hav(lat, lon, a, o)
        dist[s] = min(d, dist.get(s, d))
    out = {}
    for h in hours:
        sn = sd = pn = pd = 0.0
        for s, d, t, v in temp_rows:
            if s not in dist or d > date or d.month == 2 or d.day == 29:
                continue
            ks = math.exp(-(dist[s] / spec.h_distance_km) ** 2)
            kd = math.exp(-((abs((date - d).days) % 365) / spec.h_days) ** 2)
            g = abs(int(t[:2]) - h)
            kh = math.exp(-(min(g, 24 - g) / spec.h_hours) ** 2)
            sn += (ks + kd + kh) * v; sd += ks + kd + kh
            pn += ks * kd * kh * v; pd += ks * kd * kh
        out[h] = (sn / sd if sd else None, pn / pd if pd else None)
    return out


@pytest.mark.parametrize(
    "spec",
    [K.ForecastSpec(), K.ForecastSpec(h_distance_km=500.0), K.ForecastSpec(h_distance_km=500.0, swap_axes=False)],
)
def test_small_fixture_matches_direct_formula(spark, spec):
    temp, st = _small(spark)
    got = {r.target_hour: r for r in K.forecast(temp, st, spec=spec).collect()}
    rows = [(r.station, r.obs_date, r.obs_time, r.value) for r in temp.collect()]
    want = _brute(rows, [tuple(r) for r in st.collect()], spec, 55.9, 12.7166, dt.date(2014, 7, 10), K.DEFAULT_HOURS)
    assert sorted(got) == sorted(K.DEFAULT_HOURS)
    for h, (ps, pp) in want.items():
        assert math.isclose(got[h].prediction_sum, ps, rel_tol=1e-12)
        assert math.isclose(got[h].prediction_product, pp, rel_tol=1e-12)


def test_small_fixture_known_values(spark):
    temp, st = _small(spark)
    got = {r.target_hour: r for r in K.forecast(temp, st).collect()}
    assert round(got[0].prediction_sum, 6) == 15.912652
    assert round(got[4].prediction_sum, 6) == 15.492521
    assert round(got[14].prediction_product, 6) == 24.576008


def test_empty_history_gives_null_per_hour(spark):
    temp, st = _small(spark)
    got = K.forecast(temp, st, date="1900-01-01").collect()
    assert len(got) == 11
    assert all(r.prediction_sum is None and r.prediction_product is None for r in got)


def test_swapped_and_true_distance(spark):
    df = spark.createDataFrame([(59.33, 18.07), (55.9, 12.7166), (67.85, 20.23)], "lat double, lon double")
    true = [r[0] for r in df.select(haversine_km(55.9, 12.7166, "lat", "lon")).collect()]
    swapped = [r[0] for r in df.select(haversine_km(12.7166, 55.9, "lon", "lat")).collect()]
    assert [round(x, 3) for x in true] == [496.486, 0.0, 1382.642]
    assert [round(x, 3) for x in swapped] == [699.16, 0.0, 1521.621]


def test_requests_repeated_and_invalid_hours(spark):
    temp, st = _small(spark)
    req = spark.createDataFrame(
        [(1, 55.9, 12.7166, dt.date(2014, 7, 10), [4, 4, 25, -1]), (2, 55.9, 12.7166, dt.date(2014, 7, 10), [])],
        "request_id bigint, latitude double, longitude double, target_date date, target_hours array<int>",
    )
    got = K.forecast_requests(temp, st, req).collect()
    assert [(r.request_id, r.target_hour) for r in got] == [(1, 4)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_requests_match_sql(spark, scale):
    from stratus.sources import tables

    root = data_root(scale)
    df = K.forecast_requests(
        tables.temperature(spark, root), tables.stations(spark, root), tables.forecast_requests(spark, root)
    )
    assert_same_rows(df, duck(root), K.KERNEL_FORECAST_REQUESTS_SQL)


@pytest.mark.parametrize(
    "options",
    [{}, {"inclusive": False}, {"circular_days": True}, {"day_rule": "leap_day"}, {"h_distance_km": 500.0, "swap_axes": False}],
)
def test_requests_equal_single_forecasts(spark, options):
    temp, st = _small(spark)
    req = spark.createDataFrame(
        [(1, 55.9, 12.7166, dt.date(2014, 7, 10), [0, 4, 14]), (2, 60.0, 15.0, dt.date(1950, 1, 2), [6, 12]),
         (3, 59.0, 18.0, dt.date(2014, 7, 11), [23]), (4, 50.0, 10.0, dt.date(1949, 12, 31), [12])],
        "request_id bigint, latitude double, longitude double, target_date date, target_hours array<int>",
    )
    spec = K.ForecastSpec(**options)
    together = {(r.request_id, r.target_hour): r for r in K.forecast_requests(temp, st, req, spec).collect()}
    alone = {}
    for q in req.collect():
        rows = K.forecast(temp, st, q.latitude, q.longitude, q.target_date, q.target_hours, spec).collect()
        alone |= {(q.request_id, r.target_hour): r for r in rows}
    assert together.keys() == alone.keys()
    for key, a in together.items():
        for col in ("prediction_sum", "prediction_product"):
            x, y = a[col], alone[key][col]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12), (key, col, x, y)


def test_groups_of_stations_and_blocks_of_requests_give_the_same_answers(spark, monkeypatch):
    temp, st = _small(spark)
    rows = [(i, 55.0 + i, 12.0 + i, dt.date(2014, 7, 10) - dt.timedelta(days=97 * i), [0, 12]) for i in range(9)]
    req = spark.createDataFrame(rows, "request_id bigint, latitude double, longitude double, target_date date, target_hours array<int>")
    together = sorted(K.forecast_requests(temp, st, req).collect())
    monkeypatch.setattr(K, "CELLS_PER_GROUP", 1)
    monkeypatch.setattr(K, "REQUESTS_PER_BLOCK", 2)
    dealt = sorted(K.forecast_requests(temp, st, req).collect())
    assert [r[:2] for r in dealt] == [r[:2] for r in together] and len(dealt) == 18
    for a, b in zip(dealt, together):
        assert all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[2:], b[2:])), (a, b)


def test_many_requests_of_a_few_dates_are_weighed_together(spark, monkeypatch):
    """However many stations and requests meet at a time, each request gets its own place's answer."""
    temp, st = _small(spark)
    rows = [(i, 55.0 + i % 13, 12.0 + i % 7, dt.date(2014, 7, 10 + i % 3), [0, 12]) for i in range(60)]
    req = spark.createDataFrame(rows, "request_id bigint, latitude double, longitude double, target_date date, target_hours array<int>")
    together = sorted(K.forecast_requests(temp, st, req).collect())
    monkeypatch.setattr(K, "SUMS_AT_ONCE", 0)
    one_by_one = sorted(K.forecast_requests(temp, st, req).collect())
    assert len(together) == 120
    for a, b in zip(one_by_one, together, strict=True):
        assert a[:2] == b[:2] and all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(a[2:], b[2:], strict=True)), (a, b)
    for r in together[::40]:
        _, latitude, longitude, day, hours = rows[r.request_id]
        alone = {a.target_hour: a for a in K.forecast(temp, st, latitude, longitude, day, hours).collect()}[r.target_hour]
        assert math.isclose(r.prediction_sum, alone.prediction_sum, rel_tol=1e-12) and math.isclose(r.prediction_product, alone.prediction_product, rel_tol=1e-12)
