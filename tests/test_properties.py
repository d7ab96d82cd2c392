"""Laws that must hold whatever the data: checked on generated readings and on the test tables."""

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.functions.geo import haversine_km
from stratus.plans import climate, kernel
from stratus.sources import tables
from tests.conftest import data_root

SCHEMA = "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp"

# Generated readings: a few stations, dates across the year bounds, one-decimal values and nulls.
reading = st.tuples(
    st.sampled_from(["1", "2", "10", "2 "]),
    st.dates(min_value=dt.date(1949, 11, 1), max_value=dt.date(1950, 2, 28)),
    st.sampled_from(["00:00:00", "06:00:00", "12:30:00", None]),
    st.one_of(st.none(), st.integers(min_value=-300, max_value=300).map(lambda t: t / 10)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=0, max_size=25))
def test_warm_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame([(*r, "G", dt.datetime(2020, 1, 1)) for r in rows], SCHEMA)
    counts = {(r.year, r.month): r["count"] for r in climate.warm_readings(df).collect()}
    stations = {(r.year, r.month): r["count"] for r in climate.warm_stations(df).collect()}
    want_counts, want_stations = {}, {}
    for s, d, _, v in rows:
        if v is not None and v >= 10.0 and 1950 <= d.year <= 2014:
            want_counts[(d.year, d.month)] = want_counts.get((d.year, d.month), 0) + 1
            want_stations.setdefault((d.year, d.month), set()).add(s)
    assert counts == want_counts
    assert stations == {k: len(v) for k, v in want_stations.items()}
    assert all(1 <= stations[k] <= counts[k] for k in counts)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(reading, min_size=0, max_size=25))
def test_monthly_temperature_observed_lies_within_daily_range(spark, rows):
    df = spark.createDataFrame([(*r, "G", dt.datetime(2020, 1, 1)) for r in rows], SCHEMA)
    out = climate.monthly_mean_temperature(df, years=(1949, 1950), divisor="observed").collect()
    for r in out:
        vals = [v for s, d, _, v in rows if v is not None and s == r.station and (d.year, d.month) == (r.year, r.month)]
        assert min(vals) - 0.05 <= r.avgMonthlyTemperature <= max(vals) + 0.05


def test_prediction_lies_between_values_used(spark):
    root = data_root("sf0.01")
    t = tables.temperature(spark, root)
    lo, hi = t.where(F.col("obs_time").isNotNull()).agg(F.min("value"), F.max("value")).collect()[0]
    for r in kernel.run_kernel_forecast_requests(spark, root).collect():
        for p in (r.prediction_sum, r.prediction_product):
            assert p is None or lo - 1e-9 <= p <= hi + 1e-9


def test_distance_is_symmetric(spark):
    pts = spark.createDataFrame([(55.9, 12.7166, 67.85, 20.23), (-33.9, 18.4, 40.7, -74.0), (0.0, 0.0, 0.0, 180.0)],
                                "a double, b double, c double, d double")
    rows = pts.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    for r in rows:
        assert math.isclose(r.x, r.y, rel_tol=1e-12)
    assert math.isclose(rows[2].x, math.pi * 6367.0, rel_tol=1e-12)


@pytest.mark.parametrize("job", [climate.run_monthly_station_temperature, climate.run_regional_monthly_precipitation])
def test_repartitioning_changes_nothing(spark, job, monkeypatch):
    root = data_root("sf0.01")
    base = sorted(map(tuple, job(spark, root).collect()))
    original = tables.read_table

    def shuffled(spark_, root_, name):
        return original(spark_, root_, name).repartition(13)

    monkeypatch.setattr(tables, "read_table", shuffled)
    assert sorted(map(tuple, job(spark, root).collect())) == base
