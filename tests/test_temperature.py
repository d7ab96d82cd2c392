import math

import numpy as np
import pytest

from stratus.plans import temperature as T
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (T.run_daily_temperature_extremes, T.DAILY_TEMPERATURE_EXTREMES_SQL),
    (T.run_frost_days_yearly, T.FROST_DAYS_YEARLY_SQL),
    (T.run_growing_degree_days, T.GROWING_DEGREE_DAYS_SQL),
    (T.run_hourly_temperature_profile, T.HOURLY_TEMPERATURE_PROFILE_SQL),
    (T.run_station_yearly_extremes, T.STATION_YEARLY_EXTREMES_SQL),
    (T.run_station_monthly_climatology, T.STATION_MONTHLY_CLIMATOLOGY_SQL),
    (T.run_monthly_temperature_anomaly, T.MONTHLY_TEMPERATURE_ANOMALY_SQL),
    (T.run_seasonal_means, T.SEASONAL_MEANS_SQL),
    (T.run_county_monthly_temperature, T.COUNTY_MONTHLY_TEMPERATURE_SQL),
    (T.run_heat_wave_spells, T.HEAT_WAVE_SPELLS_SQL),
    (T.run_cold_spells, T.COLD_SPELLS_SQL),
    (T.run_station_record_highs, T.STATION_RECORD_HIGHS_SQL),
    (T.run_temperature_outliers, T.TEMPERATURE_OUTLIERS_SQL),
    (T.run_temperature_spikes, T.TEMPERATURE_SPIKES_SQL),
    (T.run_annual_temperature_trend, T.ANNUAL_TEMPERATURE_TREND_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def _rank_ok(values, n, q, got):
    values = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks) or values[target - 1] == got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_bound(spark, scale):
    root = data_root(scale)
    got = {(r.station, r.month): r for r in T.run_approx_temperature_median(spark, root).collect()}
    con = duck(root)
    rows = con.execute(
        "SELECT station, CAST(month(obs_date) AS BIGINT), list(value) FROM temperature_readings "
        "WHERE value IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(rows) == len(got)
    for station, month, values in rows:
        r = got[(station, month)]
        assert r.n_readings == len(values)
        assert _rank_ok(values, len(values), 0.5, r.median)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seasonal_cycle_matches_least_squares(spark, scale):
    root = data_root(scale)
    got = {r.station: r for r in T.run_seasonal_cycle_fit(spark, root).collect()}
    con = duck(root)
    rows = con.execute(
        "SELECT station, list(dayofyear(obs_date)), list(value) FROM temperature_readings "
        "WHERE value IS NOT NULL GROUP BY 1"
    ).fetchall()
    expected = 0
    for station, doys, values in rows:
        if len(set(doys)) < 3:
            assert station not in got
            continue
        expected += 1
        t = 2 * np.pi * (np.array(doys, dtype=float) - 1) / 365.25
        X = np.column_stack([np.ones_like(t), np.sin(t), np.cos(t)])
        coef, *_ = np.linalg.lstsq(X, np.array(values), rcond=None)
        r = got[station]
        assert r.n_readings == len(values)
        for a, b in zip((r.level, r.sin_coef, r.cos_coef), coef):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.amplitude, math.hypot(coef[1], coef[2]), rel_tol=1e-6, abs_tol=1e-6)
    assert expected == len(got)


def test_spike_across_new_year(spark):
    import datetime as dt

    # Made-up readings: a jump from New Year's Eve to just after midnight, and a slow change.
    rows = [
        ("1", dt.date(1999, 12, 31), "22:00:00", -20.0), ("1", dt.date(2000, 1, 1), "01:00:00", -2.0),
        ("1", dt.date(2000, 1, 1), "09:00:00", 20.0), ("2", dt.date(1998, 12, 31), "23:00:00", -30.0),
        ("2", dt.date(2000, 1, 1), "00:00:00", 0.0),
    ]
    df = spark.createDataFrame(
        [(s, d, t, v, "G", dt.datetime(2020, 1, 1)) for s, d, t, v in rows],
        "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp",
    )
    got = [(r.station, str(r.obs_date), r.obs_time, r.previous_value, r.jump) for r in T.spikes(df).collect()]
    assert got == [("1", "2000-01-01", "01:00:00", -20.0, 18.0)]
