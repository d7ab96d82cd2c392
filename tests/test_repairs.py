"""Small hand-worked cases: lost blanks, constant series, single years, long chains, half-written batches."""

import datetime as dt
import math
import os

import pytest

from stratus.plans import precipitation, quality, stations, temperature
from stratus.sources.text import read_text, save_text, write_text
from stratus.streaming import sink

READING = "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp"
STATION = "station string, latitude double, longitude double"


def _daily(spark, series):
    """Readings at noon: {station: {day number of 2000: value}}."""
    day = lambda k: dt.date(2000, 1, 1) + dt.timedelta(k)
    rows = [(s, day(k), "12:00:00", float(v), "G", dt.datetime(2000, 1, 1)) for s, days in series.items() for k, v in days.items()]
    return spark.createDataFrame(rows, READING)


def test_text_keeps_blanks_and_refuses_line_breaks(spark, scratch_dir):
    df = spark.createDataFrame([("2 ", " G")], "station string, quality string")
    assert [tuple(r) for r in save_text(df, f"{scratch_dir}/a").collect()] == [("2 ", " G")]
    with pytest.raises(FileExistsError):
        write_text(df, f"{scratch_dir}/a")
    write_text(df.limit(0), f"{scratch_dir}/a", mode="overwrite")
    assert read_text(spark, f"{scratch_dir}/a", df.schema).count() == 0
    with pytest.raises(Exception, match="line break"):
        write_text(spark.createDataFrame([("a\nb",)], "station string"), f"{scratch_dir}/b")


def test_constant_series_has_no_correlation(spark):
    readings = _daily(spark, {"1": {k: k % 7 for k in range(40)}, "2": {k: 2 * (k % 7) for k in range(40)}, "3": dict.fromkeys(range(40), 5)})
    places = spark.createDataFrame([("1", 59.0, 15.0), ("2", 59.1, 15.0), ("3", 59.0, 15.1)], STATION)
    got = stations.pair_correlation(readings, places).collect()
    assert [(r.station_a, r.station_b, r.n_days, round(r.correlation, 9)) for r in got] == [("1", "2", 40, 1.0)]


@pytest.mark.parametrize("codegen", ["true", "false"])
def test_trend_with_a_one_year_station(spark, codegen):
    readings = _daily(spark, {"1": {366 * y: y for y in range(12)}, "2": {0: 1}})
    before = spark.conf.get("spark.sql.codegen.wholeStage")
    spark.conf.set("spark.sql.codegen.wholeStage", codegen)
    try:
        got = temperature.annual_trend(readings).collect()
    finally:
        spark.conf.set("spark.sql.codegen.wholeStage", before)
    assert [(r.station, r.n_years, round(r.slope_per_decade, 6)) for r in got] == [("1", 12, 10.0)]


def test_late_by_half_a_second(spark):
    loaded = dt.datetime(2000, 1, 8, 12, 0, 0, 500_000)
    readings = _daily(spark, {"1": {0: 1}}).drop("loaded_at").selectExpr("*", f"timestamp'{loaded}' AS loaded_at")
    assert [(r.n_rows, r.late_rows, r.max_delay_days) for r in quality.late_arrivals(readings).collect()] == [(1, 1, 7)]


def test_half_written_batch_is_replaced(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/t/batch_id=0")
    assert sink.write_batch(spark.range(3), f"{scratch_dir}/t", 0)
    assert sink.read_batches(spark, f"{scratch_dir}/t").count() == 3


def test_seasonal_cycle_of_three_adjacent_days(spark):
    """Three days fix the curve, so it must pass through all of them, at the turn of the year too."""
    days = {"1": {99: 4.0, 100: 5.5, 101: 5.0}, "2": {0: -3.0, 1: -1.0, 365: -2.0}}
    for row in temperature.seasonal_cycle(_daily(spark, days)).collect():
        for day, value in days[row.station].items():
            t = 2 * math.pi * day / 365.25
            assert row.level + row.sin_coef * math.sin(t) + row.cos_coef * math.cos(t) == pytest.approx(value, abs=1e-6)


def test_return_levels_of_alternating_maxima(spark):
    """Yearly maxima of 10 and 20 mm in turn: mean 15, sample deviation 5 * sqrt(20 / 19)."""
    rows = [(s, dt.date(1980 + k, 6, 1), "06:00:00", v, "G", dt.datetime(2010, 1, 1)) for k in range(20) for s, v in (("1", 10.0 + 10 * (k % 2)), ("2", 7.5))]
    rows += [("3", *r[1:]) for r in rows[:38:2]]
    got = {r.station: r for r in precipitation.return_levels(spark.createDataFrame(rows, READING)).collect()}
    assert set(got) == {"1", "2"}
    scale = 5 * math.sqrt(20 / 19) * math.sqrt(6) / math.pi
    assert got["1"].level_10 == pytest.approx(15 + scale * (2.2503673 - 0.5772157), abs=1e-5)
    assert got["2"].level_10 == got["2"].level_50 == got["2"].level_100 == 7.5
