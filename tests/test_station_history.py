"""Station history, neighbour checks and the regression model on small made-up records, and against SQL."""

import datetime as dt
import math
import os

import pytest

from stratus.plans import history, neighbours, regression
from tests.conftest import assert_same_rows, data_root, duck

READINGS = "station string, obs_date date, obs_time string, value double"
STATIONS = "station string, name string, latitude double, longitude double, elevation double, readings_from timestamp"
UPDATES = "update_id bigint, station string, updated_at timestamp, action string, name string, latitude double, longitude double, elevation double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (history.run_readings_at_station_position, history.READINGS_AT_STATION_POSITION_SQL),
        (neighbours.run_station_homogeneity_test, neighbours.STATION_HOMOGENEITY_TEST_SQL),
        (neighbours.run_neighbor_consistency_check, neighbours.NEIGHBOR_CONSISTENCY_CHECK_SQL),
    ],
)
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_root(scale)), duck(data_root(scale)), sql)


def _station(name, latitude, longitude=15.0):
    return (name, f"Place {name}", latitude, longitude, 10.0, dt.datetime(1950, 1, 1))


def test_reading_gets_the_position_of_its_time(spark):
    listed = spark.createDataFrame([_station("1", 58.0)], STATIONS)
    moved, gone = dt.datetime(2001, 5, 1, 12), dt.datetime(2003, 1, 1)
    updates = [
        (3, "1", moved, "upsert", "New", 59.0, 16.0, None),
        (2, "1", moved, "upsert", "Replaced at once", 1.0, 1.0, 1.0),
        (4, "1", gone, "delete", None, None, None, None),
        (5, "1", dt.datetime(2000, 1, 1), "rename", "Unknown action", 0.0, 0.0, 0.0),
        (6, "2", gone, "upsert", "Added later", 60.0, 17.0, 5.0),
    ]
    day = dt.date(2001, 5, 1)
    rows = [("1", day, "11:59:59", 1.0), ("1", day, "12:00:00", None), ("1", day, None, 2.0), ("1", day, None, 2.0), ("1", dt.date(2004, 1, 1), None, 3.0), ("2", day, None, 4.0), ("2", dt.date(2016, 1, 1), None, 5.0), ("9", day, None, 6.0)]
    got = history.at_station_position(spark.createDataFrame(rows, READINGS), listed, spark.createDataFrame(updates, UPDATES))
    names = sorted((r.station, r.value or 0.0, r.name, r.valid_from) for r in got.collect())
    assert names == [
        ("1", 0.0, "New", moved), ("1", 1.0, "Place 1", None), ("1", 2.0, "Place 1", None), ("1", 2.0, "Place 1", None),
        ("1", 3.0, None, None), ("2", 4.0, None, None), ("2", 5.0, "Added later", gone), ("9", 6.0, None, None),
    ]


def test_break_is_found_where_a_station_moved(spark):
    # Two stations alike, but the first reads 2 degrees less from 2006 on.
    years = range(2000, 2012)
    rows = [(s, dt.date(y, m, 1), "12:00:00", 10.0 * (m == 7) + (y % 3) - (2.0 if s == "1" and y >= 2006 else 0.0)) for s in "12" for y in years for m in (1, 7)]
    listed = spark.createDataFrame([_station("1", 58.0), _station("2", 58.1), _station("3", 70.0)], STATIONS)
    q = neighbours.relative_departures(spark.createDataFrame(rows, READINGS), listed)
    found = {r.station: r for r in neighbours.likely_breaks(q, ["station"]).collect()}
    assert set(found) == {"1", "2"}
    assert (found["1"].n_years, found["1"].break_year) == (12, 2005)
    assert found["1"].shift == pytest.approx(-2.0) and found["2"].shift == pytest.approx(2.0)
    assert found["1"].statistic == pytest.approx(12.0)


def test_day_that_disagrees_with_its_neighbours(spark):
    day, other = dt.date(2010, 1, 1), dt.date(2010, 1, 2)
    rows = [("1", day, None, 20.0), ("1", day, None, 22.0)] + [(s, d, None, v) for d in (day, other) for s, v in (("2", 0.0), ("3", 4.0), ("4", 6.0), ("5", 8.0))] + [("1", other, None, 15.0)]
    listed = spark.createDataFrame([_station(s, 58.0 + 0.01 * int(s)) for s in "12345"] + [_station("2", 58.5)], STATIONS)
    got = neighbours.inconsistent_days(spark.createDataFrame(rows, READINGS), listed).collect()
    assert [(r.station, r.obs_date, r.mean_value, r.neighbor_median, r.n_neighbors) for r in got] == [("1", day, 21.0, 5.0, 4)]


def test_model_predicts_later_readings(spark, scratch_dir):
    def value(level, day, hour):
        return level - 10 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365.25) - 3 * math.cos(2 * math.pi * hour / 24)

    start = dt.date(2010, 1, 1)
    rows = [(s, d, f"{h:02d}:00:00", value(level, d, h)) for s, level in (("1", 5.0), ("2", 9.0)) for k in range(0, 1460, 9) for d in [start + dt.timedelta(k)] for h in (0, 6, 15)]
    listed = spark.createDataFrame([_station("1", 58.0), _station("2", 58.0), ("3", None, None, None, None, None)], STATIONS)
    readings = spark.createDataFrame(rows + [("3", start, "06:00:00", 1.0), ("8", start, "06:00:00", 1.0), ("1", start, None, 1.0)], READINGS)
    path = os.path.join(scratch_dir, "model")
    regression.train(readings.where("obs_date < '2013-01-01' AND station != '3'"), listed, path)
    later = regression.predict(readings.where("obs_date >= '2013-01-01' OR station IN ('3', '8')"), listed, path).collect()
    assert {r.station for r in later} == {"1", "2", "3"} and all(r.prediction is not None for r in later)
    assert max(abs(r.value - r.prediction) for r in later if r.station != "3") < 0.5
