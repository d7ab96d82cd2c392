"""The monthly record, its revisions and the area index: against SQL and on small made-up readings."""

import datetime as dt
import math

import pytest

from stratus.plans import area_index, monthly_record
from stratus.sources import published
from tests.conftest import assert_same_rows, data_root, duck

READINGS = "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp"
DETAILS = "station string, name string, latitude double, longitude double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monthly_record.run_monthly_climate_dataset, monthly_record.MONTHLY_CLIMATE_DATASET_SQL),
        (monthly_record.run_monthly_mean_revisions, monthly_record.MONTHLY_MEAN_REVISIONS_SQL),
        (area_index.run_area_temperature_index, area_index.AREA_TEMPERATURE_INDEX_SQL),
    ],
)
def test_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_root(scale)), duck(data_root(scale)), sql)


def _reading(station, day, value, loaded=dt.datetime(2001, 1, 1), time="12:00:00", quality="G"):
    return (station, day, time, value, quality, loaded)


def test_last_version_counts_even_if_it_is_bad(spark):
    day, later = dt.date(2000, 1, 31), dt.datetime(2002, 1, 1)
    warm = [
        _reading("1", day, 5.0), _reading("1", day, 7.0, later), _reading("1", day, 1.0, time=None), _reading("1", dt.date(2000, 1, 1), 4.0),
        _reading("1", dt.date(2000, 2, 1), 9.0), _reading("1", dt.date(2000, 2, 1), None, later),
        _reading("1", dt.date(2000, 3, 1), 9.0), _reading("1", dt.date(2000, 3, 1), 8.0, later, quality="Y"),
    ]
    wet = [_reading("1", day, 0.1), _reading("1", day, 0.2, time="13:00:00"), _reading("2", day, 0.0)]
    listed = spark.createDataFrame([("1", " Place ", 58.0, 15.0)], DETAILS)
    once = monthly_record.monthly_record(spark.createDataFrame(warm, READINGS), spark.createDataFrame(wet, READINGS), listed)
    want = [
        ("1", 2000, 1, " Place ", 58.0, 15.0, 4.0, 1.0, 7.0, 2, 0.3, 1),
        ("2", 2000, 1, None, None, None, None, None, None, 0, 0.0, 1),
    ]
    assert sorted(map(tuple, once.collect())) == want
    again = monthly_record.monthly_record(spark.createDataFrame(warm * 2, READINGS), spark.createDataFrame(wet * 3, READINGS), listed)
    assert sorted(map(tuple, again.collect())) == want


def test_a_published_table_shows_its_last_complete_version(spark, scratch_dir):
    table = f"{scratch_dir}/table"
    with pytest.raises(FileNotFoundError):
        published.read_published(spark, table)
    first = published.publish(spark.range(3), table)
    # A made-up stop: rows of the next version without the mark of completeness.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=2")
    assert published.read_published(spark, table).count() == 3
    assert published.publish(spark.range(5), table).count() == 5
    assert published.read_published(spark, table).count() == 5 and first.count() == 3


def test_revisions_follow_late_and_corrected_readings(spark):
    day, other = dt.date(2000, 1, 5), dt.date(2000, 1, 6)
    rows = [
        _reading("1", day, 2.0, dt.datetime(2000, 1, 5)), _reading("1", day, 2.0, dt.datetime(2000, 1, 5)),
        _reading("1", other, 4.0, dt.datetime(2000, 2, 1)),  # Midnight of a publication: too late for it.
        _reading("1", day, 6.0, dt.datetime(2000, 4, 30, 23, 59, 59)),
        _reading("1", day, None, dt.datetime(2000, 12, 2)), _reading("1", other, None, dt.datetime(2000, 12, 3)),
    ]
    got = monthly_record.mean_revisions(spark.createDataFrame(rows, READINGS)).orderBy("published_on").collect()
    assert [(r.published_on, r.mean_value, r.n_readings, r.previous_mean) for r in got] == [
        (dt.date(2000, 2, 1), 2.0, 1, None), (dt.date(2000, 3, 1), 3.0, 2, 2.0), (dt.date(2000, 5, 1), 5.0, 2, 3.0), (dt.date(2001, 1, 1), None, 0, 5.0),
    ]


def test_boxes_weigh_by_their_size(spark):
    # Two stations share a southern box; one lies alone in the north. All are made up.
    listed = spark.createDataFrame([("1", "", 0.5, 15.2), ("2", "", 0.9, 15.9), ("3", "", 60.1, -0.5), ("3", "", 70.0, 3.0), ("4", "", None, 1.0), ("5", "", 0.5, 15.5)], DETAILS)
    change = {"1": 1.0, "2": 3.0, "3": 6.0, "4": 50.0, "9": 50.0}
    rows = [_reading(s, dt.date(y, 7, 1), 10.0 + (c if y == 2000 else 0.0)) for s, c in change.items() for y in (1961, 1990, 2000)]
    rows.append(_reading("5", dt.date(2000, 7, 1), 99.0))
    got = {r.year: r for r in area_index.area_index(spark.createDataFrame(rows, READINGS), listed).collect()}
    south, north = math.cos(math.radians(0.5)), math.cos(math.radians(60.5))
    assert set(got) == {1961, 1990, 2000} and got[1961].anomaly == 0.0
    assert got[2000].anomaly == pytest.approx((2.0 * south + 6.0 * north) / (south + north))
    assert (got[2000].n_months, got[2000].n_stations) == (1, 3)
