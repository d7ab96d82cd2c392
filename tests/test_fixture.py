"""A small hand-checked station record run through the text readers and the analyses."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import climate as C
from stratus.sources.text_tables import read_precipitation, read_region_stations, read_stations, read_temperature

# Made-up readings chosen to hit year bounds, ties, negative values and rounding ties.
TEMPERATURE = """100;1949-12-31;12:00:00;35.0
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
900;2014-07-09;12:00:00;30.1
"""

PRECIPITATION = """100;1992-12-31;06:00:00;150.0
100;2016-05-01;06:00:00;29.0
100;2016-05-02;06:00:00;0.5
200;1993-01-01;06:00:00;60.0
200;1993-01-01;18:00:00;40.0
200;2016-05-01;06:00:00;29.0
300;2016-05-01;06:00:00;200.1
"""

STATIONS = """100;Alpha;x;59.33;18.07
200;Beta;x;55.9;12.7166
300;Gamma;x;67.85;20.23
"""

REGION = """100;Alpha
200;Beta
400;Delta
"""


def _write(folder, name, text):
    os.makedirs(os.path.join(folder, name), exist_ok=True)
    with open(os.path.join(folder, name, "part-0.csv"), "w") as f:
        f.write(text)
    return os.path.join(folder, name)


@pytest.fixture
def record(spark, scratch_dir):
    t = read_temperature(spark, _write(scratch_dir, "t", TEMPERATURE))
    p = read_precipitation(spark, _write(scratch_dir, "p", PRECIPITATION))
    s = read_stations(spark, _write(scratch_dir, "s", STATIONS))
    r = read_region_stations(spark, _write(scratch_dir, "r", REGION))
    return t, p, s, r


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_yearly_extremes(record):
    t, _, _, _ = record
    assert _rows(C.yearly_max(t), "year", "yearlymax") == [(1950, 11.0), (2013, 15.0), (2014, 30.1)]
    assert _rows(C.yearly_min(t), "year", "yearlymin") == [(1950, 9.9), (2013, 15.0), (2014, -6.2)]
    ext = _rows(C.yearly_extreme_station(t), "year", "kind", "station_id", "value")
    assert ext == [
        (1950, "max", "100", 11.0), (1950, "min", "100", 9.9), (2013, "max", "300", 15.0),
        (2013, "min", "300", 15.0), (2014, "max", "900", 30.1), (2014, "min", "200", -6.2),
    ]
    first = {(r.year, r.kind): r.station_id for r in C.yearly_extreme_station(t, pick="first").collect()}
    assert first[(2014, "max")] == "200" and first[(1950, "min")] == "100"


def test_warm_counts(record):
    t, _, _, _ = record
    assert _rows(C.warm_readings(t), "year", "month", "count") == [(1950, 1, 3), (2013, 7, 1), (2014, 6, 1), (2014, 7, 4)]
    assert _rows(C.warm_stations(t), "year", "month", "count") == [(1950, 1, 2), (2013, 7, 1), (2014, 6, 1), (2014, 7, 3)]


def test_monthly_station_temperature(record):
    t, _, _, _ = record
    fixed = _rows(C.monthly_mean_temperature(t), "year", "month", "station", "avgMonthlyTemperature")
    assert fixed == [
        (2013, 7, "300", 0.5), (2014, 2, "200", -0.2), (2014, 6, "200", 0.6),
        (2014, 7, "200", 0.6), (2014, 7, "300", 1.0), (2014, 7, "900", 1.0),
    ]
    observed = _rows(C.monthly_mean_temperature(t, divisor="observed"), "avgMonthlyTemperature")
    assert sorted(v for (v,) in observed) == sorted([15.0, -6.2, 20.0, 18.5, 30.0, 30.1])


def test_warm_wet_and_regional(record):
    t, p, _, r = record
    assert _rows(C.warm_wet_stations(t, p), "station", "max_daily_prec", "max_temp") == [("200", 100.0, 25.0)]
    assert _rows(C.regional_precipitation(p, r), "year", "month", "avgMonthlyPrecipitation") == [
        (1993, 1, 100.0), (2016, 5, 29.3)
    ]


def test_text_reader_errors(spark, scratch_dir):
    # Made-up malformed lines: decimal comma, missing field, stray quote; an extra field is allowed.
    bad = "100;2000-01-01;06:00:00;1,5\n100;2000-01-01;06:00:00\n\"100;2000-01-01;06:00:00;1.0\n100;2000-01-01;06:00:00;2.0;G;x\n"
    path = _write(scratch_dir, "bad", bad)
    with pytest.raises(ValueError):
        read_temperature(spark, path)
    rows = read_temperature(spark, path, on_error="drop").collect()
    assert [(r.station, r.obs_date, r.obs_hour, r.value) for r in rows] == [("100", dt.date(2000, 1, 1), 6, 2.0)]


def test_text_sink_round_trip(spark, scratch_dir, record):
    from stratus.sources.text import read_text, write_text

    t, _, _, _ = record
    out = write_text(C.yearly_max(t).orderBy(F.col("yearlymax").desc()), os.path.join(scratch_dir, "out"))
    back = read_text(spark, out, "year bigint, yearlymax double").collect()
    assert [(r.year, r.yearlymax) for r in back] == [(2014, 30.1), (2013, 15.0), (1950, 11.0)]
    with pytest.raises(FileExistsError):
        write_text(C.yearly_max(t), out)


def test_station_readers_drop_odd_lines(spark, scratch_dir):
    # Made-up station lists with a header, a decimal comma, too few fields and an empty name.
    stations_text = "Id;Namn;Hojd;Latitud;Longitud\n7;Alpha;2.0;58,1;15.0\n8;;2.0;58.2;15.1\n9;Gamma;2.0\n"
    region_text = "Id;Namn\n10; North \n11\n"
    s = read_stations(spark, _write(scratch_dir, "st", stations_text), on_error="drop").collect()
    assert [(r.station, r.name, r.latitude, r.longitude) for r in s] == [("8", None, 58.2, 15.1)]
    r = read_region_stations(spark, _write(scratch_dir, "rg", region_text), on_error="drop").collect()
    assert [(x.station, x.name) for x in r] == [("10", "North")]
    with pytest.raises(ValueError):
        read_stations(spark, _write(scratch_dir, "st2", stations_text))
