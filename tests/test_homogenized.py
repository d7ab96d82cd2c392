"""Corrected monthly records: on made-up stations, and against a plain one-process version."""

import datetime as dt
import statistics

import pytest

from stratus.plans import homogenized, neighbours
from stratus.sources import tables
from tests.conftest import data_root


def _parts(rows):
    """Recursive splitting of one station's (year, q) rows, written plainly."""
    q = [v for _, v in rows]
    if len(q) < 10 or min(q) == max(q):
        return [rows]
    mean, spread = statistics.fmean(q), statistics.pstdev(q)
    z = [(v - mean) / spread for v in q]
    tests = [(round(k * statistics.fmean(z[:k]) ** 2 + (len(z) - k) * statistics.fmean(z[k:]) ** 2, 9), -k) for k in range(1, len(z))]
    best, k = max(tests)
    return _parts(rows[:-k]) + _parts(rows[-k:]) if best > 9 else [rows]


def test_parts_equal_plain_splitting(spark):
    root = data_root("sf0.01")
    series = neighbours.relative_departures(tables.temperature(spark, root), tables.stations(spark, root))
    by_station = {}
    for r in homogenized.unbroken_parts(series).collect():
        by_station.setdefault(r.station, []).append((r.year, r.q, r.part))
    assert by_station
    for rows in by_station.values():
        rows.sort()
        want = _parts([(y, q) for y, q, _ in rows])
        assert [p for _, _, p in rows] == [want[i - 1][-1][0] if i else 0 for i, part in enumerate(want) for _ in part]


def test_record_is_shifted_to_its_last_level(spark):
    # Made up: station 1 reads 3 degrees less from 2010 on and has no neighbour in 2008 and 2009; station 3 has none at all.
    rows = [(s, dt.date(y, 7, 1), (y % 2) * 0.1 - (3.0 if s == "1" and y >= 2010 else 0.0)) for s in "123" for y in range(2000, 2020) if s != "2" or y not in (2008, 2009)]
    listed = spark.createDataFrame([("1", 58.0, 15.0), ("2", 58.1, 15.0), ("3", 70.0, 15.0)], "station string, latitude double, longitude double")
    got = {(r.station, r.year): r for r in homogenized.homogenized(spark.createDataFrame(rows, "station string, obs_date date, value double"), listed).collect()}
    assert len(got) == len(rows)
    for s, day, value in rows:
        r = got[s, day.year]
        assert r.mean_value == pytest.approx(value) and r.n_breaks == (0 if s == "3" else 1)
        shift = {"1": -3.0, "2": 3.0, "3": 0.0}[s] if day.year < 2010 else 0.0
        assert r.adjusted_value == pytest.approx(value + shift, abs=1e-6)
