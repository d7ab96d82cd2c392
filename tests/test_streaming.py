import datetime as dt
import os

import pytest

from stratus.sources.tables import SCHEMAS
from stratus.streaming import jobs, keyed_table

SCHEMA = "station string, obs_date date, obs_time string, value double, quality string, loaded_at timestamp"


# Tests below deliver made-up readings as files into a landing folder.


def _deliver(spark, rows, landing, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "_tmp", name))
    src = os.path.join(landing, "_tmp", name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(landing, f"{name}-{f}"))


def _t(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def test_incremental_load_restart_and_replay(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    d = dt.date(2019, 12, 31)
    first = [
        ("1", d, "06:00:00", 1.0, "G", _t(1)),
        ("1", d, "06:00:00", 1.0, "G", _t(1)),  # exact repeat
        ("1", d, None, 2.0, "G", _t(1)),  # a NULL time is a key of its own
        ("2", d, "06:00:00", None, "Y", _t(1)),
    ]
    _deliver(spark, first, landing, "a")
    jobs.load_incremental(spark, landing, table, ckpt)
    second = [
        ("1", d, "06:00:00", 3.0, "G", _t(2)),  # later correction
        ("2", d, "06:00:00", 5.0, "Y", _t(1)),  # same loaded_at: the non-null value wins
        ("1", d, None, 2.0, "G", _t(1)),  # replay of a row already loaded
    ]
    _deliver(spark, second, landing, "b")
    jobs.load_incremental(spark, landing, table, ckpt)
    jobs.load_incremental(spark, landing, table, ckpt)  # nothing new: no change
    got = {(r.station, r.obs_time): (r.value, r.loaded_at) for r in jobs.read_keyed_table(spark, table).collect()}
    assert got == {
        ("1", "06:00:00"): (3.0, _t(2)),
        ("1", None): (2.0, _t(1)),
        ("2", "06:00:00"): (5.0, _t(1)),
    }


def test_daily_extremes_stream_counts_late_rows_once(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    d = dt.date(2019, 12, 31)
    _deliver(spark, [("1", d, "06:00:00", 1.0, "G", _t(1)), ("1", d, "07:00:00", None, "G", _t(1))], landing, "a")
    jobs.daily_extremes_stream(spark, landing, table, ckpt)
    _deliver(spark, [("1", d, "08:00:00", -4.0, "G", _t(30)), ("1", d, "08:00:00", -4.0, "G", _t(30))], landing, "b")
    jobs.daily_extremes_stream(spark, landing, table, ckpt)
    jobs.daily_extremes_stream(spark, landing, table, ckpt)
    rows = jobs.read_daily_extremes(spark, table).collect()
    assert [(r.min_value, r.max_value, r.n_readings) for r in rows] == [(-4.0, 1.0, 3)]


def test_load_volume_adds_up_batches_without_state(spark, scratch_dir):
    landings = {feed: os.path.join(scratch_dir, feed) for feed in ("temperature", "precipitation")}
    table, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    for landing in landings.values():
        os.makedirs(landing)
    d = dt.date(2020, 1, 1)
    _deliver(spark, [("1", d, "06:00:00", 1.0, "G", _t(2)), ("1", d, None, 1.0, "G", _t(9))], landings["temperature"], "a")
    jobs.load_volume_stream(spark, landings, table, ckpt)
    _deliver(spark, [("1", d, "06:00:00", 1.0, "G", _t(2)), ("2", d, None, None, "G", _t(9))], landings["temperature"], "b")
    _deliver(spark, [("1", d, None, 1.0, "G", _t(2))], landings["precipitation"], "a")
    jobs.load_volume_stream(spark, landings, table, ckpt)
    jobs.load_volume_stream(spark, landings, table, ckpt)  # nothing new: no change
    got = sorted(tuple(r) for r in jobs.read_load_volume(spark, table).collect())
    assert got == [
        ("precipitation", dt.date(2020, 1, 2), 1, 0),
        ("temperature", dt.date(2020, 1, 2), 2, 0),
        ("temperature", dt.date(2020, 1, 9), 2, 2),
    ]
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_compaction_writes_current_rows(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    d = dt.date(2019, 12, 31)
    _deliver(spark, [("1", d, "06:00:00", 1.0, "G", _t(1)), ("1", d, "06:00:00", 2.0, "G", _t(3))], landing, "a")
    jobs.load_incremental(spark, landing, table, ckpt)
    snap = jobs.compact_keyed_table(spark, table, os.path.join(scratch_dir, "snapshot"))
    assert [(r.value, r.loaded_at) for r in snap.collect()] == [(2.0, _t(3))]


def test_watermark_closes_months(spark, scratch_dir):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    warm = 15.0
    _deliver(spark, [("1", dt.date(2000, 1, 10), "06:00:00", warm, "G", _t(1))], landing, "a")
    jobs.warm_counts_watermark_stream(spark, landing, table, ckpt, lateness="70 days")
    _deliver(spark, [("1", dt.date(2000, 4, 10), "06:00:00", warm, "G", _t(2))], landing, "b")
    jobs.warm_counts_watermark_stream(spark, landing, table, ckpt, lateness="70 days")
    late = [("2", dt.date(2000, 1, 20), "06:00:00", warm, "G", _t(3)), ("2", dt.date(2000, 2, 20), "06:00:00", warm, "G", _t(3))]
    _deliver(spark, late, landing, "c")
    jobs.warm_counts_watermark_stream(spark, landing, table, ckpt, lateness="70 days")
    got = {(r.year, r.month): r["count"] for r in jobs.read_warm_counts(spark, table).collect()}
    assert len(os.listdir(os.path.join(ckpt, "state", "0"))) < 8  # a few open months don't need a state file for each shuffle partition
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    # Seeing April moves the watermark to 22 January (April 1 minus 70 days): January is closed and
    # its late row is dropped, February is still open.
    assert got == {(2000, 1): 1, (2000, 2): 1, (2000, 4): 1}


def test_forecast_stream_starts_again_after_a_half_written_snapshot(spark, scratch_dir):
    landing, table, ckpt, snapshot = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt", "snapshot"))
    os.makedirs(landing)
    os.makedirs(os.path.join(snapshot, "cells"))  # what a write that was stopped leaves
    temperature = spark.createDataFrame([("1", dt.date(2000, 7, 1), "12:00:00", 20.0, "G", _t(1))], SCHEMA)
    stations = spark.createDataFrame([("1", 59.0, 15.0)], "station string, latitude double, longitude double")

    def request(number, name):
        row = (number, 59.0, 15.0, dt.date(2000, 7, 2), [12], _t(1))
        source = os.path.join(scratch_dir, name)
        spark.createDataFrame([row], SCHEMAS["forecast_requests"]).coalesce(1).write.parquet(source)
        for f in os.listdir(source):
            if f.endswith(".parquet"):
                os.rename(os.path.join(source, f), os.path.join(landing, f))

    request(1, "a")
    jobs.forecast_requests_stream(spark, landing, temperature, stations, table, ckpt, snapshot=snapshot)
    request(2, "b")
    # Readings and stations have changed meanwhile; the answers still come from the snapshot.
    jobs.forecast_requests_stream(spark, landing, temperature.limit(0), stations.limit(0), table, ckpt, snapshot=snapshot)
    got = sorted((r.request_id, r.prediction_sum) for r in jobs.read_forecasts(spark, table).collect())
    assert got == [(1, 20.0), (2, 20.0)]
    gathered = spark.read.parquet(os.path.join(snapshot, "histories"))  # once, not in every batch
    assert [(r.station, r.n_cells) for r in gathered.collect()] == [("1", 1)]


def test_keyed_table_holds_each_key_once_after_a_stop(spark, scratch_dir, monkeypatch):
    landing, table, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    old, new = dt.date(2018, 5, 1), dt.date(2019, 12, 31)
    _deliver(spark, [("1", old, "06:00:00", 1.0, "G", _t(1)), ("1", new, "06:00:00", 1.0, "G", _t(1)), ("2", new, None, 4.0, "G", _t(1))], landing, "a")
    jobs.load_incremental(spark, landing, table, ckpt, slices=3)
    _deliver(spark, [("1", new, "06:00:00", 7.0, "G", _t(2)), ("3", new, "06:00:00", 8.0, "G", _t(2))], landing, "b")
    written = keyed_table.commit

    def stopped(df, folder, name, partition_by=()):
        if folder.endswith("_state"):
            raise RuntimeError("stopped before the batch counts")
        return written(df, folder, name, partition_by)

    monkeypatch.setattr(keyed_table, "commit", stopped)
    with pytest.raises(Exception, match="stopped"):
        jobs.load_incremental(spark, landing, table, ckpt, slices=3)
    before = {(r.station, r.obs_date): r.value for r in jobs.read_keyed_table(spark, table).collect()}
    assert before == {("1", old): 1.0, ("1", new): 1.0, ("2", new): 4.0}
    monkeypatch.undo()
    jobs.load_incremental(spark, landing, table, ckpt, slices=3)
    want = {("1", old): 1.0, ("1", new): 7.0, ("2", new): 4.0, ("3", new): 8.0}
    folder = spark.read.parquet(table)
    assert folder.count() == jobs.read_keyed_table(spark, table).count() == len(want)
    assert {(r.station, r.obs_date): r.value for r in folder.collect()} == want
    assert folder.where(folder.obs_date == old).first().version == 0  # a batch rewrites only the years it has rows for
