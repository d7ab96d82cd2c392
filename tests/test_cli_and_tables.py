import math
import os

from stratus.__main__ import main
from stratus.plans import climate as C
from stratus.plans import kernel as K
from stratus.plans import stations as S
from stratus.sources import tables
from stratus.sources.text import read_text
from tests.conftest import data_root


def test_report_overwrite_rewrites_folders(spark, scratch_dir):
    root = data_root("sf0.001")
    t, p, r = tables.temperature(spark, root), tables.precipitation(spark, root), tables.county_stations(spark, root)
    out = os.path.join(scratch_dir, "report")
    first = {row.analysis: row.rows for row in C.climate_report(t, p, r, out).collect()}
    again = {row.analysis: row.rows for row in C.climate_report(t, p, r, out, overwrite=True).collect()}
    assert first == again


def test_merge_into_existing_dimension_is_idempotent(spark, scratch_dir):
    root = data_root("odd")
    ws, upd = tables.stations(spark, root), tables.station_updates(spark, root)
    base = os.path.join(scratch_dir, "dim0")
    S.initial_dimension(ws).write.parquet(base)
    once = S.merge_into_table(spark, base, upd, os.path.join(scratch_dir, "dim1"))
    twice = S.merge_into_table(spark, os.path.join(scratch_dir, "dim1"), upd, os.path.join(scratch_dir, "dim2"))
    expected = S.merge_station_updates(ws, upd)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == sorted(map(tuple, expected.collect()))


def test_command_line_writes_ordered_text(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "warm")
    assert main(["monthly_warm_readings", "--root", root, "--out", out, "--format", "text"]) == 0
    rows = read_text(spark, out, "year bigint, month bigint, count bigint").collect()
    keys = [(-r["count"], r.year, r.month) for r in rows]
    assert keys == sorted(keys) and len(rows) == C.run_monthly_warm_readings(spark, root).count()


def test_command_line_forecasts_a_chosen_place_and_day(spark, scratch_dir):
    root = data_root("sf0.001")
    out = os.path.join(scratch_dir, "forecast")
    options = ["--latitude", "60", "--longitude", "15", "--date", "2010-07-01", "--hours", "18", "6", "--bandwidths", "1000", "50", "3"]
    assert main(["kernel_forecast_text", "--root", root, "--out", out, *options]) == 0
    spec = K.ForecastSpec(1000.0, 50.0, 3.0)
    want = K.forecast(tables.temperature(spark, root), tables.stations(spark, root), 60.0, 15.0, "2010-07-01", (18, 6), spec)
    got = read_text(spark, f"{out}/product", "target_hour int, prediction double").collect()
    assert [r.target_hour for r in got] == [18, 6]
    predictions = {r.target_hour: r.prediction_product for r in want.collect()}
    assert all(math.isclose(r.prediction, predictions[r.target_hour], rel_tol=1e-9) for r in got)
