import math
import os

import pytest

from stratus.plans import climate as C
from stratus.plans import kernel as K
from stratus.sources import tables
from stratus.sources.text import read_text
from tests.conftest import data_root, duck


def test_climate_report_writes_each_folder_once(spark, scratch_dir):
    root = data_root("sf0.01")
    t, p, r = tables.temperature(spark, root), tables.precipitation(spark, root), tables.county_stations(spark, root)
    out = os.path.join(scratch_dir, "report")
    first = {row.analysis: row.rows for row in C.climate_report(t, p, r, out, run_id="july").collect()}
    expected = {name: df.count() for name, df in C.report_analyses(t, p, r).items()}
    assert first == expected
    stamp = {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in expected}
    again = {row.analysis: row.rows for row in C.climate_report(t, p, r, out, run_id="july").collect()}
    assert again == expected
    assert stamp == {n: os.path.getmtime(os.path.join(out, n, "_SUCCESS")) for n in expected}
    assert not [f for f in os.listdir(out) if not f.startswith(("_", "._")) and f not in expected]
    with pytest.raises(FileExistsError):
        C.climate_report(t.limit(5), p, r, out)
    ordered = read_text(spark, os.path.join(out, "yearly_max_temperature"), "year bigint, yearlymax double").collect()
    values = [(-row.yearlymax, row.year) for row in ordered]
    assert values == sorted(values)


def test_forecast_text_in_hour_order(spark, scratch_dir):
    root = data_root("sf0.01")
    f = K.forecast(tables.temperature(spark, root), tables.stations(spark, root))
    path = K.write_predictions(f, os.path.join(scratch_dir, "sum"), "prediction_sum")
    back = read_text(spark, path, "target_hour int, prediction double").collect()
    assert [row.target_hour for row in back] == list(K.DEFAULT_HOURS)
    want = {row.target_hour: row.prediction_sum for row in f.collect()}
    assert all(math.isclose(row.prediction, want[row.target_hour], rel_tol=1e-15) for row in back)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_warm_stations_within_five_percent(spark, scale):
    root = data_root(scale)
    got = {(r.year, r.month): r.approx_count for r in C.run_approx_monthly_warm_stations(spark, root).collect()}
    exact = dict(((y, m), c) for y, m, c in duck(root).execute(C.MONTHLY_WARM_STATIONS_SQL).fetchall())
    assert set(got) == set(exact)
    for k, c in exact.items():
        assert abs(got[k] - c) <= math.ceil(0.05 * c)


def test_yearly_extremes_written_as_two_ordered_folders(spark, scratch_dir):
    root = data_root("sf0.01")
    ext = C.yearly_extreme_station(tables.temperature(spark, root))
    hi, lo = C.write_yearly_extremes(ext, os.path.join(scratch_dir, "extremes"))
    for path, kind in ((hi, "max"), (lo, "min")):
        back = read_text(spark, path, "year bigint, station_id string, value double").collect()
        want = sorted(((r.year, r.station_id, r.value) for r in ext.collect() if r.kind == kind), key=lambda t: (-t[2], t[0]))
        assert [(r.year, r.station_id, r.value) for r in back] == want
