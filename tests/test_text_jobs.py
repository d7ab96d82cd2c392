"""Jobs that read text files, on small made-up files with some deliberately malformed lines."""

import os

import pytest

from stratus.plans import ingest
from stratus.plans.text_jobs import text_climate_report, text_kernel_forecast
from stratus.plans.kernel import ForecastSpec
from stratus.sources.text_tables import text_lines

TEMPERATURE = "Station;Datum;Tid;Temperatur\n1;2000-07-01;06:00:00;12.0;G\n1;2000-07-01;12:00:00\r;28.0\r\n1;2000-07-01;12:00:00;99,9\n2;2001-01-02;00:00:00;-4.5\n\n"
PRECIPITATION = "1;2000-07-01;;60.0\n1;2000-07-01;06:00:00;60.5\n2;2000-07-01;25:00:00;5.0\n"
REGION = "1; North \n1;North\n9;Nowhere\nx;y\n"
STATIONS = "1;North;2.0;58.0;15.0\n2;South;2.0;56.0;14.0\n2;South;2.0;56,0;14.0\n2;South;2.0;56.0;14.0\n"


@pytest.fixture
def files(scratch_dir):
    paths = {}
    for name, text in {"temperature": TEMPERATURE, "precipitation": PRECIPITATION, "region": REGION, "stations": STATIONS}.items():
        paths[name] = os.path.join(scratch_dir, f"{name}.txt")
        with open(paths[name], "w", newline="") as f:
            f.write(text)
    return paths


def test_report_from_text(spark, files, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    rows = text_climate_report(spark, files["temperature"], files["precipitation"], files["region"], out, run_id="one").collect()
    got = {(r.analysis, r.measure, r.year, r.month, r.station): r.value for r in rows}
    assert got == {
        ("yearly_max_temperature", "yearlymax", 2000, None, None): 28.0,
        ("yearly_max_temperature", "yearlymax", 2001, None, None): -4.5,
        ("yearly_min_temperature", "yearlymin", 2000, None, None): 12.0,
        ("yearly_min_temperature", "yearlymin", 2001, None, None): -4.5,
        ("monthly_warm_readings", "count", 2000, 7, None): 2.0,
        ("monthly_warm_stations", "count", 2000, 7, None): 1.0,
        ("monthly_station_temperature", "avgMonthlyTemperature", 2000, 7, "1"): 0.6,
        ("monthly_station_temperature", "avgMonthlyTemperature", 2001, 1, "2"): -0.1,
        ("warm_wet_stations", "max_temp", None, None, "1"): 28.0,
        ("warm_wet_stations", "max_daily_prec", None, None, "1"): 120.5,
        ("regional_monthly_precipitation", "avgMonthlyPrecipitation", 2000, 7, None): 120.5,
    }
    rerun = text_climate_report(spark, files["temperature"], files["precipitation"], files["region"], out, run_id="one")
    assert rerun.count() == len(rows)
    with pytest.raises(FileExistsError):
        text_climate_report(spark, files["temperature"], files["precipitation"], files["region"], out, run_id="two")


def test_forecast_from_text(spark, files, scratch_dir):
    spec = ForecastSpec(300.0, 30.0, 3.0, swap_axes=False)
    rows = text_kernel_forecast(spark, files["temperature"], files["stations"], os.path.join(scratch_dir, "forecast"), latitude=58.0, longitude=15.0, date="2000-07-02", hours=(12, 6), spec=spec)
    got = {r.target_hour: r for r in rows.collect()}
    # Six hours apart: weight exp(-4) for the other reading.
    other = 2.718281828459045 ** -4
    assert got[12].prediction_product == pytest.approx((28.0 + 12.0 * other) / (1 + other))
    assert got[6].prediction_product == pytest.approx((12.0 + 28.0 * other) / (1 + other))


def test_bad_lines_are_set_aside_in_the_same_table(spark, files, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    valid, rejected = ingest.ingest_to_table(text_lines(spark, files["temperature"], "temperature"), "temperature", path)
    assert sorted(r.value for r in valid.collect()) == [-4.5, 12.0, 28.0]
    assert sorted(r.reason for r in rejected.collect()) == ["bad station id", "bad value", "too few fields"]
    with pytest.raises(FileExistsError):
        ingest.ingest_to_table(text_lines(spark, files["temperature"], "temperature"), "temperature", path)
    again, _ = ingest.ingest_to_table(text_lines(spark, files["temperature"], "temperature"), "temperature", path, resume=True)
    assert again.count() == 3
