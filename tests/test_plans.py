"""Physical-plan checks: filters reach the scan, no Python runs per row, one readings scan per forecast."""

import contextlib
import io
import re

import pytest

from stratus.plans import climate, kernel, precipitation, quality, stations, temperature
from stratus.sources import tables
from tests.conftest import data_root

BATCH_JOBS = [
    climate.run_yearly_max_temperature,
    climate.run_monthly_station_temperature,
    climate.run_warm_wet_stations,
    climate.run_regional_monthly_precipitation,
    temperature.run_temperature_spikes,
    temperature.run_heat_wave_spells,
    temperature.run_seasonal_cycle_fit,
    precipitation.run_rolling_precipitation_7day,
    precipitation.run_precipitation_occurrence_markov,
    quality.run_reading_conflicts,
    stations.run_station_pair_correlation,
    stations.run_idw_monthly_grid,
    kernel.run_kernel_forecast_requests,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_year_bounds_reach_the_scan(spark):
    df = climate.yearly_max(tables.temperature(spark, data_root("sf0.001")))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    text = out.getvalue()
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "GreaterThanOrEqual(obs_date,1950-01-01)" in pushed
    assert "LessThanOrEqual(obs_date,2014-12-31)" in pushed
    assert "ReadSchema: struct<obs_date:date,value:double>" in text


def test_forecast_scans_readings_once(spark):
    root = data_root("sf0.001")
    plan = _plan(kernel.forecast(tables.temperature(spark, root), tables.stations(spark, root)))
    assert len(re.findall(r"FileScan parquet[^\n]*temperature_readings", plan)) == 1
