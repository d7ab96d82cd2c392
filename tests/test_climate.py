import pytest

from stratus.plans import climate
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (climate.run_yearly_max_temperature, climate.YEARLY_MAX_TEMPERATURE_SQL),
    (climate.run_yearly_min_temperature, climate.YEARLY_MIN_TEMPERATURE_SQL),
    (climate.run_yearly_extreme_station, climate.YEARLY_EXTREME_STATION_SQL),
    (climate.run_monthly_warm_readings, climate.MONTHLY_WARM_READINGS_SQL),
    (climate.run_monthly_warm_stations, climate.MONTHLY_WARM_STATIONS_SQL),
    (climate.run_top20_warm_months, climate.TOP_WARM_MONTHS_SQL),
    (climate.run_monthly_station_temperature, climate.MONTHLY_STATION_TEMPERATURE_SQL),
    (climate.run_monthly_station_temperature_observed, climate.MONTHLY_STATION_TEMPERATURE_OBSERVED_SQL),
    (climate.run_warm_wet_stations, climate.WARM_WET_STATIONS_SQL),
    (climate.run_regional_monthly_precipitation, climate.REGIONAL_MONTHLY_PRECIPITATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)
