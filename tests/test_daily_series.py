import re

import pytest

from stratus.plans import daily_series, neighbours, stations
from tests.conftest import assert_same_rows, data_root, duck

JOBS = [
    (stations.run_station_pair_correlation, stations.STATION_PAIR_CORRELATION_SQL),
    (neighbours.run_neighbor_consistency_check, neighbours.NEIGHBOR_CONSISTENCY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=["correlation", "consistency"])
def test_near_stations_are_compared_without_a_row_for_each_pair_and_day(spark, monkeypatch, job, sql):
    monkeypatch.setattr(daily_series, "BLOCK_STATIONS", 2)
    monkeypatch.setattr(daily_series, "DAYS_AT_ONCE", 400)
    root = data_root("sf0.01")
    got = job(spark, root)
    assert not re.search(r"Join \[[^]]*obs_date", got._jdf.queryExecution().executedPlan().toString())
    assert_same_rows(got, duck(root), sql)
