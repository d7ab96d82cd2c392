import math

import pytest

from stratus.plans import precipitation as P
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (P.run_daily_precipitation_totals, P.DAILY_PRECIPITATION_TOTALS_SQL),
    (P.run_station_monthly_precipitation, P.STATION_MONTHLY_PRECIPITATION_SQL),
    (P.run_yearly_precipitation_totals, P.YEARLY_PRECIPITATION_TOTALS_SQL),
    (P.run_precipitation_return_levels, P.PRECIPITATION_RETURN_LEVELS_SQL),
    (P.run_monthly_wet_days, P.MONTHLY_WET_DAYS_SQL),
    (P.run_rolling_precipitation_7day, P.ROLLING_PRECIPITATION_7DAY_SQL),
    (P.run_dry_spells, P.DRY_SPELLS_SQL),
    (P.run_regional_daily_precipitation, P.REGIONAL_DAILY_PRECIPITATION_SQL),
    (P.run_precipitation_occurrence_markov, P.PRECIPITATION_OCCURRENCE_MARKOV_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_rank_bound(spark, scale):
    root = data_root(scale)
    got = {r.station: r for r in P.run_approx_daily_precipitation_percentiles(spark, root).collect()}
    con = duck(root)
    rows = con.execute(
        "SELECT station, list(t) FROM (SELECT station, obs_date, CAST(sum(CAST(round(value * 10) AS BIGINT)) AS DOUBLE) / 10 AS t "
        "FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2) GROUP BY 1"
    ).fetchall()
    assert len(rows) == len(got)
    for station, totals in rows:
        r = got[station]
        n = len(totals)
        assert r.n_days == n
        s = sorted(totals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks) or s[target - 1] == v
            assert s[0] <= v <= s[-1]
