import pytest

from stratus.plans import quality as Q
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (Q.run_dedupe_temperature_readings, Q.DEDUPE_TEMPERATURE_READINGS_SQL),
    (Q.run_reading_conflicts, Q.READING_CONFLICTS_SQL),
    (Q.run_late_arrival_report, Q.LATE_ARRIVAL_REPORT_SQL),
    (Q.run_quality_flag_summary, Q.QUALITY_FLAG_SUMMARY_SQL),
    (Q.run_station_coverage, Q.STATION_COVERAGE_SQL),
    (Q.run_station_reporting_gaps, Q.STATION_REPORTING_GAPS_SQL),
    (Q.run_export_temperature_text, Q.EXPORT_TEMPERATURE_TEXT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_export_refuses_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame(
        [("1", None, None, None, None)], "station string, obs_date date, obs_time string, value double, quality string"
    ).withColumn("loaded_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    target = f"{scratch_dir}/out"
    back = Q.export_text(df, target)
    assert back.collect()[0].asDict() == {
        "station": "1", "obs_date": None, "obs_time": None, "value": None, "quality": None
    }
    with pytest.raises(FileExistsError):
        Q.export_text(df, target)


def test_repeated_rows_are_looked_for_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 1000, 1, 1).selectExpr("CAST(nullif(id % 400, 7) AS STRING) AS station", "id % 2 AS value")
    found = Q.dedupe(rows)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    assert sorted(found.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
