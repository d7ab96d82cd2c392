import pytest
from pyspark.sql import functions as F

from stratus.plans import ingest as I
from stratus.sources import tables
from stratus.sources.lines import line_reasons, rejected_lines, valid_rows
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (I.run_ingest_temperature_lines, I.INGEST_TEMPERATURE_LINES_SQL),
    (I.run_ingest_precipitation_lines, I.INGEST_PRECIPITATION_LINES_SQL),
    (I.run_ingest_station_lines, I.INGEST_STATION_LINES_SQL),
    (I.run_ingest_county_station_lines, I.INGEST_COUNTY_STATION_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_sql_and_partitions_lines(spark, scale):
    root = data_root(scale)
    q = I.run_quarantine_bad_lines(spark, root)
    assert q.where(F.col("reason").isNull() | (F.col("reason") == "")).count() == 0
    assert_same_rows(q.withColumn("reason", F.lit("rejected")), duck(root), I.QUARANTINE_BAD_LINES_SQL)
    lines = tables.reading_lines(spark, root)
    ids = q.select("line_id")
    for feed in ("temperature", "precipitation", "stations", "county_stations"):
        ids = ids.unionByName(valid_rows(lines, feed).select("line_id"))
    assert ids.count() == ids.distinct().count() == lines.count()


def test_line_rules(spark):
    # Made-up raw lines, including deliberately malformed ones.
    rows = [
        (1, "temperature", 1, "Stationsnummer;Datum;Tid (UTC);Lufttemperatur;Kvalitet"),
        (2, "temperature", 2, "102;2001-09-07;03:00:00;21.7;G"),
        (3, "temperature", 3, "102;2001-09-07;03:00:00;21,7;G"),
        (4, "temperature", 4, "102;2001-02-30;03:00:00;1.0;G"),
        (5, "temperature", 5, " 102 ;2001-09-07;\t03:00:00;-4\r;G;extra"),
        (6, "temperature", 6, "102;2001/09/07;03:00:00;1.0"),
        (7, "temperature", 7, '"102;2001-09-07;03:00:00;1.0'),
        (8, "temperature", 8, ""),
        (9, "temperature", 9, "102;2001-09-07;24:00:00;1.0"),
        (10, "precipitation", 1, "102;2001-09-07;;0.5;G"),
        (11, "precipitation", 2, "102;2001-09-07;03:00:00;;G"),
        (12, "stations", 1, "7;  Name ;2.0;58.1;-15"),
        (13, "stations", 2, "7;;2.0;58.1"),
        (14, "county_stations", 1, "8;"),
        (15, "other", 1, "8;x"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, feed string, line_no bigint, line string")
    t = {r.line_id: r for r in valid_rows(lines, "temperature").collect()}
    assert sorted(t) == [2, 5]
    assert t[5].station == "102" and t[5].obs_time == "03:00:00" and t[5].value == -4.0 and t[5].obs_hour == 3
    p = {r.line_id: r for r in valid_rows(lines, "precipitation").collect()}
    assert sorted(p) == [10] and p[10].obs_time is None and p[10].obs_hour is None
    s = {r.line_id: r for r in valid_rows(lines, "stations").collect()}
    assert sorted(s) == [12] and s[12].name == "Name" and s[12].longitude == -15.0
    c = {r.line_id: r for r in valid_rows(lines, "county_stations").collect()}
    assert sorted(c) == [14] and c[14].name is None
    bad = {r.line_id: r.reason for r in rejected_lines(lines).collect()}
    assert sorted(bad) == [1, 3, 4, 6, 7, 8, 9, 11, 13, 15]
    assert bad[15] == "unknown feed" and bad[3] == "bad value" and bad[4] == "bad date"
    assert line_reasons(lines).count() == len(rows)
