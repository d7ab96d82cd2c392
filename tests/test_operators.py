import datetime as dt

from pyspark.sql import functions as F

from stratus.functions.columns import (
    as_readings, with_combined_weights, with_date_parts, with_day_gap, with_distance, with_hour_gap,
    with_period_keys, with_ratio, with_weight,
)
from stratus.operators import aggregates as A
from stratus.operators import relational as R
from stratus.sources.text_tables import register_views


def test_ratio_rounding(spark):
    df = spark.createDataFrame([(29.25, 1.0), (0.35, 1.0), (-0.25, 1.0), (1.0, 0.0)], "n double, d double")
    up = [r.ratio for r in with_ratio(df, "n", "d").collect()]
    even = [r.ratio for r in with_ratio(df, "n", "d", rounding="half_even").collect()]
    assert up == [29.3, 0.4, -0.3, None]
    assert even == [29.2, 0.4, -0.2, None]


def test_column_jobs(spark):
    df = spark.createDataFrame([("1", dt.date(2013, 7, 11), "23:30:00", 5)], "station string, obs_date date, obs_time string, obs_hour int")
    r = with_date_parts(with_period_keys(df)).collect()[0]
    assert (r.year_key, r.month_key, r.year, r.month, r.day, r.hour) == ("2013", "2013-07", 2013, 7, 11, 23)
    g = with_hour_gap(with_day_gap(df, "2014-07-10"), 22).collect()[0]
    assert g.day_gap == 364 and g.hour_gap == 7
    gaps = with_hour_gap(with_day_gap(df, "2014-07-10"), 22)
    weighted = with_weight(with_weight(gaps, "day_gap", 100.0, "kd"), "hour_gap", 5.0, "kh")
    c = with_combined_weights(weighted, ["kd", "kh"]).collect()[0]
    assert abs(c.w_sum - (c.kd + c.kh)) < 1e-15 and abs(c.w_product - c.kd * c.kh) < 1e-15
    st = spark.createDataFrame([("1", 59.33, 18.07)], "station string, latitude double, longitude double")
    assert round(with_distance(st, 55.9, 12.7166).collect()[0].distance_km, 3) == 496.486
    assert round(with_distance(st, 55.9, 12.7166, swap_axes=True).collect()[0].distance_km, 3) == 699.160
    a = as_readings(spark.createDataFrame([(7, "2000-01-02", "1.5", 3)], "s int, d string, v string, h int"), "s", "d", "v", "h")
    assert a.dtypes == [("station", "string"), ("obs_date", "date"), ("value", "double"), ("obs_hour", "int")]


def test_keyed_operators(spark):
    # Made-up readings with a null value and an exact repeat.
    df = spark.createDataFrame(
        [("b", dt.date(2000, 1, 2), "06:00:00", 2.0), ("a", dt.date(2000, 1, 2), "07:00:00", 3.0),
         ("a", dt.date(2000, 2, 1), "06:00:00", None), ("a", dt.date(2000, 1, 2), "07:00:00", 3.0)],
        "station string, obs_date date, obs_time string, value double",
    )
    assert sorted(map(tuple, A.station_months(df).collect())) == [(2000, 1, "a"), (2000, 1, "b"), (2000, 2, "a")]
    first = A.first_station(df.withColumn("year", F.year("obs_date")), ["year"], ["obs_date", "obs_time"]).collect()
    assert first[0].station_id == "b"
    assert sorted(map(tuple, A.stations_by_key(A.with_year_month(df), ["year", "month"]).collect())) == [(2000, 1, 2), (2000, 2, 1)]
    totals = A.monthly_totals(A.daily_tenths_totals(df)).collect()
    assert sorted((r.station, r.month, r.total_t) for r in totals) == [("a", 1, 60), ("b", 1, 20)]
    assert A.weighted_mean(df.withColumn("w", F.lit(0.0)), "value", "w").collect()[0][0] is None
    dist = spark.createDataFrame([("a", 5.0), ("a", 3.0)], "station string, distance_km double")
    assert {r.distance_km for r in R.attach_distance(df, dist).collect()} == {3.0}
    assert R.for_hours(df, [0, 22]).count() == 8
    assert R.stack(df, df).count() == 8
    assert R.exclude_days(df, "leap_day").count() == 4 and R.up_to(df, "2000-01-31").count() == 3
    register_views(spark, readings_view=df)
    assert spark.sql("SELECT count(*) FROM readings_view").collect()[0][0] == 4
    top = R.top(df.where(F.col("value").isNotNull()), [F.col("value").desc(), F.col("station")], k=1).collect()
    assert top[0].station == "a"
