"""Temperature statistics per station: daily extremes, climatologies, spells,
records, outliers, spikes and fitted trends.

Jobs that need an ordered pass over a station's history first reduce the
raw readings to one row per station and day (or per station and instant),
so no window partition grows with the number of raw readings, only with the
length of the calendar.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import hour_of, month_of, observation_epoch_seconds, season_of, season_year_of, year_of
from ..operators.aggregates import daily_extremes, non_null
from ..operators.relational import broadcast_if_small, only_stations
from ..session import materialize
from ..operators.runs import consecutive_runs
from ..sources import tables

# --- daily and yearly ----------------------------------------------------------------


def daily_temperature_extremes(temperature: DataFrame) -> DataFrame:
    """Lowest and highest value of every station and day with data."""
    return daily_extremes(temperature)


DAILY_TEMPERATURE_EXTREMES_SQL = """
SELECT station, obs_date, min(value) AS min_value, max(value) AS max_value, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""


def frost_days(temperature: DataFrame) -> DataFrame:
    """Frost days (daily low below 0) and ice days (daily high below 0) per station and year."""
    return (
        daily_extremes(temperature)
        .groupBy("station", year_of().alias("year"))
        .agg(
            F.count(F.when(F.col("min_value") < 0.0, 1)).alias("frost_days"),
            F.count(F.when(F.col("max_value") < 0.0, 1)).alias("ice_days"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


FROST_DAYS_YEARLY_SQL = f"""
SELECT station, CAST(year(obs_date) AS BIGINT) AS year,
       count(*) FILTER (WHERE min_value < 0) AS frost_days,
       count(*) FILTER (WHERE max_value < 0) AS ice_days,
       count(*) AS n_days
FROM ({DAILY_TEMPERATURE_EXTREMES_SQL}) GROUP BY 1, 2
"""


def growing_degree_days(temperature: DataFrame, base: float = 5.0) -> DataFrame:
    """Sum over days of max(0, (daily max + daily min) / 2 - base) per station and year."""
    mean = (F.col("max_value") + F.col("min_value")) / 2 - F.lit(base)
    return (
        daily_extremes(temperature)
        .groupBy("station", year_of().alias("year"))
        .agg(
            F.sum(F.greatest(mean, F.lit(0.0))).alias("gdd"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )


GROWING_DEGREE_DAYS_SQL = f"""
SELECT station, CAST(year(obs_date) AS BIGINT) AS year,
       sum(greatest((max_value + min_value) / 2 - 5.0, 0.0)) AS gdd, count(*) AS n_days
FROM ({DAILY_TEMPERATURE_EXTREMES_SQL}) GROUP BY 1, 2
"""


def hourly_profile(temperature: DataFrame) -> DataFrame:
    """Mean value per station and hour of day (minutes ignored) over the whole record."""
    rows = non_null(temperature).where(F.col("obs_time").isNotNull()).withColumn("hour", hour_of())
    return (
        rows.where(F.col("hour").isNotNull())
        .groupBy("station", "hour")
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))
    )


HOURLY_TEMPERATURE_PROFILE_SQL = """
SELECT station, CAST(substr(obs_time, 1, 2) AS INTEGER) AS hour, avg(value) AS mean_value, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL AND obs_time IS NOT NULL GROUP BY 1, 2
"""


def station_yearly_extremes(temperature: DataFrame) -> DataFrame:
    """Highest and lowest value per station and year with the earliest date of each."""
    daily = daily_extremes(temperature)
    return daily.groupBy("station", year_of().alias("year")).agg(
        F.min(F.struct(F.negate("max_value").alias("k"), F.col("obs_date").alias("d"))).alias("hi"),
        F.min(F.struct(F.col("min_value").alias("k"), F.col("obs_date").alias("d"))).alias("lo"),
        F.sum("n_readings").alias("n_readings"),
    ).select(
        "station",
        "year",
        F.negate("hi.k").alias("max_value"),
        F.col("hi.d").alias("max_date"),
        F.col("lo.k").alias("min_value"),
        F.col("lo.d").alias("min_date"),
        "n_readings",
    )


STATION_YEARLY_EXTREMES_SQL = """
WITH r AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, obs_date, value
           FROM temperature_readings WHERE value IS NOT NULL),
a AS (SELECT station, year, max(value) AS max_value, min(value) AS min_value, count(*) AS n_readings
      FROM r GROUP BY 1, 2)
SELECT a.station, a.year, a.max_value,
       (SELECT min(obs_date) FROM r WHERE r.station = a.station AND r.year = a.year AND r.value = a.max_value) AS max_date,
       a.min_value,
       (SELECT min(obs_date) FROM r WHERE r.station = a.station AND r.year = a.year AND r.value = a.min_value) AS min_date,
       a.n_readings
FROM a
"""


# --- climatology ----------------------------------------------------------------------


def _station_year_month(temperature: DataFrame) -> DataFrame:
    """Partial sums per station, year and month: the shared base of the monthly climate jobs."""
    return (
        non_null(temperature)
        .groupBy("station", year_of().alias("year"), month_of().alias("month"))
        .agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    )


def monthly_climatology(temperature: DataFrame) -> DataFrame:
    """Long-term mean per station and calendar month, with reading and year counts."""
    return (
        _station_year_month(temperature)
        .groupBy("station", "month")
        .agg(
            (F.sum("s") / F.sum("n")).alias("mean_value"),
            F.sum("n").alias("n_readings"),
            F.count(F.lit(1)).alias("n_years"),
        )
    )


STATION_MONTHLY_CLIMATOLOGY_SQL = """
SELECT station, CAST(month(obs_date) AS BIGINT) AS month, avg(value) AS mean_value, count(*) AS n_readings,
       count(DISTINCT year(obs_date)) AS n_years
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""


def monthly_anomaly(temperature: DataFrame) -> DataFrame:
    """Each station-month's mean and its departure from the station's calendar-month mean."""
    partial = _station_year_month(temperature)
    clim = partial.groupBy("station", "month").agg((F.sum("s") / F.sum("n")).alias("clim"))
    return partial.join(clim, ["station", "month"]).select(
        "station",
        "year",
        "month",
        (F.col("s") / F.col("n")).alias("mean_value"),
        (F.col("s") / F.col("n") - F.col("clim")).alias("anomaly"),
    )


MONTHLY_TEMPERATURE_ANOMALY_SQL = """
WITH m AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
                  avg(value) AS mean_value
           FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT station, CAST(month(obs_date) AS BIGINT) AS month, avg(value) AS clim
      FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.mean_value, m.mean_value - c.clim AS anomaly
FROM m JOIN c USING (station, month)
"""


def seasonal_means(temperature: DataFrame) -> DataFrame:
    """Mean per station, season (DJF, MAM, JJA, SON) and season year; December joins the next winter."""
    return (
        non_null(temperature)
        .groupBy("station", season_year_of().alias("season_year"), season_of(F.month("obs_date")).alias("season"))
        .agg(F.avg("value").alias("mean_value"), F.count(F.lit(1)).alias("n_readings"))
    )


SEASONAL_MEANS_SQL = """
SELECT station,
       CAST(year(obs_date) + CASE WHEN month(obs_date) = 12 THEN 1 ELSE 0 END AS BIGINT) AS season_year,
       CASE WHEN month(obs_date) IN (12, 1, 2) THEN 'DJF' WHEN month(obs_date) IN (3, 4, 5) THEN 'MAM'
            WHEN month(obs_date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
       avg(value) AS mean_value, count(*) AS n_readings
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""


def county_monthly_temperature(temperature: DataFrame, region: DataFrame) -> DataFrame:
    """Plain mean of the region stations' monthly means, per year and month."""
    partial = _station_year_month(only_stations(temperature, region))
    return partial.groupBy("year", "month").agg(
        F.avg(F.col("s") / F.col("n")).alias("avg_temperature"), F.count(F.lit(1)).alias("n_stations")
    )


COUNTY_MONTHLY_TEMPERATURE_SQL = """
WITH m AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
                  avg(value) AS mean_value
           FROM temperature_readings
           WHERE value IS NOT NULL AND station IN (SELECT station FROM county_stations)
           GROUP BY 1, 2, 3)
SELECT year, month, avg(mean_value) AS avg_temperature, count(*) AS n_stations FROM m GROUP BY 1, 2
"""


def approx_monthly_median(temperature: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per station and calendar month (rank error at most 1/accuracy)."""
    return (
        non_null(temperature)
        .groupBy("station", month_of().alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.percentile_approx("value", 0.5, accuracy).alias("median"),
        )
    )


# --- spells and records ------------------------------------------------------------------


def heat_waves(temperature: DataFrame, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a daily maximum >= threshold."""
    return consecutive_runs(
        daily_extremes(temperature),
        F.col("max_value") >= F.lit(threshold),
        min_days,
        {"peak": F.max("max_value")},
    )


def cold_spells(temperature: DataFrame, threshold: float = -20.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a daily minimum <= threshold."""
    return consecutive_runs(
        daily_extremes(temperature),
        F.col("min_value") <= F.lit(threshold),
        min_days,
        {"low": F.min("min_value")},
    )


def _spells_sql(cond: str, measure: str, name: str) -> str:
    return f"""
WITH d AS ({DAILY_TEMPERATURE_EXTREMES_SQL}),
q AS (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS isl
      FROM d WHERE {cond})
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(max(obs_date) - min(obs_date) + 1 AS INTEGER) AS days, {measure} AS {name}
FROM q GROUP BY station, isl HAVING max(obs_date) - min(obs_date) + 1 >= 3
"""


HEAT_WAVE_SPELLS_SQL = _spells_sql("max_value >= 25.0", "max(max_value)", "peak")
COLD_SPELLS_SQL = _spells_sql("min_value <= -20.0", "min(min_value)", "low")


def record_highs(temperature: DataFrame) -> DataFrame:
    """Days on which a station's daily maximum beat every earlier day of that station."""
    daily = daily_extremes(temperature).select("station", "obs_date", F.col("max_value").alias("value"))
    earlier = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = daily.withColumn("previous", F.max("value").over(earlier))
    return with_prev.where(F.col("previous").isNull() | (F.col("value") > F.col("previous")))


STATION_RECORD_HIGHS_SQL = f"""
WITH d AS (SELECT station, obs_date, max_value AS value FROM ({DAILY_TEMPERATURE_EXTREMES_SQL})),
p AS (SELECT *, max(value) OVER (PARTITION BY station ORDER BY obs_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM d)
SELECT station, obs_date, value, previous FROM p WHERE previous IS NULL OR value > previous
"""


def outliers(temperature: DataFrame, k: float = 4.0) -> DataFrame:
    """Readings more than ``k`` population standard deviations from their station's calendar-month mean.

    The per-group statistics are a table of at most stations x 12 rows.
    It is written once to the shared work folder, its size is checked, and
    it is broadcast to the readings, so the readings are scanned twice and
    never shuffled; a window over (station, month) would instead hold a
    busy station's whole month in one task.
    """
    readings = non_null(temperature).withColumn("month", month_of())
    stats = materialize(
        readings.groupBy("station", "month")
        .agg(F.avg("value").alias("mean_value"), F.stddev_pop("value").alias("sd_value"))
        .where(F.col("sd_value") > 0),
        "outlier-statistics",
    )
    return (
        readings.join(broadcast_if_small(stats), ["station", "month"])
        .where(F.abs(F.col("value") - F.col("mean_value")) > F.lit(k) * F.col("sd_value"))
        .select("station", "obs_date", "obs_time", "value", "mean_value", "sd_value")
    )


TEMPERATURE_OUTLIERS_SQL = """
WITH r AS (SELECT station, obs_date, obs_time, value, month(obs_date) AS month
           FROM temperature_readings WHERE value IS NOT NULL),
s AS (SELECT station, month, avg(value) AS mean_value, stddev_pop(value) AS sd_value FROM r GROUP BY 1, 2)
SELECT r.station, r.obs_date, r.obs_time, r.value, s.mean_value, s.sd_value
FROM r JOIN s USING (station, month)
WHERE s.sd_value > 0 AND abs(r.value - s.mean_value) > 4 * s.sd_value
"""


def spikes(temperature: DataFrame, jump: float = 15.0, within_hours: int = 6) -> DataFrame:
    """Jumps of more than ``jump`` degrees between a station's consecutive instants at most ``within_hours`` apart.

    Readings at one instant are merged into their mean first, so the
    ordered pass runs over instants, not raw rows.  The pass is split by
    station and year, so no task orders a station's whole record.  The
    instants of a year's last ``within_hours`` are also copied into the
    next year's partition (flagged, never reported), so the first instant
    of a year still sees its predecessor whenever that predecessor is close
    enough to matter; one that is further back could not qualify anyway.
    """
    instants = (
        non_null(temperature)
        .where(F.col("obs_time").isNotNull())
        .groupBy("station", "obs_date", "obs_time")
        .agg(F.avg("value").alias("value"))
        .withColumn("t", observation_epoch_seconds())
        .withColumn("y", F.year("obs_date"))
    )
    next_year_start = F.unix_date(F.make_date(F.col("y") + 1, F.lit(1), F.lit(1))).cast("long") * 86400
    tail = instants.where(F.col("t") >= next_year_start - within_hours * 3600)
    carried = tail.withColumn("y", F.col("y") + 1).withColumn("carried", F.lit(True))
    rows = instants.withColumn("carried", F.lit(False)).unionByName(carried)
    w = Window.partitionBy("station", "y").orderBy("t")
    paired = (
        rows.withColumn("previous_value", F.lag("value").over(w))
        .withColumn("t_prev", F.lag("t").over(w))
        .where(~F.col("carried"))
    )
    return paired.where(
        F.col("t_prev").isNotNull()
        & (F.col("t") - F.col("t_prev") <= within_hours * 3600)
        & (F.abs(F.col("value") - F.col("previous_value")) > F.lit(jump))
    ).select(
        "station", "obs_date", "obs_time", "value", "previous_value",
        (F.col("value") - F.col("previous_value")).alias("jump"),
    )


TEMPERATURE_SPIKES_SQL = """
WITH i AS (SELECT station, obs_date, obs_time, avg(value) AS value,
                  (obs_date - DATE '1970-01-01') * 86400 + CAST(substr(obs_time, 1, 2) AS BIGINT) * 3600
                  + CAST(substr(obs_time, 4, 2) AS BIGINT) * 60 + CAST(substr(obs_time, 7, 2) AS BIGINT) AS t
           FROM temperature_readings WHERE value IS NOT NULL AND obs_time IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT *, lag(value) OVER w AS previous_value, lag(t) OVER w AS t_prev FROM i
      WINDOW w AS (PARTITION BY station ORDER BY t))
SELECT station, obs_date, obs_time, value, previous_value, value - previous_value AS jump
FROM p WHERE t_prev IS NOT NULL AND t - t_prev <= 21600 AND abs(value - previous_value) > 15.0
"""


# --- fitted models --------------------------------------------------------------------------


def annual_trend(temperature: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of each station's annual mean on year, in degrees per decade."""
    annual = (
        non_null(temperature)
        .groupBy("station", year_of().alias("year"))
        .agg(F.avg("value").alias("y"))
        .withColumn("x", F.col("year").cast("double"))
    )
    return (
        annual.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")) * 10).alias("slope_per_decade"),
        )
        .where(F.col("n_years") >= min_years)
    )


ANNUAL_TEMPERATURE_TREND_SQL = """
WITH a AS (SELECT station, CAST(year(obs_date) AS BIGINT) AS year, avg(value) AS y
           FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT station, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(y, CAST(year AS DOUBLE)) AS slope_per_decade
FROM a GROUP BY 1 HAVING count(*) >= 10
"""


def seasonal_cycle(temperature: DataFrame, min_distinct_days: int = 3) -> DataFrame:
    """Least-squares fit value ~ a + b sin t + c cos t per station, t = 2 pi (day of year - 1) / 365.25.

    The regressors depend only on the day of year, so readings are first
    summed per station and day of year (at most 366 rows per station), and
    the nine sums of the normal equations come from those rows.  The 3 x 3
    system is solved by Cramer's rule inside the same projection.  Angles are
    measured from the station's mean day and turned back afterwards, so that
    a few adjacent days don't lose their digits to cancellation.
    """
    by_day = (
        non_null(temperature)
        .groupBy("station", F.dayofyear("obs_date").alias("doy"))
        .agg(F.count(F.lit(1)).cast("double").alias("k"), F.sum("value").alias("y"))
    )
    t = F.lit(2 * math.pi) * (F.col("doy") - 1) / F.lit(365.25)
    of_station = Window.partitionBy("station")
    mean_angle = F.atan2(F.sum(F.col("k") * F.sin(t)).over(of_station), F.sum(F.col("k") * F.cos(t)).over(of_station))
    turned = by_day.withColumn("t0", mean_angle).withColumn("u", t - F.col("t0"))
    # The cosine column is cos u - 1, written so that it is exact near 0.
    rows = turned.select("station", "k", "y", "t0", F.sin("u").alias("s"), (-2 * F.pow(F.sin(F.col("u") / 2), 2)).alias("c"))
    k, s_, c_, y_ = F.col("k"), F.col("s"), F.col("c"), F.col("y")
    sums = rows.groupBy("station").agg(
        F.sum(k).alias("n"),
        F.sum(k * s_).alias("ss1"), F.sum(k * c_).alias("sc1"),
        F.sum(k * s_ * s_).alias("sss"), F.sum(k * c_ * c_).alias("scc"), F.sum(k * s_ * c_).alias("ssc"),
        F.sum(y_).alias("sy"), F.sum(y_ * s_).alias("sys"), F.sum(y_ * c_).alias("syc"),
        F.count(F.lit(1)).alias("n_doy"), F.first("t0").alias("t0"),
    ).where(F.col("n_doy") >= min_distinct_days)

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    n, s1, c1, ss, cc, sc = (F.col(x) for x in ("n", "ss1", "sc1", "sss", "scc", "ssc"))
    y, ys, yc = F.col("sy"), F.col("sys"), F.col("syc")
    det = det3(n, s1, c1, s1, ss, sc, c1, sc, cc)
    a = det3(y, s1, c1, ys, ss, sc, yc, sc, cc) / det
    b = det3(n, y, c1, s1, ys, sc, c1, yc, cc) / det
    c = det3(n, s1, y, s1, ss, ys, c1, sc, yc) / det
    t0 = F.col("t0")
    return sums.select(
        "station",
        (a - c).alias("level"),
        (b * F.cos(t0) + c * F.sin(t0)).alias("sin_coef"),
        (c * F.cos(t0) - b * F.sin(t0)).alias("cos_coef"),
        F.sqrt(b * b + c * c).alias("amplitude"),
        F.col("n").cast("bigint").alias("n_readings"),
    )


# --- runners -----------------------------------------------------------------------------------


def run_daily_temperature_extremes(spark: SparkSession, root: str) -> DataFrame:
    return daily_temperature_extremes(tables.temperature(spark, root))


def run_frost_days_yearly(spark: SparkSession, root: str) -> DataFrame:
    return frost_days(tables.temperature(spark, root))


def run_growing_degree_days(spark: SparkSession, root: str) -> DataFrame:
    return growing_degree_days(tables.temperature(spark, root))


def run_hourly_temperature_profile(spark: SparkSession, root: str) -> DataFrame:
    return hourly_profile(tables.temperature(spark, root))


def run_station_yearly_extremes(spark: SparkSession, root: str) -> DataFrame:
    return station_yearly_extremes(tables.temperature(spark, root))


def run_station_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    return monthly_climatology(tables.temperature(spark, root))


def run_monthly_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_anomaly(tables.temperature(spark, root))


def run_seasonal_means(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_means(tables.temperature(spark, root))


def run_county_monthly_temperature(spark: SparkSession, root: str) -> DataFrame:
    return county_monthly_temperature(tables.temperature(spark, root), tables.county_stations(spark, root))


def run_approx_temperature_median(spark: SparkSession, root: str) -> DataFrame:
    return approx_monthly_median(tables.temperature(spark, root))


def run_heat_wave_spells(spark: SparkSession, root: str) -> DataFrame:
    return heat_waves(tables.temperature(spark, root))


def run_cold_spells(spark: SparkSession, root: str) -> DataFrame:
    return cold_spells(tables.temperature(spark, root))


def run_station_record_highs(spark: SparkSession, root: str) -> DataFrame:
    return record_highs(tables.temperature(spark, root))


def run_temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    return outliers(tables.temperature(spark, root))


def run_temperature_spikes(spark: SparkSession, root: str) -> DataFrame:
    return spikes(tables.temperature(spark, root))


def run_annual_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    return annual_trend(tables.temperature(spark, root))


def run_seasonal_cycle_fit(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_cycle(tables.temperature(spark, root))
