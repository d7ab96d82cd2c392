"""The classic climate analyses of the station record.

Yearly extremes, warm-reading counts per month, monthly station
temperatures from daily highs and lows, warm-and-wet station screens and
regional monthly precipitation, plus the report job that writes them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_of, year_bounds, year_of
from ..functions.exact import from_tenths, ratio_half_away, to_tenths
from ..operators.aggregates import non_null, stations_by_key
from ..operators.relational import by_keys_desc, by_measure, only_stations, within
from ..session import materialize, work_folder
from ..sources import tables
from ..sources.text import count_lines, hadoop_path, is_complete, path_exists, read_text, save_text, write_text

# Default inclusive year ranges of the analyses, and the warm-reading threshold (°C).
YEARS = (1950, 2014)
MONTHLY_TEMPERATURE_YEARS = (1960, 2014)
REGIONAL_YEARS = (1993, 2016)
WARM_THRESHOLD = 10.0


def _in_range(readings: DataFrame, years: tuple[int, int]) -> DataFrame:
    return non_null(readings.where(year_bounds(*years)))


def _together(calendar: DataFrame) -> DataFrame:
    """A result with one row per year or month in one partition, which is sorted without sampling it first."""
    return calendar.repartition(1)


# --- yearly extremes -------------------------------------------------------

def yearly_max(temperature: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Highest non-null reading per calendar year in ``years`` (inclusive)."""
    return (
        _in_range(temperature, years)
        .groupBy(year_of().alias("year"))
        .agg(F.max("value").alias("yearlymax"))
    )


def yearly_min(temperature: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Lowest non-null reading per calendar year in ``years`` (inclusive)."""
    return (
        _in_range(temperature, years)
        .groupBy(year_of().alias("year"))
        .agg(F.min("value").alias("yearlymin"))
    )


YEARLY_MAX_TEMPERATURE_SQL = """
SELECT CAST(year(obs_date) AS BIGINT) AS year, max(value) AS yearlymax
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value IS NOT NULL
GROUP BY 1
"""

YEARLY_MIN_TEMPERATURE_SQL = """
SELECT CAST(year(obs_date) AS BIGINT) AS year, min(value) AS yearlymin
FROM temperature_readings
WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value IS NOT NULL
GROUP BY 1
"""


def yearly_extreme_station(temperature: DataFrame, years: tuple[int, int] = YEARS, pick: str = "extreme") -> DataFrame:
    """Per year, the highest and lowest reading and the station that recorded each.

    Two rows per year (kind 'max' and 'min').  When several stations share
    the extreme, the smallest station id in string order wins.  Readings
    are first reduced to one row per station and year, so the final
    arg-min/arg-max runs over a table bounded by stations x years.
    ``pick="first"`` instead reports the year's first reporting station by
    date and time, whatever station recorded the extreme.
    """
    if pick == "first":
        rows = _in_range(temperature, years).withColumn("year", year_of())
        first = rows.groupBy("year").agg(
            F.max("value").alias("hi"),
            F.min("value").alias("lo"),
            F.min_by("station", F.struct("obs_date", F.coalesce("obs_time", F.lit("")), "station")).alias("station_id"),
        )
        return first.select("year", F.lit("max").alias("kind"), "station_id", F.col("hi").alias("value")).unionByName(
            first.select("year", F.lit("min").alias("kind"), "station_id", F.col("lo").alias("value"))
        )
    if pick != "extreme":
        raise ValueError(f"unknown pick {pick!r}")
    per_station = (
        _in_range(temperature, years)
        .groupBy(year_of().alias("year"), "station")
        .agg(F.max("value").alias("hi"), F.min("value").alias("lo"))
    )
    per_year = per_station.groupBy("year").agg(
        F.min(F.struct(F.negate(F.col("hi")).alias("k"), F.col("station").alias("s"))).alias("mx"),
        F.min(F.struct(F.col("lo").alias("k"), F.col("station").alias("s"))).alias("mn"),
    )
    maxima = per_year.select(
        "year", F.lit("max").alias("kind"), F.col("mx.s").alias("station_id"), F.negate("mx.k").alias("value")
    )
    minima = per_year.select(
        "year", F.lit("min").alias("kind"), F.col("mn.s").alias("station_id"), F.col("mn.k").alias("value")
    )
    return maxima.unionByName(minima)


YEARLY_EXTREME_STATION_SQL = """
WITH r AS (
  SELECT CAST(year(obs_date) AS BIGINT) AS year, station, value
  FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value IS NOT NULL
), e AS (SELECT year, max(value) AS hi, min(value) AS lo FROM r GROUP BY year)
SELECT e.year, 'max' AS kind, min(r.station) AS station_id, e.hi AS value
FROM e JOIN r ON r.year = e.year AND r.value = e.hi GROUP BY e.year, e.hi
UNION ALL
SELECT e.year, 'min' AS kind, min(r.station) AS station_id, e.lo AS value
FROM e JOIN r ON r.year = e.year AND r.value = e.lo GROUP BY e.year, e.lo
"""


def write_yearly_extremes(extremes: DataFrame, out_dir: str, mode: str = "error") -> tuple[str, str]:
    """Write the maxima and the minima of ``yearly_extreme_station`` as two ``;`` folders.

    Each folder (``max`` and ``min`` under ``out_dir``) holds
    ``year;station_id;value`` lines ordered by value descending, then year.
    """
    paths = []
    extremes = materialize(extremes, "yearly-extremes")
    for kind in ("max", "min"):
        rows = extremes.where(F.col("kind") == kind).select("year", "station_id", "value")
        paths.append(write_text(by_measure(_together(rows), "value", ["year"]), f"{out_dir.rstrip('/')}/{kind}", mode=mode))
    return paths[0], paths[1]


# --- warm readings per month -----------------------------------------------

def _warm(temperature: DataFrame, threshold: float, years: tuple[int, int]) -> DataFrame:
    return temperature.where(year_bounds(*years) & (F.col("value") >= F.lit(float(threshold)))).select(
        year_of().alias("year"), month_of().alias("month"), "station"
    )


def warm_readings(temperature: DataFrame, threshold: float = WARM_THRESHOLD, years: tuple[int, int] = YEARS) -> DataFrame:
    """Readings at or above ``threshold`` per year and month; months with none get no row."""
    return _warm(temperature, threshold, years).groupBy("year", "month").agg(F.count(F.lit(1)).alias("count"))


def warm_stations(temperature: DataFrame, threshold: float = WARM_THRESHOLD, years: tuple[int, int] = YEARS) -> DataFrame:
    """Distinct stations with a reading at or above ``threshold`` per year and month."""
    return stations_by_key(_warm(temperature, threshold, years), ["year", "month"], "count")


def approx_warm_stations(
    temperature: DataFrame, threshold: float = WARM_THRESHOLD, years: tuple[int, int] = YEARS, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of ``warm_stations``: one pass, fixed-size state per month."""
    return (
        _warm(temperature, threshold, years)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("station", rsd).cast("bigint").alias("approx_count"))
    )


def top_warm_months(temperature: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` year-months with most warm readings, ranked 1..k (count desc, year, month)."""
    counts = warm_readings(temperature)
    best = counts.orderBy(F.col("count").desc(), "year", "month").limit(k)
    w = Window.orderBy(F.col("count").desc(), "year", "month")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "year", "month", "count")


_WARM_WHERE = (
    "obs_date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value >= 10.0"
)

MONTHLY_WARM_READINGS_SQL = f"""
SELECT CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       count(*) AS count
FROM temperature_readings WHERE {_WARM_WHERE} GROUP BY 1, 2
"""

MONTHLY_WARM_STATIONS_SQL = f"""
SELECT CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       count(DISTINCT station) AS count
FROM temperature_readings WHERE {_WARM_WHERE} GROUP BY 1, 2
"""

TOP_WARM_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, year, month) AS INTEGER) AS rank, year, month, count
FROM ({MONTHLY_WARM_READINGS_SQL}) ORDER BY count DESC, year, month LIMIT 20
"""


# --- monthly station temperature ---------------------------------------------

def monthly_mean_temperature(
    temperature: DataFrame, years: tuple[int, int] = MONTHLY_TEMPERATURE_YEARS, divisor: str = "fixed"
) -> DataFrame:
    """Monthly temperature per station from daily highs and lows.

    Each day with data contributes its lowest plus highest value.  With
    ``divisor="fixed"`` the month's sum is divided by 62 whatever the number
    of days (short or sparse months shrink toward zero); with
    ``"observed"`` by twice the number of days with data.  Arithmetic is
    exact in tenths and rounded half away from zero to one decimal.
    """
    daily = (
        _in_range(temperature, years)
        .groupBy("station", "obs_date")
        .agg(F.min(to_tenths("value")).alias("lo_t"), F.max(to_tenths("value")).alias("hi_t"))
    )
    monthly = daily.groupBy(year_of().alias("year"), month_of().alias("month"), "station").agg(
        F.sum(F.col("lo_t") + F.col("hi_t")).alias("sum_t"), F.count(F.lit(1)).alias("n_days")
    )
    if divisor == "fixed":
        avg = ratio_half_away("sum_t", 62)
    elif divisor == "observed":
        avg = ratio_half_away("sum_t", "n_divisor")
        monthly = monthly.withColumn("n_divisor", F.col("n_days") * 2)
    else:
        raise ValueError(f"unknown divisor {divisor!r}")
    return monthly.select("year", "month", "station", avg.alias("avgMonthlyTemperature"))


def _monthly_temperature_sql(divisor_sql: str) -> str:
    return f"""
WITH d AS (
  SELECT station, obs_date,
         min(CAST(round(value * 10) AS BIGINT)) AS lo, max(CAST(round(value * 10) AS BIGINT)) AS hi
  FROM temperature_readings
  WHERE obs_date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31' AND value IS NOT NULL
  GROUP BY 1, 2
), m AS (
  SELECT CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month, station,
         CAST(sum(lo + hi) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n
  FROM d GROUP BY 1, 2, 3
)
SELECT year, month, station,
       CAST(CASE WHEN s < 0 THEN -((2 * abs(s) + {divisor_sql}) // (2 * {divisor_sql}))
                 ELSE (2 * s + {divisor_sql}) // (2 * {divisor_sql}) END AS DOUBLE) / 10 AS avgMonthlyTemperature
FROM m
"""


MONTHLY_STATION_TEMPERATURE_SQL = _monthly_temperature_sql("62")
MONTHLY_STATION_TEMPERATURE_OBSERVED_SQL = _monthly_temperature_sql("(2 * n)")


# --- warm and wet stations ---------------------------------------------------

def warm_wet_stations(
    temperature: DataFrame,
    precipitation: DataFrame,
    temperature_band: tuple[float, float] = (25.0, 30.0),
    precipitation_band: tuple[float, float] = (100.0, 200.0),
) -> DataFrame:
    """Stations whose highest reading and highest daily precipitation total lie in bands.

    Both sides are reduced to one row per station before the join, and
    each band tests the station's maximum, not single readings.  All years
    count; values are taken as exact one-decimal numbers.
    """
    max_temp = (
        non_null(temperature)
        .groupBy("station")
        .agg(F.max(to_tenths("value")).alias("t_t"))
        .select("station", from_tenths("t_t").alias("max_temp"))
    )
    max_prec = (
        non_null(precipitation)
        .groupBy("station", "obs_date")
        .agg(F.sum(to_tenths("value")).alias("d_t"))
        .groupBy("station")
        .agg(F.max("d_t").alias("p_t"))
        .select("station", from_tenths("p_t").alias("max_daily_prec"))
    )
    warm = within(max_temp, "max_temp", *temperature_band)
    wet = within(max_prec, "max_daily_prec", *precipitation_band)
    return wet.join(warm, "station", "inner").select("station", "max_daily_prec", "max_temp")


WARM_WET_STATIONS_SQL = """
WITH t AS (
  SELECT station, CAST(max(CAST(round(value * 10) AS BIGINT)) AS DOUBLE) / 10 AS max_temp
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1
), d AS (
  SELECT station, obs_date, sum(CAST(round(value * 10) AS BIGINT)) AS s
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2
), p AS (SELECT station, CAST(max(s) AS DOUBLE) / 10 AS max_daily_prec FROM d GROUP BY 1)
SELECT p.station, p.max_daily_prec, t.max_temp
FROM p JOIN t ON p.station = t.station
WHERE t.max_temp BETWEEN 25 AND 30 AND p.max_daily_prec BETWEEN 100 AND 200
"""


# --- regional precipitation --------------------------------------------------

def regional_precipitation(
    precipitation: DataFrame, region: DataFrame, years: tuple[int, int] = REGIONAL_YEARS
) -> DataFrame:
    """Mean over a region's stations of their monthly precipitation totals.

    The region is the distinct station ids of ``region`` (a semi-join, so a
    repeated id counts once).  A station-month without a non-null value has
    no total and does not lower the mean.  Rounded half away from zero to
    one decimal, exactly.
    """
    readings = only_stations(_in_range(precipitation, years), region)
    station_months = readings.groupBy(year_of().alias("year"), month_of().alias("month"), "station").agg(
        F.sum(to_tenths("value")).alias("total_t")
    )
    return (
        station_months.groupBy("year", "month")
        .agg(F.sum("total_t").alias("sum_t"), F.count(F.lit(1)).alias("n_stations"))
        .select("year", "month", ratio_half_away("sum_t", "n_stations").alias("avgMonthlyPrecipitation"))
    )


REGIONAL_MONTHLY_PRECIPITATION_SQL = """
WITH m AS (
  SELECT CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month, station,
         sum(CAST(round(value * 10) AS BIGINT)) AS total
  FROM precipitation_readings
  WHERE obs_date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND value IS NOT NULL
    AND station IN (SELECT station FROM county_stations)
  GROUP BY 1, 2, 3
), a AS (SELECT year, month, CAST(sum(total) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1, 2)
SELECT year, month,
       CAST(CASE WHEN s < 0 THEN -((2 * abs(s) + n) // (2 * n)) ELSE (2 * s + n) // (2 * n) END AS DOUBLE) / 10
         AS avgMonthlyPrecipitation
FROM a
"""


# --- the report ----------------------------------------------------------------

# Output ordering of each written analysis.
REPORT_ORDER = {
    "yearly_max_temperature": lambda df: by_measure(_together(df), "yearlymax", ["year"]),
    "yearly_min_temperature": lambda df: by_measure(_together(df), "yearlymin", ["year"]),
    "monthly_warm_readings": lambda df: by_measure(_together(df), "count", ["year", "month"]),
    "monthly_warm_stations": lambda df: by_measure(_together(df), "count", ["year", "month"]),
    "monthly_station_temperature": lambda df: by_measure(df, "avgMonthlyTemperature", ["year", "month", "station"]),
    "warm_wet_stations": lambda df: df,
    "regional_monthly_precipitation": lambda df: by_keys_desc(_together(df), ["year", "month"]),
}


def report_analyses(temperature: DataFrame, precipitation: DataFrame, region: DataFrame) -> dict[str, DataFrame]:
    """The seven report analyses with their default parameters, ordered for writing."""
    results = {
        "yearly_max_temperature": yearly_max(temperature),
        "yearly_min_temperature": yearly_min(temperature),
        "monthly_warm_readings": warm_readings(temperature),
        "monthly_warm_stations": warm_stations(temperature),
        "monthly_station_temperature": monthly_mean_temperature(temperature),
        "warm_wet_stations": warm_wet_stations(temperature, precipitation),
        "regional_monthly_precipitation": regional_precipitation(precipitation, region),
    }
    return {name: REPORT_ORDER[name](df) for name, df in results.items()}


def _report_run(spark: SparkSession, out_dir: str) -> str | None:
    """The run that a report folder belongs to."""
    fs, marker = hadoop_path(spark, f"{out_dir}/_run")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def _set_report_run(spark: SparkSession, out_dir: str, run_id: str) -> None:
    fs, marker = hadoop_path(spark, f"{out_dir}/_run")
    stream = fs.create(marker, True)
    stream.writeUTF(run_id)
    stream.close()


def climate_report(
    temperature: DataFrame,
    precipitation: DataFrame,
    region: DataFrame,
    out_dir: str,
    overwrite: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Write each report analysis as a ``;``-separated folder under ``out_dir``.

    Every folder is committed atomically (see ``write_text``).  To finish a
    report after a stop, give both runs the same ``run_id``: folders that are
    complete are kept and counted, and the missing ones are written, so each
    is written exactly once.  A folder with results of any other run is
    refused unless ``overwrite``.
    Returns one row per analysis with the number of rows written.

    The caller should pass inputs read once (one snapshot); on a table
    format with versions, pin the version before calling.
    """
    spark = temperature.sparkSession
    out_dir = out_dir.rstrip("/")
    run_id = run_id or uuid.uuid4().hex
    if overwrite:
        # Until all folders are replaced they belong to no run, so none may keep them.
        _set_report_run(spark, out_dir, "")
    elif _report_run(spark, out_dir) != run_id:
        if any(path_exists(spark, f"{out_dir}/{name}") for name in REPORT_ORDER):
            raise FileExistsError(f"{out_dir} holds results of another run; pass overwrite=True to replace them")
        _set_report_run(spark, out_dir, run_id)
    counts = []
    for name, df in report_analyses(temperature, precipitation, region).items():
        target = f"{out_dir}/{name}"
        if overwrite:
            write_text(df, target, mode="overwrite")
        elif not is_complete(spark, target):
            write_text(df, target, mode="error")
        counts.append((name, count_lines(spark, target)))
    if overwrite:
        _set_report_run(spark, out_dir, run_id)
    return spark.createDataFrame(counts, "analysis string, rows bigint")


# --- runners ---------------------------------------------------------------------

def _saved(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write an analysis as an ordered text folder in the shared work area and return its rows."""
    return save_text(REPORT_ORDER[name](df), work_folder(spark, name))


def run_yearly_max_temperature(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "yearly_max_temperature", yearly_max(tables.temperature(spark, root)))


def run_yearly_min_temperature(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "yearly_min_temperature", yearly_min(tables.temperature(spark, root)))


def run_yearly_extreme_station(spark: SparkSession, root: str) -> DataFrame:
    """Write the maxima and the minima as two ordered text folders and return the rows of both."""
    extremes = yearly_extreme_station(tables.temperature(spark, root))
    schema = extremes.select("year", "station_id", "value").schema
    folders = write_yearly_extremes(extremes, work_folder(spark, "yearly_extreme_station"))
    high, low = (read_text(spark, f, schema).withColumn("kind", F.lit(k)).select(*extremes.columns) for f, k in zip(folders, ("max", "min"), strict=True))
    return high.unionByName(low)


def run_monthly_warm_readings(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "monthly_warm_readings", warm_readings(tables.temperature(spark, root)))


def run_monthly_warm_stations(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "monthly_warm_stations", warm_stations(tables.temperature(spark, root)))


def run_approx_monthly_warm_stations(spark: SparkSession, root: str) -> DataFrame:
    return approx_warm_stations(tables.temperature(spark, root))


def run_top20_warm_months(spark: SparkSession, root: str) -> DataFrame:
    return top_warm_months(tables.temperature(spark, root))


def run_monthly_station_temperature(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "monthly_station_temperature", monthly_mean_temperature(tables.temperature(spark, root)))


def run_monthly_station_temperature_observed(spark: SparkSession, root: str) -> DataFrame:
    return monthly_mean_temperature(tables.temperature(spark, root), divisor="observed")


def run_warm_wet_stations(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "warm_wet_stations", warm_wet_stations(tables.temperature(spark, root), tables.precipitation(spark, root)))


def run_regional_monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    return _saved(spark, "regional_monthly_precipitation", regional_precipitation(tables.precipitation(spark, root), tables.county_stations(spark, root)))


def run_climate_report(spark: SparkSession, root: str, out_dir: str | None = None, run_id: str | None = None) -> DataFrame:
    """Write the report under ``out_dir`` (default: a fresh folder in the shared work area); ``run_id`` lets a rerun finish it."""
    return climate_report(
        tables.temperature(spark, root),
        tables.precipitation(spark, root),
        tables.county_stations(spark, root),
        out_dir or work_folder(spark, "climate-report"),
        run_id=run_id,
    )
