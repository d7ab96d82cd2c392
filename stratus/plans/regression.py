"""A temperature model that is trained on past readings, saved, and applied to later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import hour_of
from ..operators.aggregates import non_null
from ..operators.relational import broadcast_if_small
from ..session import work_folder
from ..sources import tables
from .stations import initial_dimension

KEY = ["station", "day", "hour"]


def _wave(column: str, period: float, harmonics: int) -> dict[str, Column]:
    """Sine and cosine of a column that repeats after ``period``."""
    turn = F.col(column) * (6.283185307179586 / period)
    return {f"{column}_{f.__name__}{k}": f(turn * k) for k in range(1, harmonics + 1) for f in (F.sin, F.cos)}


def with_features(rows: DataFrame, stations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add what is known beforehand about a station, day of the year and hour; missing details become 0."""
    places = initial_dimension(stations).select("station", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("latitude", "longitude", "elevation")])
    waves = _wave("day", 365.25, 3) | _wave("hour", 24.0, 2)
    rows = rows.join(broadcast_if_small(places), "station").withColumns(waves)
    # The daily swing changes over the year, and the yearly one from south to north and with the height.
    products = [(d, h) for d in list(waves)[:2] for h in [*list(waves)[6:8], "latitude", "elevation"]]
    rows = rows.withColumns({f"{a}_{b}": F.col(a) * F.col(b) for a, b in products})
    return rows, ["latitude", "longitude", "elevation", *waves, *(f"{a}_{b}" for a, b in products)]


def train(readings: DataFrame, stations: DataFrame, path: str) -> None:
    """Fit a ridge regression on all readings with a value and a time, and save it at ``path``.

    Readings of one station, day of the year and hour have equal features.
    They are reduced to their mean and number first, which gives the same
    model, so the fit sees at most 366 x 24 rows for each station.
    Each station has a level of its own; one without readings gets the common one.
    """
    rows = non_null(readings).withColumns({"day": F.dayofyear("obs_date"), "hour": hour_of()}).where("hour IS NOT NULL")
    rows = rows.groupBy(*KEY).agg(F.avg("value").alias("mean"), F.count(F.lit(1)).cast("double").alias("n"))
    rows, features = with_features(rows, stations)
    steps = [
        StringIndexer(inputCol="station", outputCol="number", handleInvalid="keep"),
        OneHotEncoder(inputCol="number", outputCol="own_level", dropLast=False),
        VectorAssembler(inputCols=[*features, "own_level"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="mean", weightCol="n", regParam=1e-3, solver="auto"),
    ]
    Pipeline(stages=steps).fit(rows).save(path)


def predict(readings: DataFrame, stations: DataFrame, path: str) -> DataFrame:
    """Every reading with a value and a time, with its prediction by the model saved at ``path``."""
    rows = non_null(readings).withColumns({"day": F.dayofyear("obs_date"), "hour": hour_of()}).where("hour IS NOT NULL")
    rows, _ = with_features(rows.select("station", "obs_date", "obs_time", "value", "day", "hour"), stations)
    return PipelineModel.load(path).transform(rows).select("station", "obs_date", "obs_time", "value", "prediction")


def run_temperature_regression_model(spark: SparkSession, root: str, since: dt.date = dt.date(2014, 1, 1)) -> DataFrame:
    """Predict every reading since 2014 with a model of all earlier ones."""
    readings, stations = tables.temperature(spark, root), tables.stations(spark, root)
    path = work_folder(spark, "temperature-model")
    train(readings.where(F.col("obs_date") < F.lit(since)), stations, path)
    return predict(readings.where(F.col("obs_date") >= F.lit(since)), stations, path)
