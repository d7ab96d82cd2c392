"""Analyses and forecasts straight from ``;``-separated text files.

Each text is read once: its valid lines become a typed table and the others
a quarantine with reasons (see ``ingest``).  The jobs then run on the typed
tables and write their results as text folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.text import read_text
from ..sources.text_tables import text_lines
from .climate import climate_report, report_analyses
from .ingest import ingest_to_table
from .kernel import forecast, write_predictions

REPORT_KEYS = {"year": "bigint", "month": "bigint", "station": "string"}


def _loaded(spark: SparkSession, paths: dict[str, str], out: str, run_id: str) -> dict[str, DataFrame]:
    """Typed tables of text files, by feed; written with their quarantines under ``<out>/input/<run_id>``."""
    return {feed: ingest_to_table(text_lines(spark, path, feed), feed, f"{out.rstrip('/')}/input/{run_id}/{feed}", resume=True)[0] for feed, path in paths.items()}


def text_climate_report(spark: SparkSession, temperature: str, precipitation: str, region: str, out: str, run_id: str | None = None, overwrite: bool = False) -> DataFrame:
    """Run the seven climate analyses on text files and write one text folder each under ``out``.

    ``temperature``, ``precipitation`` and ``region`` are files, folders or patterns.
    Give a rerun after a stop the same ``run_id``: it keeps the inputs and
    results that are complete.  Returns all results as rows of ``analysis``,
    ``measure``, ``year``, ``month``, ``station`` and ``value``, read back from the folders.
    """
    run_id = run_id or uuid.uuid4().hex
    inputs = _loaded(spark, {"temperature": temperature, "precipitation": precipitation, "county_stations": region}, out, run_id)
    climate_report(*inputs.values(), out, overwrite=overwrite, run_id=run_id)
    results = {name: read_text(spark, f"{out.rstrip('/')}/{name}", df.schema) for name, df in report_analyses(*inputs.values()).items()}
    return long_form(results)


def long_form(results: dict[str, DataFrame]) -> DataFrame:
    """One row for each result row and column that is not a key; keys that an analysis lacks are null."""
    parts = []
    for name, df in results.items():
        keys = [(F.col(k) if k in df.columns else F.lit(None)).cast(kind).alias(k) for k, kind in REPORT_KEYS.items()]
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in REPORT_KEYS]
        parts.append(df.select(F.lit(name).alias("analysis"), *keys, F.inline(F.array(*measures))))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.select("analysis", "measure", *REPORT_KEYS, "value")


def text_kernel_forecast(spark: SparkSession, temperature: str, stations: str, out: str, **settings) -> DataFrame:
    """Forecast from text files; ``settings`` are the arguments of ``kernel.forecast``.

    Writes the predictions of both kernels as text folders, ``sum`` and
    ``product`` under ``out``, in the order of the hours asked for.  Returns
    ``target_hour``, ``prediction_sum`` and ``prediction_product``, read back from them.
    """
    inputs = _loaded(spark, {"temperature": temperature, "stations": stations}, out, uuid.uuid4().hex)
    predictions = materialize(forecast(inputs["temperature"], inputs["stations"], **settings), "text-forecast")
    columns = {kind: f"prediction_{kind}" for kind in ("sum", "product")}
    sums, products = (read_text(spark, write_predictions(predictions, f"{out.rstrip('/')}/{kind}", column), f"target_hour int, {column} double") for kind, column in columns.items())
    return sums.join(products, "target_hour")
