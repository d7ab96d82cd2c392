"""Shared fixtures: a local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "temperature_readings",
    "precipitation_readings",
    "weather_stations",
    "county_stations",
    "station_updates",
    "reading_lines",
    "forecast_requests",
]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stratus-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("stratus-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="stratus-run-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df_rows, columns):
    out = []
    for r in df_rows:
        out.append(tuple(_norm(r[c]) for c in columns))
    def key(t):
        return tuple(
            (x is None, str(type(x)), round(x, 4) if isinstance(x, float) else (x if x is not None else 0))
            for x in t
        )

    return sorted(out, key=key)


def assert_same_rows(spark_df, con, sql, rel_tol=1e-9):
    """Compare a Spark result with DuckDB SQL as multisets, floats to a tolerance."""
    columns = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = [dict(zip(names, r)) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    g, w = rows_of(got, columns), rows_of(want, columns)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
