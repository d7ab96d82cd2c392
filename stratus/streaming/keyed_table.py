"""Tables with one row per key that streams keep up to date.

A table is divided into buckets, one for each calendar year or several by a
hash of the key.  A micro-batch rewrites only the buckets it has rows for, as
``version=<batch>/bucket=<bucket>``.  One small file in ``_state`` then says which
version of each bucket counts; it appears at once, so readers see all of a
batch or nothing.  Replaced versions are moved to ``_replaced``, so the
table's folder holds each key once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.text import hadoop_path, is_complete
from .sink import commit


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _state(spark: SparkSession, table: str) -> tuple[int, dict[int, int]]:
    """The last batch that counts, and the version of each bucket."""
    done = [int(n.split("=")[1]) for n in _names(spark, f"{table}/_state") if n.startswith("batch=") and is_complete(spark, f"{table}/_state/{n}")]
    if not done:
        return -1, {}
    rows = spark.read.schema("bucket int, version bigint").parquet(f"{table}/_state/batch={max(done)}")
    return max(done), {r.bucket: r.version for r in rows.collect()}


def upsert(changes: DataFrame, table: str, batch_id: int, keys: list[str], merge: Callable[[DataFrame, list[str]], DataFrame], slices: int = 1) -> None:
    """Merge ``changes`` into the table; a batch that already counts is skipped.

    ``merge`` makes one row per key of any rows of the table.  ``obs_date`` must
    be among the ``keys``.  Choose ``slices`` so that a year's rows
    divided by it fit a task, and never change it for a table.
    """
    spark, table = changes.sparkSession, table.rstrip("/")
    last, versions = _state(spark, table)
    if batch_id <= last:
        return
    tidy(spark, table)
    part = F.pmod(F.hash(*keys), F.lit(slices))
    bucket = (F.coalesce(F.year("obs_date"), F.lit(0)) * slices + part).cast("int")
    rows = changes.withColumn("bucket", bucket)
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    old = [f"{table}/version={versions[b]}/bucket={b}" for b in touched if b in versions]
    if old:
        rows = rows.unionByName(spark.read.schema(changes.schema).parquet(*old).withColumn("bucket", bucket))
    # Merged before they are dealt to buckets, so a key delivered very many times is reduced before the shuffle.
    commit(merge(rows, [*keys, "bucket"]).repartition("bucket"), table, f"version={batch_id}", ("bucket",))
    state = spark.createDataFrame([*(versions | dict.fromkeys(touched, batch_id)).items()], "bucket int, version bigint")
    commit(state.coalesce(1), f"{table}/_state", f"batch={batch_id}")


def tidy(spark: SparkSession, table: str) -> None:
    """Move bucket versions that no longer count out of sight."""
    table = table.rstrip("/")
    last, versions = _state(spark, table)
    for version in (n for n in _names(spark, table) if n.startswith("version=")):
        number = int(version.split("=")[1])
        for bucket in (n for n in _names(spark, f"{table}/{version}") if n.startswith("bucket=")):
            if number <= last and versions.get(int(bucket.split("=")[1])) != number:
                fs, source = hadoop_path(spark, f"{table}/{version}/{bucket}")
                _, parent = hadoop_path(spark, f"{table}/_replaced/{version}")
                _, target = hadoop_path(spark, f"{table}/_replaced/{version}/{bucket}")
                fs.mkdirs(parent)
                if not fs.rename(source, target):
                    raise IOError(f"could not move {table}/{version}/{bucket} aside")


def read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's current rows."""
    table = table.rstrip("/")
    _, versions = _state(spark, table)
    paths = [f"{table}/version={v}/bucket={b}" for b, v in versions.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
