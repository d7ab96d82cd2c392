"""Micro-batch table sink: one committed folder per batch id, merged on read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.text import hadoop_path, is_complete


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> bool:
    """Commit ``df`` as ``<table_path>/batch_id=<batch_id>``; skip if that batch is already committed."""
    return commit(df, table_path, f"batch_id={batch_id}")


def commit(df: DataFrame, folder: str, name: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as Parquet to ``<folder>/<name>``; skip if that is already complete.

    Rows are written to a hidden staging folder and renamed into place, so a
    reader never sees a half-written one.  Returns True when rows were written.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    target = f"{folder}/{name}"
    if is_complete(spark, target):
        return False
    staging = f"{folder}/_staging-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staging)
    fs, jstaging = hadoop_path(spark, staging)
    _, jtarget = hadoop_path(spark, target)
    if is_complete(spark, target):
        # An earlier attempt committed meanwhile; keep it and leave the new copy hidden.
        return False
    if fs.exists(jtarget):
        # A rename that stopped half-way left a part of the rows; hide it from readers.
        _, aside = hadoop_path(spark, f"{folder}/_incomplete-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(jtarget, aside):
            raise IOError(f"could not move the incomplete {target} aside")
    if not fs.rename(jstaging, jtarget):
        raise IOError(f"could not move {staging} to {target}")
    return True


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """All committed batches, with their ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id bigint")
    return reader.parquet(table_path)


def last_update_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For tables fed by an update-mode aggregation: the row of each key's latest batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    best = df.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
