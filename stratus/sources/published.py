"""Tables that are published whole, one version after the other.

Every version is a complete folder ``version=<number>``.  It appears at once,
so readers see the last complete version until the next one is there, also
when a run stops half-way.  Earlier versions stay for jobs that still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming.sink import commit
from .text import hadoop_path, is_complete


def last_version(spark: SparkSession, table: str) -> int:
    """Number of the last complete version; 0 if nothing has been published."""
    fs, folder = hadoop_path(spark, table.rstrip("/"))
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.split("=")[1]) for n in names if n.startswith("version=") and is_complete(spark, f"{table.rstrip('/')}/{n}")]
    return max(numbers, default=0)


def publish(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of ``table`` and return it read back.

    Only one job at a time may publish a table; of two, one fails.
    """
    spark, table = df.sparkSession, table.rstrip("/")
    version = last_version(spark, table) + 1
    if not commit(df, table, f"version={version}"):
        raise RuntimeError(f"another job published version {version} of {table}")
    return read_published(spark, table, version)


def read_published(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The given version of a published table, or the last one."""
    version = version or last_version(spark, table)
    if not version:
        raise FileNotFoundError(f"{table} has no complete version")
    return spark.read.parquet(f"{table.rstrip('/')}/version={version}")
