"""Delimited text folders: the sink of the climate analyses and forecasts.

``write_text`` commits atomically: rows are written to a hidden sibling
folder, which Spark and Hadoop readers ignore, and renamed onto the target
only once complete.  A stopped job therefore never leaves a half-written
result folder under the target name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop FileSystem holding ``path`` and the path itself (JVM objects)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text(df: DataFrame, path: str, sep: str = ";", mode: str = "error") -> str:
    """Write ``df`` as ``sep``-separated text without header, one line per row.

    NULLs become empty fields, and blanks around a value are kept.  A line
    break within a value can't be written and raises an error.
    ``mode="error"`` (the default) refuses an existing target;
    ``mode="overwrite"`` moves it aside, to a hidden folder beside it, once
    the new rows are complete.  If ``df`` is ordered, the part files keep
    that order.
    """
    spark = df.sparkSession
    broken = F.lit("a line break within a value can't be written as text")
    for name, kind in df.dtypes:
        if kind == "string":
            df = df.withColumn(name, F.when(F.col(name).rlike("[\\r\\n]"), F.raise_error(broken)).otherwise(F.col(name)))
    writer = (
        df.write.option("sep", sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
    )
    if mode not in ("error", "errorifexists", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    if mode != "overwrite" and path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; pass mode='overwrite' to replace it")
    target = path.rstrip("/")
    parent, _, name = target.rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    writer.mode("errorifexists").csv(staging)
    fs, jstaging = hadoop_path(spark, staging)
    _, jtarget = hadoop_path(spark, target)
    if fs.exists(jtarget):
        _, aside = hadoop_path(spark, f"{parent}/_replaced-{name}-{uuid.uuid4().hex[:12]}")
        if not fs.rename(jtarget, aside):
            raise IOError(f"could not move {target} aside")
    if not fs.rename(jstaging, jtarget):
        raise IOError(f"could not move {staging} to {target}")
    return target


def read_text(spark: SparkSession, path: str, schema: str | StructType, sep: str = ";") -> DataFrame:
    """Read a folder written by ``write_text`` back with a fixed schema."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def save_text(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new text folder and return its rows as read back."""
    return read_text(df.sparkSession, write_text(df, path), df.schema)


def count_lines(spark: SparkSession, path: str) -> int:
    """Number of lines in a text folder."""
    return spark.read.text(path).count()
