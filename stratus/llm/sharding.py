"""Shards in Hilbert-curve order, for pruning files by several columns at once.

Each metadata column is quantised into cells that hold about equally many
rows.  The cells are the coordinates of a point on a Hilbert curve, and rows
are sorted by their place on the curve and cut into runs of equal length.
Rows of one shard then lie close together in every dimension, so a reader can
skip most shards by their smallest and largest values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ordering import running_totals

BITS = 10


def hilbert(coordinates: list[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with integer coordinates below ``2 ** bits``."""
    x = [c.astype(np.int64) for c in coordinates]
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[i] = x[i] ^ swap
            x[0] = x[0] ^ np.where(high, q - 1, swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
    place = np.zeros_like(turn)
    for k in range(bits - 1, -1, -1):
        for c in x:
            place = (place << 1) | (((c ^ turn) >> k) & 1)
    return place


def assign_shards(rows: DataFrame, dimensions: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, from 0).

    Shard sizes differ by one row at most.  Rows with equal coordinates follow
    each other in the order of their other columns; nulls are the lowest value
    of a dimension.  ``rows`` should be narrow: leave out texts and join them
    by key, or take their hashes.
    """
    placed, total = rows, rows.count()
    for k, name in enumerate(dimensions):
        values = rows.groupBy(F.col(name).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        cells = running_totals(values, [F.col("_value")], {"_before": F.col("_rows")}, "sharding-cells")
        cells = cells.select("_value", F.floor(F.col("_before") * (1 << BITS) / total).alias(f"_cell_{k}"))
        placed = placed.join(cells, F.col(name).eqNullSafe(F.col("_value"))).drop("_value")
    names = [f"_cell_{k}" for k in range(len(dimensions))]

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert([cells[c].to_numpy() for c in names], BITS))

    placed = placed.withColumn("_curve", curve(F.struct(*names)))
    ranked = running_totals(placed.drop(*names), [F.col("_curve"), *[F.col(c) for c in rows.columns]], {"_rank": F.lit(1)}, "sharding-ranks")
    sharded = ranked.withColumn("shard", F.expr(f"CAST(_rank * {shards} div {max(1, total)} AS INT)"))
    return sharded.withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}) div {shards}")).drop("_curve", "_rank")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder of Parquet files for each shard, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def run_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 24 shards of equal row counts by source, language and size."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    sharded = assign_shards(narrow, ["source", "lang", "size"], 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
