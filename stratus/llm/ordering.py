"""Positions and running totals over a whole table in one global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_totals(df: DataFrame, order: list[Column], measures: dict[str, Column], purpose: str) -> DataFrame:
    """Add, for each row, the sum of each measure over all rows before it in ``order``.

    The rows are split into ranges of the order and written once.  Each range
    adds up its own rows, and the totals of the ranges before it (one row for
    each range) are added afterwards, so no task sees more than its range.
    ``df`` should hold narrow rows.  Rows equal in every column of ``order``
    get positions in any order.
    """
    ranged = df.withColumns({f"_of_{k}": v for k, v in measures.items()})
    stored = materialize(ranged.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), purpose)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_range").agg(*[F.sum(f"_of_{k}").alias(f"_of_{k}") for k in measures])
    offsets = offsets.select("_range", *[F.coalesce(F.sum(f"_of_{k}").over(earlier), F.lit(0)).alias(f"_before_{k}") for k in measures])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return stored.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        *[(F.coalesce(F.sum(f"_of_{k}").over(within), F.lit(0)) + F.col(f"_before_{k}")).alias(k) for k in measures],
    )
