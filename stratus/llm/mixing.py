"""Mixing sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, again and again up to a
limit.  A copy's virtual finish time is the number of words its source has
offered up to its end, divided by the source's target.  All copies are sorted
by finish time and taken until the budget is used up, so each source reaches
its target at the same virtual time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import materialize
from .ordering import running_totals
from .words import words_of

SLICE_ROWS = 50_000


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    return pa.array(np.diff(words_of(texts)[0]))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Each source's target share of the total size, as (``source``, ``source_size``, ``source_rank``, ``target``).

    ``sizes`` has one row for each source with its ``source_size``.  Sources
    take the weights in turn, in code-point order with null last.  A target
    stops at ``most`` times its source's size, and what is left over is shared
    among the others by weight until none is above its limit.
    """
    ranked = running_totals(sizes, [F.col("source").asc_nulls_last()], {"source_rank": F.lit(1)}, "mixing-ranks")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_rank") % len(weights) + 1).cast("int"))
    weighed = ranked.withColumn("weight", weight).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    filled = running_totals(weighed, [F.col("full_at"), F.col("source_rank")], {"size_before": F.col("source_size"), "weight_before": F.col("weight")}, "mixing-targets")
    total = filled.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    # Sources that fill up come first in this order; the level is what one unit of weight gets once they are full.
    level = (F.lit(float(total.size or 0)) - most * F.col("size_before")) / (F.lit(float(total.weight or 0)) - F.col("weight_before"))
    reached = filled.withColumn("level", level).where("full_at >= level").agg(F.max("level")).first()[0]
    share = most * F.col("source_size") if reached is None else F.least(most * F.col("source_size"), F.lit(reached) * F.col("weight"))
    return materialize(filled.select("source", "source_size", "source_rank", share.cast("double").alias("target")), "mixing-sources")


def _queue(sized: DataFrame, slices: DataFrame) -> DataFrame:
    """Every document with its place in the shuffled order of its source (``_ahead``: words before it).

    ``slices`` has the words before each slice of a source's order, so that
    no task handles more than a slice, however large the source is.
    """
    placed = sized.join(slices, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_slice") == F.col("_slice_no")))
    within = Window.partitionBy("_from", "_slice_no").orderBy("_draw", "_size").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("_ahead", F.coalesce(F.sum("_size").over(within), F.lit(0)) + F.col("_earlier"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """Add to each document its ``size``, ``source_size``, ``target`` and the number of ``copies`` that the mix takes.

    The budget is the size of all documents in words.  Documents without words
    cost nothing and are taken once.  A null source is a source of its own.
    Repeated rows queue separately.  The same rows always give the same mix.
    Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    parts = max(1, -(-docs.count() // SLICE_ROWS))
    sized = docs.withColumns({"_size": word_count("text"), "_draw": F.xxhash64(F.lit(seed), "doc_id", "text")})
    sized = sized.withColumn("_slice", F.pmod(F.shiftrightunsigned("_draw", 20), F.lit(parts)))
    narrow = materialize(sized.select("source", "_size", "_draw", "_slice"), "mixing-sizes")
    targets = source_targets(narrow.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most)
    earlier = Window.partitionBy("_from").orderBy("_slice_no").rowsBetween(Window.unboundedPreceding, -1)
    slices = narrow.groupBy(F.col("source").alias("_from"), F.col("_slice").alias("_slice_no")).agg(F.sum("_size").alias("_sum"))
    slices = slices.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).join(targets.withColumnRenamed("source", "_named"), F.col("_from").eqNullSafe(F.col("_named")))
    slices = materialize(slices.drop("_named", "_sum"), "mixing-slices")
    finish = lambda turn: (turn * F.col("source_size") + F.col("_ahead") + F.col("_size")) / F.col("target")
    copies = _queue(narrow, slices).where("_size > 0 AND target > 0").select("_size", "_draw", "source_rank", "source_size", "_ahead", "target", F.explode(F.array(*[F.lit(k) for k in range(most)])).alias("turn"))
    copies = copies.select(finish(F.col("turn")).alias("finish"), "source_rank", "_draw", "_size")
    place = ["finish", "source_rank", "_draw"]
    taken = running_totals(copies, [F.col(c) for c in place], {"before": F.col("_size")}, "mixing-queue")
    budget = taken.agg(F.sum("_size")).first()[0] or 0
    last = taken.where(F.col("before") + F.col("_size") <= budget // most).agg(F.max(F.struct(*place))).first()[0]
    if last is None:
        count = F.lit(0)
    else:
        edge = F.struct(*[F.lit(v).alias(c) for c, v in zip(place, last, strict=True)])
        count = sum(F.when(F.struct(finish(F.lit(k)).alias("finish"), "source_rank", "_draw") <= edge, 1).otherwise(0) for k in range(most))
    return _queue(sized, slices).select(*docs.columns, F.col("_size").alias("size"), "source_size", "target", F.when(F.col("_size") == 0, 1).otherwise(count).alias("copies"), "_ahead")


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, seed: int = 7) -> DataFrame:
    """The mixed documents, with the columns of ``docs`` and one row for each copy taken, in the order of the mix."""
    planned = plan_mix(docs, weights, most, seed).withColumn("_turn", F.explode(F.expr("IF(copies > 0, sequence(0, copies - 1), array())")))
    finish = (F.col("_turn") * F.col("source_size") + F.col("_ahead") + F.col("size")) / F.when(F.col("target") > 0, F.col("target"))
    return planned.orderBy(finish, "source", "_ahead").select(*docs.columns)


def run_mixing(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2 and 3 takes."""
    planned = plan_mix(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
