"""Exact copies: texts that are equal apart from white space.

Documents arrive in batches.  The distinct texts of an accepted batch become an
immutable snapshot: a table of digests and texts in buckets, and for each
bucket a static binary fuse filter.  A new batch is first grouped by itself.
Its distinct digests are screened against the filters, and only those that may
be in a snapshot are joined with the snapshot's buckets and compared byte by
byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import fuse_filter

BUCKET_KEYS = 100_000


def _digests(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    return docs.select("doc_id", F.char_length(text).alias("n_chars"), bare.alias("bare")).withColumn("text_sha256", F.sha2("bare", 256))


def _best() -> F.Column:
    """Sorts the row that stays first: most characters, then the smallest doc_id, a null one last."""
    return F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("keep_id"))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """One row for each distinct text: its digest, the text without white space, the row that stays and the number of copies."""
    return _digests(docs).groupBy("text_sha256").agg(F.first("bare").alias("bare"), F.min(_best()).alias("best"), F.count(F.lit(1)).alias("copies"))


def _keyed(texts: DataFrame, buckets: int) -> DataFrame:
    """Add the 64-bit key of the filters and the bucket, both from the digest."""
    key = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")
    return texts.withColumn("key", key).withColumn("bucket", F.col("key") % buckets)


def take_snapshot(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Write the distinct texts of a batch as a snapshot; returns its buckets, their filters and the number of buckets."""

    def build(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": table["bucket"].slice(0, 1), "filter": pa.array([fuse_filter.build(table["key"].to_numpy().astype(np.uint64))], pa.binary())})

    stored = materialize(_keyed(texts, 1 << 30), "copies-snapshot")
    buckets = max(1, -(-stored.count() // BUCKET_KEYS))
    stored = stored.withColumn("bucket", F.col("key") % buckets)
    filters = stored.select("bucket", "key").groupBy("bucket").applyInArrow(build, "bucket long, filter binary")
    return stored, materialize(filters, "copies-filters"), buckets


def screen(texts: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """Digests of the new texts that may be in the snapshot; every one that is there comes out."""

    def test(new: pa.Table, filters: pa.Table) -> pa.Table:
        if not new.num_rows or not filters.num_rows:
            return new.select(["text_sha256"]).slice(0, 0)
        found = fuse_filter.contains(filters["filter"][0].as_py(), new["key"].to_numpy().astype(np.uint64))
        return new.select(["text_sha256"]).filter(pa.array(found))

    parts = max(1, -(-texts.count() // (BUCKET_KEYS * buckets)))
    new = _keyed(texts.select("text_sha256"), buckets).withColumn("part", F.floor(F.col("key") / buckets) % parts)
    spread = filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return new.groupBy("bucket", "part").cogroup(spread.groupBy("bucket", "part")).applyInArrow(test, "text_sha256 string")


def exact_copies(batches: list[DataFrame]) -> DataFrame:
    """Group equal texts over all batches, in the order in which the batches arrived.

    Returns one row for each input row: ``doc_id``, ``keep_id`` (the row of
    its group that stays: most characters, then smallest doc_id), ``group_size``,
    ``kept`` and ``text_sha256`` of the text without white space.  Null texts
    count as empty and form one group with texts of white space.  Of repeated
    rows with one doc_id, one is kept.  Other columns are not read.
    """
    snapshots: list[tuple[DataFrame, DataFrame, int]] = []
    groups = None
    for docs in batches:
        fresh = materialize(distinct_texts(docs), "copies-batch")
        for stored, filters, buckets in snapshots:
            maybe = screen(fresh, filters, buckets)
            positives = fresh.join(maybe, "text_sha256").withColumnRenamed("bare", "new_bare")
            known = positives.join(stored.select("text_sha256", "bare"), "text_sha256").where("new_bare = bare")
            known = materialize(known.select("text_sha256", F.col("best").alias("new_best"), F.col("copies").alias("more")), "copies-known")
            # Only texts that a snapshot has change its groups; the others are groups of their own.
            groups = groups.join(known, "text_sha256", "left").select("text_sha256", F.least("best", "new_best").alias("best"), (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
            fresh = fresh.join(known, "text_sha256", "left_anti")
        own = fresh.select("text_sha256", "best", "copies")
        groups = own if groups is None else groups.unionByName(own)
        if len(snapshots) < len(batches) - 1:
            snapshots.append(take_snapshot(fresh))
    groups = groups.withColumnRenamed("copies", "group_size")
    rows = batches[0].select("doc_id", "text")
    for more in batches[1:]:
        rows = rows.unionByName(more.select("doc_id", "text"))
    rows = _digests(rows).groupBy("text_sha256", "doc_id", "n_chars").agg(F.count(F.lit(1)).alias("repeats"))
    rows = rows.join(groups, "text_sha256").withColumn("repeat", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    stays = F.col("doc_id").eqNullSafe(F.col("best.keep_id")) & (F.col("n_chars") == -F.col("best.order")) & (F.col("repeat") == 1)
    return rows.select("doc_id", F.col("best.keep_id").alias("keep_id"), "group_size", stays.alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents; half of the ids arrived first and are the snapshot for the other half."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    late = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 1, F.lit(False))
    return exact_copies([docs.where(~late), docs.where(late)])
