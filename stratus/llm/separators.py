"""Token counts of the documents in flat token files that have no index.

A file is nothing but token ids, with a separator id after each document.
Blocks of all files are searched for separators in parallel.  A document that
crosses blocks is put together by a prefix scan over one row for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

BLOCK_TOKENS = 1 << 22


def document_lengths(spark: SparkSession, folder: str, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Return (``path``, ``document``, ``start``, ``n_tokens``, ``closed``) for each document of the files in ``folder``.

    Documents are numbered from 0 in each file; ``start`` is in tokens, and
    ``n_tokens`` leaves the separator out.  Two separators in a row enclose an
    empty document.  Tokens after the last separator are a document with
    ``closed`` false.  Empty files have none.  ``kind`` is the numpy type of an
    id; a file that ends within an id is an error.
    """
    width = np.dtype(kind).itemsize

    def search(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["length"] % width:
                raise ValueError(f"{row['path']} ends within a token")
            store, path = fs.FileSystem.from_uri(row["path"].replace("file:/", "file:///", 1) if not row["path"].startswith("file://") else row["path"])
            with store.open_input_file(path) as file:
                data = file.read_at(min(block_tokens * width, row["length"] - row["first"] * width), row["first"] * width)
            ends = np.flatnonzero(np.frombuffer(data, kind) == separator) + row["first"] + 1
            yield pa.RecordBatch.from_pydict({"path": [row["path"]], "first": [row["first"]], "size": [row["length"] // width], "ends": pa.array([ends], pa.list_(pa.int64()))})

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where("length > 0")
    blocks = files.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / width), F.lit(block_tokens).cast("long"))))
    found = blocks.repartition("path", "first").mapInArrow(search, "path string, first long, size long, ends array<long>")
    found = materialize(found, "separators")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    last = F.element_at("ends", -1)
    carried = found.select("path", "first", F.size("ends").alias("n"), F.when(F.size("ends") > 0, last).alias("last"))
    carried = carried.select("path", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("open_from"))
    whole = found.where(F.size("ends") > 0).join(carried, ["path", "first"])
    starts = F.concat(F.array("open_from"), F.slice("ends", F.lit(1), F.size("ends") - 1))
    whole = whole.select("path", "before", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("n", "span"))
    closed = whole.select("path", (F.col("before") + F.col("n")).alias("document"), F.col("span.start").alias("start"), (F.col("span.end") - F.col("span.start") - 1).alias("n_tokens"), F.lit(True).alias("closed"))
    ends = found.groupBy("path").agg(F.max("size").alias("size"), F.sum(F.size("ends")).alias("document"), F.coalesce(F.max(F.when(F.size("ends") > 0, last)), F.lit(0)).alias("start"))
    rest = ends.where("size > start").select("path", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return closed.unionByName(rest)
