"""Near copies: documents whose sets of word shingles have a high Jaccard similarity.

The join is exact.  Each document keeps the first shingles of its set in one
common order (rare shingles first) so that two similar sets must share one of
them.  Documents with the same first shingles and the same size form one
group.  Groups that share a first shingle and have compatible sizes are
gathered into candidate clusters, and only there are the groups expanded.
Short parity bitmaps of the members split the clusters further: two sets
differ in at least as many shingles as their bitmaps differ in bits, so sets
whose bitmaps are too far apart need no comparison.  What is left is compared
by whole sets.  Inside a cluster, overlaps are counted from posting lists, and
the links that are enough to connect the members come out, so a cluster of
thousands of near copies never becomes a table of all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import summed
from .components import components
from .words import chunks, coded, ragged, words_of

SKETCH_BITS = 23
BLOCK_SHINGLES = 2_000_000
BLOCK_BITMAPS = 16_384
PARITY_BITS = 2048
FACTORS = (np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; A-Z count as a-z.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words has none.
    """
    bounds, words = words_of(pa.compute.ascii_lower(texts))
    codes, distinct = coded(words)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()), np.uint64, len(distinct))[codes]
    lengths = np.diff(bounds)
    counts = np.where(lengths >= words_each, lengths - words_each + 1, lengths > 0)
    first = ragged(bounds[:-1], counts)
    most = np.repeat(np.minimum(lengths, words_each), counts)
    mixed = np.zeros(len(first), np.uint64)
    for k in range(words_each):
        inside = most > k
        mixed[inside] += hashes[first[inside] + k] * FACTORS[k]
    mixed ^= mixed >> np.uint64(31)
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends, strict=True):
        yield np.unique(mixed[a:b])


def _sketch(docs: DataFrame, words_each: int) -> np.ndarray:
    """In how many documents each hash slot has a shingle, as a power of two: one fixed-size array of bytes, whatever the corpus."""

    def count(batches):
        slots = np.zeros(1 << SKETCH_BITS, np.int32)
        for batch in chunks(batches, "text"):
            found = np.concatenate(list(shingle_sets(batch.column("text"), words_each)))
            np.add.at(slots, (found & np.uint64(len(slots) - 1)).astype(np.int64), np.int32(1))
        return slots

    return summed(docs.select("text"), count, 1 << SKETCH_BITS, lambda total: np.frexp(total)[1], "u1")


def parity_bitmap(found: np.ndarray) -> bytes:
    """For each of ``PARITY_BITS`` hash slots, whether an odd number of the set's shingles fall into it."""
    slots = (found >> np.uint64(32)) & np.uint64(PARITY_BITS - 1)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=PARITY_BITS) & 1).tobytes()


def _signatures(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Each row's set size, a 128-bit signature and a parity bitmap of its set, and its first shingles in the common order."""
    shared = docs.sparkSession.sparkContext.broadcast(_sketch(docs, words_each))

    def sign(batches):
        for batch in chunks(batches, "text"):
            sizes, signatures, bitmaps, firsts = [], [], [], []
            for found in shingle_sets(batch.column("text"), words_each):
                n = len(found)
                level = shared.value[(found & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)].astype(np.uint64)
                ranked = np.sort(level << np.uint64(58) | (found >> np.uint64(6)))
                sizes.append(n)
                signatures.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if n else None)
                bitmaps.append(parity_bitmap(found) if n else None)
                firsts.append(ranked[: n + (-percent * n // 100) + 1 if n else 0].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in firsts])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(bitmaps, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts)))],
                names=["doc_id", "n_shingles", "signature", "bitmap", "firsts"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, signature binary, bitmap binary, firsts array<long>")


def _clusters(rows: DataFrame, percent: int) -> DataFrame:
    """Distinct sets that may have a similar one, with their candidate cluster."""
    sets = rows.where("signature IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bitmap").alias("bitmap"), F.first("firsts").alias("firsts"))
    sets = materialize(sets.withColumn("prefix_group", F.xxhash64("n_shingles", "firsts")), "near-copies-sets")
    groups = sets.groupBy("prefix_group").agg(F.first("n_shingles").alias("n_shingles"), F.first("firsts").alias("firsts"))
    postings = groups.select("prefix_group", "n_shingles", F.explode("firsts").alias("shingle"))
    by_size = Window.partitionBy("shingle").orderBy("n_shingles", "prefix_group")
    apart = F.coalesce(F.lag("n_shingles").over(by_size) * 100 < F.col("n_shingles") * percent, F.lit(True))
    runs = postings.withColumn("opens", F.when(apart, F.col("prefix_group"))).withColumn("leader", F.last("opens", ignorenulls=True).over(by_size))
    roots = components(runs.where("leader != prefix_group").select(F.col("leader").alias("a"), F.col("prefix_group").alias("b")), "near-copies-groups")
    placed = sets.select("signature", "doc_id", "n_shingles", "bitmap", "prefix_group").join(roots, sets.prefix_group == roots.node, "left")
    placed = placed.select("signature", "doc_id", "n_shingles", "bitmap", F.coalesce("root", "prefix_group").alias("cluster"))
    shared = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("cluster")
    members = materialize(_in_blocks(placed.join(shared, "cluster"), F.lit(1), BLOCK_BITMAPS), "near-copies-placed")
    alike = _meetings(members.select("cluster", "block", "n_shingles", "signature", "bitmap"), percent)
    alike = alike.groupBy("cluster", "i", "j").applyInArrow(lambda table: _alike(table, percent), "a binary, b binary")
    roots = components(alike, "near-copies-alike")
    split = members.drop("cluster", "block", "bitmap").join(roots, members.signature == roots.node).drop("node").withColumnRenamed("root", "cluster")
    return _in_blocks(split, F.col("n_shingles"), BLOCK_SHINGLES)


def _in_blocks(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Number blocks of about ``limit`` weight inside each cluster, from small sets to large ones."""
    before = Window.partitionBy("cluster").orderBy("n_shingles", "signature").rowsBetween(Window.unboundedPreceding, -1)
    return members.withColumn("block", F.floor(F.coalesce(F.sum(weight).over(before), F.lit(0)) / limit))


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """Each member once for each pair of blocks (``i``, ``j``) it takes part in; blocks whose sizes are too far apart never meet."""
    blocks = materialize(members.groupBy("cluster", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")), "near-copies-blocks")
    smaller = blocks.select("cluster", F.col("block").alias("i"), F.col("most").alias("most_i"))
    larger = blocks.select("cluster", F.col("block").alias("j"), F.col("least").alias("least_j"))
    pairs = smaller.join(larger, "cluster").where((F.col("i") <= F.col("j")) & (F.col("least_j") * percent <= F.col("most_i") * 100))
    sides = pairs.select("cluster", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    return members.join(sides, ["cluster", "block"])


def _alike(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect all sets of two blocks whose sizes and bitmaps allow them to be similar."""
    table = table.sort_by([("block", "ascending"), ("n_shingles", "ascending")]).combine_chunks()
    names, sizes, block = table["signature"].to_pylist(), table["n_shingles"].to_numpy(), table["block"].to_numpy()
    bits = np.frombuffer(b"".join(table["bitmap"].to_pylist()), np.uint64).reshape(len(names), -1)
    folded = np.bitwise_xor.reduce(bits.reshape(len(names), 4, -1), axis=1)
    own = table["i"][0].as_py() == table["j"][0].as_py()
    rows = len(names) if own else int(np.searchsorted(block, block[-1]))
    columns_from = 0 if own else rows
    ends = columns_from + np.searchsorted(sizes[columns_from:], sizes[:rows] * 100 // percent, side="right")
    label, links = np.arange(len(names)), []
    for q in range(rows):
        a, b = max(q + 1, columns_from), int(ends[q])
        if a >= b:
            continue
        # Similar sets differ in at most this share of the shingles of both.
        allowed = (sizes[q] + sizes[a:b]) * (100 - percent) // (100 + percent)
        near = np.flatnonzero((np.bitwise_count(folded[a:b] ^ folded[q]).sum(axis=1, dtype=np.int64) <= allowed) & (label[a:b] != label[q]))
        near = near[np.bitwise_count(bits[a + near] ^ bits[q]).sum(axis=1, dtype=np.int64) <= allowed[near]] + a
        if len(near):
            labels, one_each = np.unique(label[near], return_index=True)
            links += [(q, int(near[k])) for k in one_each]
            label[np.isin(label, labels)] = label[q]
    return pa.table({"a": pa.array([names[a] for a, _ in links], pa.binary()), "b": pa.array([names[b] for _, b in links], pa.binary())})


def connect(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of ``left`` and ``right`` that connect all that are similar, cycles left out.

    Positions count through ``left`` and then ``right``; with an empty ``right``, ``left`` is compared with itself.
    """
    all_sets = left + right
    if not left or len(all_sets) < 2:
        return []
    column_from = len(left) if right else 0
    columns = all_sets[column_from:]
    sizes = np.array([len(s) for s in all_sets])
    _, tokens = np.unique(np.concatenate(all_sets), return_inverse=True)
    own = np.split(tokens, np.cumsum(sizes)[:-1])
    ids = np.concatenate(own[column_from:])
    where = np.repeat(np.arange(len(columns)), sizes[column_from:])
    frequency = np.bincount(ids, minlength=int(tokens.max()) + 1)
    postings, starts = where[np.argsort(ids, kind="stable")], np.concatenate([[0], np.cumsum(frequency)])
    common = np.flatnonzero(frequency > max(8, len(columns) // 8))
    place = np.full(len(frequency), -1)
    place[common] = np.arange(len(common))
    dense = np.zeros((len(columns), len(common)), np.float32)
    often = place[ids] >= 0
    dense[where[often], place[ids[often]]] = 1
    label, links = np.arange(len(all_sets)), []
    for q in range(len(left)):
        mine = own[q]
        row = np.zeros(len(common), np.float32)
        row[place[mine[place[mine] >= 0]]] = 1
        rare = mine[place[mine] < 0]
        overlap = (dense @ row).astype(np.int64) + np.bincount(postings[ragged(starts[rare], frequency[rare])], minlength=len(columns))
        similar = np.flatnonzero(100 * overlap >= percent * (sizes[q] + sizes[column_from:] - overlap)) + column_from
        similar = similar[label[similar] != label[q]]
        if len(similar):
            labels, one_each = np.unique(label[similar], return_index=True)
            links += [(q, int(similar[k])) for k in one_each]
            label[np.isin(label, labels)] = label[q]
    return links


def _links(docs: DataFrame, members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Verified links between the signatures of each cluster."""

    def verify(table: pa.Table) -> pa.Table:
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        sides = {i: {}, j: {}}
        batches = table.combine_chunks().to_batches()
        for batch in chunks(iter(batches), "text"):
            for block, signature, found in zip(batch.column("block").to_pylist(), batch.column("signature").to_pylist(), shingle_sets(batch.column("text"), words_each), strict=True):
                # A row of the same doc_id with another text isn't the one asked for.
                if hashlib.blake2b(found.tobytes(), digest_size=16).digest() == signature:
                    sides[block][signature] = found
        left, right = sides[i], sides[j] if i != j else {}
        names = [*left, *right]
        found = connect([*left.values()], [*right.values()], percent)
        return pa.table({"a": pa.array([names[a] for a, _ in found], pa.binary()), "b": pa.array([names[b] for _, b in found], pa.binary())})

    wanted = _meetings(materialize(members, "near-copies-members"), percent).select("cluster", "i", "j", "block", "signature", "doc_id")
    sets = docs.select(F.col("doc_id").alias("text_id"), "text").join(wanted, F.col("text_id").eqNullSafe(F.col("doc_id"))).drop("text_id", "doc_id")
    return sets.groupBy("cluster", "i", "j").applyInArrow(verify, "a binary, b binary")


def near_copies(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``signature``, ``component_id``) for each row of ``docs``.

    Two documents are linked when their sets of ``words_each``-word shingles
    overlap in at least ``percent`` % of their union, and ``component_id`` is
    the smallest doc_id that can be reached by links.  Null and empty texts
    have no shingles and are linked with nothing.  Repeated rows come back as
    often as they occur; a null doc_id never becomes a component id while
    another one is there.  Other columns of ``docs`` are not read.
    """
    rows = materialize(_signatures(docs, words_each, percent), "near-copies-rows")
    links = _links(docs, _clusters(rows, percent), words_each, percent)
    roots = components(links, "near-copies-links")
    rooted = rows.drop("firsts", "bitmap").join(roots, rows.signature == roots.node, "left").withColumn("root", F.coalesce("root", "signature")).drop("node")
    smallest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "root", "left").select("doc_id", "n_shingles", "signature", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each component, with all columns of ``docs``.

    Documents without words are all kept.  A kept document that is repeated
    as a row stays once.
    """
    found = near_copies(docs, words_each, percent)
    kept = found.where("n_shingles = 0 OR doc_id <=> component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows"), F.max("n_shingles").alias("_shingles"))
    rows = docs.withColumnRenamed("doc_id", "_doc_id").join(kept, F.col("_doc_id").eqNullSafe(F.col("doc_id")))
    rows = rows.select(*[F.col(c) for c in docs.columns], "_rows", "_shingles")
    once = rows.where("_rows = 1 OR _shingles = 0").select(*docs.columns)
    return once.unionByName(rows.where("_rows > 1 AND _shingles > 0").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share at least 90 % of their three-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_copies(docs, words_each=3, percent=90).select("doc_id", "n_shingles", "component_id")
