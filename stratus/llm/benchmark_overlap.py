"""Passages of benchmark items inside documents, found by spaced seeds.

A seed is a fixed mask over consecutive words.  The words under its zeros are
ignored, so a passage is still found after some of its words were replaced.
Documents and benchmark items are joined on the hashes of their masked words.
Each hit fixes how the two texts lie against each other, and they are then
compared word by word in that position.  All steps are Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import broadcast_if_small
from ..session import materialize

# 1: the word counts, 0: it is ignored.  Whichever two of 12 consecutive words are replaced, one of these masks fits between them.
SEEDS = ("111010011", "110101011", "100111101")
WINDOW = 12


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once for each row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case, without punctuation."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _masked(place: Column | int, mask: str) -> Column:
    """Hash of the mask and of the words under it when it starts at ``place``."""
    return F.xxhash64(F.lit(int(mask, 2)), *[F.get("words", F.lit(j) + place) for j, on in enumerate(mask) if on == "1"])


def _seeded(rows: DataFrame, keys: list[str], masks: list[str]) -> DataFrame:
    """One row for each place and mask: the place, and the hash of the words under the mask."""
    places = rows.select(*keys, "words", F.posexplode("words").alias("place", "word"))
    fits = lambda mask: F.when(F.col("place") + len(mask) <= F.size("words"), _masked(F.col("place"), mask))
    return places.select(*keys, "place", F.explode(F.array(*map(fits, masks))).alias("hash")).where("hash IS NOT NULL")


def short_masks(size: int, percent: int) -> list[str]:
    """Masks over a whole item of ``size`` words; one fits whenever ``percent`` % of the words are equal.

    The item is cut into two parts more than words may differ, so two parts are
    always intact.  Each mask shows two parts.
    """
    parts = size * (100 - percent) // 100 + 2
    return ["".join("01"[k * parts // size in pair] for k in range(size)) for pair in combinations(range(parts), 2)]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, seeds: tuple[str, ...] = SEEDS, percent: int = 80) -> DataFrame:
    """Return (``doc_id``, ``item_id``, ``place``, ``n_equal``) for each document and benchmark item that overlap.

    They overlap when, in one position against each other, ``percent`` % of
    some 12 consecutive words are equal (of all words, in items with fewer).
    ``place`` is where the item starts in the document, in words; it is
    negative if the item's beginning is missing.  ``n_equal`` counts equal
    words.  Texts without words overlap with nothing.  The default seeds miss
    no overlap of 80 % or more.  Rows with a repeated id are one document or
    item of which each text is compared.  Other columns are not read.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), word_hashes(F.col("text")).alias("words"))
    items = materialize(benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).distinct(), "overlap-items")
    named = items.select(F.xxhash64("words").alias("item"), "words")
    wanted, masks = [_seeded(named.where(F.size("words") >= WINDOW), ["item"], list(seeds))], set(seeds)
    for (size,) in items.select(F.size("words")).where(F.size("words").between(1, WINDOW - 1)).distinct().collect():
        # Without its outer zeros a mask also fits where the document lacks the item's first or last words.
        short = [(mask.index("1"), mask.strip("0")) for mask in short_masks(size, percent) if "1" in mask]
        found = F.inline(F.array(*[F.struct(F.lit(k).alias("place"), _masked(k, mask).alias("hash")) for k, mask in short]))
        wanted.append(named.where(F.size("words") == size).select("item", found))
        masks |= {mask for _, mask in short}
    wanted = reduce(DataFrame.unionByName, wanted).withColumnRenamed("place", "item_place").distinct()
    hits = _seeded(texts, ["doc_id", "version"], sorted(masks)).join(broadcast_if_small(materialize(wanted, "overlap-seeds")), "hash")
    hits = hits.select("doc_id", "version", "item", (F.col("place") - F.col("item_place")).alias("place")).distinct()
    hits = materialize(hits, "overlap-hits").withColumnsRenamed({"doc_id": "hit_id", "version": "hit_version"})
    pairs = texts.distinct().join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")))
    compared = pairs.join(items.select("item_id", F.xxhash64("words").alias("item"), F.col("words").alias("item_words")), "item")

    def count(equal: Column) -> Column:
        return F.aggregate(equal, F.lit(0), lambda a, b: a + b)

    def verdict(equal: Column) -> Column:
        width = F.least(F.size(equal), F.lit(WINDOW))
        dense = F.exists(F.sequence(F.lit(1), F.size(equal) - width + 1), lambda s: count(F.slice(equal, s, width)) * 100 >= width * percent)
        return F.when(dense, count(equal))

    aligned = _once(F.col("words"), lambda words: F.transform("item_words", lambda w, i: F.coalesce((F.get(words, F.col("place") + i) == w).cast("int"), F.lit(0))))
    verified = compared.select("doc_id", "item_id", "place", _once(aligned, verdict).alias("n_equal")).where("n_equal IS NOT NULL")
    best = verified.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", (-F.col("place")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("place"), F.col("best.n_equal").alias("n_equal"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that overlap with no benchmark item, with all their columns."""
    leaked = find_overlaps(docs, benchmark).select(F.col("doc_id").alias("_leaked_id")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked_id")), "left_anti")


def run_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
