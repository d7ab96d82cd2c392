"""Collocations: phrases whose words stand together more often than their parts suggest.

Texts are split once into blocks of numbered words.  Words that occur often
enough get ids, the others end a phrase like a full stop does, because no
phrase is more frequent than its words.  Phrases of two words, then of three
and so on, are counted in counting quotient filters, one set for each task,
and the filters with the same range of quotients are merged.  A phrase is
counted only if the two shorter phrases in it may be frequent.  A bitmap of
fixed size says so: it never denies a frequent one, so counts stay exact
however full it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.relational import broadcast_if_small
from ..session import materialize
from . import quotient_filter
from .blocks import BLOCK_BYTES, numbered, one_list, pack, unpack
from .ordering import running_totals
from .words import chunks, coded

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes.maketrans(bytes(range(65, 91)) + b"\t" + PIECE_ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(PIECE_ENDS))
BITMAP_BITS = 26
TASK_PHRASES = 4_000_000
RANGE_BITS = 20
VOCABULARY_ROWS = 1_000_000


def piece_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers from 1, with 0 between pieces, and the distinct words."""
    line = b"\n".join(pc.fill_null(texts, "").cast(pa.binary()).to_pylist()).translate(LETTERS)
    words = pc.ascii_split_whitespace(pa.array([line], pa.binary()).cast(pa.string())).flatten()
    codes, distinct = coded(words.filter(pc.not_equal(words, "")))
    letters = np.frombuffer(line, np.uint8)
    gaps = (letters == 10) | (letters == 32)
    starts = np.flatnonzero(~gaps & np.concatenate([[True], gaps])[: len(gaps)])
    pieces = np.cumsum(letters == 10)[starts]
    return np.insert(codes + 1, np.flatnonzero(np.diff(pieces)) + 1, 0), distinct


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of words of one language, with how often each distinct word occurs in the block."""

    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        for lang in pc.unique(batch.column("lang")):
            codes, distinct = piece_words(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            times = np.bincount(codes, minlength=len(distinct) + 1)[1:]
            yield {"lang": lang.as_py(), "codes": pack(codes), "words": one_list(distinct), "times": one_list(pa.array(times))}

    schema = "block long, lang string, codes binary, words array<string>, times array<long>"
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return materialize(rows.mapInArrow(lambda batches: numbered(chunks(batches, "text", BLOCK_BYTES), split), schema), "phrases-blocks")


def _vocabulary(blocks: DataFrame, least: int) -> DataFrame:
    """Words that occur ``least`` times or more in their language, with an id from 1 that is unique over all languages."""
    words = blocks.select("lang", F.explode(F.arrays_zip("words", "times")).alias("word"))
    frequent = words.groupBy("lang", F.col("word.words").alias("word")).agg(F.sum("word.times").alias("times")).where(F.col("times") >= least)
    placed = running_totals(frequent, [F.col("lang"), F.col("word")], {"before": F.lit(1)}, "phrases-words")
    return materialize(placed.select("lang", "word", "times", (F.col("before") + 1).alias("id")), "phrases-vocabulary")


def _with_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The blocks as ids of frequent words; 0 stands for all other words and between pieces."""

    def renumber(batches):
        for batch in batches:
            for codes, known in zip(batch.column("codes"), batch.column("known"), strict=True):
                code, number = (known.values.field(k).to_numpy() for k in range(2))
                codes = unpack(codes.as_py())
                ids = np.zeros(int(codes.max()) + 1, np.int64)
                ids[code + 1] = number
                yield pa.RecordBatch.from_pydict({"ids": pa.array([pack(ids[codes])], pa.binary())})

    words = blocks.select("block", "lang", F.posexplode("words").alias("code", "word"))
    numbers = broadcast_if_small(vocabulary.select("lang", "word", "id"), VOCABULARY_ROWS)
    known = words.join(numbers, ["lang", "word"]).groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("known"))
    return materialize(blocks.select("block", "codes").join(known, "block").select("codes", "known").mapInArrow(renumber, "ids binary"), "phrases-ids")


def _slots(ids: list[np.ndarray]) -> np.ndarray:
    """Place of each phrase in the bitmap of frequent phrases."""
    total = np.zeros(len(ids[0]), np.uint64)
    for i in ids:
        total = (total + i.astype(np.uint64)) * np.uint64(quotient_filter.FACTOR)
        total ^= total >> np.uint64(31)
    return total & np.uint64((1 << BITMAP_BITS) - 1)


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each slot that a phrase has; at most ``2 ** BITMAP_BITS / 64`` numbers reach the driver."""
    cells = phrases.groupBy(F.shiftright("slot", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def _frequent(texts: DataFrame, length: int, least: int, bits: int, instances: int, shorter: np.ndarray | None) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times or more, as ids; ``shorter`` marks the frequent ones of one word less."""
    width, range_bits = 2 * bits, min(2 * bits - 1, (instances >> RANGE_BITS).bit_length())
    shared = None if shorter is None else texts.sparkSession.sparkContext.broadcast(shorter)

    def frequent(slots: np.ndarray) -> np.ndarray:
        return (shared.value[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def phrases_of(ids: np.ndarray) -> list[np.ndarray]:
        alive = ids > 0
        at = np.flatnonzero(np.logical_and.reduce([alive[k : len(ids) - length + 1 + k] for k in range(length)])) if len(ids) >= length else np.zeros(0, np.int64)
        if shared is not None:
            at = at[frequent(_slots([ids[at + k] for k in range(length - 1)]))]
            at = at[frequent(_slots([ids[at + k] for k in range(1, length)]))]
        return quotient_filter.permuted(quotient_filter.packed([ids[at + k] for k in range(length)], bits), width)

    def filters(found: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for f in quotient_filter.build([np.concatenate(p) for p in zip(*found, strict=True)], width, range_bits):
            yield pa.RecordBatch.from_pylist([f], pa.schema([("range", pa.int64()), ("slot_bits", pa.int32()), ("loads", pa.binary()), ("remainders", pa.list_(pa.binary())), ("counters", pa.binary())]))

    def count(batches):
        found, n = [], 0
        for batch in batches:
            for data in batch.column("ids"):
                found.append(phrases_of(unpack(data.as_py())))
                n += len(found[-1][0])
                if n > TASK_PHRASES:
                    yield from filters(found)
                    found, n = [], 0
        if n:
            yield from filters(found)

    def merge(table: pa.Table) -> pa.Table:
        keys, times = quotient_filter.merge(table.to_pylist(), width, range_bits)
        often = times >= least
        ids = quotient_filter.unpacked(quotient_filter.restored([k[often] for k in keys], width), length, bits)
        flat = np.stack(ids, axis=1).astype(np.int64).ravel()
        phrases = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, length), pa.int32()), pa.array(flat))
        return pa.table({"phrase": phrases, "times": pa.array(times[often]), "slot": pa.array(_slots(ids).view(np.int64))})

    counted = texts.mapInArrow(count, "range long, slot_bits int, loads binary, remainders array<binary>, counters binary")
    result = materialize(counted.groupBy("range").applyInArrow(merge, "phrase array<long>, times long, slot long"), "phrases-frequent")
    if shared is not None:
        shared.destroy()
    return result


def _scored(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each candidate's lowest-scoring cut; ``candidates`` has ``lang``, ``n``, ``phrase`` and ``times``."""
    part = lambda name, column: phrases.select(F.col("phrase").alias(name), F.col("times").alias(column))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    cuts = cuts.withColumn("first", F.expr("slice(phrase, 1, cut)")).withColumn("rest", F.expr("slice(phrase, cut + 1, size(phrase) - cut)"))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in ("times", "n", "l", "r")}
    score = F.expr(f"(CAST(1000 AS DECIMAL(4, 0)) * {exact['times']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    best = cuts.groupBy("lang", "n", "phrase", "times").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return best.select("lang", "n", "phrase", "times", "best.score", "best.l", "best.r")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, covered_percent: int = 100) -> DataFrame:
    """The ``top`` collocations of each language.

    A candidate has 2 to ``longest`` words and occurs ``least`` times or more.
    It scores ``1000 * a * n / (l * r)``, rounded down: ``a``, ``l`` and ``r``
    are how often the phrase and its two parts occur, ``n`` is the number of
    words in the language, and the cut with the lowest score counts.  A
    candidate goes if a longer one that contains it occurs at least
    ``covered_percent`` % as often.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``.  A-Z count as a-z; null texts count as empty, a null
    language as ``und``; repeated rows count each time; other columns are not
    read.  Ties in score go to the more frequent phrase, then to the first in
    byte order.
    """
    blocks = _blocks(docs)
    totals = blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(times, 0L, (a, b) -> a + b)")).alias("n"))
    vocabulary = _vocabulary(blocks, least)
    texts = _with_ids(blocks, vocabulary)
    size, instances = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    levels, shorter = [vocabulary.select(F.array("id").alias("phrase"), "times")], None
    for length in range(2, longest + 1):
        found = _frequent(texts, length, least, max(8, size.bit_length()), instances, shorter)
        instances = found.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0]
        shorter = _bitmap(found)
        levels.append(found.select("phrase", "times"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    # A longer phrase is never more frequent than one inside it, so it is enough to look one word further.
    inner = F.explode(F.array(*[F.expr(f"slice(phrase, {k}, size(phrase) - 1)") for k in (1, 2)]))
    around = phrases.where(F.size("phrase") > 2).select(inner.alias("phrase"), "times").groupBy("phrase").agg(F.max("times").alias("longer"))
    candidates = phrases.where(F.size("phrase") > 1).join(around, "phrase", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("times"), F.lit(True)))
    languages = vocabulary.select("id", "lang").join(totals, "lang")
    candidates = candidates.join(languages, F.col("phrase")[0] == F.col("id")).select("lang", "n", "phrase", "times")
    scored = _scored(phrases, candidates)
    # One language may have most phrases, so its first ones are found in parts before they meet.
    for groups in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("times"))
        scored = scored.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
    scored = materialize(scored, "phrases-scored")
    words = scored.select("phrase", F.posexplode("phrase").alias("nth", "id")).join(vocabulary.select("id", "word"), "id")
    words = words.groupBy("phrase").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nth", "word"))), lambda w: w["word"]), " ").alias("text"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"), "text")
    ranked = scored.join(words, "phrase").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), F.col("times").alias("a"), "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
