"""Passages that recur word for word anywhere in a corpus, and their removal.

A window is ``words_each`` consecutive words of one document.  A word goes if
it lies in a window whose words also start at another place, in another
document or in the same one.

Texts are first split into blocks of numbered words.  Every window names one
of its short word sequences, the one with the smallest hash, as its anchor;
equal windows name the same one.  Neighbouring windows with one anchor form a
context.  Contexts are counted by anchor over the whole corpus.  Where all
contexts of an anchor are equal they recur as a whole; where they differ,
their windows are counted one by one.  That confirms the recurring passages,
each known by the first place in its block.  Each block then compiles its
passages into Aho-Corasick automata of limited size, and its documents are
streamed through them to locate every occurrence.

Each step is a join, a grouping or a pass over single blocks, so the work
grows in proportion to the corpus and a task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .blocks import BLOCK_BYTES, numbered, one_list, pack, pack_words, unpack, unpack_words
from .words import chunks, coded, ragged, words_of

ANCHOR_WORDS = 12
AUTOMATON_WORDS = 1_000_000
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes, in their order."""
    mixed = left * MULTIPLIERS[0] + (right ^ (right >> np.uint64(29))) * MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(32))


def _sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position on; shorter than ``words`` by ``length - 1``."""
    result, done, power, size = None, 0, words, 1
    while size <= length:
        if length & size:
            rest = power[done:]
            result = rest if result is None else _joined(result[: len(rest)], rest)
            done += size
        power, size = _joined(power[:-size], power[size:]), size * 2
    return result[: max(0, len(words) - length + 1)]


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of the ``width`` values from each position on, the leftmost of equal ones."""
    place, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = place[:-step], place[step:]
        place, size = np.where(values[left] <= values[right], left, right), size + step
    return place


class _Contexts:
    """The windows of a block by anchor: runs of windows from ``first`` to ``last`` that name the same anchor."""

    def __init__(self, codes: np.ndarray, distinct: list[str], lengths: np.ndarray, words_each: int):
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))[codes]
        starts = ragged(np.cumsum(lengths) - lengths, np.maximum(lengths - words_each + 1, 0))
        self.windows = self.first = self.last = self.anchor = self.key = np.zeros(0, np.uint64)
        if not len(starts):
            return
        short = min(ANCHOR_WORDS, words_each)
        anchors = _sequence_hashes(hashes, short)
        self.windows = _sequence_hashes(hashes, words_each)
        named = _smallest(anchors, words_each - short + 1)[starts]
        edges = np.flatnonzero((np.diff(named) != 0) | (np.diff(starts) != 1)) + 1
        self.first = starts[np.concatenate([[0], edges])]
        self.last = starts[np.concatenate([edges - 1, [len(starts) - 1]])]
        place = named[np.concatenate([[0], edges])]
        self.anchor = anchors[place]
        shape = ((self.last - self.first) * words_each + place - self.first).astype(np.uint64)
        self.key = _joined(_joined(self.windows[self.first], self.windows[self.last]), shape)


def _blocks(docs: DataFrame) -> DataFrame:
    """Blocks of documents: their ids, their numbers of words, the words as numbers and the distinct words."""

    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        bounds, words = words_of(batch.column("text"))
        codes, distinct = coded(words)
        yield {"ids": one_list(batch.column("doc_id")), "lengths": one_list(pa.array(np.diff(bounds))), "codes": pack(codes), "words": pack_words(distinct)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"block long, ids array<{kind}>, lengths array<long>, codes binary, words binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(lambda batches: numbered(chunks(batches, "text", BLOCK_BYTES), split), schema), "passages-blocks")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, np.ndarray]]:
    """Each block of the batches with its words as numbers, its distinct words and its documents' lengths."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1)
            yield row, unpack(row.column("codes")[0].as_py()), unpack_words(row.column("words")[0].as_py()), row.column("lengths").flatten().to_numpy().astype(np.int64)


def _contexts(blocks: DataFrame, words_each: int) -> DataFrame:
    """Each block's different contexts: the first place of each, how often the block has it, and how many windows it has."""

    def find(batches):
        for row, codes, words, lengths in _opened(batches):
            found = _Contexts(codes, words.to_pylist(), lengths, words_each)
            order = np.lexsort((found.first, found.key, found.anchor))
            anchor, key = found.anchor[order], found.key[order]
            opens = np.flatnonzero(np.concatenate([[True], (np.diff(anchor) != 0) | (np.diff(key) != 0)])[: len(order)])
            times = np.diff(np.concatenate([opens, [len(order)]]))
            first = order[opens]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(first), row.column("block")[0].as_py())), "place": pa.array(found.first[first].astype(np.int32)), "windows": pa.array((found.last[first] - found.first[first] + 1).astype(np.int32)),
                "times": pa.array(times.astype(np.int32)), "anchor": pa.array(found.anchor[first].view(np.int64)), "context": pa.array(found.key[first].view(np.int64)),
            })

    schema = "block long, place int, windows int, times int, anchor long, context long"
    return materialize(blocks.select("block", "lengths", "codes", "words").mapInArrow(find, schema), "passages-contexts")


def _windows(blocks: DataFrame, mixed: DataFrame, words_each: int) -> DataFrame:
    """The single windows of the contexts in ``mixed`` (block, place, windows, times)."""

    def expand(batches):
        for row, codes, words, _ in _opened(batches):
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))[codes]
            wanted = row.column("wanted").flatten()
            place, n, times = (wanted.field(k).to_numpy().astype(np.int64) for k in range(3))
            at = ragged(place, n)
            short = min(ANCHOR_WORDS, words_each)
            named = _smallest(_sequence_hashes(hashes, short), words_each - short + 1)[place]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(np.full(len(at), row.column("block")[0].as_py())), "place": pa.array(np.repeat(place, n).astype(np.int32)), "offset": pa.array((at - np.repeat(place, n)).astype(np.int32)),
                "times": pa.array(np.repeat(times, n).astype(np.int32)), "anchor": pa.array(np.repeat(_sequence_hashes(hashes, short)[named], n).view(np.int64)), "window": pa.array(_sequence_hashes(hashes, words_each)[at].view(np.int64)),
            })

    lists = mixed.groupBy("block").agg(F.collect_list(F.struct("place", "windows", "times")).alias("wanted"))
    schema = "block long, place int, offset int, times int, anchor long, window long"
    return materialize(blocks.select("block", "lengths", "codes", "words").join(lists, "block").mapInArrow(expand, schema), "passages-windows")


def recurring_passages(blocks: DataFrame, words_each: int) -> DataFrame:
    """Passages whose windows all start at two places or more: ``block``, and ``place`` and ``words`` in it.

    A passage is listed where it first occurs in a block, not for its repeats there.
    """
    contexts = _contexts(blocks, words_each)
    anchors = contexts.groupBy("anchor").agg(F.sum("times").alias("total"), (F.min("context") != F.max("context")).alias("mixed")).where("total > 1")
    shared = materialize(contexts.drop("context").join(anchors.select("anchor", "mixed"), "anchor").drop("anchor"), "passages-shared")
    windows = _windows(blocks, shared.where("mixed"), words_each)
    again = windows.groupBy("anchor", "window").agg(F.sum("times").alias("total")).where("total > 1")
    starts = windows.join(again, ["anchor", "window"]).groupBy("block", "place").agg(F.array_sort(F.collect_list("offset")).alias("offsets"))
    # Offsets that follow each other without a gap share the difference to their index.
    runs = starts.select("block", "place", F.posexplode("offsets").alias("nth", "offset")).groupBy("block", "place", (F.col("offset") - F.col("nth")).alias("run"))
    parts = runs.agg(F.min("offset").alias("from"), F.count(F.lit(1)).alias("windows"))
    parts = parts.select("block", (F.col("place") + F.col("from")).alias("place"), F.col("windows").cast("int").alias("windows"))
    return shared.where("NOT mixed").select("block", "place", "windows").unionByName(parts).select("block", "place", (F.col("windows") + words_each - 1).alias("words"))


def locate(codes: np.ndarray, lengths: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Mark every word of a block that lies in an occurrence of one of its passages.

    Passages are given by ``place`` and ``size``.  They are dealt to automata
    of about ``AUTOMATON_WORDS`` words.  An automaton's letters are the
    words of its passages; other words and the ends of documents are letter 0.
    """
    ends = np.cumsum(lengths)
    edges = np.zeros(len(codes) + 1, np.int64)
    breaks = np.arange(len(codes)) + np.repeat(np.arange(len(lengths)), lengths)
    shard = np.cumsum(size) // AUTOMATON_WORDS
    for k in np.unique(shard):
        chosen = np.flatnonzero(shard == k)
        letters = np.unique(codes[ragged(place[chosen], size[chosen])])
        number = np.zeros(int(codes.max()) + 1, np.uint32)
        number[letters] = np.arange(1, len(letters) + 1) + (np.arange(1, len(letters) + 1) >= 0xD800) * 0x800
        line = np.zeros(len(codes) + len(ends), np.uint32)
        line[breaks] = number[codes]
        line = line.tobytes().decode("utf-32-le")
        automaton = ahocorasick.Automaton()
        for a, n in zip(breaks[place[chosen]].tolist(), size[chosen].tolist(), strict=True):
            automaton.add_word(line[a : a + n], n)
        automaton.make_automaton()
        hits = np.fromiter((v for end, n in automaton.iter(line) for v in (end, n)), np.int64).reshape(-1, 2)
        last = np.searchsorted(breaks, hits[:, 0])
        np.add.at(edges, last - hits[:, 1] + 1, 1)
        np.add.at(edges, last + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, words_each: int = 35) -> DataFrame:
    """Take every word out of the texts that lies in a recurring window.

    Returns one row for each input row: ``doc_id``, ``n_words``, ``n_removed``
    and ``kept_text``, the other words joined by single spaces.  Null texts
    count as empty and have no words.  Repeated rows are copies of each other
    like any other equal texts.  Null and repeated ids are kept as they are,
    and other columns are not read.
    """

    def clean(batches):
        for row, codes, words, lengths in _opened(batches):
            passages = row.column("passages").flatten()
            gone = np.zeros(len(codes), bool)
            if len(passages):
                gone = locate(codes, lengths, *(passages.field(k).to_numpy().astype(np.int64) for k in range(2)))
            before = np.concatenate([[0], np.cumsum(gone)])
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            removed = before[bounds[1:]] - before[bounds[:-1]]
            kept = pa.LargeListArray.from_arrays(pa.array(bounds - before[bounds]), words.take(pa.array(codes[~gone])))
            yield pa.RecordBatch.from_pydict({"doc_id": row.column("ids").flatten(), "n_words": pa.array(lengths), "n_removed": pa.array(removed), "kept_text": pc.binary_join(kept, " ")})

    blocks = _blocks(docs)
    passages = recurring_passages(blocks, words_each).groupBy("block").agg(F.collect_list(F.struct("place", "words")).alias("passages"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.join(passages, "block", "left").mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def run_repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that recur anywhere, as a checksum."""
    cleaned = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
