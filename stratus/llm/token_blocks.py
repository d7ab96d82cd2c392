"""Binary token files in patched frame-of-reference blocks.

A file holds the token ids of many documents, in blocks of 1,024 ids.  From
each block its smallest id is subtracted, and the rest is packed with as many
bits as 98 % of the ids need.  The few larger ids follow as an exception list
(positions, then values).  The end of the file has an index: where each block
starts, its base, width and number of exceptions, then the documents' ids and
lengths.  Any range of tokens can be read without the blocks around it.

Layout, little-endian: blocks; index arrays (uint64 starts, uint32 bases,
uint8 widths, uint16 exception counts, int64 document ids, int64 document
lengths); five uint64: blocks, documents, documents with a null id (they come
first), tokens, start of the index; the eight bytes ``TOKPFOR1``.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, work_folder
from .tokens import encode
from .words import chunks, ragged

BLOCK = 1024
TYPICAL = BLOCK * 98 // 100
AT_ONCE = 256
TAIL = struct.Struct("<5Q8s")
MAGIC = b"TOKPFOR1"
INDEX = {"start": np.uint64, "base": np.uint32, "width": np.uint8, "exceptions": np.uint16}


def pack(ids: np.ndarray) -> tuple[list[bytes], dict[str, np.ndarray]]:
    """Pack whole blocks of ids; returns their bytes and index columns."""
    blocks = ids.reshape(-1, BLOCK)
    base = blocks.min(axis=1)
    rest = blocks - base[:, None]
    width = np.ceil(np.log2(np.partition(rest, TYPICAL, axis=1)[:, TYPICAL].astype(np.float64) + 1)).astype(np.uint8)
    beyond = (rest >> width[:, None].astype(np.uint32)) > 0
    packed: list[bytes] = [b""] * len(blocks)
    for w in np.unique(width):
        which = np.flatnonzero(width == w)
        bits = (rest[which][:, :, None] >> np.arange(w, dtype=np.uint32)) & 1
        for k, row in zip(which, np.packbits(bits.astype(np.uint8).reshape(len(which), -1), axis=1, bitorder="little"), strict=True):
            at = np.flatnonzero(beyond[k])
            packed[k] = row.tobytes() + at.astype("<u2").tobytes() + rest[k][at].astype("<u4").tobytes()
    return packed, {"base": base, "width": width, "exceptions": beyond.sum(axis=1).astype(np.uint16)}


class Writer:
    """Writes one token file, a few blocks at a time."""

    def __init__(self, out):
        self.out, self.at, self.tokens, self.held = out, 0, 0, np.zeros(0, np.uint32)
        self.index: dict[str, list] = {k: [] for k in INDEX}
        self.documents: list[tuple[np.ndarray, np.ndarray, int]] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        self.documents.append((doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), lengths.astype(np.int64), doc_ids.null_count))
        self.tokens += len(ids)
        self.held = np.concatenate([self.held, ids])
        whole = len(self.held) // BLOCK * BLOCK
        self._write(self.held[:whole])
        self.held = self.held[whole:]

    def _write(self, ids: np.ndarray) -> None:
        for a in range(0, len(ids), BLOCK * AT_ONCE):
            packed, columns = pack(ids[a : a + BLOCK * AT_ONCE])
            sizes = np.array([len(p) for p in packed], np.uint64)
            self.index["start"].append(self.at + np.cumsum(sizes) - sizes)
            for k, v in columns.items():
                self.index[k].append(v)
            self.out.write(b"".join(packed))
            self.at += int(sizes.sum())

    def close(self) -> None:
        if len(self.held):
            self._write(np.pad(self.held, (0, BLOCK - len(self.held)), mode="edge"))
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts]).astype(kind).tobytes()
        for k, kind in INDEX.items():
            self.out.write(join(self.index[k], kind))
        for k in (0, 1):
            self.out.write(join([d[k] for d in self.documents], np.int64))
        blocks = sum(map(len, self.index["base"]))
        self.out.write(TAIL.pack(blocks, sum(len(d[0]) for d in self.documents), sum(d[2] for d in self.documents), self.tokens, self.at, MAGIC))
        self.out.close()


class Reader:
    """Reads ranges of tokens from one token file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        blocks, documents, self.nulls, self.tokens, at, magic = TAIL.unpack(file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index, place, self.end = file.read_at(size - TAIL.size - at, at), 0, at
        columns = []
        for kind, n in [*((k, blocks) for k in INDEX.values()), (np.int64, documents), (np.int64, documents)]:
            columns.append(np.frombuffer(index, kind, n, place))
            place += columns[-1].nbytes
        self.start, self.base, self.width, self.exceptions, self.doc_ids, self.lengths = columns

    def read(self, first: int, last: int) -> np.ndarray:
        """Token ids from position ``first`` up to ``last``."""
        a, b = first // BLOCK, -(-last // BLOCK)
        if a >= b:
            return np.zeros(0, np.uint32)
        start = self.start[a:b].astype(np.int64)
        data = np.frombuffer(self.file.read_at((int(self.start[b]) if b < len(self.start) else self.end) - int(start[0]), int(start[0])), np.uint8)
        start, width, extra = start - start[0], self.width[a:b].astype(np.int64), self.exceptions[a:b].astype(np.int64)
        ids = np.zeros((b - a, BLOCK), np.uint32)
        for w in np.unique(width[width > 0]):
            which = np.flatnonzero(width == w)
            bits = np.unpackbits(data[start[which][:, None] + np.arange(BLOCK // 8 * w)], axis=1, bitorder="little").reshape(len(which), BLOCK, w)
            rest = np.zeros((len(which), BLOCK), np.uint32)
            for k in range(w):
                rest |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
            ids[which] = rest
        lists = start + BLOCK // 8 * width
        at = data[ragged(lists, 2 * extra)].view("<u2")
        ids[np.repeat(np.arange(b - a), extra), at] = data[ragged(lists + 2 * extra, 4 * extra)].view("<u4")
        return (ids + self.base[a:b, None]).ravel()[first - a * BLOCK : last - a * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write token files in ascending doc_id order; returns one row for each file.

    Null texts have only the end id.  Null ids come first and equal ids lie
    next to each other.  Each task writes a file of its own name, and only
    files of tasks that succeeded are in the result (``part`` gives their
    order), so lost executors leave no half-written file in it.  ``folder``
    must be reachable from every executor (a local, HDFS or object-store path).
    """

    def write(batches):
        context, writer, path = TaskContext.get(), None, ""
        for batch in chunks(batches, "text"):
            if writer is None:
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base, recursive=True)
                path = f"part-{context.partitionId():06d}-{context.taskAttemptId()}.tokens"
                writer = Writer(store.open_output_stream(f"{base}/{path}"))
            bounds, ids = encode(batch.column("text"), tokenizer, end_id)
            writer.add(batch.column("doc_id"), np.diff(bounds), ids)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([context.partitionId()], pa.int64()), "path": [f"{folder}/{path}"], "n_tokens": pa.array([writer.tokens], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = materialize(rows.mapInArrow(write, "part long, path string, n_tokens long"), "token-files")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: (``doc_id``, ``start``, ``n_tokens``, ``ids``) for each document.

    ``start`` counts the tokens of all documents before it, and ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def read(batches) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                tokens = Reader(file)
                bounds = np.concatenate([[0], np.cumsum(tokens.lengths)])
                edges = [0, *(np.flatnonzero(np.diff(bounds[1:] // (BLOCK * BLOCK))) + 1), len(tokens.lengths)]
                for a, b in zip(edges, edges[1:], strict=False):
                    ids = tokens.read(int(bounds[a]), int(bounds[b])).astype("<u4")
                    offsets = pa.array((bounds[a : b + 1] - bounds[a]) * 4, pa.int64())
                    binary = pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [None, offsets.buffers()[1], pa.py_buffer(ids.tobytes())])
                    null = np.arange(a, b) < tokens.nulls
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tokens.doc_ids[a:b], mask=null), pa.array(bounds[a:b] + row["start"]), pa.array(tokens.lengths[a:b]), binary.cast(pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and return each document's place, length and checksum as read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_digest(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)


def token_file_digest(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new folder of token files and return (``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``) from the files."""
    files = write_token_files(docs, work_folder(docs.sparkSession, "tokens"), tokenizer, end_id)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
