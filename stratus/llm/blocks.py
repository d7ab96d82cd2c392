"""Texts as blocks of numbered words, so that several passes over a corpus split its texts only once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext

BLOCK_BYTES = 3 << 20


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as four compressed planes of bytes; the upper planes are mostly zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def numbered(batches: Iterator[pa.RecordBatch], rows_of: Callable[[pa.RecordBatch], Iterator[dict]]) -> Iterator[pa.RecordBatch]:
    """Make one-row batches of the blocks that ``rows_of`` finds in each batch, with a number that is unique in the table."""
    count = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row in rows_of(batch):
            yield pa.RecordBatch.from_pydict({"block": pa.array([count], pa.int64()), **{k: v if isinstance(v, pa.Array) else pa.array([v]) for k, v in row.items()}})
            count += 1


def one_list(values: pa.Array) -> pa.Array:
    """An array with one element, the list of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def pack_words(words: pa.Array) -> bytes:
    """Words without spaces in them, compressed."""
    return zstandard.compress(" ".join(words.to_pylist()).encode(), 3)


def unpack_words(data: bytes) -> pa.Array:
    """The words that ``pack_words`` wrote."""
    text = zstandard.decompress(data).decode()
    return pa.array(text.split(" ") if text else [], pa.string())
