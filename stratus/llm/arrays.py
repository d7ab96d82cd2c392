"""Sums of numpy arrays over all tasks of a Spark job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE = 1 << 16


def summed(rows: DataFrame, add_up: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, finish: Callable[[np.ndarray], np.ndarray] | None = None, kind: str = "f8") -> np.ndarray:
    """Add up the one-dimensional arrays of fixed ``size`` that ``add_up`` makes of each partition.

    The arrays travel in slices, each in the smallest type that holds it, and
    the slices are added in parallel.  Only the sum reaches the driver, or what
    ``finish`` makes of each number in it (0 must stay 0), as type ``kind``.
    """

    def slices(batches):
        total = add_up(batches)
        parts = [(k, total[k * SLICE : (k + 1) * SLICE]) for k in range(-(-size // SLICE))]
        if total.dtype.kind != "f":
            parts = [(k, v.astype(np.min_scalar_type(int(v.max())))) for k, v in parts]
        parts = [(k, v) for k, v in parts if v.any()]
        yield pa.RecordBatch.from_pydict({"part": pa.array([k for k, _ in parts], pa.int32()), "kind": pa.array([v.dtype.str for _, v in parts], pa.string()), "data": pa.array([v.tobytes() for _, v in parts], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(d, k).astype(np.float64) for k, d in zip(table["kind"].to_pylist(), table["data"].to_pylist(), strict=True))
        total = finish(total) if finish else total
        return pa.table({"part": table["part"].slice(0, 1), "data": pa.array([total.astype(kind).tobytes()], pa.binary())})

    result = np.zeros(size, kind)
    for row in rows.mapInArrow(slices, "part int, kind string, data binary").groupBy("part").applyInArrow(add, "part int, data binary").collect():
        result[row.part * SLICE : (row.part + 1) * SLICE] = np.frombuffer(row.data, kind)
    return result
