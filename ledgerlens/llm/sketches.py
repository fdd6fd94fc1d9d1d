"""Arrays of fixed size that summarise a whole table: each task fills one, executors merge them.

A task sends its array in compressed segments, so its cost follows what the
task has seen. Segments are merged on the executors, one after another, and
only the merged array, whose size is a parameter, reaches the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENT = 1 << 16
SCHEMA = "segment int, payload binary"


def pack(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The non-zero segments of an array."""
    ids, payloads = [], []
    for k in range(0, len(array), SEGMENT):
        if (part := array[k : k + SEGMENT]).any():
            ids.append(k // SEGMENT)
            payloads.append(zlib.compress(part.tobytes(), 1))
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), pa.array(payloads, pa.binary())], ["segment", "payload"])


def merged(parts: DataFrame, size: int, dtype: str, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Combine all tasks' segments into one array of ``size`` items."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, payload in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(zlib.decompress(payload.as_buffer()), dtype=dtype)
                kept[segment] = combine(kept[segment], part) if segment in kept else part
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in kept.values()], pa.binary())], ["segment", "payload"])

    out = np.zeros(size, dtype=dtype)
    for row in parts.repartition("segment").mapInArrow(merge, SCHEMA).collect():
        part = np.frombuffer(zlib.decompress(row.payload), dtype=dtype)
        out[row.segment * SEGMENT : row.segment * SEGMENT + len(part)] = part
    return out


def count_hashes(counters: np.ndarray, hashes: np.ndarray) -> None:
    """Add one to the counter of each hash; the array's length is a power of two."""
    np.add.at(counters, (hashes & np.uint64(len(counters) - 1)).astype(np.int64), counters.dtype.type(1))


def lookup(counters: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The counter of each hash: at least the number of times that the hash was counted."""
    return counters[(hashes & np.uint64(len(counters) - 1)).astype(np.int64)]
