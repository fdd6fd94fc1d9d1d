"""Drop lines that many documents share, keeping them in one document.

Two Bloom filters, built by all tasks and merged, hold the hashes of lines seen
in one document and in more than one. Only lines that the second filter
suspects are shuffled, as 16-byte digests, to count their documents exactly
and to choose the one that keeps them. A crowded filter sends more lines to
the exact count and never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import sketches
from ledgerlens.llm.text_arrays import LOWER, NOT_SPACE, blocks, span_hashes
from ledgerlens.session import materialize

NEWLINE = 10


def line_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every line without the space around it, and the index of each row's first line."""
    breaks = np.flatnonzero(data == NEWLINE)
    per_row = np.diff(np.searchsorted(breaks, offsets)) + 1
    first = np.concatenate([[0], np.cumsum(per_row)])
    start = np.empty(first[-1], dtype=np.int64)
    stop = np.empty(first[-1], dtype=np.int64)
    heads = np.zeros(first[-1], dtype=bool)
    heads[first[:-1]] = True
    tails = np.roll(heads, -1)
    start[heads], stop[tails] = offsets[:-1], offsets[1:]
    start[~heads], stop[~tails] = breaks + 1, breaks
    filled = np.flatnonzero(NOT_SPACE[data])
    low, high = np.searchsorted(filled, start), np.searchsorted(filled, stop)
    some = low < high
    begin, end = start.copy(), start.copy()
    begin[some], end[some] = filled[low[some]], filled[high[some] - 1] + 1
    return begin, end, first


class RepeatFilter:
    """Two Bloom filters side by side: hashes seen once, and hashes seen again. Each hash sets one bit in either half."""

    def __init__(self, bits: int, array: np.ndarray | None = None) -> None:
        self.half = bits // 2
        self.array = np.zeros(bits // 4, dtype=np.uint8) if array is None else array
        self.once, self.again = self.array[0::2], self.array[1::2]

    def _places(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        yield (hashes % np.uint64(self.half)).astype(np.int64)
        yield ((hashes >> np.uint64(32)) % np.uint64(self.half)).astype(np.int64) + self.half

    def add(self, hashes: np.ndarray) -> None:
        for places in self._places(hashes):
            place, times = np.unique(places, return_counts=True)
            byte, bit = place >> 3, np.left_shift(1, place & 7).astype(np.uint8)
            repeated = (times > 1) | (self.once[byte] & bit > 0)
            np.bitwise_or.at(self.again, byte[repeated], bit[repeated])
            np.bitwise_or.at(self.once, byte, bit)

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for place in self._places(hashes):
            found &= self.again[place >> 3] & np.left_shift(1, place & 7).astype(np.uint8) > 0
        return found

    @staticmethod
    def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """A bit set in both tasks' first filters was seen again."""
        out = a | b
        out[1::2] |= a[0::2] & b[0::2]
        return out


def _long_lines(block, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, and for each line long enough: row, number in the row, begin, end."""
    data = LOWER[block.data]
    begin, end, first = line_keys(data, block.offsets)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)])
    long = np.flatnonzero(points[end] - points[begin] >= min_chars)
    row = np.searchsorted(first, long, side="right") - 1
    return data, row, long - first[row], begin[long], end[long]


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_documents: int = 5, filter_bits: int = 1 << 26) -> DataFrame:
    """Remove lines found in many documents from all but the largest id that holds them.

    Lines are compared without surrounding space and with A to Z lower-cased.
    A line of at least ``min_chars`` characters in at least ``min_documents``
    rows is dropped everywhere but in the row with the largest id, which keeps
    all its copies. Returns id, text, n_lines and n_dropped for every row;
    other columns are ignored. A null text is an empty text, which is one
    empty line. Rows with a null id keep all their lines and do not count.
    Repeated rows count as documents; those that share the largest id all
    keep the line.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = texts.filter("id IS NOT NULL")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(filter_bits)
        for batch in batches:
            for block in blocks(batch.column(0)):
                data, row, _, begin, end = _long_lines(block, min_chars)
                hashes = span_hashes(data, begin, end)
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                seen.add(hashes[new])
        yield from sketches.pack(seen.array)

    merged = sketches.merged(known.select("text").mapInArrow(fill, sketches.SCHEMA), filter_bits // 4, "uint8", RepeatFilter.combine)
    shared = spark.sparkContext.broadcast(merged)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = RepeatFilter(filter_bits, shared.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                data, row, number, begin, end = _long_lines(block, min_chars)
                found = np.flatnonzero(seen.suspects(span_hashes(data, begin, end)))
                raw, row = data.tobytes(), row[found]
                digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(begin[found].tolist(), end[found].tolist(), strict=True)]
                held: set[tuple[int, bytes]] = set()
                first = [not ((key := (r, d)) in held or held.add(key)) for r, d in zip(row.tolist(), digests, strict=True)]
                ids = batch.column(0).take(pa.array(row + block.first))
                yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), ids, pa.array(number[found], pa.int32()), pa.array(first, pa.int32() if not first else pa.bool_()).cast(pa.int32())], ["line", "id", "number", "documents"])

    id_type = texts.schema["id"].dataType.simpleString()
    lines = materialize(known.mapInArrow(suspects, f"line binary, id {id_type}, number int, documents int"))
    repeated = lines.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("id").alias("keeper")).filter(F.col("documents") >= min_documents).select("line", "keeper")
    drops = lines.join(repeated, "line").filter("id <> keeper").groupBy("id").agg(F.collect_set("number").alias("numbers"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, dropped = [], [], []
            for text, numbers in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py() or ""
                counts.append(text.count("\n") + 1)
                gone = set(numbers.as_py() or ())
                dropped.append(len(gone))
                kept.append("\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone) if gone else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], ["id", "text", "n_lines", "n_dropped"])

    out = texts.join(drops, "id", "left").mapInArrow(apply, f"id {id_type}, text string, n_lines long, n_dropped long")
    return out.withColumnsRenamed({"id": id_column, "text": text_column})
