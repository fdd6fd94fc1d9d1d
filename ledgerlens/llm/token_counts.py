"""Token counts of whole texts without encoding every word again.

Texts are cut into pieces of whole pre-tokens, and a text's count is the sum of
its pieces' counts. Nearly all pieces of a corpus are few distinct ones. One
pass over all texts finds these and puts their counts into a hash table of
fixed size, which every worker gets. A second pass looks the pieces up there;
what is missing is encoded once a worker and kept in a cache of the same form.
Pieces never leave the task that read them.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import sketches
from ledgerlens.llm.text_arrays import NOT_SPACE, Block, blocks, span_hashes, word_spans

#: Slots of the table of frequent pieces, 16 bytes each.
FREQUENT_SLOTS = 1 << 18
#: Slots of a worker's cache for all other pieces.
CACHE_SLOTS = 1 << 20
#: A piece enters the table if a few megabytes of text hold it this often.
FREQUENT = 4
#: Longer pieces are encoded each time; their counts need not fit into a slot.
LONGEST = 64

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
#: Signs that end a pre-token of ASCII letters and belong to no contraction or special token.
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[np.frombuffer(b'.,;:!?)"', dtype=np.uint8)] = True


class CountTable:
    """Token counts by piece hash, one piece a slot: pairs of hash and ``weight << 16 | count``."""

    def __init__(self, slots: int, cells: np.ndarray | None = None) -> None:
        self.cells = np.zeros(2 * slots, dtype=np.uint64) if cells is None else cells
        self.hashes, self.values = self.cells[::2], self.cells[1::2]

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The counts, or -1 where a piece is not in the table."""
        slot = self._slot(hashes)
        return np.where(self.hashes[slot] == hashes, (self.values[slot] & np.uint64(0xFFFF)).astype(np.int64), -1)

    def put(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Store counts; a new piece replaces the one in its slot, and of several new ones the last stays."""
        slot = self._slot(hashes)
        self.hashes[slot], self.values[slot] = hashes, counts.astype(np.uint64)


def heavier(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Merge two tables' cells: equal pieces add their weights, of others the heavier stays with the difference."""
    a, b = one.reshape(-1, 2), two.reshape(-1, 2)
    count = np.uint64(0xFFFF)
    weights = a[:, 1] >> np.uint64(16), b[:, 1] >> np.uint64(16)
    same = a[:, 0] == b[:, 0]
    first = weights[0] >= weights[1]
    weight = np.where(same, weights[0] + weights[1], np.where(first, weights[0] - weights[1], weights[1] - weights[0]))
    out = np.where(first[:, None], a, b)
    out[:, 1] = weight << np.uint64(16) | out[:, 1] & count
    return out.reshape(-1)


def pieces(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every piece, and the rows' bounds among them.

    Pieces end at white space of ASCII and between a letter and a closing sign;
    no pre-token and no special token goes across either.
    """
    data = block.data
    inner = np.flatnonzero(_LETTER[data[:-1]] & _CLOSING[data[1:]]) + 1 if len(data) else np.zeros(0, dtype=np.int64)
    begin, end, _ = word_spans(data, np.concatenate([block.offsets, inner]), NOT_SPACE)
    return begin, end, np.searchsorted(begin, block.offsets)


class PieceCounter:
    """Counts of single pieces: the table of frequent ones, then this worker's cache, then the tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = CountTable(CACHE_SLOTS)

    def encode(self, data: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, found), dtype=np.int64, count=len(found))

    def count(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray, frequent: CountTable | None = None) -> np.ndarray:
        """The token count of each piece."""
        out = frequent.find(hashes) if frequent else np.full(len(hashes), -1)
        missing = np.flatnonzero(out < 0)
        out[missing] = self.cache.find(hashes[missing])
        missing = missing[out[missing] < 0]
        if len(missing):
            _, first, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            encoded = self.encode(data.tobytes(), begin[new], end[new])
            short = end[new] - begin[new] <= LONGEST
            self.cache.put(hashes[new[short]], encoded[short])
            out[missing] = encoded[same]
        return out


_COUNTERS: dict[str, PieceCounter] = {}


def _counter(run: str, tokenizer_json: str) -> PieceCounter:
    """One counter a worker process for each run; the next run starts with an empty cache."""
    if run not in _COUNTERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _COUNTERS.clear()
        _COUNTERS[run] = PieceCounter(tokenizer_json)
    return _COUNTERS[run]


def count_tokens(documents: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is a file of the tokenizers library, read on the driver,
    whose tokenizer drops white space; another one raises an error. Special
    strings inside a text count as the library counts them; nothing is added,
    cut off or padded.

    Returns id, n_bytes (UTF-8), n_tokens and over_limit for every row, repeated
    rows and rows without an id included. A null or empty text has neither
    bytes nor tokens. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        tokenizer_json = source.read()
    if len(PieceCounter(tokenizer_json).tokenizer.encode(" \n\t ", add_special_tokens=False)):
        raise ValueError("the tokenizer keeps white space, so texts cannot be counted piece by piece")
    spark = documents.sparkSession
    model, run = spark.sparkContext.broadcast(tokenizer_json), uuid.uuid4().hex
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, table = _counter(run, model.value), CountTable(FREQUENT_SLOTS)
        for batch in batches:
            for block in blocks(batch.column(0)):
                begin, end, _ = pieces(block)
                hashes, first, times = np.unique(span_hashes(block.data, begin, end), return_index=True, return_counts=True)
                often = (times >= FREQUENT) & (end[first] - begin[first] <= LONGEST)
                hashes, first, times = hashes[often], first[often], times[often]
                own = CountTable(FREQUENT_SLOTS)
                order = np.argsort(times, kind="stable")
                own.put(hashes[order], (times.astype(np.int64) << 16 | counter.count(block.data, begin[first], end[first], hashes))[order])
                table.cells[:] = heavier(table.cells, own.cells)
        yield from sketches.pack(table.cells)

    cells = sketches.merged(texts.select("text").mapInArrow(gather, sketches.SCHEMA), 2 * FREQUENT_SLOTS, "uint64", heavier)
    shared = spark.sparkContext.broadcast(cells)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, frequent = _counter(run, model.value), CountTable(FREQUENT_SLOTS, shared.value)
        for batch in batches:
            for block in blocks(batch.column(1)):
                begin, end, bounds = pieces(block)
                counts = counter.count(block.data, begin, end, span_hashes(block.data, begin, end), frequent)
                total = np.concatenate([[0], np.cumsum(counts)])
                columns = [batch.column(0).slice(block.first, block.rows), pa.array(np.diff(block.offsets), pa.int64()), pa.array(np.diff(total[bounds]), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    counted = texts.mapInArrow(measure, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
