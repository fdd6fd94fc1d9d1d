"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

Record layout, integers little-endian:

    8 bytes  length of the payload
    4 bytes  masked CRC-32 of the length
    payload  8 bytes document id, 1 byte width of an id (2 or 4), then the ids
    4 bytes  masked CRC-32 of the payload

A byte 10 follows each record. Files are written through Spark's committer, so a task that runs twice leaves
one copy, and any file system that Spark writes to will do. Documents stand in
ascending id order within a file and across files in name order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import blocks, span_hashes

BLOCK_BYTES = 1 << 21
MOST_CACHED = 1_500_000
_SPACE = 32
#: Bytes that can follow a space and surely start a character that is not white space.
_STARTS = np.zeros(256, dtype=bool)
_STARTS[33:127] = _STARTS[0xC3:0xE0] = _STARTS[0xE4:0xF5] = True


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of data that holds checksums stays sound."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record."""
    payload = struct.pack("<qB", doc_id, ids.dtype.itemsize) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def records(data: bytes | memoryview) -> Iterator[tuple[int, int, np.ndarray]]:
    """Offset, document id and ids of each record; a wrong checksum raises an error."""
    at = 0
    while at < len(data):
        length, crc = struct.unpack_from("<QI", data, at)
        payload = data[at + 12 : at + 12 + length]
        if masked_crc(data[at : at + 8]) != crc or len(payload) != length or struct.unpack_from("<I", data, at + 12 + length)[0] != masked_crc(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", payload)
        yield at, doc_id, np.frombuffer(payload, dtype=f"<u{width}", offset=9)
        at += length + 17


class PieceEncoder:
    """Encode many texts with a byte-level BPE tokenizer, each distinct piece once.

    Such a tokenizer splits before a space that a visible character follows,
    so the ids of a text are those of its pieces between such spaces. Ids of
    pieces seen before are kept, up to a fixed number of pieces.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.alphabet = {b: chr(b) for b in visible} | {b: chr(256 + k) for k, b in enumerate(hidden)}
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.start = self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=self.dtype)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        """Words of letters only are one BPE unit each and skip the tokenizer's splitting."""
        out: list[list[int] | None] = []
        rest: list[int] = []
        for k, piece in enumerate(pieces):
            word = piece.rstrip(".,!?;:|")
            if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
                units = (word, piece[len(word) :]) if len(word) < len(piece) else (word,)
                out.append([x.id for unit in units for x in self.tokenizer.model.tokenize(unit.encode().decode("latin-1").translate(self.alphabet))])
            else:
                out.append(None)
                rest.append(k)
        for k, encoding in zip(rest, self.tokenizer.encode_batch([pieces[k] for k in rest], add_special_tokens=False), strict=True):
            out[k] = encoding.ids
        return out

    def encode(self, block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, one after another, and the row bounds."""
        data = block.data
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[:-2] = (data[:-1] == _SPACE) & _STARTS[data[1:]] if len(data) > 1 else False
        cut[block.offsets] = True
        edges = np.flatnonzero(cut)
        begin, end = edges[:-1], edges[1:]
        hashes = span_hashes(data, begin, end)
        keys, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_CACHED:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        known[place < len(self.keys)] = self.keys[place[place < len(self.keys)]] == keys[place < len(self.keys)]
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        encoded = self._encode([raw[begin[k] : end[k]].decode() for k in first[new].tolist()])
        length = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        start = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter((x for own in encoded for x in own), dtype=self.dtype, count=int(length.sum()))])
        self.start, self.length, self.keys = (np.insert(old, place[new], x) for old, x in ((self.start, start), (self.length, length), (self.keys, keys[new])))
        at = np.searchsorted(self.keys, keys)[piece]
        counts = self.length[at]
        total = np.concatenate([[0], np.cumsum(counts)])
        source = np.repeat(self.start[at] - total[:-1], counts) + np.arange(total[-1])
        return self.ids[source], total[np.searchsorted(begin, block.offsets)]


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder a worker process, so that tasks share what it has seen."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(tokenizer_json)
    return _ENCODERS[key]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole texts and write a record for each row into a new folder, in ascending id order.

    ``tokenizer_file`` is a byte-level BPE tokenizer of the tokenizers library,
    read on the driver; ``end_id`` ends each document. A null or empty text
    gives a record with the end id only. Repeated rows give repeated records;
    rows with a null id are written first, with id -1. Other columns are
    ignored. An existing folder raises an error.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        model = documents.sparkSession.sparkContext.broadcast(source.read())
    texts = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        last = np.array([end_id], dtype=encoder.dtype)
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK_BYTES):
                ids, bounds = encoder.encode(block)
                names = batch.column(0).slice(block.first, block.rows).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([frame(name, np.concatenate([ids[a:b], last])) for name, a, b in zip(names, bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["record"])

    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.option("compression", "none").option("lineSep", "\n").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder: file, offset, doc_id and ids."""
    return _scan(spark, folder, "ids array<long>", lambda ids: pa.array([x.tolist() for x in ids], pa.list_(pa.int64())))


def offset_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record starts, checked while reading: file, offset, doc_id, before, n_tokens and ids_crc32.

    ``before`` is the number of ids in the file's earlier records;
    ``ids_crc32`` is the checksum of the ids as unsigned 32-bit integers.
    """
    rows = _scan(spark, folder, "size struct<n_tokens: long, ids_crc32: long>", lambda ids: pa.array([{"n_tokens": len(x), "ids_crc32": zlib.crc32(x.astype("<u4").tobytes())} for x in ids], pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])))
    return rows.select("file", "offset", "doc_id", "before", "size.*")


def _scan(spark: SparkSession, folder: str, column: str, convert) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = list(records(memoryview(content.as_buffer())))
                counts = np.cumsum([0, *(len(ids) for _, _, ids in found)])
                for low in range(0, len(found), 1000):
                    part = found[low : low + 1000]
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(part), pa.string()), pa.array([x[0] for x in part], pa.int64()), pa.array([x[1] for x in part], pa.int64()), pa.array(counts[low : low + len(part)], pa.int64()), convert([x[2] for x in part])], ["file", "offset", "doc_id", "before", column.split()[0]])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    name = F.element_at(F.split("path", "/"), -1).alias("file")
    return files.select(name, "content").mapInArrow(parse, f"file string, offset long, doc_id long, before long, {column}")


def with_starts(index: DataFrame) -> DataFrame:
    """Turn positions within files into positions over all files: ``before`` becomes ``start``."""
    number = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    ahead = F.sum("total").over(Window.orderBy(number, "file").rowsBetween(Window.unboundedPreceding, -1))
    ahead = files.select("file", F.coalesce(ahead, F.lit(0)).alias("ahead"))
    return index.join(ahead, "file").withColumn("start", F.col("ahead") + F.col("before")).drop("ahead", "before")
