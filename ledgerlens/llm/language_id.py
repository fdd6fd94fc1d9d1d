"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts of up to two bytes, with counts from
all labelled texts. A byte that a context has not seen costs the context's
escape probability and is then looked up in the shorter context, down to a
uniform guess over all bytes. The counts are frozen, so the code length of
every three-byte sequence is a constant; a text's code length in a language is
the sum of those constants, and the shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import LOWER, blocks

UNKNOWN = "und"
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[97:123] = True


def _trigrams(block) -> tuple[np.ndarray, np.ndarray]:
    """For every byte its code with the two before it in the row (0 before the start), and the lower-cased bytes."""
    data = LOWER[block.data]
    wide = data.astype(np.int32)
    one, two = np.zeros_like(wide), np.zeros_like(wide)
    one[1:], two[2:] = wide[:-1], wide[:-2]
    starts = block.offsets[:-1][np.diff(block.offsets) > 0]
    one[starts] = two[starts] = 0
    second = block.offsets[:-1][np.diff(block.offsets) > 1] + 1
    two[second] = 0
    return (two << 16) | (one << 8) | wide, data


def count_contexts(texts: DataFrame) -> DataFrame:
    """Occurrences of each three-byte sequence per language, over columns (language, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for block in blocks(batch.column(1)):
                codes, _ = _trigrams(block)
                of_row = names[block.first : block.first + block.rows]
                for name in set(of_row):
                    values, counts = np.unique(codes[np.repeat(of_row == name, np.diff(block.offsets))], return_counts=True)
                    if name in kept:
                        values, inverse = np.unique(np.concatenate([kept[name][0], values]), return_inverse=True)
                        counts = np.bincount(inverse, weights=np.concatenate([kept[name][1], counts])).astype(np.int64)
                    kept[name] = values, counts
        for name, (values, counts) in kept.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(values), pa.string()), pa.array(values, pa.int32()), pa.array(counts, pa.int64())], ["language", "code", "n"])

    return texts.mapInArrow(count, "language string, code int, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))


class ByteTrees:
    """Frozen code lengths, in bits, of every byte after every two-byte context, per language.

    Bytes that no language has seen behave alike and share symbol 0, so the
    table has (bytes seen + 1)**3 entries a language.
    """

    def __init__(self, languages: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> None:
        self.languages = languages
        seen = sorted({0} | {int(b) for codes, _ in counts.values() for b in np.unique(codes & 255)})
        self.symbol = np.zeros(256, dtype=np.int32)
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        size = self.size = len(seen) + 1
        self.bits = np.empty((size**3, len(languages)), dtype=np.float32)
        for k, name in enumerate(languages):
            codes, n = counts[name]
            tree = np.zeros((size, size, size))
            tree[self.symbol[codes >> 16], self.symbol[codes >> 8 & 255], self.symbol[codes & 255]] = n
            chance = np.full((1, size), 1 / 256)
            for level in (tree.sum(axis=(0, 1))[None, :], tree.sum(axis=0), tree.reshape(-1, size)):
                shorter = np.tile(chance, (len(level) // len(chance), 1))
                total, distinct = level.sum(axis=1, keepdims=True), (level > 0).sum(axis=1, keepdims=True)
                chance = np.where(level > 0, level, np.where(total > 0, distinct, 1) * shorter) / np.maximum(total + distinct, 1)
            self.bits[:, k] = -np.log2(chance).reshape(-1)

    def code_lengths(self, block) -> tuple[np.ndarray, np.ndarray]:
        """Bits per row and language, and the lower-cased bytes."""
        codes, data = _trigrams(block)
        index = (self.symbol[codes >> 16] * self.size + self.symbol[codes >> 8 & 255]) * self.size + self.symbol[codes & 255]
        out = np.zeros((block.rows, len(self.languages)))
        filled = np.diff(block.offsets) > 0
        if filled.any():
            out[filled] = np.add.reduceat(self.bits[index], block.offsets[:-1][filled], axis=0, dtype=np.float64)
        return out, data


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> ByteTrees:
    """Count contexts over all labelled rows; rows with a null language or text are left out.

    What reaches the driver is bounded by the languages times the three-byte sequences that occur.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    table = count_contexts(rows).toPandas()
    groups = {name: (part["code"].to_numpy(), part["n"].to_numpy()) for name, part in table.groupby("language")}
    return ByteTrees(sorted(groups), groups)


def identify_language(documents: DataFrame, trees: ByteTrees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language with the shortest code for each whole text.

    Returns id, language and score, the language's share of the probability
    if all are equally likely beforehand. A null text, a text without any
    letter, and every text when nothing was learned, is ``und`` with score 0.
    Equal code lengths go to the first language by name. Repeated rows are
    scored alike; other columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(trees)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for block in blocks(batch.column(1)):
                bits, data = own.code_lengths(block) if own.languages else (np.zeros((block.rows, 1)), LOWER[block.data])
                letters = np.concatenate([[0], np.cumsum(_ASCII_LETTER[data], dtype=np.int64)])[block.offsets]
                lettered = np.diff(letters) > 0
                for k in np.flatnonzero(~lettered & (np.diff(block.offsets) > 0)):
                    lettered[k] = any(map(str.isalpha, block.data[block.offsets[k] : block.offsets[k + 1]].tobytes().decode("utf-8", "replace")))
                lettered &= bool(own.languages)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()), pa.array(np.where(lettered, share, 0.0))], ["id", "language", "score"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {id_type}, language string, score double").withColumnRenamed("id", id_column)
