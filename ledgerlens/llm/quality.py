"""Score document quality with a kernel ridge model over text statistics.

Random Fourier features turn the statistics into an approximation of a
Gaussian kernel, so the kernel model is a linear one. Its normal equations are
sums over rows: each task adds up its own part, and only the fixed-size sums
reach the driver. Labelled rows that took no part in the fit turn the raw
scores into probabilities by isotonic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import sketches
from ledgerlens.llm.text_arrays import LOWER, NOT_SPACE, blocks, span_hashes, word_spans

STATISTICS = ("words", "word_length", "upper_case", "exclamation", "bars", "digits", "stops", "other_marks", "distinct_words", "line_words", "distinct_lines", "non_ascii")
_CLASSES = {
    "upper_case": range(65, 91),
    "letters": [*range(65, 91), *range(97, 123)],
    "exclamation": b"!",
    "bars": b"|",
    "digits": range(48, 58),
    "stops": b".,",
    "other_marks": b"\"#$%&'()*+-/:;<=>?@[\\]^_`{}~",
    "non_ascii": range(192, 256),
    "newlines": b"\n",
}


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of different hashes in each row."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((row << np.uint64(42)) | (hashes >> np.uint64(22)))
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(42)).astype(np.int64), minlength=len(bounds) - 1)


def text_statistics(block) -> np.ndarray:
    """One row of ``STATISTICS`` for each text: logarithms of sizes, and shares from 0 to 1."""
    data = block.data
    count = {}
    for name, members in _CLASSES.items():
        table = np.zeros(256, dtype=np.int32)
        table[list(members)] = 1
        count[name] = np.diff(np.concatenate([[0], np.cumsum(table[data])])[block.offsets])
    begin, end, first = word_spans(data, block.offsets, NOT_SPACE)
    words, size = np.diff(first), np.maximum(np.diff(block.offsets), 1)
    line = np.zeros(256, dtype=bool)
    line[:] = True
    line[10] = False
    line_begin, line_end, first_line = word_spans(data, block.offsets, line)
    lines, some = np.diff(first_line), np.maximum(words, 1)
    lowered = LOWER[data]
    columns = {
        "words": np.log1p(words),
        "word_length": np.log1p(size / some),
        "upper_case": count["upper_case"] / np.maximum(count["letters"], 1),
        "exclamation": np.minimum(count["exclamation"] / some, 1),
        "bars": np.minimum(count["bars"] / some, 1),
        "digits": count["digits"] / size,
        "stops": np.minimum(count["stops"] / some, 1),
        "other_marks": np.minimum(count["other_marks"] / some, 1),
        "distinct_words": _distinct(span_hashes(lowered, begin, end), first) / some,
        "line_words": np.log1p(words / np.maximum(lines, 1)),
        "distinct_lines": _distinct(span_hashes(lowered, line_begin, line_end), first_line) / np.maximum(lines, 1),
        "non_ascii": count["non_ascii"] / size,
    }
    return np.stack([columns[name] for name in STATISTICS], axis=1).astype(np.float32)


def with_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the text statistics (an array) of every row; a null text is an empty text."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                values = text_statistics(block)
                bounds = pa.array(np.arange(block.rows + 1, dtype=np.int32) * len(STATISTICS))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.ListArray.from_arrays(bounds, pa.array(values.reshape(-1)))], ["id", "statistics"])

    return texts.mapInArrow(measure, f"id {texts.schema['id'].dataType.simpleString()}, statistics array<float>").withColumnRenamed("id", id_column)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), len(STATISTICS))


def isotonic(values: np.ndarray, sums: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means over ordered groups by pooling neighbours that break the order: places and levels."""
    pools: list[list[float]] = []
    for value, total, weight in zip(values, sums, weights, strict=True):
        pools.append([value * weight, total, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


@dataclass
class QualityModel:
    """A ridge model on random Fourier features of standardised statistics, and its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    features: int = 256
    width: float = 3.0
    seed: int = 5
    weights: np.ndarray | None = None
    places: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.5]))
    calibrated: bool = False

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        """Cosine features and a constant."""
        random = np.random.default_rng(self.seed)
        directions = random.normal(0, 1 / self.width, (len(self.mean), self.features))
        shifts = random.uniform(0, 2 * np.pi, self.features)
        points = np.clip((statistics - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(points @ directions + shifts) * np.sqrt(2 / self.features), np.ones((len(points), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.expand(statistics) @ self.weights if self.weights is not None else np.zeros(len(statistics))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.places, self.levels), 0, 1)


def train(labelled: DataFrame, calibration: DataFrame, ridge: float = 1e-3, bins: int = 2000) -> QualityModel:
    """Fit on ``labelled`` and calibrate on ``calibration``: columns statistics and label (0 or 1).

    Rows with a null label are left out. If either table has no others, every
    score is 0.5 and the model is not ``calibrated``.
    """
    labelled, calibration = (x.select("statistics", F.col("label").cast("double").alias("label")).dropna() for x in (labelled, calibration))
    each = [f(F.col("statistics")[k]) for k in range(len(STATISTICS)) for f in (F.avg, F.stddev_pop)]
    moments = np.array([x or 0.0 for x in labelled.agg(*each).first()]).reshape(-1, 2)
    model = QualityModel(moments[:, 0], np.maximum(moments[:, 1], 1e-3))
    size = model.features + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for low in range(0, batch.num_rows, 4096):
                part = batch.slice(low, 4096)
                z = model.expand(_matrix(part.column(0)))
                total += z.T @ np.column_stack([z, np.asarray(part.column(1))])
        yield from sketches.pack(total.reshape(-1))

    sums = sketches.merged(labelled.mapInArrow(add_up, sketches.SCHEMA), size * (size + 1), "float64", np.add).reshape(size, size + 1)
    if not (rows := sums[-1, -2]):
        return model
    model.weights = np.linalg.solve(sums[:, :size] + ridge * rows / size * np.eye(size), sums[:, size])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.clip((model.raw(_matrix(batch.column(0))) + 0.5) / 2 * bins, 0, bins - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column(1)], ["bin", "label"])

    table = calibration.mapInArrow(place, "bin int, label double").groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    if len(table):
        model.places, model.levels = isotonic((table["bin"].to_numpy() + 0.5) * 2 / bins - 0.5, table["good"].to_numpy(), table["n"].to_numpy())
        model.calibrated = True
    return model


def score_quality(statistics: DataFrame, model: QualityModel, id_column: str = "doc_id") -> DataFrame:
    """The id and the probability of label 1 for each row of ``with_statistics``; repeated rows score alike."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(_matrix(batch.column(1))))], ["id", "score"])

    return statistics.select(F.col(id_column).alias("id"), "statistics").mapInArrow(score, f"id {statistics.schema[id_column].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)
