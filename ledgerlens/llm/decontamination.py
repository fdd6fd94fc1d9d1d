"""Find benchmark passages in training texts with a positional inverted index.

The index holds postings of the benchmark's rare words: document, position and
the hashes of the words around it. A benchmark word is looked up in order of
rarity, measured over all training texts: every window of an item contains at
least two looked-up words, so a phrase match shows as two postings whose
positions, less the words' places in the item, agree. Postings that agree are
confirmed word by word from the hashes around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm import sketches
from ledgerlens.llm.text_arrays import LETTER_OR_DIGIT, LOWER, blocks, span_hashes, word_spans
from ledgerlens.session import materialize

COUNTERS = 1 << 20
TERM_BITS = 1 << 24
#: Lists that must agree before a phrase is confirmed.
LISTS = 2


def _words(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words and the index of each row's first word."""
    data = LOWER[block.data]
    begin, end, first = word_spans(data, block.offsets, LETTER_OR_DIGIT)
    return span_hashes(data, begin, end), first


def _around(words: np.ndarray, first: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The window - 1 words on either side of each position; 0 beyond the row."""
    row = np.searchsorted(first, at, side="right") - 1
    steps = np.concatenate([np.arange(1 - window, 0), np.arange(1, window)])
    places = at[:, None] + steps
    inside = (places >= first[row][:, None]) & (places < first[row + 1][:, None])
    return np.where(inside, words[np.clip(places, 0, len(words) - 1)], np.uint64(0))


def _looked_up(rarity: np.ndarray, window: int) -> list[int]:
    """Places in an item such that every window holds its ``LISTS`` rarest words, as far as it has so many."""
    size = min(window, len(rarity))
    return sorted({start + int(k) for start in range(len(rarity) - size + 1) for k in np.lexsort((np.arange(start, start + size), rarity[start : start + size]))[:LISTS]})


def build_index(documents: DataFrame, terms: np.ndarray, id_column: str, text_column: str, window: int) -> DataFrame:
    """One row per document: its id, number of words, and postings of the words whose bit is set in ``terms``."""
    wanted = documents.sparkSession.sparkContext.broadcast(terms)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, first = _words(block)
                place = (words % np.uint64(TERM_BITS)).astype(np.int64)
                at = np.flatnonzero(bits[place >> 3] & np.left_shift(1, place & 7).astype(np.uint8))
                around = _around(words, first, at, window)
                cuts = np.searchsorted(at, first)
                row = np.searchsorted(first, at, side="right") - 1
                width = around.shape[1] * 8
                context = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(np.ascontiguousarray(around).tobytes())]).cast(pa.binary())
                postings = pa.StructArray.from_arrays([pa.array(words[at].view(np.int64)), pa.array((at - first[row]).astype(np.int32)), context], ["term", "position", "around"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), postings)], ["id", "n_words", "postings"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(index, f"id {id_type}, n_words long, postings array<struct<term: long, position: int, around: binary>>")


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = 10, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Word positions where documents repeat a window of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A to Z
    lower-cased. A window is ``window`` consecutive words of an item; an item
    of fewer words is one window; an item or document without words (null or
    empty texts too) matches nothing. Returns two tables:

    - sizes: id and n_words of every document;
    - matches: id, item, start, stop (word positions, stop excluded) and kind.
      Kind ``phrase`` is an exact match. With ``slop`` over 0 there is also
      ``near``: two rare words of an item whose distance differs from the
      item's by 1 to ``slop`` words.

    Repeated rows give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                sketches.count_hashes(counters, _words(block)[0])
        yield from sketches.pack(counters)

    frequency = spark.sparkContext.broadcast(sketches.merged(documents.select(text_column).mapInArrow(count, sketches.SCHEMA), COUNTERS, "uint32", np.add))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                words, first = _words(block)
                rarity = sketches.lookup(frequency.value, words)
                at = np.array([low + k for low, high in zip(first[:-1], first[1:], strict=True) for k in _looked_up(rarity[low:high], window)], dtype=np.int64)
                row = np.searchsorted(first, at, side="right") - 1
                around = _around(words, first, at, window) if len(at) else np.zeros((0, 2 * window - 2), dtype=np.uint64)
                columns = [batch.column(0).take(pa.array(row + block.first)), pa.array(words[at].view(np.int64)), pa.array((at - first[row]).astype(np.int32)), pa.array((first[row + 1] - first[row]).astype(np.int32)), pa.array([x.tobytes() for x in around], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["item", "term", "place", "length", "item_around"])

    item_type = benchmark.schema[item_column].dataType.simpleString()
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    looked_up = materialize(items.mapInArrow(look_up, f"item {item_type}, term long, place int, length int, item_around binary"))
    terms = np.zeros(TERM_BITS // 8, dtype=np.uint8)
    bits = looked_up.select(F.col("term").bitwiseAND(TERM_BITS - 1).cast("int").alias("bit")).groupBy(F.expr("bit div 8").alias("byte"))
    for row in bits.agg(F.bit_or(F.expr("shiftleft(1, bit % 8)")).alias("value")).collect():
        terms[row["byte"]] = row["value"]

    index = materialize(build_index(documents, terms, id_column, text_column, window))
    postings = index.filter("size(postings) > 0").select("id", F.inline("postings")).join(looked_up, "term").withColumn("shift", F.col("position") - F.col("place"))
    lists = F.count("*").over(Window.partitionBy("id", "item", "shift"))
    agreeing = postings.withColumn("lists", lists).filter(F.col("lists") >= F.least(F.lit(LISTS), F.col("length")))
    id_type = index.schema["id"].dataType.simpleString()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The run of equal words around each posting, if it holds a whole window."""
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ours, theirs = (np.frombuffer(b"".join(batch.column(k).to_pylist()), dtype=np.uint64).reshape(n, -1) for k in (4, 5))
            equal = (ours == theirs) & (theirs != 0)
            side = equal.shape[1] // 2
            left = np.cumprod(equal[:, :side][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(equal[:, side:], axis=1).sum(axis=1)
            position, length = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            hit = pa.array(left + right + 1 >= np.minimum(length, window))
            columns = [batch.column(0), batch.column(1), pa.array((position - left).astype(np.int32)), pa.array((position + right + 1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([x.filter(hit) for x in columns], ["id", "item", "start", "stop"])

    matches = agreeing.select("id", "item", "position", "length", "around", "item_around").mapInArrow(confirm, f"id {id_type}, item {item_type}, start int, stop int").withColumn("kind", F.lit("phrase"))
    if slop:
        before = Window.partitionBy("id", "item").orderBy("shift", "place")
        apart = F.col("shift") - F.lag("shift").over(before)
        pairs = postings.select("id", "item", "position", "place", apart.alias("apart"), F.lag("place").over(before).alias("other_place"), F.lag("position").over(before).alias("other"))
        near = pairs.filter(F.col("apart").between(1, slop) & (F.col("place") != F.col("other_place")))
        matches = matches.unionByName(near.select("id", "item", F.least("position", "other").alias("start"), (F.greatest("position", "other") + 1).alias("stop"), F.lit("near").alias("kind")))
    return index.select("id", "n_words"), matches
