"""Quality scores and languages: accuracy on held-out documents, odd rows, and parts against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_id, quality
from ledgerlens.llm.queries import held_out, score_documents
from ledgerlens.llm.text_arrays import blocks

ODD_TEXTS = [None, "", " ", "12 34 !", "é", "word " * 60_000, "\x00"]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


def test_quality_separates_held_out_documents(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = score_documents(documents, labels).join(labels, "doc_id").filter("held_out").collect()
    good, bad = [r.score for r in rows if r.quality], [r.score for r in rows if not r.quality]
    assert np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]) > 0.95
    assert np.mean([r.predicted for r in rows if r.quality]) > 0.95


def test_quality_of_odd_rows(spark):
    table = spark.createDataFrame([(k, text, 1) for k, text in enumerate(ODD_TEXTS)], "doc_id long, text string, statistics int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(7)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_documents(table, labels).collect())
    assert {(r.score, r.predicted, r.calibrated) for r in score_documents(table, labels.limit(0)).collect()} == {(0.5, 0, False)}
    assert score_documents(table.limit(0), labels).count() == 0


def test_isotonic_pools_neighbours():
    places, levels = quality.isotonic(np.arange(4.0), np.array([0.0, 2, 1, 4]), np.array([2.0, 2, 2, 4]))
    assert places.tolist() == [0, 1.5, 3] and levels.tolist() == [0, 0.75, 1]


def test_languages_of_held_out_documents(documents):
    trees = language_id.train(documents.filter(~held_out(documents.doc_id)))
    rows = language_id.identify_language(documents, trees).join(documents.select("doc_id", "lang"), "doc_id").filter(held_out(F.col("doc_id"))).filter("lang IS NOT NULL AND language <> 'und'").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.97


def test_languages_of_odd_rows(spark):
    table = spark.createDataFrame([(k, text, "aa" if k % 2 else "bb", 1) for k, text in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string, language int")
    found = {r.doc_id: r for r in language_id.identify_language(table, language_id.train(table)).collect()}
    assert [found[k].language == "und" for k in range(7)] == [True, True, True, True, False, False, True]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.language for r in language_id.identify_language(table, language_id.train(table.limit(0))).collect()} == {"und"}


def test_number_signs_are_no_letters(spark):
    table = spark.createDataFrame([(0, "\u00b2 \u00bd \u2167 7 _"), (1, "\u00e9"), (2, "\u4e2d")], "doc_id long, text string")
    trees = language_id.train(spark.createDataFrame([("some text", "aa")], "text string, lang string"))
    assert {r.doc_id: r.language for r in language_id.identify_language(table, trees).collect()} == {0: "und", 1: "aa", 2: "aa"}


def test_code_length_of_context_trees():
    """The table's sums equal a code length computed byte by byte from the context tree."""
    learned, text = b"abracadabra abba", b"abrac xylo"
    counts = [defaultdict(lambda: defaultdict(int)) for _ in range(3)]
    padded = b"\0\0" + learned
    codes = defaultdict(int)
    for k in range(2, len(padded)):
        codes[padded[k - 2] << 16 | padded[k - 1] << 8 | padded[k]] += 1
        for order in range(3):
            counts[order][padded[k - order : k]][padded[k]] += 1

    def chance(context, byte):
        seen = counts[len(context)].get(context, {})
        shorter = chance(context[1:], byte) if context else 1 / 256
        if not seen:
            return shorter
        return (seen[byte] if byte in seen else len(seen) * shorter) / (sum(seen.values()) + len(seen))

    start = b"\0\0" + text
    bits = -sum(math.log2(chance(start[k - 2 : k], start[k])) for k in range(2, len(start)))
    trees = language_id.ByteTrees(["x"], {"x": (np.array(list(codes)), np.array(list(codes.values())))})
    block = next(blocks(pa.array([text.decode()])))
    assert trees.code_lengths(block)[0][0, 0] == pytest.approx(bits, rel=1e-5)
