"""Shared lines against a brute-force count over all documents."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerlens.llm.line_dedup import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_chars=40, min_documents=5):
    holders = defaultdict(list)
    keys = [[line.strip(SPACE).translate(LOWER) for line in (text or "").split("\n")] for _, text in rows]
    for (doc_id, _), own in zip(rows, keys, strict=True):
        for key in set(own):
            if doc_id is not None and len(key) >= min_chars:
                holders[key].append(doc_id)
    out = []
    for (doc_id, text), own in zip(rows, keys, strict=True):
        kept = [x for x, key in zip((text or "").split("\n"), own, strict=True) if doc_id is None or len(holders[key]) < min_documents or max(holders[key]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(own), len(own) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("filter_bits", [1 << 22, 64])
def test_made_rows(spark, filter_bits):
    shared, accents = "A Line that Five documents share, all in all", "é" * 40
    rows = [(k, f"own {k}\n {shared.upper() if k % 2 else shared}\t\n{shared}") for k in range(5)]
    rows += [(10 + k, f"{accents}\nx") for k in range(5)] + [(20 + k, "é" * 39) for k in range(6)]
    rows += [(30, None), (31, ""), (32, "\n\n"), (33, "word " * 50_000), (None, shared), (34, "\x00|" + shared)]
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, line string, number int")
    found = drop_repeated_lines(table, filter_bits=filter_bits).collect()
    assert sorted((tuple(r) for r in found), key=str) == brute_force(rows)
    assert drop_repeated_lines(table.limit(0)).count() == 0


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    found = sorted((tuple(r) for r in drop_repeated_lines(table, min_chars=20, min_documents=2).collect()), key=str)
    assert found == brute_force([tuple(r) for r in table.collect()], 20, 2)
    assert sum(r[3] for r in found) > 0
