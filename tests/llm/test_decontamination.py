"""Benchmark passages against a direct search of every window."""

from __future__ import annotations

import hashlib
import re

from ledgerlens.llm.decontamination import find_passages
from ledgerlens.llm.queries import summarise_overlap

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(documents, benchmark, size=10):
    windows = {}
    for item, text in benchmark:
        own = words(text)
        for k in range(max(1, len(own) - size + 1) if own else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in documents:
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if found := windows.get(tuple(own[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        out.append((doc_id, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    return sorted(out)


def test_made_rows(spark):
    long = " ".join(f"w{k}" for k in range(30))
    items = [(1, long), (2, "the The THE"), (3, "of"), (4, None), (5, " ,. "), (10, long + " end"), (6, "é ö " * 6)]
    documents = [(1, long), (2, "x " + " ".join(f"W{k}" for k in range(5, 15)) + "! y"), (3, " ".join(f"w{k}" for k in range(9))), (4, "a the the the the b"), (5, None), (6, ""), (7, "of-of of"), (8, "é-ö " * 4 + "é é" + " é ö" * 9), (9, ("of x " * 20_000))]
    a = spark.createDataFrame([(*r, 1) for r in documents], "doc_id long, text string, term int")
    b = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, position int")
    assert sorted(tuple(r) for r in summarise_overlap(*find_passages(a, b)).collect()) == brute_force(documents, items)
    assert summarise_overlap(*find_passages(a.limit(0), b)).count() == 0
    assert not any(r.contaminated for r in summarise_overlap(*find_passages(a, b.limit(0))).collect())


def test_near_matches(spark):
    text = " ".join(f"w{k}" for k in range(12))
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    documents = spark.createDataFrame([(1, text.replace("w1 ", "w1 other ")), (2, "nothing here")], "doc_id long, text string")
    matches = find_passages(documents, items, slop=2)[1].filter("kind = 'near'")
    assert {r.id for r in matches.collect()} == {1}


def test_tables(spark, odd):
    a, b = (spark.read.parquet(f"{odd}/{x}.parquet") for x in ("documents", "benchmark"))
    found = sorted(tuple(r) for r in summarise_overlap(*find_passages(a, b)).collect())
    assert found == brute_force([(r.doc_id, r.text) for r in a.collect()], [(r.item_id, r.text) for r in b.collect()])
    assert sum(r[5] for r in found) > 0
