"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import spelling


def edits(word, letters):
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}


def one_apart(a, b):
    """For words too long to list their edits."""
    start, end = (len(os.path.commonprefix(pair)) for pair in ((a, b), (a[::-1], b[::-1])))
    return a != b and abs(len(a) - len(b)) <= 1 and min(start + end, len(a), len(b)) >= max(len(a), len(b)) - 1


def brute_force(words, shortest=7, least=2, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= least and len(w) >= shortest}
    letters = {c for w in counts for c in w}
    near = {w: (edits(w, letters) & counts.keys()) - {w} if len(w) < 40 else {x for x in counts if one_apart(w, x)} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[w]:
            form[w] = best
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return sorted(out, key=str)


def made_words():
    pick = random.Random(5)
    words = []
    for base in ["".join(pick.choices("abé", k=7)) for _ in range(40)] + ["letterbox", "LETTERBOX"]:
        words += [base] * pick.choice([2, 30, 400])
        for _ in range(4):
            k = pick.randrange(len(base))
            words += [base[:k] + pick.choice(["", "a", "bb", "\U0001f600"]) + base[k + 1 :]] * pick.choice([1, 2, 3])
    chain = ["chainedword", "chainedwor", "chainedwo", "chainedw"]
    words += [w for k, w in enumerate(chain) for _ in range(2 * 10 ** (3 - k))]
    return words + [None, "", "short", "x" * 50_000, "x" * 50_000, "x" * 49_999] + ["y" * 9_000, "y" * 9_001] * 2 + ["onlyonce"]


@pytest.mark.parametrize("branch_words", [50_000, 10, 2])
def test_made_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (branch_words,))
    words = made_words()
    table = spark.createDataFrame([(w, 1, 2) for w in words], "word string, n int, path int")
    found = spelling.group_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(words)
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_short_words(spark):
    words = ["a", "ab", "b", "abc", "cab", "bc"] * 2 + ["a"] * 40
    found = spelling.group_variants(spark.createDataFrame([(w,) for w in words], "word string"), shortest=1)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(words, shortest=1)


def test_tables(spark, odd):
    runs = spelling.letter_runs(spark.read.parquet(f"{odd}/documents.parquet"), shortest=5).cache()
    words = [r.word for r in runs.collect()]
    assert not runs.filter(F.col("word").rlike("[^a-zÀ-ÿ]") | (F.length("word") < 5)).count()
    found = sorted(map(tuple, spelling.group_variants(runs, shortest=5, ratio=3).collect()), key=str)
    assert found == brute_force(words, 5, 2, 3)
    assert any(r[1] for r in found)


def test_letter_runs(spark):
    # Made up for the test.
    rows = [(1, "Straße naïve-Word ÀÉ ab1cdefgh ×÷ xābcd"), (2, None), (3, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(table, shortest=4).collect()] == ["straße", "naïve", "word", "cdefgh"]
