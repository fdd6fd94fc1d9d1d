"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from ledgerlens.llm import near_duplicates
from ledgerlens.llm.near_duplicates import near_duplicate_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    sets = {}
    for k, (_, text) in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    names = {}
    for k, (doc_id, _) in enumerate(rows):
        names.setdefault(find(k), []).append(doc_id)
    return sorted((doc_id, len(sets[k]), min(names[find(k)])) for k, (doc_id, _) in enumerate(rows))


def made_rows():
    pick = random.Random(3)
    vocabulary = [f"w{k}" for k in range(500)]
    passage = pick.choices(vocabulary, k=60)
    rows = []
    for family in range(12):
        base = pick.choices(vocabulary, k=pick.choice([3, 8, 40, 150]))
        for _ in range(pick.choice([1, 2, 30])):
            words = list(base)
            for _ in range(pick.randint(0, max(1, len(words) // 40))):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            rows.append(" ".join(words))
    rows += [" ".join(passage + pick.choices(vocabulary, k=pick.randint(0, 30))) for _ in range(60)]
    rows += [None, "", " \n", "one", "ONE", "one two three four", "five " * 50_000, "five " * 50_001]
    pick.shuffle(rows)
    return [(k * 3, text) for k, text in enumerate(rows)]


@pytest.mark.parametrize(("few_classes", "block_shingles"), [(0, 3_000), (4, 2_000_000), (1 << 30, 1)])
def test_made_rows(spark, monkeypatch, few_classes, block_shingles):
    monkeypatch.setattr(near_duplicates, "FEW_CLASSES", few_classes)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    rows = made_rows()
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, key int, component int")
    assert sorted(tuple(r) for r in near_duplicate_groups(table).collect()) == brute_force(rows)
    assert near_duplicate_groups(table.limit(0)).count() == 0


def test_rows_without_id_and_with_shared_ids(spark):
    words = [f"w{k}" for k in range(60)]
    near = " ".join([*words[:-1], "other"])
    rows = [(None, " ".join(words)), (None, near), (4, near + " end"), (7, "something else entirely here now"), (7, " ".join(["start", *words])), (9, "alone " + " ".join(words[:9]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found) == [(1, 7), (6, 9), (56, 4), (56, 4), (57, 4), (57, 4)]
    lonely = near_duplicate_groups(spark.createDataFrame(rows[:2], "doc_id long, text string")).collect()
    assert [r.component_id for r in lonely] == [None, None]


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").limit(400)
    found = sorted(tuple(r) for r in near_duplicate_groups(table).collect())
    assert found == brute_force([tuple(r) for r in table.collect()])
    assert any(r[0] != r[2] for r in found)
