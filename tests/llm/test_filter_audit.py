"""The filter audit against running every order of filters one after another."""

from __future__ import annotations

import re
from itertools import permutations

from ledgerlens.llm import filter_audit
from ledgerlens.llm.queries import audit_documents


def failures(rows):
    """The letters that each row fails."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and doc_id > first[text]}
        out.append({letter for letter, failed in fails.items() if failed})
    return out


def brute_force(rows, labels):
    good, toxic = ({doc_id for doc_id, *marks in labels if marks[k] == 1} for k in (0, 1))
    fails, out = failures(rows), []
    for part in {source or "" for _, _, source in rows}:
        own = [(doc_id, failed) for (doc_id, _, source), failed in zip(rows, fails, strict=True) if (source or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                total[letter] += len(gone)
                failing = [x for x in own if letter in x[1]]
                steps.append((part, "".join(order), step, letter, len(left), len(gone), len(failing) - len(gone), sum(x[1] == {letter} for x in failing), sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)))
        out += [(*s, total[s[3]]) for s in steps]
    return sorted(out)


def test_made_rows(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "HOT_TEXTS", 4)
    long = " ".join(f"w{k}" for k in range(60))
    texts = [None, "", long, long + " #", long.upper(), "same word " * 40, "same word| " * 40, "Few", "é" * 30, long, long, long, " ".join(f"w{k}" for k in range(60_000)), "\n"]
    rows = [(k * 7 % 31, text, [None, "", "a", "b'c"][k % 4]) for k, text in enumerate(texts * 2)]
    rows += [(None, long, "a"), (None, "Few", "a"), (3, "twice", "a"), (3, "twice", "a"), (91, " ".join(f"v{k}" for k in range(60)), "clean only")]
    labels = [(k, k % 2 if k % 5 else None, int(k % 3 == 0)) for k in range(0, 31, 2)] + [(4, 1, 1)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, row int, total int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(tuple(r) for r in audit_documents(table, marks).collect()) == brute_force(rows, labels)
    assert sorted(tuple(r) for r in audit_documents(table, marks.limit(0)).collect()) == brute_force(rows, [])
    assert audit_documents(table.limit(0), marks).count() == 0


def test_tables(spark, odd):
    table, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels"))
    rows = [(r.doc_id, r.text, r.source) for r in table.collect()]
    found = sorted(tuple(r) for r in audit_documents(table, labels).collect())
    assert found == brute_force(rows, [(r.doc_id, r.quality, r.toxic) for r in labels.collect()])
    assert any(r[5] for r in found)
