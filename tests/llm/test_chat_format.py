"""Conversations survive rendering and parsing; all turns here are made up for the test."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.chat_format import escape, parse, render, unescape
from ledgerlens.llm.queries import conversation_digests

PIECES = st.lists(st.sampled_from(["</s>", "<s>", "[INST]", " [/INST]", "[/INST]", "<|end|>", '<|"user"|>', "\\", "\\\\", " ", "a", "\n", "é"]), max_size=8).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", 'a"|>\\']), PIECES), max_size=5))
def test_round_trip(turns):
    rendered = render(turns)
    assert [(role, unescape(rendered[a:b])) for role, a, b in parse(rendered)] == turns


@given(PIECES)
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text


def test_plain_text_is_not_escaped():
    assert render([("user", "a\\b"), ("assistant", "c")]) == "[INST] a\\b [/INST]<s>c</s>"


def expected(rows):
    out = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        own = out.setdefault(conv_id, [0, "", ""])
        own[0] += 1
        own[1] += f"{role or ''}\n{text or ''}\n"
        own[2] += (text or "") if role == "assistant" else ""
    return sorted((k, n, hashlib.sha256(a.encode()).hexdigest(), len(b), hashlib.sha256(b.encode()).hexdigest()) for k, (n, a, b) in out.items())


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    added = spark.createDataFrame([(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (-2, None, None, None), (-2, 1, "assistant", "long " * 100_000)], table.schema)
    table = table.union(added)
    assert sorted(tuple(r)[:5] for r in conversation_digests(table).collect()) == expected([tuple(r) for r in table.collect()])
    assert conversation_digests(table.limit(0)).count() == 0
