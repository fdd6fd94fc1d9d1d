"""Token counts against encoding each whole text by itself."""

from __future__ import annotations

import os

import numpy as np
import pytest

from ledgerlens.llm import token_counts
from ledgerlens.llm.token_counts import CountTable, count_tokens, heavier

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " ", " \n\t\x0b ", "one", "One ONE one", "it's we'll x'sb don't!'s 'tis", "word,'s a.b, (c) \"d\"!", "a.́b é Å ≮", "1,234.5 a12b ² ½ Ⅷ",
    "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|startoftext|", "x\x85y\xa0z　w v\x1cu", "ΣΑΣ İI ß 漢字 \U0001f600 \x00", "word, " * 40_000, "x" * 100_000, "a!b?c;d:e)f",
]


def expected(rows, limit=2048):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    sizes = [(doc_id, len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids)) for doc_id, text in rows]
    return sorted((*size, size[2] > limit) for size in sizes)


def found(table, **options):
    return sorted(tuple(r) for r in count_tokens(table, FILE, **options).collect())


def test_made_rows(spark):
    rows = [(k, text) for k, text in enumerate(ODD_TEXTS)] + [(3, "twice the id"), (3, "twice the id")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_tokens int").repartition(3)
    assert found(table) == expected(rows)
    assert found(table, limit=5) == expected(rows, 5)
    assert count_tokens(table.limit(0), FILE).count() == 0
    assert [r.n_tokens for r in count_tokens(spark.createDataFrame([(None, "no id")], "doc_id long, text string"), FILE).collect()] == [2]


def test_small_tables_give_the_same_counts(spark, odd, monkeypatch):
    monkeypatch.setattr(token_counts, "FREQUENT_SLOTS", 64)
    monkeypatch.setattr(token_counts, "CACHE_SLOTS", 16)
    table = spark.read.parquet(f"{odd}/documents.parquet").repartition(5)
    assert found(table) == expected([(r.doc_id, r.text) for r in table.collect()])


def test_merged_tables_keep_the_heavier_piece():
    one, two = CountTable(4), CountTable(4)
    one.put(np.array([4, 5], dtype=np.uint64), np.array([9 << 16 | 1, 2 << 16 | 2]))
    two.put(np.array([8, 5], dtype=np.uint64), np.array([4 << 16 | 7, 3 << 16 | 2]))
    both = CountTable(4, heavier(one.cells, two.cells))
    assert both.find(np.array([4, 8, 5, 1], dtype=np.uint64)).tolist() == [1, -1, 2, -1]
    assert (both.values[:2] >> np.uint64(16)).tolist() == [5, 5]


def test_tokenizer_that_keeps_white_space_is_refused(spark):
    with pytest.raises(ValueError, match="white space"):
        count_tokens(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
