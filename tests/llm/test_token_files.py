"""Token files against encoding each text by itself, and their reading back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from ledgerlens.llm.token_files import frame, read_token_files, records, write_token_files
from ledgerlens.llm.queries import tokenise
from ledgerlens.session import new_folder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "  a  b\n\n c \t d", "don't  we'll 'tis x's", "a  b  c", "é ß 漢字 かな \U0001f600 x", "1,234.5 abc123 !!! ?a", "\x00\x1f z", "word, " * 40_000, " lead", "trail ", "a .b ,c", "Ünïcode² ½ x"]


def expected(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    out, start = [], 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    return out


def test_made_rows(spark):
    rows = [(97 * k % 31, text) for k, text in enumerate(ODD_TEXTS)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string").repartition(4)
    assert sorted(tuple(r)[:4] for r in tokenise(table).collect()) == expected(rows)
    assert tokenise(table.limit(0)).count() == 0


def test_ids_read_back(spark):
    folder = new_folder(spark, "token-test")
    table = spark.createDataFrame([(2, "two words"), (1, None), (None, "x"), (2, "two words")], "doc_id long, text string")
    write_token_files(table, folder, FILE, end_id=2)
    found = read_token_files(spark, folder).orderBy("file", "offset").collect()
    assert [r.doc_id for r in found] == [-1, 1, 2, 2]
    assert found[1].ids == [2] and found[2].ids == found[3].ids


def test_damage_is_noticed():
    good = frame(7, np.array([1, 2, 3], dtype=np.uint16)) + b"\n"
    assert [(at, name, ids.tolist()) for at, name, ids in records(good * 2)] == [(0, 7, [1, 2, 3]), (len(good), 7, [1, 2, 3])]
    with pytest.raises(ValueError, match="damaged"):
        list(records(good[:15] + b"x" + good[16:]))


def test_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    assert sorted(tuple(r)[:4] for r in tokenise(table).collect()) == expected([(r.doc_id, r.text) for r in table.collect()])
