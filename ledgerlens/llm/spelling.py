"""Spelling variants: words one letter apart, found in a trie of letter-group counts.

A word's letters fall into 32 groups, and the counts of the groups, one after
another, are its path in a trie. Inserting, deleting or replacing one letter
raises at most one count by one and lowers at most one. A search for a word's
neighbours walks down the trie with a budget of one surplus and one deficit, and
compares letters only with the words that it reaches.

The upper part of the trie, down to branches of a bounded number of words, is
known to every task. Each branch is searched by itself, with its own words and
those whose budget reaches it from other branches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

LEVELS = 32
#: Letter groups (code point modulo 32, so a is 1 and z is 26) in the order of the trie's levels, frequent letters first.
GROUP_ORDER = (5, 1, 9, 14, 18, 20, 19, 15, 12, 21, 4, 3, 13, 16, 8, 7, 2, 6, 22, 11, 23, 25, 26, 10, 24, 17, 0, 27, 28, 29, 30, 31)
#: Branches with more words than this are divided.
BRANCH_WORDS = 50_000
#: A search takes this many steps at a time, and compares whole paths once so few are left below a step.
STEPS = 1 << 17
FEW_LEAVES = 8

_LEVEL = np.argsort(GROUP_ORDER)
#: The bits of a path down to each level.
_ABOVE = np.array([(1 << 64) - (1 << 64 - 2 * level) for level in range(LEVELS + 1)], dtype=np.uint64)


def letter_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = 7) -> DataFrame:
    """Id and word for every run of at least ``shortest`` letters (A to Z and U+00C0 to U+00FF), with A to Z lower-cased.

    A text that is null or has no such run gives no row.
    """
    runs = F.regexp_extract_all(F.col(text_column), F.lit(f"([A-Za-z\\u00C0-\\u00FF]{{{shortest},}})"), F.lit(1))
    words = documents.select(F.col(id_column), F.explode(runs).alias("word"))
    lowered = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return words.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(lowered))


def paths(words: pa.Array) -> np.ndarray:
    """Each word's place in the trie: 32 counts of up to 3, two bits each, the first level highest."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)
    cell = np.repeat(np.arange(len(texts)) * LEVELS, lengths) + _LEVEL[codes % LEVELS]
    counts = np.minimum(np.bincount(cell, minlength=LEVELS * len(texts)).reshape(-1, LEVELS), 3).astype(np.uint64)
    return np.bitwise_or.reduce(counts << np.arange(62, -1, -2, dtype=np.uint64), axis=1) if len(texts) else np.zeros(0, dtype=np.uint64)


@dataclass
class Steps:
    """Open steps of a search: the row and its whole path, the path taken so far, and what is left of both budgets."""

    row: np.ndarray
    key: np.ndarray
    path: np.ndarray
    surplus: np.ndarray
    deficit: np.ndarray

    @classmethod
    def start(cls, key: np.ndarray) -> Steps:
        one = np.ones(len(key), dtype=np.int8)
        return cls(np.arange(len(key)), key, np.zeros(len(key), dtype=np.uint64), one, one)

    def take(self, which: np.ndarray) -> Steps:
        return Steps(*(getattr(self, x.name)[which] for x in fields(self)))

    def down(self, level: int) -> Steps:
        """All steps from ``level`` to the next: the same count, one less or one more."""
        shift = np.uint64(62 - 2 * level)
        count = self.key >> shift & np.uint64(3)
        fewer, more = self.take((self.deficit > 0) & (count > 0)), self.take((self.surplus > 0) & (count < 3))
        fewer.deficit, more.surplus = fewer.deficit - 1, more.surplus - 1
        out = Steps(*(np.concatenate([getattr(x, y.name) for x in (self, fewer, more)]) for y in fields(self)))
        change = np.repeat(np.array([0, -1, 1]), [len(self.row), len(fewer.row), len(more.row)])
        out.path = out.path | ((out.key >> shift & np.uint64(3)).astype(np.int64) + change).astype(np.uint64) << shift
        return out


@dataclass
class UpperTrie:
    """For each level the nodes that are divided further and those that are branches; parts of branches that are too full."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: dict[int, int]

    def visits(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and branch for every word and each branch, from its own on, that its budget reaches."""
        steps, found = Steps.start(key), []
        for level, (divided, branches) in enumerate(self.levels):
            here = np.isin(steps.path, branches) & (steps.path >= steps.key & _ABOVE[level])
            found.append((steps.row[here], steps.path[here]))
            steps = steps.take(np.isin(steps.path, divided))
            if level < LEVELS:
                steps = steps.down(level)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def home(self, key: np.ndarray) -> np.ndarray:
        """The branch that each word is in."""
        out = np.zeros(len(key), dtype=np.uint64)
        for level, (_, branches) in enumerate(self.levels):
            path = key & _ABOVE[level]
            here = np.isin(path, branches)
            out[here] = path[here]
        return out


def upper_trie(vocabulary: DataFrame, most: int) -> UpperTrie:
    """Divide branches level by level until none has more than ``most`` words.

    Only nodes below a divided one reach the driver, at most 4 a level for
    every ``most`` words. A branch that is still too full at the last level is
    cut into parts, which words from elsewhere visit one and all.
    """
    levels, parts = [], {}
    nodes, sizes = np.zeros(1, dtype=np.uint64), np.array([vocabulary.count()])
    for level in range(LEVELS + 1):
        full = sizes > most
        if level == LEVELS:
            parts = {int(node): -(-int(size) // most) for node, size in zip(nodes[full], sizes[full], strict=True)}
            full[:] = False
        divided = nodes[full]
        levels.append((divided, nodes[~full]))
        if not len(divided):
            break

        def count(batches: Iterator[pa.RecordBatch], level: int = level, divided: np.ndarray = divided) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                key = batch.column(0).to_numpy().view(np.uint64)
                found, times = np.unique(key[np.isin(key & _ABOVE[level], divided)] & _ABOVE[level + 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["node", "n"])

        rows = vocabulary.select("path").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect()
        nodes = np.array([r.node for r in rows], dtype=np.int64).view(np.uint64)
        sizes = np.array([r.n for r in rows])
    return UpperTrie(levels, parts)


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    for k, letter in enumerate(a):
        if letter != b[k]:
            return a[k + (len(a) == len(b)) :] == b[k + 1 :]
    return len(a) < len(b)


def reachable(key: np.ndarray, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a path in ``key`` and one in ``leaves`` (sorted, distinct) with at most one surplus and one deficit between them.

    Depth first: the steps opened last go on first, so that few are open at a time.
    """
    stack = [(0, Steps.start(key))]
    while stack:
        level, steps = stack.pop()
        if len(steps.row) > STEPS:
            stack.append((level, steps.take(np.arange(STEPS, len(steps.row)))))
            steps = steps.take(np.arange(STEPS))
        low = np.searchsorted(leaves, steps.path)
        size = np.searchsorted(leaves, steps.path | ~_ABOVE[level], side="right") - low
        on = np.flatnonzero(size > FEW_LEAVES)
        if len(on):
            stack.append((level + 1, steps.take(on).down(level)))
        at, leaf = spread(low, np.where(size > FEW_LEAVES, 0, size))
        row = steps.row[at]
        apart = key[row] ^ leaves[leaf]
        maybe = np.flatnonzero(np.bitwise_count((apart | apart >> np.uint64(1)) & np.uint64(0x5555555555555555)) <= 2)
        row, leaf = row[maybe], leaf[maybe]
        surplus, deficit = (np.zeros(len(row), dtype=np.int8) for _ in range(2))
        for shift in range(0, 64, 2):
            more = (leaves[leaf] >> np.uint64(shift) & np.uint64(3)).astype(np.int8) - (key[row] >> np.uint64(shift) & np.uint64(3)).astype(np.int8)
            surplus += np.maximum(more, 0)
            deficit -= np.minimum(more, 0)
        close = (surplus <= 1) & (deficit <= 1)
        yield row[close], leaf[close]


def spread(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of ``size`` items from ``low`` on: each item, and the range that it is from."""
    at = np.repeat(np.arange(len(low)), size)
    return at, low[at] + np.arange(len(at)) - (np.cumsum(size) - size)[at]


def ends(words: pa.ChunkedArray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the first letters and of the last letters of words with at least ``shortest``.

    Of two words that are one letter apart, either the former or the latter are the same.
    """
    texts = words.to_pylist()
    first, last = (shortest + 1) // 2, shortest - (shortest + 1) // 2
    return tuple(np.fromiter((hash(x) & 0xFFFFFFFF for x in part), dtype=np.uint64, count=len(texts)) for part in ((x[:first] for x in texts), (x[len(x) - last :] for x in texts)))


def near_in_branch(table: pa.Table, shortest: int) -> pa.Table:
    """All pairs of near words of a branch and of its visitors with it, each pair both ways."""
    table = table.take(np.argsort(table["path"].to_numpy().view(np.uint64), kind="stable")).combine_chunks()
    home = table["home"].to_numpy()
    own = np.flatnonzero(home)
    keys, first, times = np.unique(table["path"].to_numpy().view(np.uint64), return_index=True, return_counts=True)
    leaves, leaf_of = np.unique(table["path"].to_numpy().view(np.uint64)[own], return_inverse=True)
    both_ends = ends(table["word"], shortest)
    orders = []
    for end in both_ends:
        place = leaf_of.astype(np.uint64) << np.uint64(32) | end[own]
        order = np.argsort(place)
        orders.append((place[order], own[order]))
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    for path, leaf in reachable(keys, leaves):
        at, word = spread(first[path], times[path])
        for k, (place, owner) in enumerate(orders):
            wanted = leaf[at].astype(np.uint64) << np.uint64(32) | both_ends[k][word]
            low = np.searchsorted(place, wanted)
            hit, found = spread(low, np.searchsorted(place, wanted, side="right") - low)
            a, b = word[hit], owner[found]
            once = (~home[a] | (a < b)) & ((k == 0) | (both_ends[0][a] != both_ends[0][b]))
            a, b = a[once], b[once]
            near = np.fromiter(map(one_edit, table["word"].take(a).to_pylist(), table["word"].take(b).to_pylist()), dtype=bool, count=len(a))
            pairs.append((a[near], b[near]))
    a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
    there, back = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": table["word"].take(there), "near": table["word"].take(back), "near_n": table["n"].take(back)})


def near_words(counts: DataFrame, shortest: int, branch_words: int = BRANCH_WORDS) -> DataFrame:
    """Every word of a table (word, n) with each other one that is one letter away: word, near, near_n.

    All words must be distinct and have at least ``shortest`` letters.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths(batch.column(0)).view(np.int64))], ["word", "n", "path"])

    vocabulary = materialize(counts.select("word", "n").mapInArrow(place, "word string, n long, path long"))
    trie = upper_trie(vocabulary, branch_words)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(2).to_numpy().view(np.uint64)
            row, branch = trie.visits(key)
            home, parts, part = branch == trie.home(key)[row], np.ones(len(row), dtype=np.int64), np.zeros(len(row), dtype=np.int64)
            if trie.parts:
                parts = np.array([trie.parts.get(x, 1) for x in branch.tolist()], dtype=np.int64)
                spot = np.array([zlib.crc32(x.encode()) for x in batch.column(0).to_pylist()], dtype=np.int64)[row]
                part = np.where(home, spot % parts, 0)
            at, number = spread(part, parts - part)
            columns = [batch.column(k).take(pa.array(row[at])) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(branch[at].view(np.int64)), pa.array(number), pa.array(home[at] & (number == part[at]))], ["word", "n", "path", "branch", "part", "home"])

    visits = vocabulary.mapInArrow(visit, "word string, n long, path long, branch long, part long, home boolean")

    def search(table: pa.Table) -> pa.Table:
        return near_in_branch(table, shortest)

    return visits.groupBy("branch", "part").applyInArrow(search, "word string, near string, near_n long")


def group_variants(words: DataFrame, word_column: str = "word", shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group rare spellings under the frequent word that they are one letter away from.

    ``words`` has one row for each occurrence of a word. Words of at least
    ``shortest`` characters that occur at least ``least`` times take part. A
    word's form is the most frequent word that differs from it by one inserted,
    deleted or replaced character (of several, the first in code point order),
    if that one is at least ``ratio`` times as frequent.

    Returns for each word that takes part: word, form (null if there is none),
    root (where the forms of forms end; the word itself without a form), n,
    n_near (words one character away) and form_n. Null words and other columns
    are ignored.
    """
    counts = materialize(words.select(F.col(word_column).alias("word")).filter(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least))
    near = near_words(counts, shortest)
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    found = counts.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    follows = -F.col("best.order") >= ratio * F.col("n")
    forms = materialize(found.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.order")).alias("form_n")))
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        # Each pass doubles the number of forms that a root is away, and each form is more frequent than the last.
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(beyond, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
