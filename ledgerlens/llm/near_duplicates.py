"""Group documents whose sets of word shingles overlap, by a prefix-filtered similarity join.

Shingles stand in one order for all documents, rare ones first. Two sets that
are similar enough share at least m shingles among the first ones of each, if
those prefixes are m - 1 shingles longer than the shortest safe prefix. Each
document picks its own m: a longer prefix costs more postings and saves
comparisons, weighed by how common its shingles are. Only documents that share
as many prefix shingles as their sizes and prefixes ask for are compared in
full.

Groups of copies do not multiply. Equal sets are one class, and all classes that
share a shingle are first compared with its leader, which joins most groups of
similar documents. What is still apart meets shingle by shingle only where few
classes share one. Classes that share crowded shingles are gathered by leader
instead, in blocks of bounded size, and each class is counted against a whole
block at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components
from ledgerlens.llm import sketches
from ledgerlens.llm.text_arrays import LOWER, NOT_SPACE, blocks, mix, span_hashes, windows, word_spans
from ledgerlens.session import materialize

COUNTERS = 1 << 22
MARK_BITS = 1 << 26
#: Largest number of prefix shingles that a pair may be asked to share.
MOST_MATCHES = 4
#: Cost of comparing two documents in full, in postings read.
COMPARISON = 20.0
#: Classes that share a shingle and are few enough to meet in pairs.
FEW_CLASSES = 8
#: Shingles of the documents that are compared in one block.
BLOCK_SHINGLES = 2_000_000
#: Part of the prefixes' room that a pair is looked for in.
ROOM = 0.25


def shingle_sets(block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each row, one after another, and the row bounds."""
    data = LOWER[block.data]
    begin, end, first = word_spans(data, block.offsets, NOT_SPACE)
    hashes, bounds = windows(span_hashes(data, begin, end), first, words)
    keep = np.ones(len(hashes), dtype=bool)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        own = hashes[low:high]
        own.sort()
        keep[low + 1 : high] = own[1:] != own[:-1]
    kept = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], kept[bounds]


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each row's set."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def prefixes(hashes: np.ndarray, bounds: np.ndarray, frequency: np.ndarray, usual: float, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each prefix shingle its place in ``hashes``, its row and its rank there, and the matches that each row asks for."""
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    common = np.maximum(sketches.lookup(frequency, hashes).astype(np.float64) - usual, 0)
    rank = np.where(common > 4 * math.sqrt(usual) + 4, np.log2(common + 1).astype(np.int64), 0)
    order = np.argsort((row << 6) + rank, kind="stable")
    needed = np.ceil(similarity * sizes - 1e-9).astype(np.int64)
    cost = np.concatenate([[0], np.cumsum(np.where(rank[order] > 0, common[order], 0))])
    matches, least = np.ones(len(sizes), dtype=np.int64), np.full(len(sizes), np.inf)
    for m in range(1, MOST_MATCHES + 1):
        stop = np.minimum(bounds[:-1] + sizes - needed + m, bounds[1:])
        total = (cost[stop] - cost[bounds[:-1]]) * (1 + COMPARISON / m)
        better = (total < least) & (m <= np.maximum(needed, 1))
        matches[better], least[better] = m, total[better]
    rank = np.arange(len(hashes)) - bounds[:-1][row]
    inside = rank < (sizes - needed + matches)[row]
    return order[inside], row[inside], rank[inside], matches


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Sizes of shingle sets and groups of linked documents.

    Words are runs without space or control characters 9 to 13, A to Z
    lower-cased. A document's set holds its distinct sequences of ``words``
    words; a shorter text is one sequence; a text without words (null or
    empty) has none and is linked with nothing. Two documents are linked when
    their sets' Jaccard similarity is at least ``similarity``.

    Returns id, n_shingles and component_id, the smallest id reachable by
    links, for every row. A row with a null id is compared like others, but
    never names a group that has another id. Repeated rows are copies. Other
    columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("mark", F.xxhash64("id", "text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                sketches.count_hashes(counters, shingle_sets(block, words)[0])
        yield from sketches.pack(counters)

    counters = sketches.merged(texts.select("text").mapInArrow(count, sketches.SCHEMA), COUNTERS, "uint32", np.add)
    usual = float(counters.mean())
    crowded = 4 * usual + 1000
    frequency = spark.sparkContext.broadcast(counters)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                hashes, bounds = shingle_sets(block, words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, block.rows), batch.column(2).slice(block.first, block.rows), pa.array(np.diff(bounds), pa.int64()), pa.array(set_keys(hashes, bounds))], ["id", "mark", "n_shingles", "key"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, bounds = shingle_sets(block, words)
                place, row, rank, matches = prefixes(hashes, bounds, frequency.value, usual, similarity)
                sizes = np.diff(bounds)
                beyond = np.maximum(np.ceil(similarity * sizes - 1e-9).astype(np.int64) - matches, 0)
                columns = [hashes[place].view(np.int64), set_keys(hashes, bounds)[row], rank.astype(np.int32), sizes[row].astype(np.int32), beyond[row].astype(np.int32), sketches.lookup(frequency.value, hashes[place]) > crowded]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["shingle", "key", "rank", "size", "beyond", "crowded"])

    members = materialize(texts.mapInArrow(describe, f"id {id_type}, mark long, n_shingles long, key long"))
    postings = texts.select("text").mapInArrow(post, "shingle long, key long, rank int, size int, beyond int, crowded boolean")
    links = similar_classes(texts, members, _shared(postings), words, similarity)
    # Classes are named by their smallest id, so that the smallest node of a component names the group.
    name = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    classes = materialize(members.filter("n_shingles > 0").groupBy("key").agg(F.min(name).alias("node")))
    for end in "ab":
        links = links.join(classes.select(F.col("key").alias(end), F.col("node").alias(f"{end}_node")), end)
    components = connected_components(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    named = classes.join(components, "node", "left").select("key", F.coalesce("component", "node").getField("id").alias("component_id"))
    found = members.join(named, "key", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(id_column), "n_shingles", own.alias("component_id"))


def _shared(postings: DataFrame) -> DataFrame:
    """Postings of shingles in more than one class.

    Postings of uncrowded shingles, of which there are few each, meet by
    shingle; crowded ones need no such test.
    """
    by_shingle = Window.partitionBy("shingle")
    spread = postings.filter("NOT crowded").withColumn("low", F.min("key").over(by_shingle)).withColumn("high", F.max("key").over(by_shingle))
    found = spread.filter("low <> high").drop("crowded", "low", "high").union(postings.filter("crowded").drop("crowded"))
    return materialize(found.distinct())


def similar_classes(texts: DataFrame, members: DataFrame, postings: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (a, b) between classes that connect all similar ones, directly or through others."""
    chosen = materialize(members.join(postings.select("key").distinct(), "key").groupBy("key").agg(F.min("mark").alias("mark")))
    likely = _likely(texts.select("mark", "text"), chosen.select("mark"))
    # Repeated rows share a mark; removing them first lets the join use the same shuffle of the texts.
    compared = materialize(likely.dropDuplicates(["mark"]).join(chosen, "mark").select("key", "text"))

    led = materialize(_compare(_pairs_with_leaders(postings.withColumn("component", F.col("key")), similarity), compared, words, similarity))
    joined = connected_components(led).withColumnRenamed("node", "key")
    placed = postings.join(joined, "key", "left").withColumn("component", F.coalesce("component", "key"))
    sharing = placed.groupBy("shingle").agg(F.count("*").alias("classes"), F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct(F.xxhash64("key"), "key")).getField("key").alias("leader"))
    apart = materialize(placed.join(sharing.filter("low <> high").select("shingle", "classes", "leader"), "shingle"))
    few = _compare(_pairs_apart(apart.filter(F.col("classes") <= FEW_CLASSES), similarity), compared, words, similarity)
    crowded = apart.filter(F.col("classes") > FEW_CLASSES).groupBy("leader", "key").agg(*[F.first(x).alias(x) for x in ("component", "size", "beyond")])
    shared = apart.groupBy("key").agg(F.collect_list("shingle").alias("shingles"))
    return led.union(few).union(_links_in_blocks(crowded, shared, compared, words, similarity))


def _links_in_blocks(gathered: DataFrame, shared: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """For each class the components of its leader's other classes that it is linked with, one link for each.

    A leader with many or large classes has several blocks, and every two of
    them are compared: first the prefix shingles that classes share, then the
    texts of those that share enough.
    """
    leaders = gathered.groupBy("leader").agg(F.sum(F.col("size").cast("long")).alias("total"), F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    blocks_of = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("n_blocks")
    placed = gathered.join(leaders.select("leader", blocks_of), "leader").withColumn("block", F.pmod(F.xxhash64("key"), F.col("n_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    paired = placed.withColumn("other", other).select("leader", "key", "component", "size", "beyond", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def choose(table: pa.Table) -> pa.Table:
        return likely_members(table, similarity)

    def compare(table: pa.Table) -> pa.Table:
        return block_links(table, words, similarity)

    place = ["leader", "one", "two"]
    likely = materialize(paired.join(shared, "key").groupBy(*place).applyInArrow(choose, "leader long, one int, two int, key long, component long, block int"))
    return likely.join(texts, "key").groupBy(*place).applyInArrow(compare, "a long, b long")


def _overlaps(table: pa.Table, hashes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each class outside the largest component: the other components' classes in a block and the hashes shared with each.

    ``hashes`` holds the classes' sets one after another. If the table has two blocks, only classes of different ones meet.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(hashes, kind="stable")
    ordered, owner = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    component, block = table["component"].to_numpy(), table["block"].to_numpy()
    _, group, members = np.unique(component, return_inverse=True, return_counts=True)
    across = table["one"][0].as_py() != table["two"][0].as_py()
    for row in np.flatnonzero(group != np.argmax(members)).tolist():
        own = hashes[bounds[row] : bounds[row + 1]]
        low = np.searchsorted(ordered, own)
        times = np.searchsorted(ordered, own, side="right") - low
        at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(int(times.sum()))
        common = np.bincount(owner[at], minlength=len(sizes))
        others = np.flatnonzero((common > 0) & (group != group[row]) & ((block != block[row]) | (not across)))
        yield row, others, common[others]


def likely_members(table: pa.Table, similarity: float) -> pa.Table:
    """The classes of a block that share enough prefix shingles with one of another component to be linked.

    Of the shingles that two sets share, at most as many as the larger number
    beyond a prefix lie outside the prefixes; the others must be shared there.
    """
    table = table.combine_chunks()
    lists = table["shingles"].combine_chunks()
    size, beyond = (table[name].to_numpy().astype(np.int64) for name in ("size", "beyond"))
    chosen = np.zeros(len(table), dtype=bool)
    for row, others, common in _overlaps(table, lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())):
        overlap = np.ceil((size[row] + size[others]) * (similarity / (1 + similarity)) - 1e-6)
        alike = np.minimum(size[row], size[others]) >= similarity * np.maximum(size[row], size[others]) - 1e-6
        found = others[alike & (common >= overlap - np.maximum(beyond[row], beyond[others]))]
        chosen[found] = True
        chosen[row] |= len(found) > 0
    return table.select(["leader", "one", "two", "key", "component", "block"]).filter(pa.array(chosen))


def block_links(table: pa.Table, words: int, similarity: float) -> pa.Table:
    """Links between the components of a block, or of two blocks."""
    parts = [shingle_sets(block, words) for chunk in table["text"].chunks for block in blocks(chunk)]
    hashes, sizes = np.concatenate([x for x, _ in parts]), np.concatenate([np.diff(bounds) for _, bounds in parts])
    key, component = table["key"].to_numpy(), table["component"].to_numpy()
    percent, links = round(similarity * 100, 6), [np.zeros((0, 2), dtype=np.int64)]
    for row, others, common in _overlaps(table, hashes, sizes):
        linked = others[100 * common >= percent * (sizes[row] + sizes[others] - common)]
        linked = linked[np.unique(component[linked], return_index=True)[1]]
        links.append(np.stack([np.full(len(linked), key[row]), key[linked]], axis=1))
    found = np.concatenate(links)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of (number, text) whose number can be in ``wanted``, and few others.

    The numbers are hashes. Their low bits are looked up in a bit array of fixed
    size, which spares most other texts the shuffle of the join that follows.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = np.zeros(MARK_BITS // 8, dtype=np.uint8)
        for batch in batches:
            place = batch.column(0).to_numpy() & (MARK_BITS - 1)
            np.bitwise_or.at(array, place >> 3, np.left_shift(1, place & 7).astype(np.uint8))
        yield from sketches.pack(array)

    bits = texts.sparkSession.sparkContext.broadcast(sketches.merged(wanted.mapInArrow(fill, sketches.SCHEMA), MARK_BITS // 8, "uint8", np.bitwise_or))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy() & (MARK_BITS - 1)
            yield batch.filter(pa.array((bits.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))

    return texts.mapInArrow(pick, texts.schema)


def _enough_shared(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of postings that met at a shingle, a in the smaller set, if they share enough of them early.

    Two sets with an overlap of o shingles share at least m within the first
    size - o + m of each, for every m that the prefixes have room for. A small
    m looks at fewer shingles and a large one lets fewer pairs through; a
    quarter of the room serves both.
    """
    overlap = F.ceil((F.col("a_size") + F.col("b_size")) * F.lit(similarity / (1 + similarity)) - 1e-6)
    needed = F.greatest(F.lit(1), F.ceil((overlap - F.greatest("a_beyond", "b_beyond")) * F.lit(ROOM)))
    early = (F.col("a_rank") < F.col("a_size") - overlap + needed) & (F.col("b_rank") < F.col("b_size") - overlap + needed)
    alike = F.col("a_size") >= F.col("b_size") * F.lit(similarity - 1e-9)
    return met.filter(alike & early).groupBy("a", "b").agg(F.count("*").alias("shared"), F.first(needed).alias("needed")).filter("shared >= needed").select("a", "b")


def _side(postings: DataFrame, k: str) -> DataFrame:
    return postings.select("shingle", *[F.col(old).alias(new) for old, new in (("key", k), ("component", f"{k}_component"), ("rank", f"{k}_rank"), ("size", f"{k}_size"), ("beyond", f"{k}_beyond"))])


_APART = "a_component <> b_component AND (a_size < b_size OR a_size = b_size AND a < b)"


def _pairs_with_leaders(postings: DataFrame, similarity: float) -> DataFrame:
    """Classes with the leader of shingles that they share.

    A set with few shingles of its own has its shared ones early in its order.
    Such a set is in the middle of its group and leads.
    """
    order = F.struct("rank", F.xxhash64("key"))
    leaders = postings.groupBy("shingle").agg(F.min(F.struct(order, *postings.columns)).alias("leader")).select("leader.*").select(postings.columns)
    led = _side(leaders, "a").join(_side(postings, "b"), "shingle").filter(_APART)
    leading = _side(postings, "a").join(_side(leaders, "b"), "shingle").filter(_APART)
    return _enough_shared(led.unionByName(leading), similarity)


def _pairs_apart(postings: DataFrame, similarity: float) -> DataFrame:
    """All pairs of classes in different components that share enough prefix shingles."""
    size, ratio = F.col("size"), similarity / (1 + similarity)
    room = F.ceil((F.ceil(size * F.lit(ratio * (1 + 1 / similarity))) - F.col("beyond")) * F.lit(ROOM))
    smaller = postings.filter(F.col("rank") < size - F.ceil(size * F.lit(2 * ratio) - 1e-6) + F.greatest(F.lit(1), room))
    return _enough_shared(_side(smaller, "a").join(_side(postings, "b"), "shingle").filter(_APART), similarity)


def _compare(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    percent = round(similarity * 100, 6)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch.column(2)):
                rows = batch.slice(part.first, part.rows)
                keep = np.zeros(part.rows, dtype=bool)
                ours, our_bounds = shingle_sets(part, words)
                for block in blocks(rows.column(3)):
                    theirs, bounds = shingle_sets(block, words)
                    for k in range(block.rows):
                        x, y = ours[our_bounds[block.first + k] : our_bounds[block.first + k + 1]], theirs[bounds[k] : bounds[k + 1]]
                        if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                            common = len(np.intersect1d(x, y, assume_unique=True))
                            keep[block.first + k] = 100 * common >= percent * (len(x) + len(y) - common)
                yield rows.select(["a", "b"]).filter(pa.array(keep))

    pairs = materialize(pairs)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = _likely(texts, needed).join(needed, "key", "left_semi")
    one, two = (texts.select(F.col("key").alias(k), F.col("text").alias(f"{k}_text")) for k in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long")
