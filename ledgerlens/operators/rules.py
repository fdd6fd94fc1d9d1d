"""Baskets, frequent itemsets, association rules and the reports built on them.

Itemsets are counted level by level over bitmaps: each block of baskets holds
one bit per basket and frequent item, so a set's count is the number of bits
that its items' bitmaps share, and each level reads a table of a few bytes per
basket. Rules are every split of an itemset into two non-empty sides (bit masks
exploded per itemset), joined to the itemset counts for both sides. Supports are
compared as shares of all baskets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.order import with_position
from ledgerlens.session import materialize

_SEP = "\u0001"

#: Baskets in one block of bitmaps; fewer if there are so many items that a block would hold too many cells.
BLOCK_BASKETS = 1 << 17
BLOCK_CELLS = 1 << 26


def basket_items(columns=P.BASKET_COLUMNS) -> Column:
    """Sorted ``column=value`` items of the non-null, non-empty values."""
    items = [F.when(F.col(c).isNotNull() & (F.trim(F.col(c)) != ""), F.concat(F.lit(f"{c}="), F.col(c))) for c in columns]
    return F.array_sort(F.array_compact(F.array(*items)))


def with_baskets(df: DataFrame, columns=P.BASKET_COLUMNS) -> DataFrame:
    return df.withColumn("items", basket_items(columns)).withColumn("n_items", F.size("items").cast("int"))


def item_vocabulary(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").agg(F.count("*").alias("baskets"))


def _bitmaps(baskets: DataFrame, items: list[str]) -> DataFrame:
    """Blocks of baskets as one bitmap per item, each padded to whole 64-bit words."""
    rows = max(64, min(BLOCK_BASKETS, BLOCK_CELLS // len(items)))
    known = pa.array(items)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        bits = np.packbits(np.concatenate(held, axis=1), axis=1)
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 8)))
        return pa.record_batch({"bits": pa.array([bits.tobytes()], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            lists = batch.column("items")
            place = pc.index_in(lists.flatten(), known)
            held = np.zeros((len(items) + 1, len(lists)), bool)  # the last row takes all other items
            held[place.fill_null(len(items)).to_numpy(zero_copy_only=False), pc.list_parent_indices(lists).to_numpy()] = True
            waiting.append(held[:-1])
            n += len(lists)
            if n >= rows:
                yield packed(waiting)
                waiting, n = [], 0
        if n:
            yield packed(waiting)

    return baskets.select("items").mapInArrow(pack, "bits binary")


def _extensions(sets: np.ndarray) -> list[tuple[int, int]]:
    """The runs of sets, in lexicographic order, that share all items but the last; sets of one run join to longer ones."""
    new = np.flatnonzero((sets[1:, :-1] != sets[:-1, :-1]).any(axis=1)) + 1
    ends = [0, *new.tolist(), len(sets)]
    return [(a, b) for a, b in zip(ends, ends[1:]) if b - a > 1]


def _longer_sets(bitmaps: DataFrame, n_items: int, sets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """All itemsets with one item more than ``sets`` that at least ``least`` baskets hold, and their counts.

    ``sets`` are all frequent sets of one length as item numbers, in lexicographic order.
    """
    runs = _extensions(sets)
    if not runs:
        return sets[:0], np.zeros(0, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum((b - a) * (b - a - 1) // 2 for a, b in runs), np.int64)
        for bits in (block.as_py() for batch in batches for block in batch.column("bits")):
            words = np.frombuffer(bits, np.uint64).reshape(n_items, -1)
            at = 0
            for a, b in runs:
                shared = words[sets[a:b, -1]]
                for item in sets[a, :-1]:
                    shared &= words[item]
                for i in range(b - a - 1):
                    both = np.bitwise_count(shared[i + 1:] & shared[i])
                    total[at:at + len(both)] += both.sum(axis=1, dtype=np.int64)
                    at += len(both)
        found = np.flatnonzero(total)
        yield pa.record_batch({"candidate": found, "count": total[found]})

    counted = bitmaps.mapInArrow(count, "candidate long, count long").groupBy("candidate").agg(F.sum("count").alias("count"))
    found = counted.filter(F.col("count") >= least).toPandas().sort_values("candidate")
    left = np.concatenate([np.repeat(np.arange(a, b), np.arange(b - a)[::-1]) for a, b in runs])
    right = np.concatenate([j for a, b in runs for j in (np.arange(i + 1, b) for i in range(a, b))])
    chosen = found["candidate"].to_numpy(np.int64)
    return np.column_stack([sets[left[chosen]], sets[right[chosen], -1]]), found["count"].to_numpy(np.int64)


def frequent_itemsets(baskets: DataFrame, min_support: float, n_baskets: int | None = None) -> DataFrame:
    """Rows ``(items, length, count, support)`` for every itemset with support >= min_support.

    The driver holds the frequent itemsets, whose number depends on the items and the support, not on the baskets.
    """
    spark = baskets.sparkSession
    schema = "items array<string>, length int, count bigint, support double"
    n = n_baskets if n_baskets is not None else baskets.count()
    least = max(1, math.floor(min_support * n))
    while n and least / n < min_support:
        least += 1
    singles = sorted((r["item"], r["baskets"]) for r in item_vocabulary(baskets).filter(F.col("baskets") >= least).collect()) if n else []
    if not singles:
        return spark.createDataFrame([], schema)
    items = [item for item, _ in singles]
    bitmaps = materialize(_bitmaps(baskets, items).repartition(spark.sparkContext.defaultParallelism))
    sets, counts = np.arange(len(items))[:, None], np.array([c for _, c in singles])
    levels = []
    while len(sets):
        levels.append(pd.DataFrame({"items": list(np.array(items, object)[sets]), "length": sets.shape[1], "count": counts}))
        sets, counts = _longer_sets(bitmaps, len(items), sets, least)
    found = pd.concat(levels)
    return spark.createDataFrame(found.assign(support=found["count"] / n), schema)


def _key(items: Column) -> Column:
    return F.array_join(items, _SEP)


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float, min_lift: float) -> DataFrame:
    """Every split A -> B of each frequent itemset meeting both limits (inclusive)."""
    counts = itemsets.select(_key(F.col("items")).alias("k"), F.col("count").alias("c"))
    whole = itemsets.where(F.col("length") >= 2).select("items", "length", F.col("count").alias("c_ab"))
    masks = F.sequence(F.lit(1), F.expr("shiftleft(1, length) - 2"))
    split = whole.select("items", "c_ab", F.explode(masks).alias("mask")).select(
        "c_ab",
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 0)").alias("consequent"),
    )
    a = counts.select(F.col("k").alias("ka"), F.col("c").alias("c_a"))
    b = counts.select(F.col("k").alias("kb"), F.col("c").alias("c_b"))
    joined = (
        split.withColumn("ka", _key(F.col("antecedent")))
        .withColumn("kb", _key(F.col("consequent")))
        .join(a, "ka")
        .join(b, "kb")
    )
    n = float(n_baskets)
    # Whole-number products make equal lifts equal to the last bit, so that ranks can break ties by text.
    lift = (F.col("c_ab") * F.lit(int(n_baskets))) / (F.col("c_a") * F.col("c_b"))
    rules = joined.select(
        "antecedent",
        "consequent",
        (F.col("c_ab") / F.lit(n)).alias("support"),
        (F.col("c_ab") / F.col("c_a")).alias("confidence"),
        lift.alias("lift"),
    )
    return rules.where((F.col("confidence") >= F.lit(min_confidence)) & (F.col("lift") >= F.lit(min_lift)))


def tune_support(rules_at_floor: DataFrame, grid=P.SUPPORT_GRID, target: int = P.TARGET_RULES) -> DataFrame:
    """Rules per grid support from one mining run at the lowest support; the largest support
    with at least ``target`` rules is chosen, else the lowest."""
    spark = rules_at_floor.sparkSession
    counts = rules_at_floor.agg(
        *[F.count(F.when(F.col("support") >= F.lit(s), 1)).alias(f"s{i}") for i, s in enumerate(grid)]
    ).first()
    n_rules = [int(counts[f"s{i}"]) for i in range(len(grid))]
    ok = [s for s, c in zip(grid, n_rules) if c >= target]
    chosen = max(ok) if ok else min(grid)
    rows = [(float(s), c, s == chosen) for s, c in zip(grid, n_rules)]
    return spark.createDataFrame(rows, "min_support double, n_rules bigint, chosen boolean")


def ranked_rules(rules: DataFrame) -> DataFrame:
    """Text sides joined by ', ' and a 1-based rank by lift descending, ties by the side texts.

    The rank is a distributed global order (range partitions plus offsets),
    never a single-partition window.
    """
    txt = rules.select(
        F.array_join("antecedent", ", ").alias("antecedent"),
        F.array_join("consequent", ", ").alias("consequent"),
        F.col("antecedent").alias("antecedent_items"),
        F.col("consequent").alias("consequent_items"),
        "support", "confidence", "lift",
    )
    order = [F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return with_position(txt, order, "rank").withColumn("rank", (F.col("rank") + 1).cast("int"))


def itemset_counts(baskets: DataFrame, itemsets: list[list[str]], group: str) -> DataFrame:
    """Rows (itemset, group, count): the baskets of each group that hold all items of a given itemset.

    Itemsets are named by their sorted items. Each task counts its baskets and
    passes on one row per itemset and group, so the list may hold some
    thousands of sets; itemsets that no basket holds have no row.
    """
    items = pd.Index(sorted({item for s in itemsets for item in s}))
    columns = {_SEP.join(sorted(s)): items.get_indexer(s) for s in itemsets}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for baskets in filter(len, batches):
            held = np.zeros((len(baskets), len(items) + 1), bool)  # the last column takes all other items
            held[np.repeat(np.arange(len(baskets)), baskets["items"].map(len)), items.get_indexer(np.concatenate(baskets["items"].to_numpy()))] = True
            for name, own in baskets.groupby(group).indices.items():
                yield pd.DataFrame({"itemset": list(columns), group: name, "count": [int(held[own][:, c].all(axis=1).sum()) for c in columns.values()]})

    counted = baskets.select("items", group).mapInPandas(count, f"itemset string, {group} string, count long")
    return counted.groupBy("itemset", group).agg(F.sum("count").alias("count")).filter("count > 0")


def rule_stability(ranked: DataFrame, baskets: DataFrame, min_support: float, min_confidence: float, min_lift: float) -> DataFrame:
    """How each ranked rule does in the baskets of half a and of half b (column ``half``) alone.

    Limits are compared as whole numbers. A measure with a zero divisor is
    null, and the rule then does not hold in that half.
    """
    sides = {"whole": F.array_sort(F.concat("antecedent_items", "consequent_items")), "left": F.array_sort("antecedent_items"), "right": F.array_sort("consequent_items")}
    wanted = ranked.select(F.explode(F.array(*sides.values())).alias("items")).distinct().collect()
    sizes = {r["half"]: r["count"] for r in baskets.groupBy("half").count().collect()}
    counts = materialize(itemset_counts(baskets, [r["items"] for r in wanted], "half"))
    wide = counts.groupBy("itemset").agg(*[F.sum(F.when(F.col("half") == h, F.col("count"))).alias(h) for h in "ab"])
    out = ranked
    for side, items in sides.items():
        named = wide.select(F.col("itemset").alias(f"{side}_key"), *[F.col(h).alias(f"{side}_{h}") for h in "ab"])
        out = out.withColumn(f"{side}_key", _key(items)).join(F.broadcast(named), f"{side}_key", "left")
    support, confidence, lift = (Fraction(str(x)) for x in (min_support, min_confidence, min_lift))

    def at_least(value: Column, limit: Fraction, base: Column) -> Column:
        return value * F.lit(limit.denominator) >= base * F.lit(limit.numerator)

    measures, holds = [], []
    for h in "ab":
        whole, left, right = (F.coalesce(F.col(f"{side}_{h}"), F.lit(0)).cast("decimal(38,0)") for side in sides)
        n = F.lit(sizes.get(h, 0)).cast("decimal(38,0)")
        ratio = {
            f"support_{h}": (whole, n),
            f"confidence_{h}": (whole, left),
            f"lift_{h}": (whole * n, left * right),
        }
        measures += [F.when(below > 0, above.cast("double") / below.cast("double")).alias(name) for name, (above, below) in ratio.items()]
        met = [(below > 0) & at_least(above, limit, below) for (above, below), limit in zip(ratio.values(), (support, confidence, lift))]
        holds.append((met[0] & met[1] & met[2]).alias(f"holds_{h}"))
    out = out.select("rank", "antecedent", "consequent", "lift", *measures, *holds)
    return out.withColumn("survives", F.col("holds_a") & F.col("holds_b"))


def rule_summary(itemsets: DataFrame, rules: DataFrame, min_support: float, min_confidence: float, min_lift: float) -> DataFrame:
    spark = itemsets.sparkSession
    s = itemsets.agg(
        F.count("*").alias("itemsets"),
        F.sum(F.expr("shiftleft(cast(1 as bigint), length) - 2")).alias("candidate_rules"),
    ).first()
    r = rules.agg(
        F.count("*").alias("rules"), F.min("lift").alias("lmin"), F.max("lift").alias("lmax"),
        F.min("confidence").alias("cmin"), F.max("confidence").alias("cmax"),
    ).first()
    rows = [
        ("itemsets", float(s["itemsets"])),
        ("candidate_rules", float(s["candidate_rules"] or 0)),
        ("rules", float(r["rules"])),
        ("min_support", float(min_support)),
        ("min_confidence", float(min_confidence)),
        ("min_lift", float(min_lift)),
        ("lift_min", r["lmin"]),
        ("lift_max", r["lmax"]),
        ("confidence_min", r["cmin"]),
        ("confidence_max", r["cmax"]),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def itemset_summary(itemsets: DataFrame, top: int = 10, bins: int = 30) -> DataFrame:
    """Counts per length, the top itemsets by support, and a support histogram, in long form."""
    lengths = itemsets.groupBy("length").agg(F.count("*").alias("v")).select(
        F.lit("length").alias("kind"), F.col("length").cast("int").alias("bucket"),
        F.lit(None).cast("string").alias("label"), F.col("v").cast("double").alias("value"),
    )
    text = F.array_join("items", ", ")
    w = Window.orderBy(F.col("support").desc(), text.asc())
    best = itemsets.orderBy(F.col("support").desc(), text.asc()).limit(top).select(
        F.lit("top").alias("kind"), F.row_number().over(w).cast("int").alias("bucket"),
        text.alias("label"), F.col("support").alias("value"),
    )
    r = itemsets.agg(F.min("support").alias("lo"), F.max("support").alias("hi")).first()
    spark = itemsets.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bucket"))
    if r["lo"] is None:
        hist = grid.select(F.lit("hist").alias("kind"), "bucket", F.lit(None).cast("string").alias("label"), F.lit(0.0).alias("value"))
    else:
        lo, hi = float(r["lo"]), float(r["hi"])
        if hi == lo:
            b = F.lit(1)
        else:
            width = (hi - lo) / bins
            b = F.least(F.floor((F.col("support") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
        counts = itemsets.groupBy(b.alias("bucket")).agg(F.count("*").alias("c"))
        hist = grid.join(counts, "bucket", "left").select(
            F.lit("hist").alias("kind"), "bucket", F.lit(None).cast("string").alias("label"),
            F.coalesce("c", F.lit(0)).cast("double").alias("value"),
        )
    return lengths.unionByName(best).unionByName(hist)


def lift_grid(rules: DataFrame, bands: int = 5) -> DataFrame:
    """Mean lift over equal-width, right-closed support x confidence bands; empty cells are 0."""
    spark = rules.sparkSession
    r = rules.agg(F.min("support").alias("s0"), F.max("support").alias("s1"), F.min("confidence").alias("c0"), F.max("confidence").alias("c1")).first()

    def band(col: str, lo, hi) -> Column:
        if lo is None or hi == lo:
            return F.lit(1)
        width = (hi - lo) / bands
        return F.least(F.greatest(F.ceil((F.col(col) - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(1)), F.lit(bands))

    cells = rules.groupBy(
        band("support", r["s0"], r["s1"]).alias("support_band"),
        band("confidence", r["c0"], r["c1"]).alias("confidence_band"),
    ).agg(F.count("*").alias("rules"), F.avg("lift").alias("mean_lift"))
    grid = spark.createDataFrame(
        [(i, j) for i in range(1, bands + 1) for j in range(1, bands + 1)], "support_band int, confidence_band int"
    )
    return grid.join(cells, ["support_band", "confidence_band"], "left").select(
        "support_band", "confidence_band",
        F.coalesce("rules", F.lit(0)).cast("long").alias("rules"),
        F.coalesce("mean_lift", F.lit(0.0)).alias("mean_lift"),
    )


def theme_expr(items: Column, themes=P.RULE_THEMES) -> Column:
    """First theme with an item among ``items``, else 'General'."""
    expr = None
    for name, members in themes:
        hit = F.arrays_overlap(items, F.array(*[F.lit(m) for m in members]))
        expr = F.when(hit, F.lit(name)) if expr is None else expr.when(hit, F.lit(name))
    return expr.otherwise(F.lit("General"))


def with_themes(ranked: DataFrame) -> DataFrame:
    both = F.array_union("antecedent_items", "consequent_items")
    return ranked.withColumn("theme", theme_expr(both))


def after_equals(item: Column) -> Column:
    """The text after the first '=' of an item."""
    return F.regexp_extract(item, "^[^=]*=(.*)$", 1)


def phrase_expr(item: Column, glossary: dict) -> Column:
    """Glossary phrase of an item, or 'column name: value' for an unknown item."""
    mapping = F.create_map(*[x for k, v in sorted(glossary.items()) for x in (F.lit(k), F.lit(v))]) if glossary else None
    column = F.regexp_replace(F.substring_index(item, "=", 1), "_", " ")
    value = after_equals(item)
    fallback = F.concat(column, F.lit(": "), value)
    return F.coalesce(F.try_element_at(mapping, item), fallback) if mapping is not None else fallback


def rule_explanations(ranked: DataFrame, glossary: dict, top: int = 10) -> DataFrame:
    """Plain-language top rules: glossary phrases, theme and lift direction."""
    def side(col: str) -> Column:
        return F.array_join(F.transform(col, lambda it: phrase_expr(it, glossary)), " and ")

    rows = with_themes(ranked).where(F.col("rank") <= top)
    return rows.select(
        "rank",
        side("antecedent_items").alias("if_text"),
        side("consequent_items").alias("then_text"),
        "theme",
        "lift",
        F.when(F.col("lift") > 1, "above").when(F.col("lift") == 1, "at").otherwise("below").alias("direction"),
    )


def rule_edges(ranked: DataFrame) -> DataFrame:
    """Edges from each antecedent item to each consequent item: highest lift and rule count."""
    pairs = ranked.select(F.explode("antecedent_items").alias("src"), "consequent_items", "lift").select(
        "src", F.explode("consequent_items").alias("dst"), "lift"
    ).where(F.col("src") != F.col("dst"))
    return pairs.groupBy("src", "dst").agg(F.max("lift").alias("max_lift"), F.count("*").cast("long").alias("n_rules"))


def rule_network(edges: DataFrame, threshold: float, shown: int = 140) -> DataFrame:
    """Edges above the threshold with node degrees (before the cap) and the strongest ``shown`` edges."""
    kept = edges.where(F.col("max_lift") >= F.lit(threshold))
    ends = kept.select(F.col("src").alias("item")).unionAll(kept.select(F.col("dst").alias("item")))
    degree = ends.groupBy("item").agg(F.count("*").cast("long").alias("degree"))
    top = kept.orderBy(F.col("max_lift").desc(), F.col("src").asc(), F.col("dst").asc()).limit(shown)
    r = top.agg(F.min("max_lift").alias("lo"), F.max("max_lift").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    weight = F.lit(1.0) if lo is None or hi == lo else (F.col("max_lift") - F.lit(lo)) / F.lit(hi - lo)
    d_src = degree.select(F.col("item").alias("src"), F.col("degree").alias("src_degree"))
    d_dst = degree.select(F.col("item").alias("dst"), F.col("degree").alias("dst_degree"))
    return top.join(d_src, "src").join(d_dst, "dst").select(
        "src", "dst", "max_lift", weight.alias("weight"), "src_degree", "dst_degree",
        after_equals(F.col("src")).alias("src_label"), after_equals(F.col("dst")).alias("dst_label"),
    )
