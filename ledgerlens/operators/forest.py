"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fit: a seeded hash of (seed, key) draws a pool of at most
``3 x trees x sample`` rows (all rows when the table is smaller); a second
hash of (seed, tree, key) gives each tree its own random sample of up to
``sample`` rows from the pool. Trees are grown in parallel, one group per tree
(``applyInPandas`` over 256-row groups), and come back as a node table whose
size is bounded by ``trees x (2^(depth + 1) - 1)`` rows.

Score: the node table is shipped to every task and each Arrow batch of
records walks all trees at once with NumPy, so scoring is one narrow pass.
Randomness depends only on the seed, the tree and the record key, never on
partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path_length(m) -> np.ndarray:
    """c(m): mean unsuccessful-search path length in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _uniform(*cols) -> F.Column:
    """A deterministic uniform value in [0, 1) from a hash of the columns."""
    return (F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, threshold, left, right, size) of one isolation tree."""
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append(None)
        m = len(idx)
        if depth >= max_depth or m <= 1:
            nodes[me] = (me, -1, 0.0, -1, -1, m)
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            nodes[me] = (me, -1, 0.0, -1, -1, m)
            return me
        f = int(usable[rng.integers(len(usable))])
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[me] = (me, f, thr, left, right, m)
        return me

    build(np.arange(len(x)), 0)
    return nodes


def grow_forest(points: DataFrame, key: str, features: list[str], trees: int = 200, sample: int = 256, seed: int = 42):
    """Grow the forest; returns its node table, the sample size used and the depth limit."""
    n = points.count()
    psi = int(min(sample, n))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    pool_frac = min(1.0, 3.0 * trees * sample / max(n, 1))
    pool = points.where(_uniform(F.lit(seed), F.col(key)) < F.lit(pool_frac)).select(key, *features)
    pool_n = pool.count()
    per_tree = min(1.0, 2.0 * sample / max(pool_n, 1)) if pool_n > sample else 1.0
    tree_ids = F.sequence(F.lit(0), F.lit(trees - 1))
    member = F.filter(tree_ids, lambda t: _uniform(F.lit(seed), t, F.col(key)) < F.lit(per_tree))
    drawn = pool.select("*", F.explode(member).alias("tree")).withColumn(
        "u", _uniform(F.lit(seed), F.col("tree"), F.col(key))
    )
    drawn = drawn.withColumn("r", F.row_number().over(Window.partitionBy("tree").orderBy("u", key))).where(
        F.col("r") <= sample
    )

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(key)
        t = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, t])
        x = pdf[features].to_numpy(dtype=float)
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", t)
        return out

    nodes = drawn.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).orderBy("tree", "node").toPandas()
    return nodes, psi, max_depth


def fit_forest(points: DataFrame, key: str, features: list[str], trees: int = 200, sample: int = 256, seed: int = 42):
    """Grow the forest; returns the node table as NumPy arrays, the sample size used and the depth limit."""
    nodes, psi, max_depth = grow_forest(points, key, features, trees, sample, seed)
    return pack(nodes, trees), psi, max_depth


def pack(nodes: pd.DataFrame, trees: int) -> dict:
    """Flatten per-tree node ids (rows ordered by tree and node) into one array with a root offset per tree."""
    sizes = nodes.groupby("tree").size().reindex(range(trees), fill_value=0).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    off = offsets[nodes["tree"].to_numpy()]
    left = nodes["left"].to_numpy()
    right = nodes["right"].to_numpy()
    return {
        "roots": offsets[sizes > 0].astype(np.int64),
        "feature": nodes["feature"].to_numpy().astype(np.int64),
        "threshold": nodes["threshold"].to_numpy().astype(float),
        "left": np.where(left >= 0, left + off, -1).astype(np.int64),
        "right": np.where(right >= 0, right + off, -1).astype(np.int64),
        "size": nodes["size"].to_numpy().astype(np.int64),
    }


#: Rows that walk the trees together, few enough for the processor's cache.
WALKERS = 256


def path_lengths(x: np.ndarray, forest: dict, max_depth: int) -> np.ndarray:
    """Mean path length of each row over all trees, leaves corrected by c(leaf size)."""
    roots, feature, threshold = forest["roots"], forest["feature"], forest["threshold"]
    leaf = feature < 0
    here = np.arange(len(feature))
    # Leaves lead to themselves, so that every row takes the same number of steps.
    onward = np.column_stack([np.where(leaf, here, forest["right"]), np.where(leaf, here, forest["left"])]).ravel()
    column = np.where(leaf, 0, feature)
    depth, level = np.zeros(len(feature)), roots
    for d in range(1, max_depth + 1):
        level = level[~leaf[level]]
        level = np.concatenate([forest["left"][level], forest["right"][level]])
        depth[level] = d
    length = depth + average_path_length(forest["size"])
    out = np.empty(len(x))
    for start in range(0, len(x), WALKERS):
        part = np.ascontiguousarray(x[start : start + WALKERS])
        values, first = part.ravel(), np.arange(len(part))[:, None] * part.shape[1]
        node = np.broadcast_to(roots, (len(part), len(roots)))
        for _ in range(max_depth):
            node = onward[2 * node + (values[first + column[node]] <= threshold[node])]
        out[start : start + WALKERS] = length[node].mean(axis=1)
    return out


def score(points: DataFrame, features: list[str], forest: dict, psi: int, max_depth: int, out: str = "if_score") -> DataFrame:
    """Adds the anomaly score 2^(-E(h) / c(psi)) to every row, in one narrow pass (no join back)."""
    norm = float(average_path_length([psi])[0]) or 1.0

    def run(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            h = path_lengths(x, forest, max_depth)
            pdf[out] = np.power(2.0, -h / norm)
            yield pdf

    schema = T.StructType(points.schema.fields + [T.StructField(out, T.DoubleType(), True)])
    return points.mapInPandas(run, schema)


def isolation_scores(points: DataFrame, key: str, features: list[str], trees: int = 200, sample: int = 256, seed: int = 42) -> DataFrame:
    forest, psi, depth = fit_forest(points, key, features, trees, sample, seed)
    return score(points, features, forest, psi, depth)
