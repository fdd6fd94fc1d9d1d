"""Agglomerative (Ward, complete, average) clustering.

Ward clustering of a whole table starts from its distinct locations, weighted
by their records (merging equal points costs nothing). Pairs that are nearest to
each other stay nearest whatever else merges, so merging them in any order gives
the tree that merging pair by pair gives. Every round cuts space into regions, and
each region merges such pairs by itself for as long as no cluster of another
region can be nearer. Should regions hold each other up, all clusters are
compared in blocks. Once few clusters are left, the nearest-neighbour chain
algorithm merges them on the driver.

For linkage trees over a seeded sample the same chain algorithm runs on the
sample's distance matrix with the Lance-Williams updates.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.regions import BLOCK_ROWS, MARGIN, Boxes, placed, split_blocks
from ledgerlens.session import materialize

LINKAGES = ("ward", "complete", "average")
QUERY_ROWS = 4000
REFERENCE_ROWS = 10_000
#: So many clusters are merged on the driver.
FEW_CLUSTERS = 1000
#: Clusters that one region merges by itself, and so many that one region can take all.
REGION_CLUSTERS = 50_000
LAST_CLUSTERS = 200_000
#: A round in regions that leaves a larger share of the clusters is followed by one in blocks.
STUCK = 0.9


def _factor(v: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What the squared distance of two centres counts in Ward's measure, for all pairs of weights."""
    return 2.0 * np.multiply.outer(v, w) / np.add.outer(v, w)


def _closest(x: np.ndarray, w: np.ndarray, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each asking row the row nearest to it by Ward distance (the first of equals), and the distance's square."""
    best, square = np.zeros(len(x), np.int64), np.full(len(x), np.inf)
    blocks = split_blocks(x, BLOCK_ROWS)
    around, lightest = Boxes.around(x, blocks), np.array([w[b].min() for b in blocks])

    def squares(q: np.ndarray, near: np.ndarray) -> np.ndarray:
        d = sum(np.subtract.outer(x[q, c], x[near, c]) ** 2 for c in range(x.shape[1])) * _factor(w[q], w[near])
        d[q[:, None] == near] = np.inf
        return d

    for block, low, high in zip(blocks, around.lows, around.highs, strict=True):
        q = block[asking[block]]
        if len(q):
            reach = squares(q, block).min(axis=1)
            within = (_factor(w[q], lightest) * around.gaps(low, high) <= reach[:, None] * MARGIN).any(axis=0)
            near = np.sort(np.concatenate([blocks[i] for i in np.flatnonzero(within)]))
            d = squares(q, near)
            at = d.argmin(axis=1)
            best[q], square[q] = near[at], d[np.arange(len(q)), at]
    return best[asking], square[asking]


def merge_inside(x: np.ndarray, w: np.ndarray, outside: Boxes, lightest: np.ndarray, k: int) -> np.ndarray:
    """The row that each cluster of a region is merged into (itself, if none).

    ``outside`` are the boxes of the other regions and ``lightest`` the least weight in each.
    Merging keeps centres in their box and makes clusters heavier, so both bound how near a
    cluster from there can ever be. The k - 1 highest merges are undone (see ``ward_labels``).
    """
    x, w = x.copy(), w.copy()
    m = len(x)
    nearest, square, bound, height = np.zeros(m, np.int64), np.full(m, np.inf), np.full(m, np.inf), np.zeros(m)
    left, asking, merges = np.arange(m), np.ones(m, bool), []
    while len(left) > 1:
        q = left[asking[left]]
        found, square[q] = _closest(x[left], w[left], asking[left])
        nearest[q] = left[found]
        for low, high, v in zip(outside.lows, outside.highs, lightest, strict=True):
            bound[q] = np.minimum(bound[q], Boxes(x[q], x[q]).gaps(low, high) * _factor(w[q], np.array([v]))[:, 0])
        free = square * MARGIN < bound
        a = left[(nearest[nearest[left]] == left) & (left < nearest[left]) & free[left] & free[nearest[left]]]
        if not len(a):
            break
        b = nearest[a]
        height[a] = np.maximum(square[a], np.maximum(height[a], height[b]))
        merges.append((a, b, height[a]))
        x[a] = (w[a, None] * x[a] + w[b, None] * x[b]) / (w[a] + w[b])[:, None]
        w[a] += w[b]
        bound[a] = np.inf
        changed, gone = np.zeros(m, bool), np.zeros(m, bool)
        changed[a] = changed[b] = gone[b] = True
        left = left[~gone[left]]
        # What another region holds up stays so: its nearest cluster here only gets farther.
        asking = changed | (changed[nearest] & free)
    into = np.arange(m)
    if merges:
        a, b, h = (np.concatenate(z) for z in zip(*merges, strict=True))
        kept = np.argsort(h, kind="stable")[: max(len(h) - k + 1, 0)]
        into[b[kept]] = a[kept]
        while (into[into] != into).any():
            into = into[into]
    return into


def _round_in_regions(clusters: DataFrame, cols: list[str], m: int, k: int) -> DataFrame:
    """Rows (id, into, n, centre): the cluster each one is merged into, with the weight and centre that has then."""
    located = placed(clusters.select("id", "n", *cols), cols, 1 if m <= LAST_CLUSTERS else math.ceil(m / REGION_CLUSTERS))
    limits = located.groupBy("region").agg(F.min("n").alias("n"), *[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()
    lows, highs = (limits[[f"{side}_{c}" for c in cols]].to_numpy() for side in ("low", "high"))
    regions, lightest = limits["region"].to_numpy(), limits["n"].to_numpy()

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        x, w = np.column_stack([table[c].to_numpy() for c in cols]), table["n"].to_numpy()
        others = regions != table["region"][0].as_py()
        into = merge_inside(x, w, Boxes(lows[others], highs[others]), lightest[others], k)
        n = np.bincount(into, w, len(x))
        centre = {c: np.bincount(into, w * x[:, i], len(x))[into] / n[into] for i, c in enumerate(cols)}
        return pa.table({"id": table["id"], "into": table["id"].to_numpy()[into], "n": n[into], **centre})

    return materialize(located.groupBy("region").applyInArrow(merge, ", ".join(["id long, into long, n double", *[f"{c} double" for c in cols]])))


def _round_in_blocks(clusters: DataFrame, cols: list[str], m: int, k: int) -> DataFrame:
    """The same for one merge of every pair that is nearest to each other, but the k - 1 highest; the lowest pair always merges."""
    pairs = materialize(_nearest(clusters, cols, m).groupBy("square", "a", "b").count().where("count = 2").drop("count"))
    lowest = pairs.orderBy("square", "a").first()["a"]
    later = [r["a"] for r in pairs.orderBy(F.desc("square"), "a").limit(k - 1).collect() if r["a"] != lowest]
    merged = pairs.where(~F.col("a").isin(later)).select(F.col("b").alias("id"), F.col("a").alias("into"))
    moved = materialize(clusters.join(merged, "id", "left").withColumn("into", F.coalesce("into", "id")))
    centre = [(F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in cols]
    return materialize(moved.select("id", "into").join(moved.groupBy("into").agg(F.sum("n").alias("n"), *centre), "into").select("id", "into", "n", *cols))


def _nearest(clusters: DataFrame, cols: list[str], m: int) -> DataFrame:
    """For each of the ``m`` clusters (id, n, centre) the pair with its nearest one by Ward
    distance: square of the height, a and b with a < b. Equal squares are ordered by a and b;
    roots are not compared, as rounding gives some different squares the same root."""
    query_blocks, reference_blocks = math.ceil(m / QUERY_ROWS), math.ceil(m / REFERENCE_ROWS)

    def nearest(queries: pa.Table, references: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and references.num_rows:
            ids, w, *x = (queries[c].to_numpy() for c in ("id", "n", *cols))
            order = np.argsort(references["other_id"].to_numpy())
            other, v, *y = (references[f"other_{c}"].to_numpy()[order] for c in ("id", "n", *cols))
            own = np.minimum(np.searchsorted(other, ids), len(other) - 1)
            for low in range(0, len(ids), 16):
                part = slice(low, low + 16)
                d = sum(np.subtract.outer(p[part], q) ** 2 for p, q in zip(x, y, strict=True))
                d *= 2.0 * np.multiply.outer(w[part], v) / np.add.outer(w[part], v)
                same = np.flatnonzero(other[own[part]] == ids[part])
                d[same, own[part][same]] = np.inf
                best = d.argmin(axis=1)
                square = d[np.arange(len(d)), best]
                kept = np.isfinite(square)
                found.append((ids[part][kept], square[kept], other[best][kept]))
        i, s, o = (np.concatenate(z) for z in zip(*found, strict=True)) if found else (np.array([], np.int64), np.array([]), np.array([], np.int64))
        return pa.table({"id": i, "square": s, "a": np.minimum(i, o), "b": np.maximum(i, o)})

    def block(blocks: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    queries = clusters.select("id", "n", *cols, block(query_blocks, 1).alias("q"), every(reference_blocks).alias("r"))
    references = clusters.select(*[F.col(c).alias(f"other_{c}") for c in ("id", "n", *cols)], every(query_blocks).alias("q"), block(reference_blocks, 2).alias("r"))
    found = queries.groupBy("q", "r").cogroup(references.groupBy("q", "r")).applyInArrow(nearest, "id long, square double, a long, b long")
    return found.groupBy("id").agg(F.min(F.struct("square", "a", "b")).alias("pair")).select("pair.*")


def ward_labels(points: DataFrame, key: str, cols: list[str], k: int) -> DataFrame:
    """``points`` with the column ``cluster``: the ``k`` Ward clusters of all rows (arbitrary numbers).

    The k - 1 highest merges of the tree are those that the cut undoes. A round
    therefore leaves its k - 1 highest merges for later, so that none of those it
    makes is among them.
    """
    at = [F.col(c).cast("double").alias(c) for c in cols]
    locations = points.select(key, *at).groupBy(*cols).agg(F.xxhash64(F.min(F.col(key).cast("long"))).alias("id"), F.count("*").cast("double").alias("n"))
    clusters = members = materialize(locations)
    steps, m, stuck = [], clusters.count(), False
    while m > max(FEW_CLUSTERS, k):
        steps.append((_round_in_blocks if stuck else _round_in_regions)(clusters, cols, m, k))
        clusters = steps[-1].where("id = into").drop("into")
        before, m = m, clusters.count()
        stuck = not stuck and m > STUCK * before
    labels = points.sparkSession.createDataFrame(_few_labels(clusters.toPandas(), cols, k), "id long, cluster long")
    for step in reversed(steps):
        labels = step.select("id", "into").join(labels.withColumnRenamed("id", "into"), "into").drop("into")
    located = members.join(labels, "id").select("cluster", *[F.col(c).alias(f"_{c}") for c in cols])
    same = [F.col(c).cast("double") == F.col(f"_{c}") for c in cols]
    return points.join(located, same).drop(*[f"_{c}" for c in cols])


def ward_chain(centres: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Ward merges of weighted centroids by the nearest-neighbour chain.

    Returns rows (a, b, height, size) in merge order sorted by height, with
    clusters numbered as in SciPy: inputs 0..m-1, merge i creates m + i.
    Ward distance of clusters A and B is sqrt(2 nA nB / (nA + nB)) * |cA - cB|.
    """
    m = len(centres)
    c = centres.astype(float).copy()
    w = weights.astype(float).copy()
    active = np.ones(m, dtype=bool)
    merges = []
    chain: list[int] = []
    while active.sum() > 1:
        if not chain:
            chain.append(int(np.argmax(active)))
        x = chain[-1]
        d = np.sqrt(2.0 * w[x] * w / (w[x] + w)) * np.sqrt(((c - c[x]) ** 2).sum(1))
        d[~active] = np.inf
        d[x] = np.inf
        y = int(np.argmin(d))
        if len(chain) > 1 and d[chain[-2]] <= d[y]:
            y = chain[-2]
        if len(chain) > 1 and y == chain[-2]:
            chain.pop()
            chain.pop()
            h = float(d[y])
            merges.append((x, y, h))
            nw = w[x] + w[y]
            c[y] = (w[x] * c[x] + w[y] * c[y]) / nw
            w[y] = nw
            active[x] = False
        else:
            chain.append(y)
    return _as_tree(merges, weights, m)


def _as_tree(merges, weights, m) -> np.ndarray:
    """Sort merges by height and renumber into SciPy's convention."""
    order = sorted(range(len(merges)), key=lambda i: merges[i][2])
    parent = list(range(m))
    label = {i: i for i in range(m)}
    size = {i: float(weights[i]) for i in range(m)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    out = []
    for step, i in enumerate(order):
        a, b, h = merges[i]
        ra, rb = find(a), find(b)
        la, lb = label[ra], label[rb]
        s = size[ra] + size[rb]
        parent[ra] = rb
        label[rb] = m + step
        size[rb] = s
        out.append((min(la, lb), max(la, lb), h, s))
    return np.array(out, dtype=float).reshape(-1, 4)


def cut_tree(tree: np.ndarray, m: int, k: int) -> np.ndarray:
    """Flat labels of the m leaves after all but the last k - 1 merges (arbitrary numbers)."""
    parent = list(range(2 * m))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for step in range(max(m - k, 0)):
        a, b = int(tree[step, 0]), int(tree[step, 1])
        parent[find(a)] = m + step
        parent[find(b)] = m + step
    return np.array([find(i) for i in range(m)])


def linkage_tree(points: np.ndarray, method: str) -> np.ndarray:
    """Merge table (a, b, height, size) of ``method`` linkage over the points (Euclidean).

    Nearest-neighbour chain on a full distance matrix with Lance-Williams
    updates; meant for a bounded sample.
    """
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    size = np.ones(n)
    active = np.ones(n, dtype=bool)
    merges = []
    chain: list[int] = []
    while active.sum() > 1:
        if not chain:
            chain.append(int(np.argmax(active)))
        x = chain[-1]
        row = np.where(active, d[x], np.inf)
        row[x] = np.inf
        y = int(np.argmin(row))
        if len(chain) > 1 and row[chain[-2]] <= row[y]:
            y = chain[-2]
        if len(chain) > 1 and y == chain[-2]:
            chain.pop()
            chain.pop()
            h = float(d[x, y])
            merges.append((x, y, h))
            nx, ny = size[x], size[y]
            if method == "complete":
                new = np.maximum(d[x], d[y])
            elif method == "average":
                new = (nx * d[x] + ny * d[y]) / (nx + ny)
            elif method == "ward":
                new = np.sqrt(np.maximum(((size + nx) * d[x] ** 2 + (size + ny) * d[y] ** 2 - size * h * h) / (size + nx + ny), 0.0))
            else:
                raise ValueError(f"unknown linkage: {method}")
            d[y, :] = new
            d[:, y] = new
            d[y, y] = np.inf
            size[y] = nx + ny
            active[x] = False
            d[x, :] = np.inf
            d[:, x] = np.inf
        else:
            chain.append(y)
    return _as_tree(merges, np.ones(n), n)


def cophenetic_heights(tree: np.ndarray, n: int) -> np.ndarray:
    """Condensed (upper-triangle, row-major) merge heights of every leaf pair."""
    members = {i: [i] for i in range(n)}
    coph = np.zeros((n, n))
    for step in range(len(tree)):
        a, b, h = int(tree[step, 0]), int(tree[step, 1]), tree[step, 2]
        ma, mb = members.pop(a), members.pop(b)
        coph[np.ix_(ma, mb)] = h
        coph[np.ix_(mb, ma)] = h
        members[n + step] = ma + mb
    iu = np.triu_indices(n, 1)
    return coph[iu]


def cophenetic_correlation(points: np.ndarray, tree: np.ndarray) -> float | None:
    n = len(points)
    if n < 3:
        return None
    iu = np.triu_indices(n, 1)
    dist = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))[iu]
    coph = cophenetic_heights(tree, n)
    if dist.std() == 0 or coph.std() == 0:
        return None
    return float(np.corrcoef(dist, coph)[0, 1])


def tree_frame(tree: np.ndarray, linkage: str) -> pd.DataFrame:
    """The merge table as rows (linkage, step, left, right, height, size)."""
    return pd.DataFrame(
        {
            "linkage": linkage,
            "step": np.arange(1, len(tree) + 1, dtype=np.int32),
            "left": tree[:, 0].astype(np.int64),
            "right": tree[:, 1].astype(np.int64),
            "height": tree[:, 2],
            "size": tree[:, 3].astype(np.int64),
        }
    )


def seeded_sample(points: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """The ``size`` records with the smallest seeded hash of their key: a sample that does not
    depend on partitioning or row order."""
    return points.withColumn("_h", F.xxhash64(F.col(key), F.lit(seed))).orderBy("_h", key).limit(size).drop("_h")


def _few_labels(clusters: pd.DataFrame, cols: list[str], k: int) -> pd.DataFrame:
    """Ward labels (arbitrary numbers) of a small table of weighted clusters."""
    m = len(clusters)
    labels = np.arange(m)
    if m > k:
        clusters = clusters.sort_values("id")
        labels = cut_tree(ward_chain(clusters[cols].to_numpy(float), clusters["n"].to_numpy(float)), m, k)
    return pd.DataFrame({"id": clusters["id"].to_numpy(), "cluster": labels})
