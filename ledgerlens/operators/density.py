"""Density clustering on low-dimensional points: k-distance, DBSCAN and the radius search.

Points are first collapsed to distinct locations with a weight, so a clump
of identical points is one row. Neighbours are sought within regions of about
equally many locations, so that dense places cost no more than others. Point
pairs are never written as rows.

* A location is a core at radius eps exactly when its k-distance (self
  included) is at most eps, so DBSCAN needs no separate counting pass.
* Clusters are connected components of the core graph. Cores are grouped
  into sub-cells of side eps/sqrt(3), whose diagonal is eps, so all cores of
  a sub-cell are one node, and the outermost ones tell most of its links. One grouped pass over (radius, cell) for every
  radius at once links sub-cells within two steps that hold a pair of cores
  within eps (skipping pairs already joined, trying nearest points first)
  and returns each local component as a star; the global components come
  from min-label propagation with pointer jumping, written to the
  checkpoint folder at every round.
* A location stops being noise at r(p) = min over q of max(d(p, q), kdist(q)),
  q ranging over p itself and its neighbours, so one pass gives the noise
  count of every radius.

Grids suit a handful of dimensions (3 here); cost grows with 3^d.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.regions import kth_distance, least_within, placed
from ledgerlens.session import materialize

OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))

#: Sub-cells with more cores than this are outlined by their outermost ones.
OUTLINED = 16


def locations(points: DataFrame, key: str, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct locations (loc id = smallest key there, weight = records) and the key -> loc map."""
    locs = points.groupBy(*cols).agg(F.min(key).alias("loc"), F.count("*").cast("double").alias("w"))
    locs = materialize(locs.select("loc", *cols, "w"))
    mapping = points.select(key, *cols).join(locs.select("loc", *cols), cols).select(key, "loc")
    return locs, mapping


def start_cell(n_records: int, k: int) -> float:
    """First cell size: about the radius that holds k points at uniform density in unit range."""
    return max(2.0 * (k / max(n_records, 1)) ** (1.0 / 3.0), 1e-6)


def k_distance(locs: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """Rows (loc, kdist): the k-th smallest distance from each location to all records, self included.

    Null when fewer than k records exist.
    """
    if (locs.agg(F.sum("w").alias("n")).first()["n"] or 0) < k:
        return locs.select("loc", F.lit(None).cast("double").alias("kdist"))
    return kth_distance(locs, "loc", cols, "w", k)


def components(edges: DataFrame, group: str = "e") -> DataFrame:
    """Connected components per ``group``: rows (group, v, label = smallest node id of its component).

    ``edges`` has columns (group, a, b); self edges introduce isolated nodes.
    """
    both = edges.select(group, F.col("a").alias("v"), F.col("b").alias("u")).unionByName(
        edges.select(group, F.col("b").alias("v"), F.col("a").alias("u"))
    )
    both = materialize(both.distinct())
    labels = materialize(both.groupBy(group, "v").agg(F.least(F.min("u"), F.first("v")).alias("l")))
    while True:
        spread = both.join(labels.select(group, F.col("v").alias("u"), F.col("l").alias("lu")), [group, "u"]).groupBy(group, "v").agg(
            F.min("lu").alias("m")
        )
        stepped = labels.join(spread, [group, "v"], "left").select(group, "v", F.least("l", F.coalesce("m", "l")).alias("l"))
        jumped = stepped.alias("s").join(
            stepped.select(group, F.col("v").alias("lv"), F.col("l").alias("ll")).alias("p"),
            (F.col(f"s.{group}") == F.col(f"p.{group}")) & (F.col("s.l") == F.col("p.lv")), "left",
        ).select(F.col(f"s.{group}").alias(group), F.col("s.v").alias("v"), F.least(F.col("s.l"), F.coalesce(F.col("p.ll"), F.col("s.l"))).alias("l"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.select(group, "v", F.col("l").alias("old")), [group, "v"]).where(F.col("l") != F.col("old")).count()
        labels = jumped
        if changed == 0:
            return labels


# Sub-cells per cell side in the link pass: wider cells mean fewer, larger tasks and fewer
# copies of each core (only cores within eps of a neighbour's box are copied to it).
CELL_SUBS = 4


def _sub_side(eps):
    """Side of a sub-cell at radius eps: its diagonal is just under eps, so any two points of
    one sub-cell are neighbours. (A column expression or a float.)"""
    return eps * (1.0 - 1e-9) / math.sqrt(3.0)


def _cores(locs_k: DataFrame, cols: list[str], radii: list[float]) -> DataFrame:
    """Every core location at every radius index e, with its sub-cell coordinates."""
    eps = F.array(*[F.lit(float(r)) for r in radii])
    cores = locs_k.where(F.col("kdist").isNotNull()).select("loc", *cols, "kdist", F.posexplode(eps).alias("e", "eps"))
    cores = cores.where(F.col("kdist") <= F.col("eps")).drop("kdist")
    side = _sub_side(F.col("eps"))
    subs = [F.floor(F.col(c) / side).cast("long").alias(f"s{i}") for i, c in enumerate(cols)]
    return cores.select("e", "eps", "loc", *cols, *subs)


def core_reps(locs_k: DataFrame, cols: list[str], radii: list[float]) -> DataFrame:
    """Rows (e, eps, loc, cols..., s0.., rep) for every core location at every radius index e.

    ``s0..`` are the sub-cell coordinates at that radius and ``rep`` the
    smallest core location of the sub-cell. All cores of one sub-cell are
    within eps of each other, so the sub-cell is one node of the core graph.
    Requires column ``kdist`` on ``locs_k``.
    """
    cores = _cores(locs_k, cols, radii)
    keys = ["e"] + [f"s{i}" for i in range(len(cols))]
    reps = cores.groupBy(*keys).agg(F.min("loc").alias("rep"))
    return materialize(cores.join(reps, keys))


def core_links(reps: DataFrame, cols: list[str]) -> DataFrame:
    """Star edges (e, a, b) between sub-cell representatives whose cores link within eps.

    Cells of ``CELL_SUBS`` sub-cells per side hold whole sub-cells and are at
    least eps wide, so every neighbour of a cell's cores lies in the 27 cells
    around it.
    Each core is copied to the neighbouring cells whose box it is within eps
    of; one task per (radius, cell) links the cell's sub-cells to sub-cells
    within two steps, skipping pairs already joined, and returns each local
    component as a star from its smallest representative.
    """
    return _links(reps.withColumn("partial", F.lit(False)), cols).where("sure").drop("sure")


def _links(points: DataFrame, cols: list[str]) -> DataFrame:
    """The stars of :func:`core_links` as sure edges, for cores or outlines of them.

    Sub-cells marked ``partial`` have more cores than ``points`` holds. Pairs
    that only those could link are edges with ``sure`` false.
    """
    d = len(cols)
    side = _sub_side(F.col("eps")) * CELL_SUBS
    cell = [F.floor(F.col(f"s{i}") / F.lit(CELL_SUBS)).cast("long") for i in range(d)]
    shifts = F.array(*[F.array(*[F.lit(v) for v in o]) for o in OFFSETS])
    moved = points.select("*", *[c.alias(f"c{i}") for i, c in enumerate(cell)], F.explode(shifts).alias("_o"))
    moved = moved.select(
        "e", "eps", "loc", *cols, *[f"s{i}" for i in range(d)], "rep", "partial",
        *[(F.col(f"c{i}") + F.col("_o")[i]).alias(f"t{i}") for i in range(d)],
    )
    gap2 = sum(
        F.pow(F.greatest(F.lit(0.0), F.col(f"t{i}") * side - F.col(c), F.col(c) - (F.col(f"t{i}") + 1) * side), 2)
        for i, c in enumerate(cols)
    )
    beside = F.col("partial")
    for i in range(d):
        first = F.col(f"t{i}") * CELL_SUBS
        beside = beside & F.col(f"s{i}").between(first - 2, first + CELL_SUBS + 1)
    moved = moved.where((gap2 <= F.col("eps") * F.col("eps")) | beside)
    keys = ["e"] + [f"t{i}" for i in range(d)]
    return moved.groupBy(*keys).applyInPandas(_link_task(cols), "e int, a long, b long, sure boolean")


def _linked(pa: np.ndarray, pb: np.ndarray, lo_a, hi_a, lo_b, hi_b, eps: float, block: int = 512) -> bool:
    """Whether some point of ``pa`` lies within eps of some point of ``pb``.

    Only points within eps of the other box can match; candidates are tried
    nearest-first, so linked dense sub-cells are settled in the first block.
    """
    ga = np.maximum(0.0, np.maximum(lo_b - pa, pa - hi_b))
    pa = pa[(ga * ga).sum(1) <= eps * eps]
    gb = np.maximum(0.0, np.maximum(lo_a - pb, pb - hi_a))
    pb = pb[(gb * gb).sum(1) <= eps * eps]
    if len(pa) == 0 or len(pb) == 0:
        return False
    ca, cb = (lo_a + hi_a) / 2.0, (lo_b + hi_b) / 2.0
    pa = pa[np.argsort(((pa - cb) ** 2).sum(1), kind="stable")]
    pb = pb[np.argsort(((pb - ca) ** 2).sum(1), kind="stable")]
    e2 = eps * eps
    for i in range(0, len(pa), block):
        qa = pa[i : i + block]
        for j in range(0, len(pb), 4 * block):
            diff = qa[:, None, :] - pb[None, j : j + 4 * block, :]
            if ((diff * diff).sum(-1) <= e2).any():
                return True
    return False


def _link_task(cols):
    def task(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"e": pd.Series([], dtype="int32"), "a": pd.Series([], dtype="int64"), "b": pd.Series([], dtype="int64"), "sure": pd.Series([], dtype="bool")})
        if pdf.empty:
            return empty
        d = len(cols)
        e = int(pdf["e"].iloc[0])
        eps = float(pdf["eps"].iloc[0])
        side = _sub_side(eps)
        home_cell = np.array([int(pdf[f"t{i}"].iloc[0]) for i in range(d)])
        sub = pdf[[f"s{i}" for i in range(d)]].to_numpy(np.int64)
        pts = pdf[cols].to_numpy(float)
        rep = pdf["rep"].to_numpy(np.int64)
        keys, inv = np.unique(sub, axis=0, return_inverse=True)
        inv = inv.reshape(-1)
        order = np.argsort(inv, kind="stable")
        bounds = np.searchsorted(inv[order], np.arange(len(keys) + 1))
        members = [order[bounds[i] : bounds[i + 1]] for i in range(len(keys))]
        krep = np.array([rep[m[0]] for m in members], dtype=np.int64)
        parent = list(range(len(keys)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        home = np.nonzero((np.floor_divide(keys, CELL_SUBS) == home_cell).all(1))[0]
        touched = set(int(h) for h in home)
        for a in home:
            near = np.nonzero(np.abs(keys - keys[a]).max(1) <= 2)[0]
            lo_a, hi_a = keys[a] * side, (keys[a] + 1) * side
            for b in near:
                if b == a or find(a) == find(b):
                    continue
                lo_b, hi_b = keys[b] * side, (keys[b] + 1) * side
                if _linked(pts[members[a]], pts[members[b]], lo_a, hi_a, lo_b, hi_b, eps):
                    parent[find(b)] = find(a)
                    touched.add(int(b))
        partial = np.array([pdf["partial"].iloc[m[0]] for m in members], bool)
        lows = np.array([pts[m].min(axis=0) for m in members])
        highs = np.array([pts[m].max(axis=0) for m in members])
        unsure = []
        for a in home:
            gap = np.maximum(np.maximum(lows - highs[a], lows[a] - highs), 0)
            for b in np.nonzero(((gap * gap).sum(1) <= eps * eps * (1 + 1e-9)) & (partial | partial[a]))[0]:
                if find(int(a)) != find(int(b)):
                    unsure.append((krep[a], krep[b]))
        nodes = np.array(sorted(touched), dtype=np.int64)
        roots = np.array([find(int(x)) for x in nodes], dtype=np.int64)
        best = {}
        for x, r in zip(nodes, roots):
            best[r] = min(best.get(r, krep[x]), krep[x])
        a, b = [best[r] for r in roots] + [x for x, _ in unsure], [*krep[nodes], *[y for _, y in unsure]]
        return pd.DataFrame({"e": e, "a": a, "b": b, "sure": np.arange(len(a)) < len(nodes)}).astype({"e": "int32"})

    return task


def _outlines(locs_k: DataFrame, cols: list[str], radii: list[float]) -> DataFrame:
    """Cores as :func:`core_reps` gives them, but of crowded sub-cells only the outermost ones and the smallest id."""
    d = len(cols)
    directions = np.array([o for o in itertools.product((-1, 0, 1), repeat=d) if sum(map(abs, o)) in (1, d)], float)

    def outline(table: pa.Table) -> pa.Table:
        x, loc, kdist = np.column_stack([table[c].to_numpy() for c in cols]), table["loc"].to_numpy(), table["kdist"].to_numpy()
        found = []
        for e, eps in enumerate(radii):
            own = np.flatnonzero(kdist <= eps)
            if not len(own):
                continue
            sub = np.floor(x[own] / _sub_side(eps)).astype(np.int64)
            order = np.lexsort(sub.T)
            own, sub = own[order], sub[order]
            starts = np.flatnonzero(np.append(True, (sub[1:] != sub[:-1]).any(axis=1)))
            sizes = np.diff(np.append(starts, len(own)))
            cell = np.repeat(np.arange(len(starts)), sizes)
            kept = sizes[cell] <= OUTLINED
            for outward in [*(x[own] @ directions.T).T, -loc[own]]:
                furthest = np.flatnonzero(outward == np.maximum.reduceat(outward, starts)[cell])
                kept[furthest[np.unique(cell[furthest], return_index=True)[1]]] = True
            part = (np.add.reduceat(kept, starts, dtype=np.int64) < sizes)[cell]
            found.append(pa.table({
                "e": pa.array(np.full(kept.sum(), e, np.int32)), "eps": np.full(kept.sum(), float(eps)), "loc": loc[own[kept]],
                **{c: x[own[kept], i] for i, c in enumerate(cols)}, **{f"s{i}": sub[kept, i] for i in range(d)}, "partial": part[kept],
            }))
        return pa.concat_tables(found) if found else empty

    subs = [f"s{i}" for i in range(d)]
    empty = pa.table({"e": pa.array([], pa.int32()), "eps": pa.array([], pa.float64()), "loc": pa.array([], pa.int64()),
                      **{c: pa.array([], pa.float64()) for c in cols}, **{c: pa.array([], pa.int64()) for c in subs}, "partial": pa.array([], pa.bool_())})
    schema = ", ".join(["e int, eps double, loc long", *[f"{c} double" for c in cols], *[f"{c} long" for c in subs], "partial boolean"])
    located = placed(locs_k.where(F.col("kdist").isNotNull()).select("loc", *cols, "kdist"), cols)
    points = materialize(located.groupBy("region").applyInArrow(outline, schema))
    cells = points.groupBy("e", *subs).agg(F.min("loc").alias("rep"), F.max("partial").alias("partial"))
    return materialize(points.drop("partial").join(cells, ["e", *subs]))


def core_clusters(locs_k: DataFrame, cols: list[str], radii: list[float]) -> DataFrame:
    """Rows (e, v, label l): the cluster of each sub-cell's representative at every radius.

    Outlines of the sub-cells link almost all that belong together. The cores
    themselves are compared only in neighbouring sub-cells that are still in
    different clusters.
    """
    outlines = _outlines(locs_k, cols, radii)
    links = materialize(_links(outlines, cols))
    sure = links.where("sure").select("e", "a", "b")
    labels = components(sure)
    named = {c: labels.select("e", F.col("v").alias(c), F.col("l").alias(f"l{c}")) for c in "ab"}
    apart = links.where(~F.col("sure")).join(named["a"], ["e", "a"]).join(named["b"], ["e", "b"]).where("la <> lb")
    wanted = materialize(apart.select("e", F.explode(F.array("a", "b")).alias("rep")).distinct())
    if wanted.isEmpty():
        return labels
    subs = [f"s{i}" for i in range(len(cols))]
    cells = outlines.select("e", *subs, "rep").distinct().join(wanted, ["e", "rep"])
    cores = _cores(locs_k, cols, radii).join(F.broadcast(cells), ["e", *subs])
    return components(materialize(sure.unionByName(core_links(cores, cols))))


def border_links(locs_k: DataFrame, cols: list[str], eps: float) -> DataFrame:
    """For each non-core location within eps of a core: one such core (the smallest id)."""
    is_core = F.coalesce(F.col("kdist") <= F.lit(eps), F.lit(False))
    sides = locs_k.select("loc", *cols, F.when(~is_core, F.lit(float(eps))).alias("radius"), F.when(is_core, F.col("loc")).alias("core"))
    return least_within(sides, "loc", cols, "radius", "core", further=False).withColumnRenamed("least", "core")


def reach_radius(locs_k: DataFrame, cols: list[str], cap: float, start: float | None = None) -> DataFrame:
    """Rows (loc, r): the smallest radius at which the location stops being noise (capped search).

    r = min over q of max(d(p, q), kdist(q)), q = p or a neighbour; only q
    within min(kdist(p), cap) can improve on kdist(p). Values above the cap are
    reported as +inf. ``start`` has no effect; callers may still pass it.
    """
    near = locs_k.select("loc", *cols, "kdist", F.least(F.coalesce("kdist", F.lit(float("inf"))), F.lit(float(cap))).alias("radius"))
    found = least_within(near, "loc", cols, "radius", "kdist", further=True)
    r = F.least("kdist", "least")  # nulls are skipped
    return locs_k.select("loc", "kdist").join(found, "loc", "left").select("loc", F.when(r <= F.lit(float(cap)), r).otherwise(F.lit(float("inf"))).alias("r"))
