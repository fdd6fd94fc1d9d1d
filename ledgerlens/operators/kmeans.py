"""Many K-means models trained together (Lloyd's method with k-means++ seeding).

Every model is a (feature subset, k, restart) triple. Each iteration is one
scan of the points: every task assigns its rows to the nearest centre of
every active model and returns per-cluster sums, counts and costs, which are
model-sized and combine on the driver into new centres. Converged models drop
out, and so do restarts that reach the same centres as another one. Seeding is k-means++ done with exponential races (the row with the
smallest ``-log(u) / D^2`` wins), one scan per centre for all models at once.
Random numbers are hashes of (seed, model, step, key), so the result does not
depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)
_CHUNK = 128
#: Distances held at once while rows are assigned.
_CELLS = 4_000_000


@dataclass(frozen=True)
class Spec:
    """One model: its feature indices into the point columns, k and restart number."""

    features: tuple
    k: int
    restart: int


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return z ^ (z >> np.uint64(31))


def uniform(seed: int, model: int, step: int, keys: np.ndarray) -> np.ndarray:
    """Deterministic uniforms in (0, 1) for each key."""
    base = _splitmix(np.array([seed * 1_000_003 + model * 7919 + step], dtype=np.uint64))[0]
    h = _splitmix(keys.astype(np.uint64) ^ base)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _assign(x: np.ndarray, centres: np.ndarray):
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    return lab, d2[np.arange(len(x)), lab]


def _seed_pass(points: DataFrame, key: str, cols: list[str], specs: list[Spec], chosen: list[list], step: int, seed: int) -> list:
    """One k-means++ step for every model still needing a centre: the race winner's coordinates."""
    active = [m for m, s in enumerate(specs) if len(chosen[m]) < s.k]
    d = len(cols)

    def race(batches):
        best_key = np.full(len(specs), np.inf)
        best_row = np.zeros((len(specs), d))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            keys = pdf[key].to_numpy()
            for m in active:
                s = specs[m]
                u = uniform(seed, m, step, keys)
                if chosen[m]:
                    c = np.array(chosen[m])[:, list(s.features)]
                    _, w = _assign(x[:, list(s.features)], c)
                    with np.errstate(divide="ignore"):
                        r = np.where(w > 0, -np.log(u) / w, np.inf)
                else:
                    r = -np.log(u)
                i = int(np.argmin(r)) if len(r) else -1
                if i >= 0 and r[i] < best_key[m]:
                    best_key[m] = r[i]
                    best_row[m] = x[i]
        rows = [(m, float(best_key[m]), best_row[m].tolist()) for m in active if np.isfinite(best_key[m])]
        if rows:
            yield pd.DataFrame(rows, columns=["m", "r", "x"])

    out = points.mapInPandas(race, "m long, r double, x array<double>").groupBy("m").agg(F.min_by("x", "r").alias("x")).collect()
    return [(r["m"], r["x"]) for r in out]


def cluster_sums(x: np.ndarray, centres: np.ndarray, used: np.ndarray):
    """Assign rows to the nearest centre of many models at once.

    ``centres`` is (models, k, columns), with zeros in the columns that a model
    does not use; ``used`` (models, columns) marks those it does. Returns counts
    (models, k), coordinate sums (models, k, columns) and costs (models).
    """
    models, k, d = centres.shape
    count, total, cost = np.zeros((models, k)), np.zeros((models, k, d)), np.zeros(models)
    flat = centres.transpose(1, 0, 2).reshape(-1, d)
    half = (flat ** 2).sum(axis=1) / 2
    rows = max(1, _CELLS // len(flat))
    for start in range(0, len(x), rows):
        part = x[start:start + rows]
        # |x - c|^2 = |x|^2 - 2 (x c - |c|^2 / 2): the largest bracket belongs to the nearest centre.
        near = (part @ flat.T - half).reshape(len(part), k, models)
        best, label = near[:, 0], np.zeros((len(part), models), dtype=np.int16)
        for c in range(1, k):
            label[near[:, c] > best] = c
            best = np.maximum(best, near[:, c])
        cost += np.maximum((part ** 2) @ used.T - 2 * best, 0).sum(axis=0)
        for c in range(k):
            own = (label == c).astype(float)
            count[:, c] += own.sum(axis=0)
            total[:, c] += own.T @ part
    return count, total, cost


def _lloyd_pass(points: DataFrame, cols: list[str], specs: list[Spec], centres: dict, active: list[int]):
    """Per model and cluster: count and coordinate sums of the assigned rows, and the model's cost with its first cluster."""
    d = len(cols)
    groups = []
    for k in sorted({specs[m].k for m in active}):
        own = [m for m in active if specs[m].k == k]
        used = np.zeros((len(own), d))
        for i, m in enumerate(own):
            used[i, list(specs[m].features)] = 1
        groups.append((k, np.array(own), np.array([centres[m] for m in own]) * used[:, None, :], used))

    def step(batches):
        sums = [None] * len(groups)
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            for g, (_, _, own, used) in enumerate(groups):
                new = cluster_sums(x, own, used)
                sums[g] = new if sums[g] is None else tuple(a + b for a, b in zip(sums[g], new))
        for (k, models, _, _), found in zip(groups, sums):
            if found:
                count, total, cost = found
                costs = np.zeros((len(models), k))
                costs[:, 0] = cost
                yield pd.DataFrame({"m": np.repeat(models, k), "c": np.tile(np.arange(k), len(models)), "n": count.ravel(), "cost": costs.ravel(), "s": list(total.reshape(-1, d))})

    return (
        points.select(*cols).mapInPandas(step, "m long, c long, n double, cost double, s array<double>")
        .groupBy("m", "c")
        .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), F.array(*[F.sum(F.col("s")[j]) for j in range(d)]).alias("s"))
        .collect()
    )


def fit_many(points: DataFrame, key: str, cols: list[str], specs: list[Spec], seed: int = 42, max_iter: int = 300, tol: float = 1e-12,
             chunk: int = _CHUNK):
    """Train every model; returns per model (centres over all ``cols``, cost, iterations).

    ``chunk`` models share one scan of the points per iteration.
    """
    cores = points.sparkSession.sparkContext.defaultParallelism
    kept = points.select(key, *cols)
    if len(specs) > chunk // 2 and kept.rdd.getNumPartitions() < cores:
        kept = kept.repartition(cores, key)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        chosen: list[list] = [[] for _ in specs]
        for step in range(max(s.k for s in specs)):
            for m, x in _seed_pass(kept, key, cols, specs, chosen, step, seed):
                chosen[m].append(x)
        centres = {m: np.array(c, dtype=float) for m, c in enumerate(chosen)}
        cost = {m: np.inf for m in range(len(specs))}
        iters = {m: 0 for m in range(len(specs))}
        active = [m for m in range(len(specs)) if len(chosen[m]) == specs[m].k]
        reached: dict[tuple, int] = {}
        twins: dict[int, int] = {}
        for _ in range(max_iter):
            if not active:
                break
            current, done = list(active), set()
            for start in range(0, len(current), chunk):
                part = current[start:start + chunk]
                rows = _lloyd_pass(kept, cols, specs, centres, part)
                by_model: dict[int, list] = {}
                for r in rows:
                    by_model.setdefault(r["m"], []).append(r)
                for m in part:
                    new = centres[m].copy()
                    total = 0.0
                    for r in by_model.get(m, []):
                        total += r["cost"]
                        if r["n"] > 0:
                            new[r["c"]] = np.array(r["s"]) / r["n"]
                    f = list(specs[m].features)
                    shift = float(((new[:, f] - centres[m][:, f]) ** 2).sum())
                    cost[m] = total
                    iters[m] += 1
                    centres[m] = new
                    place = new[:, f].round(9)
                    state = (specs[m].features, specs[m].k, place[np.lexsort(place.T)].tobytes())
                    twin = reached.setdefault(state, m)
                    if twin != m:
                        twins[m] = twin
                    if shift <= tol or twin != m:
                        done.add(m)
            active = [m for m in active if m not in done]
        for m in sorted(twins, reverse=True):
            end = twins[m]
            while end in twins:
                end = twins[end]
            centres[m], cost[m], iters[m] = centres[end], cost[end], iters[end]
        return {m: (centres[m], cost[m], iters[m]) for m in range(len(specs))}
    finally:
        kept.unpersist()


def best_by_group(specs: list[Spec], fits: dict) -> dict:
    """Lowest-cost restart per (features, k): {(features, k): model index}."""
    best: dict = {}
    for m, s in enumerate(specs):
        g = (s.features, s.k)
        if g not in best or fits[m][1] < fits[best[g]][1]:
            best[g] = m
    return best


def assign(points: DataFrame, cols: list[str], labelled: dict[str, tuple], keep: list[str]) -> DataFrame:
    """Adds one label column per named model (nearest centre), in one narrow pass.

    ``labelled`` maps an output column to (feature indices, centres over all cols).
    """
    names = list(labelled)

    def run(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            labels = {}
            for name in names:
                f, c = labelled[name]
                lab, _ = _assign(x[:, list(f)], c[:, list(f)])
                labels[name] = lab.astype(np.int32)
            yield pd.concat([pdf[keep].reset_index(drop=True), pd.DataFrame(labels)], axis=1)

    schema_fields = ", ".join(f"{n} int" for n in names)
    base = points.select(*dict.fromkeys(keep + cols))
    types = dict(base.dtypes)
    keep_schema = ", ".join(f"{k} {types[k]}" for k in keep)
    return base.mapInPandas(run, f"{keep_schema}, {schema_fields}")


def relabel_by_size(labels: DataFrame, column: str, key: str) -> DataFrame:
    """Renumber clusters by size descending, ties by the smallest key, so numbers are stable."""
    order = labels.groupBy(column).agg(F.count("*").alias("_n"), F.min(key).alias("_k"))
    rows = order.orderBy(F.col("_n").desc(), F.col("_k").asc()).collect()
    mapping = F.create_map(*[x for i, r in enumerate(rows) for x in (F.lit(r[column]), F.lit(i))])
    return labels.withColumn(column, F.element_at(mapping, F.col(column)).cast("int"))
