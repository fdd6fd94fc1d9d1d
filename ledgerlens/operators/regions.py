"""Nearest points by region: boxes of about equally many points, one task each.

A few splits, found on a sample, cut space into regions, so dense places get
small regions and sparse ones large regions. Each point first meets the points
of its own region. Only those whose search radius reaches another region's box
are then sent there. The sample decides how even the tasks are, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize

REGION_ROWS = 50_000
LEAST_ROWS = 2000
SPLIT_SAMPLE = 100_000
#: Points compared with their surroundings at once, and distances held at a time.
BLOCK_ROWS = 64
CELLS = 4_000_000
#: Boxes are searched a little further than the radius, so that rounding hides no point.
MARGIN = 1 + 1e-9


def split_blocks(x: np.ndarray, rows: int) -> list[np.ndarray]:
    """Row numbers of ``x`` in compact blocks of at most ``rows``, halved along the longest side."""
    waiting, blocks = [np.arange(len(x))], []
    while waiting:
        block = waiting.pop()
        if len(block) <= rows:
            blocks.append(block)
            continue
        own = x[block]
        order = np.argpartition(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], len(own) // 2)
        waiting += [block[order[:len(own) // 2]], block[order[len(own) // 2:]]]
    return blocks


def splits(x: np.ndarray, regions: int) -> list[tuple]:
    """Nodes (axis, limit, left, right) of a tree with ``regions`` leaves; a leaf i stands as ~i."""
    nodes, leaves = [], iter(range(regions))

    def build(rows: np.ndarray, n: int) -> int:
        if n == 1:
            return ~next(leaves)
        me = len(nodes)
        nodes.append(None)
        axis, limit = 0, 0.0
        if len(rows):
            axis = int(np.argmax(rows.max(axis=0) - rows.min(axis=0)))
            limit = float(np.quantile(rows[:, axis], (n // 2) / n))
        low = rows[:, axis] <= limit
        nodes[me] = (axis, limit, build(rows[low], n // 2), build(rows[~low], n - n // 2))
        return me

    build(x, regions)
    return nodes


def leaf_of(x: np.ndarray, nodes: list[tuple]) -> np.ndarray:
    """The leaf of the tree ``nodes`` that each row of ``x`` falls into."""
    if not nodes:
        return np.zeros(len(x), np.int32)
    axis, limit, left, right = (np.array(column) for column in zip(*nodes, strict=True))
    at, moving = np.zeros(len(x), np.int32), np.arange(len(x))
    while len(moving):
        node = at[moving]
        at[moving] = np.where(x[moving, axis[node]] <= limit[node], left[node], right[node])
        moving = moving[at[moving] >= 0]
    return ~at


def placed(points: DataFrame, cols: list[str], regions: int | None = None) -> DataFrame:
    """``points`` with the number of their region in column ``region``, written once."""
    n = points.count()
    regions = regions or max(math.ceil(n / REGION_ROWS), min(4 * points.sparkSession.sparkContext.defaultParallelism, n // LEAST_ROWS), 1)
    share = F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) < F.lit(int(min(1.0, SPLIT_SAMPLE / max(n, 1)) * (1 << 30)))
    sample = points.where(share).select(*cols).toPandas().to_numpy(float) if regions > 1 else np.zeros((0, len(cols)))
    nodes = splits(sample, regions)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols])
            yield pa.record_batch([*batch.columns, pa.array(leaf_of(x, nodes))], [*batch.schema.names, "region"])

    return materialize(points.mapInArrow(place, T.StructType([*points.schema.fields, T.StructField("region", T.IntegerType())])))


class Boxes:
    """Boxes around groups of points, to find those within a radius of another box."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray):
        self.lows, self.highs = lows, highs

    @classmethod
    def around(cls, x: np.ndarray, blocks: list[np.ndarray]) -> Boxes:
        return cls(np.array([x[b].min(axis=0) for b in blocks]), np.array([x[b].max(axis=0) for b in blocks]))

    def gaps(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Squared distance of each box to the box from ``low`` to ``high``."""
        gap = np.maximum(np.maximum(self.lows - high, low - self.highs), 0)
        return (gap * gap).sum(axis=-1)

    def within(self, low: np.ndarray, high: np.ndarray, radius) -> np.ndarray:
        return self.gaps(low, high) <= np.square(radius) * MARGIN


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows; subtracting first keeps points at one place at distance 0."""
    total = np.zeros((len(a), len(b)))
    for c in range(a.shape[1]):
        total += np.subtract.outer(a[:, c], b[:, c]) ** 2
    return total


def _nearest(q: np.ndarray, x: np.ndarray, w: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances and weights of the ``k`` rows of ``x`` nearest to each row of ``q``, ascending; missing ones are infinitely far."""
    square, weight = np.full((len(q), k), np.inf), np.zeros((len(q), k))
    step = max(k, CELLS // max(len(q), 1))
    for at in range(0, len(x), step):
        found = _squares(q, x[at:at + step])
        weights = np.broadcast_to(w[at:at + step], found.shape)
        if found.shape[1] > k:
            near = np.argpartition(found, k - 1, axis=1)[:, :k]
            found, weights = np.take_along_axis(found, near, 1), np.take_along_axis(weights, near, 1)
        square, weight = np.hstack([square, found]), np.hstack([weight, weights])
        order = np.argsort(square, axis=1, kind="stable")[:, :k]
        square, weight = np.take_along_axis(square, order, 1), np.take_along_axis(weight, order, 1)
    return np.sqrt(square), weight


def _kth(distance: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """The distance at which the weights reach ``k``, infinite if they never do."""
    place = (np.cumsum(weight, axis=1) < k).sum(axis=1)
    return np.where(place < k, distance[np.arange(len(distance)), np.minimum(place, k - 1)], np.inf)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rows) if rows else [], kind))


def _region_boxes(located: DataFrame, cols: list[str]) -> tuple[np.ndarray, Boxes]:
    """The region numbers in use and the boxes around their points."""
    limits = located.groupBy("region").agg(*[F.min(c).alias(f"low_{c}") for c in cols], *[F.max(c).alias(f"high_{c}") for c in cols]).toPandas()
    return limits["region"].to_numpy(), Boxes(limits[[f"low_{c}" for c in cols]].to_numpy(), limits[[f"high_{c}" for c in cols]].to_numpy())


def _matrix(table: pa.Table, cols: list[str]) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in cols])


def kth_distance(points: DataFrame, key: str, cols: list[str], weight: str, k: int) -> DataFrame:
    """Rows (key, kdist): the distance within which each point has points of total weight ``k``, itself included.

    Weights are at least 1, so the ``k`` nearest points decide. The total weight must reach ``k``.
    """
    located = placed(points.select(F.col(key).alias("id"), *cols, F.col(weight).alias("weight")), cols)
    regions, boxes = _region_boxes(located, cols)

    def at_home(table: pa.Table) -> pa.Table:
        x, w = _matrix(table, cols), table["weight"].to_numpy()
        others = regions != table["region"][0].as_py()
        blocks = split_blocks(x, BLOCK_ROWS)
        around = Boxes.around(x, blocks)
        kdist = np.zeros(len(x))
        none = np.zeros(0)
        visits, distances, weights = [none] * len(x), [none] * len(x), [none] * len(x)
        for block, low, high in zip(blocks, around.lows, around.highs, strict=True):
            q = x[block]
            reach = _nearest(q, q, w[block], k)[0][:, -1].max()
            near = np.concatenate([blocks[i] for i in np.flatnonzero(around.within(low, high, reach))])
            near = near[Boxes(x[near], x[near]).within(low, high, reach)]
            d, v = _nearest(q, x[near], w[near], k)
            kdist[block] = own = _kth(d, v, k)
            for r in np.flatnonzero(others & boxes.within(low, high, own.max())):
                for i in np.flatnonzero(Boxes(q, q).within(boxes.lows[r], boxes.highs[r], own)):
                    visits[block[i]] = np.append(visits[block[i]], regions[r])
                    distances[block[i]], weights[block[i]] = d[i][v[i] > 0], v[i][v[i] > 0]
        return pa.table({"id": table["id"], **{c: table[c] for c in cols}, "kdist": kdist,
                         "visits": _lists(visits, pa.int32()), "distances": _lists(distances, pa.float64()), "weights": _lists(weights, pa.float64())})

    def visiting(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        ids, distances, weights = [], [], []
        if guests.num_rows and hosts.num_rows:
            q, own, x, w = _matrix(guests, cols), guests["kdist"].to_numpy(), _matrix(hosts, cols), hosts["weight"].to_numpy()
            hosting = split_blocks(x, BLOCK_ROWS)
            around, guest_ids = Boxes.around(x, hosting), guests["id"].to_numpy()
            for block in split_blocks(q, BLOCK_ROWS):
                low, high, reach = q[block].min(axis=0), q[block].max(axis=0), own[block].max()
                found = [hosting[i] for i in np.flatnonzero(around.within(low, high, reach))]
                if not found:
                    continue
                near = np.concatenate(found)
                near = near[Boxes(x[near], x[near]).within(low, high, reach)]
                d, v = _nearest(q[block], x[near], w[near], k)
                closer = (v > 0) & (d < own[block, None])
                for i in np.flatnonzero(closer.any(axis=1)):
                    ids.append(guest_ids[block[i]])
                    distances.append(d[i][closer[i]])
                    weights.append(v[i][closer[i]])
        return pa.table({"id": pa.array(ids, pa.int64()), "distances": _lists(distances, pa.float64()), "weights": _lists(weights, pa.float64())})

    places = ", ".join(f"{c} double" for c in cols)
    lists = "distances array<double>, weights array<double>"
    first = materialize(located.groupBy("region").applyInArrow(at_home, f"id long, {places}, kdist double, visits array<int>, {lists}"))
    guests = first.select("id", *cols, "kdist", F.explode("visits").alias("region"))
    hosts = located.select(*cols, "weight", F.col("region").alias("host"))
    found = guests.groupBy("region").cogroup(hosts.groupBy("host")).applyInArrow(visiting, f"id long, {lists}")
    open_ones = first.where(F.size("visits") > 0).select("id", "distances", "weights").unionByName(found)
    near = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("distances", "weights"))))
    reached = F.aggregate(
        "near", F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("kdist")),
        lambda sofar, x: F.when(sofar["weight"] >= k, sofar).otherwise(F.struct((sofar["weight"] + x["weights"]).alias("weight"), x["distances"].alias("kdist"))),
    )
    merged = open_ones.groupBy("id").agg(near.alias("near")).select("id", reached["kdist"].alias("kdist"))
    return first.where(F.size("visits") == 0).select("id", "kdist").unionByName(merged).withColumnRenamed("id", key)


def least_within(points: DataFrame, key: str, cols: list[str], radius: str, value: str, further: bool) -> DataFrame:
    """Rows (key, least): the smallest ``value`` among the points within each point's own ``radius``.

    With ``further``, the distance counts where it exceeds the value. Points
    with a null value are never found, and those with a null radius don't
    search; a search that finds nothing has no row.
    """
    located = placed(points.select(F.col(key).alias("id"), *cols, F.col(radius).cast("double").alias("radius"), F.col(value).alias("value")), cols)
    regions, boxes = _region_boxes(located.where("value IS NOT NULL"), cols)
    kind = dict(located.dtypes)["value"]

    def search(q: np.ndarray, reach: np.ndarray, x: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row of ``q`` whether a row of ``x`` lies within its reach, and the least value there."""
        most = np.inf if values.dtype.kind == "f" else np.iinfo(values.dtype).max
        least, met = np.full(len(q), most, values.dtype), np.zeros(len(q), bool)
        if not len(q) or not len(x):
            return met, least
        hosting = split_blocks(x, BLOCK_ROWS)
        around = Boxes.around(x, hosting)
        for block in split_blocks(q, BLOCK_ROWS):
            low, high, far = q[block].min(axis=0), q[block].max(axis=0), reach[block].max()
            near = np.concatenate([np.zeros(0, int), *[hosting[i] for i in np.flatnonzero(around.within(low, high, far))]])
            near = near[Boxes(x[near], x[near]).within(low, high, far)]
            for at in range(0, len(near), CELLS // BLOCK_ROWS):
                some = near[at:at + CELLS // BLOCK_ROWS]
                distance = np.sqrt(_squares(q[block], x[some]))
                inside = distance <= reach[block, None]
                found = np.maximum(distance, values[some]) if further else np.broadcast_to(values[some], distance.shape)
                least[block] = np.minimum(least[block], np.where(inside, found, most).min(axis=1))
                met[block] |= inside.any(axis=1)
        return met, least

    def hosts_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        known = table.filter(table["value"].is_valid())
        return _matrix(known, cols), known["value"].to_numpy()

    def at_home(table: pa.Table) -> pa.Table:
        asking = table.filter(table["radius"].is_valid())
        q, reach = _matrix(asking, cols), asking["radius"].to_numpy()
        met, least = search(q, reach, *hosts_of(table))
        visits = [np.zeros(0)] * len(q)
        others = regions != table["region"][0].as_py()
        for block in split_blocks(q, BLOCK_ROWS) if len(q) else []:
            for r in np.flatnonzero(others & boxes.within(q[block].min(axis=0), q[block].max(axis=0), reach[block].max())):
                for i in block[Boxes(q[block], q[block]).within(boxes.lows[r], boxes.highs[r], reach[block])]:
                    visits[i] = np.append(visits[i], regions[r])
        return pa.table({"id": asking["id"], **{c: asking[c] for c in cols}, "radius": reach, "least": pa.array(least, mask=~met), "visits": _lists(visits, pa.int32())})

    def visiting(guests: pa.Table, hosts: pa.Table) -> pa.Table:
        met, least = search(_matrix(guests, cols), guests["radius"].to_numpy(), *hosts_of(hosts))
        return pa.table({"id": guests["id"], "least": pa.array(least, mask=~met)})

    places = ", ".join(f"{c} double" for c in cols)
    first = materialize(located.groupBy("region").applyInArrow(at_home, f"id long, {places}, radius double, least {kind}, visits array<int>"))
    guests = first.select("id", *cols, "radius", F.explode("visits").alias("region"))
    hosts = located.where("value IS NOT NULL").select(*cols, "value", F.col("region").alias("host"))
    found = guests.groupBy("region").cogroup(hosts.groupBy("host")).applyInArrow(visiting, f"id long, least {kind}")
    merged = first.where(F.size("visits") > 0).select("id", "least").unionByName(found).groupBy("id").agg(F.min("least").alias("least"))
    return first.where(F.size("visits") == 0).select("id", "least").unionByName(merged).where("least IS NOT NULL").withColumnRenamed("id", key)
