"""Exact search for the vectors with the largest inner product, by branch and bound in ball trees.

Vectors are dealt into shards, each held as a ball tree. A query descends in
order of an upper bound on the inner product within each ball and skips balls
whose bound is below its current k-th score. Every query first searches one
shard; the k-th score found there starts its search in all others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

LEAF = 256
SHARD_ROWS = 4_000
BLOCK_QUERIES = 2_000


class BallTree:
    """Rows split in halves along the direction of widest spread; each ball has a centre and a radius."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.balls: list[tuple[np.ndarray, float, int, int, int, int]] = []
        order = np.arange(len(rows))
        self._split(rows, order, 0, len(rows))
        self.ids, self.rows = ids[order], rows[order]

    def _split(self, rows: np.ndarray, order: np.ndarray, low: int, high: int) -> int:
        own = rows[order[low:high]]
        centre = own.mean(axis=0)
        distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
        at = len(self.balls)
        self.balls.append((centre, float(distance.max()), low, high, -1, -1))
        if high - low > LEAF and distance.max() > 0:
            far = own[distance.argmax()]
            other = own[((own - far) ** 2).sum(axis=1).argmax()]
            middle = (high - low) // 2
            order[low:high] = order[low:high][np.argpartition(own @ (other - far), middle)]
            children = self._split(rows, order, low, low + middle), self._split(rows, order, low + middle, high)
            self.balls[at] = (*self.balls[at][:4], *children)
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and scores per query among those not below its floor; -inf fills up. Ties go to smaller ids."""
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        best = np.full((len(queries), k), -np.inf)
        lengths = np.sqrt((queries**2).sum(axis=1))
        floors = floors.copy()

        def bound(ball: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self.balls[ball][:2]
            value = queries[who] @ centre + lengths[who] * radius
            return value + 1e-9 * (np.abs(value) + lengths[who] * (radius + np.abs(centre).max()) + 1)

        def visit(ball: int, who: np.ndarray) -> None:
            who = who[bound(ball, who) >= floors[who]]
            if not len(who):
                return
            _, _, low, high, left, right = self.balls[ball]
            if left >= 0:
                nearer = bound(left, who) >= bound(right, who)
                for first, second, part in ((left, right, who[nearer]), (right, left, who[~nearer])):
                    visit(first, part)
                    visit(second, part)
                return
            for start in range(low, high, 4 * LEAF):
                ids, rows = self.ids[start : min(high, start + 4 * LEAF)], self.rows[start : min(high, start + 4 * LEAF)]
                scores = queries[who] @ rows.T
                scores[ids[None, :] == query_ids[who][:, None]] = -np.inf
                scores = np.hstack([best[who], scores])
                names = np.hstack([best_ids[who], np.broadcast_to(ids, (len(who), len(ids)))])
                top = np.lexsort((names, -scores), axis=1)[:, :k]
                best[who], best_ids[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
                floors[who] = np.maximum(floors[who], best[who][:, -1])

        visit(0, np.arange(len(queries)))
        return best_ids, best


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, itself excluded.

    Vectors are arrays of whole numbers whose products stay below 2**53, so
    scores are exact. Returns query_id, rank (from 1), the id and score; equal
    scores go to the smaller id, and a query gets all rows if there are fewer
    than ``k``. Null vectors and vectors that hold a null take no part; vectors
    of another length than the query's are not its candidates. Ids must not be
    null; of repeated rows with one id, one takes part. Other columns are ignored.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    usable = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    base, asked = (x.select(*columns).filter(usable).dropDuplicates(["id"]) for x in (vectors, queries))
    base, asked = materialize(base), materialize(asked)
    shards = max(1, math.ceil(base.count() / SHARD_ROWS))
    parts = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    base = base.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int"))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(parts)).cast("int")).withColumn("home", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(shards)).cast("int"))

    def search(key: tuple, rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, own in wanted.groupby(wanted["vector"].map(len)):
            alike = rows[rows["vector"].map(len) == size]
            if not len(alike) or not size:
                continue
            tree = BallTree(alike["id"].to_numpy(), np.stack(alike["vector"].to_numpy()))
            ids = own["id"].to_numpy()
            names, scores = tree.search(ids, np.stack(own["vector"].to_numpy()), own["floor"].to_numpy(), k)
            found = np.isfinite(scores)
            out.append(pd.DataFrame({"query_id": np.repeat(ids, found.sum(axis=1)), "id": names[found], "score": scores[found].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)

    def searched(wanted: DataFrame) -> DataFrame:
        copies = base.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return copies.groupBy("shard", "part").cogroup(wanted.groupBy("shard", "part")).applyInPandas(search, "query_id long, id long, score long")

    first = materialize(searched(asked.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf")))))
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    informed = asked.join(floors.withColumnRenamed("query_id", "id"), "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    others = informed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).filter("shard <> home")
    both = first.union(searched(others)) if shards > 1 else first
    best = both.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "id"))), 1, k).alias("best"))
    ranked = best.select("query_id", F.posexplode("best").alias("at", "match"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("match.id").alias(id_column), (-F.col("match.less")).alias("score"))
