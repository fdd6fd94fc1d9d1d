"""The medcouple, a robust measure of skewness, over whole columns of any size.

Over all pairs of a value u at or above the median m and a value l at or
below it, h = ((u - m) - (m - l)) / (u - l); the medcouple is the median of h.
The pairs are never built. Values on each side are range-partitioned into bins,
and the bins' limits alone tell for almost all pairs of bins whether h lies
below or above a threshold. Only the pairs of bins that the current interval
around the median crosses meet in a task, where a sorted search counts their
pairs below some trial thresholds. The interval shrinks until it holds few
pairs, which are listed, or a single number, which many tied pairs may share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.quantiles import quantile_table, unpivot
from ledgerlens.session import materialize

BIN_ROWS = 10_000
#: Bins in one range partition.
PARTITION_BINS = 16
LEAST_PARTITIONS = 16
TRIALS = 8
LISTED_PAIRS = 100_000
ESTIMATE_STEPS = 40


def kernel(above: np.ndarray, below: np.ndarray) -> np.ndarray:
    """h from the positive distances of u and l to the median, in a form that rounding keeps monotone."""
    return 2 / (1 + below / above) - 1


def first_at_most(above: np.ndarray, below: np.ndarray, threshold: float) -> np.ndarray:
    """For each distance above, the first index of the ascending ``below`` where h <= threshold.

    The threshold's ratio of distances tells the index up to rounding. Where h itself denies
    it, the few places around it are searched, and all places where rounding reaches further.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        near = np.searchsorted(below, above * (np.divide(1 - threshold, 1 + threshold)))
    if len(below):
        early = (near > 0) & (kernel(above, below[np.maximum(near - 1, 0)]) <= threshold)
        late = (near < len(below)) & (kernel(above, below[np.minimum(near, len(below) - 1)]) > threshold)
        denied = np.flatnonzero(early | late)
        near[denied] = _search_around(near[denied], above[denied], below, threshold)
    return near


def _search_around(near: np.ndarray, above: np.ndarray, below: np.ndarray, threshold: float) -> np.ndarray:
    low, high = np.maximum(near - 1, 0), np.minimum(near + 1, len(below))
    far = (low > 0) & (kernel(above, below[low - 1]) <= threshold)
    far |= (high < len(below)) & (kernel(above, below[np.minimum(high, len(below) - 1)]) > threshold)
    low, high = np.where(far, 0, low), np.where(far, len(below), high)
    while (low < high).any():
        searching = low < high
        middle = np.minimum((low + high) // 2, len(below) - 1)
        met = kernel(above, below[middle]) <= threshold
        high = np.where(searching & met, middle, high)
        low = np.where(searching & ~met, middle + 1, low)
    return low


def _tail_sums(weights: np.ndarray) -> np.ndarray:
    """Entry i is the sum of all weights from i on; the last is 0."""
    return np.append(np.cumsum(weights[::-1])[::-1], 0)


def _place(x: float) -> int:
    """The place of a float in the order of all floats."""
    bits = int(np.float64(x).view(np.int64))
    return bits if bits >= 0 else -(bits & 0x7FFFFFFFFFFFFFFF)


def _float_at(place: int) -> float:
    return math.copysign(float(np.int64(abs(place)).view(np.float64)), place)


def trials_between(low: float, high: float, aim: float | None = None) -> list[float]:
    """Thresholds strictly inside an interval: some closing in on ``aim`` or else evenly spaced, some even in the order of floats.

    The last make the search end after a fixed number of passes wherever the
    pairs lie; there is none only if no float lies between.
    """
    first, last = _place(low), _place(high)
    steps = range(1, TRIALS + 1)
    ordered = [_float_at(first + (last - first) * i // (TRIALS + 1)) for i in steps] + [_float_at((first + last) // 2)]
    if aim is None:
        chosen = [low + (high - low) * i / (TRIALS + 1) for i in steps]
    else:
        chosen = [aim + side * (high - low) / 4**i for i in steps for side in (-1, 1)]
    return sorted({x for x in chosen + ordered if low < x < high})


@dataclass
class Bins:
    """Limits and sizes of the bins on both sides of one column's median; sizes are Python integers."""

    above: pd.DataFrame
    below: pd.DataFrame
    tail: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.tail = _tail_sums(self.below["weight"].to_numpy(object))

    def surely(self, threshold: float) -> np.ndarray:
        """Per bin above, the first bin below from which on every pair has h <= threshold."""
        return first_at_most(self.above["largest"].to_numpy(float), self.below["smallest"].to_numpy(float), threshold)

    def possibly(self, threshold: float) -> np.ndarray:
        """Per bin above, the first bin below from which on some pair may have h <= threshold."""
        return first_at_most(self.above["smallest"].to_numpy(float), self.below["largest"].to_numpy(float), threshold)

    def pairs_from(self, starts: np.ndarray) -> int:
        return int((self.above["weight"].to_numpy(object) * self.tail[starts]).sum())

    def interval(self, rank: int) -> tuple[float, float]:
        """An interval (low, high] that holds the h of this rank, from the bins' limits alone."""
        ends = []
        for starts, side in ((self.possibly, 0), (self.surely, 1)):
            low, high = _place(-1.0) - 1, _place(1.0)
            while high - low > 1:
                middle = (low + high) // 2
                if self.pairs_from(starts(_float_at(middle))) < rank:
                    low = middle
                else:
                    high = middle
            ends.append(_float_at((low, high)[side]))
        return ends[0], ends[1]

    def estimate(self, rank: int, low: float, high: float) -> float:
        """About the h of this rank, which lies in (low, high], as if values were spread evenly within each bin."""
        middles, weights = self.above[["smallest", "largest"]].to_numpy(float).mean(axis=1), self.above["weight"].to_numpy(float)
        ends, left = self.below[["smallest", "largest"]].to_numpy(float).ravel(), np.repeat(self.tail.astype(float), 2)[1:-1]
        for _ in range(ESTIMATE_STEPS):
            middle = (low + high) / 2
            if (weights * np.interp(middles * ((1 - middle) / (1 + middle)), ends, left)).sum() < rank:
                low = middle
            else:
                high = middle
        return (low + high) / 2

    def crossed(self, low: float, high: float) -> tuple[list[tuple[int, int]], int]:
        """The pairs of bins that may hold an h in (low, high], and the number of pairs in bins surely at most low."""
        starts, stops = self.possibly(high), self.surely(low)
        above, below = self.above["bin"].to_numpy(), self.below["bin"].to_numpy()
        return [(int(above[i]), int(below[j])) for i in range(len(above)) for j in range(starts[i], stops[i])], self.pairs_from(stops)


def _binned_sides(df: DataFrame, columns: list[str], known: dict[str, float | None] | None) -> DataFrame:
    """Distinct distances to the median with their number of rows, range-partitioned into bins per column and side."""
    if known is None:
        medians = quantile_table(df, columns, [0.5]).select("column_name", F.col("quantile").alias("median"))
    else:
        medians = df.sparkSession.createDataFrame([(c, known[c]) for c in columns if known[c] is not None], "column_name string, median double")
    values = unpivot(df, columns).filter("value IS NOT NULL AND NOT isnan(value)").groupBy("column_name", "value").agg(F.count("*").alias("weight"))
    gap = F.col("value") - F.col("median")
    sides = materialize(values.join(F.broadcast(medians), "column_name").select("column_name", F.signum(gap).cast("int").alias("side"), F.abs(gap).alias("distance"), "weight"))
    partitions = max(LEAST_PARTITIONS, math.ceil(sides.count() / (BIN_ROWS * PARTITION_BINS)))
    order = ["column_name", "side", "distance"]
    # The id counts rows from a multiple of 2^33 on in each partition, so its quotients never mix partitions and ascend.
    numbered = sides.repartitionByRange(partitions, *order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    within = F.floor(F.col("row").bitwiseAND(F.lit((1 << 33) - 1)) / BIN_ROWS)
    return materialize(numbered.withColumn("bin", F.shiftright("row", 33) * (1 << 20) + within).drop("row"))


def _met_bins(sides: DataFrame, cells: list[tuple[int, str, int, int]]) -> tuple:
    """Both sides' rows, grouped by the crossed pairs of bins; as many as a few per bin, so their list is broadcast."""
    crossed = F.broadcast(sides.sparkSession.createDataFrame(cells, "band int, column_name string, above long, below long"))
    keys = ["band", "above", "below"]
    columns = [F.col(c).alias(c) for c in (*keys, "distance", "weight")]  # new columns on each side, as both come from one table

    def met(side: int, name: str):
        return sides.filter(F.col("side") == side).withColumnRenamed("bin", name).join(crossed, ["column_name", name]).select(*columns).groupBy(*keys)

    return met(1, "above"), met(-1, "below")


def _count_pairs(sides: DataFrame, cells: list, trials: dict[int, list[float]]) -> dict[tuple[int, int], tuple[int, int]]:
    """Per band and trial: pairs of rows, and pairs of distinct values, with h at most the trial in the crossed bins."""

    def count(key: tuple, above: pd.DataFrame, below: pd.DataFrame) -> pd.DataFrame:
        above, below = above.sort_values("distance"), below.sort_values("distance")
        a, b, tail = above["distance"].to_numpy(), below["distance"].to_numpy(), _tail_sums(below["weight"].to_numpy())
        starts = [first_at_most(a, b, t) for t in trials[key[0]]]
        rows = [int((above["weight"].to_numpy() * tail[s]).sum()) for s in starts]
        return pd.DataFrame({"band": key[0], "trial": range(len(starts)), "pairs": rows, "distinct": [int((len(b) - s).sum()) for s in starts]})

    above, below = _met_bins(sides, cells)
    counted = above.cogroup(below).applyInPandas(count, "band int, trial int, pairs long, distinct long")
    total = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("pairs", "distinct")]
    return {(r["band"], r["trial"]): (int(r["pairs"]), int(r["distinct"])) for r in counted.groupBy("band", "trial").agg(*total).collect()}


def _list_pairs(sides: DataFrame, cells: list, bands: dict[int, tuple[float, float]]) -> pd.DataFrame:
    """Each h in the bands with its number of pairs, ascending; called for bands with few pairs of distinct values."""

    def listed(key: tuple, above: pd.DataFrame, below: pd.DataFrame) -> pd.DataFrame:
        low, high = bands[key[0]]
        above, below = above.sort_values("distance"), below.sort_values("distance")
        a, b = above["distance"].to_numpy(), below["distance"].to_numpy()
        start, stop = first_at_most(a, b, high), first_at_most(a, b, low)
        left = np.repeat(np.arange(len(a)), stop - start)
        right = np.arange(len(left)) - np.repeat(np.cumsum(stop - start) - (stop - start), stop - start) + start[left]
        return pd.DataFrame({"band": key[0], "h": kernel(a[left], b[right]), "pairs": above["weight"].to_numpy()[left] * below["weight"].to_numpy()[right]})

    above, below = _met_bins(sides, cells)
    found = above.cogroup(below).applyInPandas(listed, "band int, h double, pairs long").groupBy("band", "h").agg(F.sum("pairs").alias("pairs"))
    return pd.DataFrame(found.collect(), columns=["band", "h", "pairs"]).sort_values(["band", "h"])


def medcouples(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> dict[str, tuple[float | None, int]]:
    """The exact medcouple of each column over all its values, and the number of pairs it is the median of.

    Nulls and NaN are left out, and so are pairs of two values that both equal
    the median. A column without a pair (empty or constant) has None and 0.
    The columns' exact ``medians`` are worked out unless they are given.
    """
    sides = _binned_sides(df, columns, medians)
    limits = [F.min("distance").alias("smallest"), F.max("distance").alias("largest"), F.sum("weight").alias("weight")]
    summary = pd.DataFrame(
        sides.groupBy("column_name", "side", "bin").agg(*limits).collect(), columns=["column_name", "side", "bin", "smallest", "largest", "weight"]
    ).sort_values("bin")
    bins, pairs, found, open_ranks = {}, {}, {}, {}
    aims: dict[tuple[str, float, float], float] = {}
    for c in columns:
        own = summary[summary["column_name"] == c]
        bins[c] = Bins(own[own["side"] == 1], own[own["side"] == -1])
        above, middle, below = (int(own.loc[own["side"] == side, "weight"].sum()) for side in (1, 0, -1))
        pairs[c] = above * below + middle * (above + below)
        for rank in {(pairs[c] + 1) // 2, pairs[c] // 2 + 1} if pairs[c] else ():
            inner = rank - middle * below  # pairs of the median with a value below have h = -1, those with one above h = 1
            if 0 < inner <= above * below:
                low, high = bins[c].interval(inner)
                open_ranks[c, rank] = inner, (low, high)
                aims[c, low, high] = bins[c].estimate(inner, max(low, -1.0), high)
            else:
                found[c, rank] = -1.0 if inner <= 0 else 1.0
    few: dict[tuple[str, int], int] = {}
    while len(open_ranks) > len(few):
        bands = sorted({(c, *interval) for (c, rank), (_, interval) in open_ranks.items() if (c, rank) not in few})
        trials = {i: [low, *trials_between(low, high, aims.get((c, low, high))), high] for i, (c, low, high) in enumerate(bands)}
        crossed = [bins[c].crossed(low, high) for c, low, high in bands]
        counts = _count_pairs(sides, [(i, bands[i][0], *cell) for i, (cells, _) in enumerate(crossed) for cell in cells], trials)
        for (c, rank), (inner, interval) in list(open_ranks.items()):
            if (c, rank) in few:
                continue
            band = bands.index((c, *interval))
            below = [crossed[band][1] + counts.get((band, i), (0, 0))[0] for i in range(len(trials[band]))]
            at = next(i for i, n in enumerate(below) if n >= inner)
            low, high = trials[band][at - 1], trials[band][at]
            open_ranks[c, rank] = inner, (low, high)
            aims[c, low, high] = low + (high - low) * ((inner - below[at - 1]) / (below[at] - below[at - 1]))
            if not trials_between(low, high):
                found[c, rank] = high
                del open_ranks[c, rank]
            elif counts[band, at][1] - counts[band, at - 1][1] <= LISTED_PAIRS:
                few[c, rank] = below[at - 1]
    if few:
        bands = sorted({(c, *interval) for (c, _), (_, interval) in open_ranks.items()})
        cells = [(i, c, *cell) for i, (c, low, high) in enumerate(bands) for cell in bins[c].crossed(low, high)[0]]
        listed = _list_pairs(sides, cells, {i: (low, high) for i, (_, low, high) in enumerate(bands)})
        for (c, rank), (inner, interval) in open_ranks.items():
            own = listed[listed["band"] == bands.index((c, *interval))]
            found[c, rank] = float(own["h"].to_numpy()[np.searchsorted(own["pairs"].cumsum().to_numpy(), inner - few[c, rank])])
    middle_values = {c: [h for (name, _), h in found.items() if name == c] for c in columns}
    return {c: (sum(h) / len(h) if h else None, pairs[c]) for c, h in middle_values.items()}
