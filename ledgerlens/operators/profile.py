"""Profiling aggregations: summaries, histograms, densities, box statistics, frequencies,
missing values, repeats, correlations and per-customer summaries.

Each is one or two aggregation passes over the record table; wide statistics
are computed in a single ``agg`` and turned long with an array of structs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.quantiles import pick, quantile_table, unpivot


def _long(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def head_tail(df: DataFrame, key: str, columns: list[str], k: int = 5) -> DataFrame:
    """The k smallest and k largest rows by key, labelled 'head'/'tail' with 1-based positions.

    Each end is a top-k (a bounded heap per task), not a global sort.
    """
    head = df.orderBy(F.col(key).asc()).limit(k).select(F.lit("head").alias("end"), *columns)
    tail = df.orderBy(F.col(key).desc()).limit(k).select(F.lit("tail").alias("end"), *columns)
    w = Window.partitionBy("end").orderBy(F.col(key).asc())
    return head.unionByName(tail).select(
        "end", F.row_number().over(w).cast("int").alias("pos"), *columns
    )


def describe(df: DataFrame, columns) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles and max per column."""
    moments = _long(
        df.agg(
            *[F.count(c).alias(f"{c}__n") for c in columns],
            *[F.avg(c).alias(f"{c}__mean") for c in columns],
            *[F.stddev_samp(c).alias(f"{c}__std") for c in columns],
            *[F.min(c).cast("double").alias(f"{c}__min") for c in columns],
            *[F.max(c).cast("double").alias(f"{c}__max") for c in columns],
        ),
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ],
    )
    q = quantile_table(df, columns, [0.25, 0.5, 0.75])
    quart = pick(q, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return moments.join(quart, "column_name", "left").select(
        "column_name", F.col("n").cast("long").alias("n"), "mean", "std", "min", "q1", "median", "q3", "max"
    )


def _ranges(df: DataFrame, columns) -> DataFrame:
    return _long(
        df.agg(
            *[F.min(c).cast("double").alias(f"{c}__lo") for c in columns],
            *[F.max(c).cast("double").alias(f"{c}__hi") for c in columns],
            *[F.count(c).alias(f"{c}__n") for c in columns],
            *[F.stddev_samp(c).alias(f"{c}__s") for c in columns],
        ),
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__lo").alias("lo"),
                F.col(f"{c}__hi").alias("hi"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__s").alias("s"),
            )
            for c in columns
        ],
    )


def histogram(df: DataFrame, columns, bins: int = 30) -> DataFrame:
    """Equal-width bins over each column's range, left-closed, the last bin also holding the maximum.

    Ranges are one small broadcast table; each value maps to its bin with
    arithmetic, so the count is a map-side-combined ``groupBy``.
    """
    ranges = _ranges(df, columns).where(F.col("n") > 0).select("column_name", "lo", "hi")
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counts = (
        unpivot(df, columns)
        .where(F.col("value").isNotNull())
        .join(F.broadcast(ranges), "column_name")
        .groupBy("column_name", b.alias("bin"))
        .agg(F.count("*").alias("cnt"))
    )
    grid = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    same = F.col("hi") == F.col("lo")
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(same, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("hi"),
        F.coalesce("cnt", F.lit(0)).cast("long").alias("count"),
    )


def density_curve(df: DataFrame, columns, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid over each column's range.

    The bandwidth is the sample deviation times n^(-1/5). Each task adds up its
    values' kernels on the grid, so what is shuffled is one row per column,
    grid point and task, however many records there are. Columns with fewer
    than two values or without any spread give no rows.
    """
    schema = "column_name string, g int, x double, density double"
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    fitted = _ranges(df, columns).where(F.col("n") >= 2).withColumn("h", h).where(F.col("h") > 0).select("column_name", "n", "lo", "hi", "h").collect()
    if not fitted:
        return df.sparkSession.createDataFrame([], schema)
    grids = [r.lo + np.arange(points) * (r.hi - r.lo) / (points - 1) for r in fitted]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(fitted), points))
        for batch in batches:
            for k, (row, grid) in enumerate(zip(fitted, grids, strict=True)):
                values = batch.column(k).drop_null().to_numpy(zero_copy_only=False)
                for low in range(0, len(values), 4096):
                    sums[k] += np.exp(-(((grid - values[low : low + 4096, None]) / row.h) ** 2) / 2).sum(axis=0)
        for row, grid, total in zip(fitted, grids, sums, strict=True):
            share = total / (row.n * row.h * math.sqrt(2 * math.pi))
            yield pa.RecordBatch.from_arrays([pa.array([row.column_name] * points), pa.array(range(points), pa.int32()), pa.array(grid), pa.array(share)], ["column_name", "g", "x", "density"])

    parts = df.select(*[F.col(r.column_name).cast("double") for r in fitted]).mapInArrow(add_up, schema)
    return parts.groupBy("column_name", "g", "x").agg(F.sum("density").alias("density"))


def box_stats(df: DataFrame, columns) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    q = quantile_table(df, columns, [0.25, 0.5, 0.75])
    quart = pick(q, ["column_name"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value")
    stats = (
        unpivot(df, columns)
        .where(v.isNotNull())
        .join(F.broadcast(quart), "column_name")
        .groupBy("column_name")
        .agg(
            F.min(F.when(v >= lo_f, v)).alias("low_whisker"),
            F.max(F.when(v <= hi_f, v)).alias("high_whisker"),
        )
    )
    outs = (
        unpivot(df, columns)
        .where(v.isNotNull())
        .join(F.broadcast(stats), "column_name")
        .groupBy("column_name")
        .agg(F.count(F.when((v < F.col("low_whisker")) | (v > F.col("high_whisker")), 1)).alias("outliers"))
    )
    return quart.join(stats, "column_name").join(outs, "column_name").select(
        "column_name", "q1", "median", "q3", "low_whisker", "high_whisker", F.col("outliers").cast("long").alias("outliers")
    )


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Frequency and share of each value per column; missing values count under null."""
    n = df.agg(F.count("*").alias("n")).first()["n"]
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("c")
    ).select("c.column_name", "c.value")
    counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("count"))
    return counts.select(
        "column_name", "value", F.col("count").cast("long").alias("count"),
        (F.col("count") / F.lit(float(n))).alias("share") if n else F.lit(None).cast("double").alias("share"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """SQL nulls per column and the row count, one pass."""
    cols = df.columns
    wide = df.agg(F.count("*").alias("__rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    return _long(
        wide,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"), F.col("__rows").cast("long").alias("rows")) for c in cols],
    )


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """Rows, rows repeating an earlier row (all columns equal, nulls equal), keys seen more than once."""
    rows = df.agg(F.count("*").alias("rows"))
    distinct_rows = df.distinct().agg(F.count("*").alias("distinct_rows"))
    keys = df.groupBy(key).agg(F.count("*").alias("c")).agg(F.count(F.when(F.col("c") > 1, 1)).alias("repeated_keys"))
    r = rows.first()["rows"]
    d = distinct_rows.first()["distinct_rows"]
    k = keys.first()["repeated_keys"]
    return df.sparkSession.createDataFrame([(r, r - d, k)], "rows bigint, repeats bigint, repeated_keys bigint")


def correlation_matrix(df: DataFrame, columns) -> DataFrame:
    """Pearson r and pair count for every unordered pair, on pairwise complete rows.

    One aggregation: for each pair, sums over rows where both are non-null.
    Centred sums come from the ``regr_*`` aggregates, which are numerically
    stable; r is null for fewer than two rows or zero variance.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [
            F.regr_count(ya, xb).alias(f"n{i}"),
            F.regr_sxy(ya, xb).alias(f"sxy{i}"),
            F.regr_sxx(ya, xb).alias(f"sxx{i}"),
            F.regr_syy(ya, xb).alias(f"syy{i}"),
        ]
    wide = df.agg(*aggs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        den = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when((F.col(f"n{i}") >= 2) & (den > 0), F.col(f"sxy{i}") / den)
        structs.append(
            F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("n"), r.alias("r"))
        )
    return _long(wide, structs)


def correlated_pairs(corr: DataFrame, threshold: float, total_pairs: int) -> DataFrame:
    """Pairs with abs(r) strictly above the threshold, with their share of all pairs."""
    kept = corr.where(F.abs(F.col("r")) > F.lit(threshold))
    n_kept = kept.count()
    return kept.select("col_a", "col_b", "r", F.lit(n_kept / float(total_pairs)).alias("share"))


def approx_quantiles(df: DataFrame, columns, probs, accuracy: int = 1000) -> DataFrame:
    """One-pass approximate quantiles (rank error about 1/accuracy of n) for very large extracts."""
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(probs), accuracy).alias(c) for c in columns])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"), F.col(c)[j].alias("value"))
        for c in columns
        for j, p in enumerate(probs)
    ]
    return _long(wide, structs)


def customer_summary(df: DataFrame) -> DataFrame:
    """Per customer: records, distinct branches, total and largest amount, latest date, inconsistencies.

    The house account holds about a tenth of all rows, so the aggregation is
    two-level: partial results per (customer, branch) are combined map-side
    before the shuffle, and the distinct-branch count becomes a plain count
    of those partial rows instead of a per-customer set.
    """
    per_branch = df.groupBy("customer_id", "branch_id").agg(
        F.count("*").alias("records"),
        F.sum("transaction_amount").alias("total_amount"),
        F.max("transaction_amount").alias("max_amount"),
        F.max("transaction_date_dt").alias("last_date"),
        F.count(F.when(F.col("inconsistent"), 1)).alias("inconsistent"),
    )
    return per_branch.groupBy("customer_id").agg(
        F.sum("records").cast("long").alias("records"),
        F.count("branch_id").cast("long").alias("branches"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
        F.max("last_date").alias("last_date"),
        F.sum("inconsistent").cast("long").alias("inconsistent"),
    )
