"""Segment names, profiles, compositions and agreement between labellings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.clean import round_half_even
from ledgerlens.functions.quantiles import exact_quantiles, unpivot

PROFILE_COLUMNS = (
    *P.RATIOS, "account_balance", "credit_limit", "credit_card_balance", "loan_amount", "transaction_amount", "age",
)


def grouped_medians(df: DataFrame, group: str, columns) -> DataFrame:
    """Exact medians per group and column: rows (group, column_name, median)."""
    long = unpivot(df, list(columns), keep=[group])
    return exact_quantiles(long, [group, "column_name"], "value", [0.5]).select(group, "column_name", F.col("quantile").alias("median"))


def segment_names(df: DataFrame, cluster: str = "cluster") -> DataFrame:
    """Name each cluster from its median ratios against the global medians (first match wins); no records, no names."""
    glob = exact_quantiles(unpivot(df, list(P.RATIOS)), ["column_name"], "value", [0.5]).collect()
    g = dict.fromkeys(P.RATIOS, math.inf) | {r["column_name"]: r["quantile"] for r in glob}
    med = grouped_medians(df, cluster, P.RATIOS).groupBy(cluster).agg(
        *[F.max(F.when(F.col("column_name") == r, F.col("median"))).alias(r) for r in P.RATIOS]
    )
    liquidity = (F.col("transaction_to_balance_ratio") >= F.lit(2 * g["transaction_to_balance_ratio"])) | (
        F.col("loan_to_balance_ratio") >= F.lit(2 * g["loan_to_balance_ratio"])
    )
    name = (
        F.when(F.coalesce(liquidity, F.lit(False)), F.lit(P.LIQUIDITY_NAME))
        .when(F.coalesce(F.col("cc_utilization") >= 0.7, F.lit(False)), F.lit(P.CREDIT_NAME))
        .otherwise(F.lit(P.MAINSTREAM_NAME))
    )
    return med.select(F.col(cluster).cast("int").alias("cluster"), name.alias("segment"))


def segment_profile(df: DataFrame, names: DataFrame, cluster: str = "cluster", columns=PROFILE_COLUMNS) -> DataFrame:
    n = df.count()
    sizes = df.groupBy(cluster).agg(F.count("*").alias("size"))
    med = grouped_medians(df, cluster, columns).groupBy(cluster).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("median"))).alias(c) for c in columns]
    )
    out = sizes.join(med, cluster).join(names.withColumnRenamed("cluster", cluster), cluster)
    return out.select(
        F.col(cluster).cast("int").alias("cluster"),
        "segment",
        F.col("size").cast("long").alias("size"),
        round_half_even(F.lit(100.0) * F.col("size") / F.lit(float(n)), 1).alias("pct"),
        *[round_half_even(c, 2).alias(f"med_{c}") for c in columns],
    )


def segment_label_rate(df: DataFrame, cluster: str = "cluster", label: str = "anomaly") -> DataFrame:
    return df.groupBy(cluster).agg(
        F.count("*").alias("size"), F.count(F.when(F.col(label) == P.ANOMALY_LABEL, 1)).alias("flagged")
    ).select(
        F.col(cluster).cast("int").alias("cluster"), F.col("size").cast("long").alias("size"),
        F.col("flagged").cast("long").alias("flagged"), (F.lit(100.0) * F.col("flagged") / F.col("size")).alias("pct"),
    )


def segment_sizes(df: DataFrame, method: str, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count("*").alias("records")).select(
        F.lit(method).alias("method"), F.col(label).cast("int").alias("cluster"), F.col("records").cast("long").alias("records")
    )


def segment_ratio_medians(df: DataFrame, method: str, label: str) -> DataFrame:
    return grouped_medians(df, label, P.RATIOS).select(
        F.lit(method).alias("method"), F.col(label).cast("int").alias("cluster"),
        F.col("column_name").alias("feature"), "median",
    )


def composition(df: DataFrame, cluster: str, columns=P.SEGMENT_CATEGORIES) -> DataFrame:
    """Share of each value (null counted as its own value) in each cluster and column; dominant value flagged."""
    cells = df.select(
        cluster,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("c"),
    ).select(cluster, "c.column_name", "c.value")
    counts = cells.groupBy(cluster, "column_name", "value").agg(F.count("*").alias("count"))
    sizes = df.groupBy(cluster).agg(F.count("*").alias("_size"))
    w = Window.partitionBy(cluster, "column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return counts.join(sizes, cluster).select(
        F.col(cluster).cast("int").alias("cluster"), "column_name", "value", F.col("count").cast("long").alias("count"),
        (F.lit(100.0) * F.col("count") / F.col("_size")).alias("pct"),
        (F.row_number().over(w) == 1).alias("is_dominant"),
    )


def category_spread(comp: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Largest max-min share difference across clusters per column, with zero-filled shares."""
    clusters = [r["cluster"] for r in comp.select("cluster").distinct().collect()]
    full = comp.select("column_name", "value").distinct().alias("v").select(
        "v.*", F.explode(F.array(*[F.lit(c) for c in clusters])).alias("cluster")
    ).alias("c")
    filled = full.join(
        comp.select("cluster", "column_name", "value", "pct").alias("p"),
        (F.col("c.cluster") == F.col("p.cluster")) & (F.col("c.column_name") == F.col("p.column_name")) & F.col("c.value").eqNullSafe(F.col("p.value")),
        "left",
    ).select(F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"), F.coalesce(F.col("p.pct"), F.lit(0.0)).alias("pct"))
    spread = filled.groupBy("column_name", "value").agg((F.max("pct") - F.min("pct")).alias("spread"))
    w = Window.partitionBy("column_name").orderBy(F.col("spread").desc(), F.col("value").asc_nulls_first())
    top = spread.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return top.select(
        "column_name", F.col("spread").alias("max_spread"), F.col("value").alias("top_value"),
        (F.col("spread") >= F.lit(threshold)).alias("discriminating"),
    )


def adjusted_rand(df: DataFrame, a: str, b: str) -> tuple[float, int]:
    """Chance-corrected agreement of two labellings from their contingency table."""
    cells = df.groupBy(a, b).agg(F.count("*").cast("double").alias("n"))

    def pairs(c):
        return c * (c - 1) / 2
    sum_ij = cells.agg(F.sum(pairs(F.col("n")))).first()[0] or 0.0
    sum_a = cells.groupBy(a).agg(F.sum("n").alias("n")).agg(F.sum(pairs(F.col("n")))).first()[0] or 0.0
    sum_b = cells.groupBy(b).agg(F.sum("n").alias("n")).agg(F.sum(pairs(F.col("n")))).first()[0] or 0.0
    n = cells.agg(F.sum("n")).first()[0] or 0.0
    total = n * (n - 1) / 2
    expected = sum_a * sum_b / total if total else 0.0
    denom = (sum_a + sum_b) / 2 - expected
    return (1.0 if denom == 0 else (sum_ij - expected) / denom), int(n)
