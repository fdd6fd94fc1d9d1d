"""Univariate detectors, score cuts, voting, classification and agreement reports.

A univariate detector flags a record when any feature lies strictly outside
its limits. Limits are fitted with one small aggregation and applied as
literals in a projection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.order import with_position
from ledgerlens.functions.quantiles import collect_quantiles, exact_quantiles, quantile_table

Z_LIMIT = 3.0
MODIFIED_Z_LIMIT = 3.5


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def _outside(c: str, lo, hi) -> Column:
    if lo is None or hi is None:
        return F.lit(False)
    return F.coalesce((F.col(c) < F.lit(float(lo))) | (F.col(c) > F.lit(float(hi))), F.lit(False))


def fit_quartiles(df: DataFrame, columns) -> dict[str, tuple]:
    q = collect_quantiles(quantile_table(df, list(columns), [0.25, 0.75]))
    return {c: (q.get((c, 0.25)), q.get((c, 0.75))) for c in columns}


def iqr_fences(quartiles: dict[str, tuple], k: float = 1.5, medcouples: dict | None = None) -> dict[str, tuple]:
    """Classic fences, or skew-adjusted fences when medcouples are given (null MC counts as 0)."""
    out = {}
    for c, (q1, q3) in quartiles.items():
        if q1 is None or q3 is None:
            out[c] = (None, None)
            continue
        iqr = q3 - q1
        if medcouples is None:
            out[c] = (q1 - k * iqr, q3 + k * iqr)
            continue
        mc = medcouples.get(c) or 0.0
        if mc >= 0:
            out[c] = (q1 - k * math.exp(-4 * mc) * iqr, q3 + k * math.exp(3 * mc) * iqr)
        else:
            out[c] = (q1 - k * math.exp(-3 * mc) * iqr, q3 + k * math.exp(4 * mc) * iqr)
    return out


def with_fence_flags(df: DataFrame, fences: dict[str, tuple], flag: str, prefix: str = "out_") -> DataFrame:
    """Per-feature ``out_`` booleans (strictly outside) and their OR as ``flag``."""
    outs = {prefix + c: _outside(c, lo, hi) for c, (lo, hi) in fences.items()}
    return df.withColumns(outs).withColumn(flag, _any([F.col(n) for n in outs]))


# --------------------------------------------------------------------------- z-scores

def fit_zscores(df: DataFrame, columns) -> dict[str, tuple]:
    """Per column (factor, centre, spread) of the z-score: 1, mean and sample deviation; constant columns have none."""
    row = df.agg(*[F.avg(c).alias(f"{c}__m") for c in columns], *[F.stddev_samp(c).alias(f"{c}__s") for c in columns]).first()
    return {c: (1.0, float(row[f"{c}__m"]), float(row[f"{c}__s"])) for c in columns if row[f"{c}__m"] is not None and row[f"{c}__s"]}


def fit_modified_zscores(df: DataFrame, columns, medians: dict[str, float | None] | None = None) -> dict[str, tuple]:
    """Per column (factor, centre, spread) of the median-based z-score; the mean absolute deviation serves where the MAD is 0.

    The columns' exact ``medians`` are worked out unless they are given.
    """
    if medians is None:
        medians = {c: m for (c, _), m in collect_quantiles(quantile_table(df, list(columns), [0.5])).items()}
    devs = df.select(*[F.abs(F.col(c) - F.lit(medians[c])).alias(c) for c in columns if medians.get(c) is not None])
    if not devs.columns:
        return {}
    mad = collect_quantiles(quantile_table(devs, devs.columns, [0.5]))
    mean_ad = devs.agg(*[F.avg(c).alias(c) for c in devs.columns]).first()
    out = {}
    for c in devs.columns:
        d = mad.get((c, 0.5))
        if d is not None and d > 0:
            out[c] = (0.6745, medians[c], d)
        elif mean_ad[c] and mean_ad[c] > 0:
            out[c] = (1.0, medians[c], 1.253314 * mean_ad[c])
    return out


def with_score_flags(df: DataFrame, scales: dict[str, tuple], limit: float, score: str, flag: str) -> DataFrame:
    """The largest absolute score of a record over all fitted columns, and whether it exceeds the limit."""
    scores = [F.abs(F.lit(factor) * (F.col(c) - F.lit(centre)) / F.lit(spread)) for c, (factor, centre, spread) in scales.items()]
    if not scores:
        return df.withColumn(score, F.lit(None).cast("double")).withColumn(flag, F.lit(False))
    largest = scores[0] if len(scores) == 1 else F.greatest(*scores)
    return df.withColumn(score, largest).withColumn(flag, F.coalesce(F.col(score) > F.lit(limit), F.lit(False)))


def with_zscore_flags(df: DataFrame, columns, limit: float = Z_LIMIT) -> DataFrame:
    """max_abs_z over features and flag_zscore (abs(z) > limit, sample deviation)."""
    return with_score_flags(df, fit_zscores(df, columns), limit, "max_abs_z", "flag_zscore")


def with_modified_zscore_flags(df: DataFrame, columns, limit: float = MODIFIED_Z_LIMIT) -> DataFrame:
    """Median/MAD modified z-score; mean absolute deviation fallback when MAD is 0."""
    return with_score_flags(df, fit_modified_zscores(df, columns), limit, "max_abs_score", "flag_zscore_mod")


# --------------------------------------------------------------------------- score cuts

def fit_quantile_cut(scored: DataFrame, score: str = "if_score", q: float = 0.95) -> float | None:
    row = exact_quantiles(scored, [], score, [q]).first()
    return None if row is None else row["quantile"]


def ranked_scores(scored: DataFrame, key: str, score: str = "if_score") -> DataFrame:
    """Scores with their 1-based descending rank (ties by key), without a single-partition sort."""
    return with_position(scored.select(key, score), [F.col(score).desc(), F.col(key).asc()], "rank").withColumn(
        "rank", F.col("rank") + 1
    )


def fit_gap_cut(ranked: DataFrame, n: int, score: str = "if_score") -> tuple[float | None, int | None]:
    """The largest gap between neighbouring sorted scores in the rank window, and its midpoint.

    Returns (threshold, cut rank); (None, None) when no gap is positive.
    """
    lo = max(1, math.floor(0.005 * n))
    hi = max(lo + 1, math.floor(0.15 * n))
    window = ranked.where(F.col("rank") <= hi).select("rank", score)
    nxt = window.select((F.col("rank") - 1).alias("rank"), F.col(score).alias("next_score"))
    gaps = (
        window.where(F.col("rank") >= lo)
        .join(nxt, "rank")
        .select("rank", score, "next_score", (F.col(score) - F.col("next_score")).alias("gap"))
    )
    best = gaps.orderBy(F.col("gap").desc(), F.col("rank").asc()).limit(1).collect()
    if not best or best[0]["gap"] is None or best[0]["gap"] <= 0:
        return None, None
    b = best[0]
    return (b[score] + b["next_score"]) / 2.0, int(b["rank"])


# --------------------------------------------------------------------------- votes and classes

VOTES = ("flag_iqr_mod", "flag_zscore_mod", "flag_if")


def with_votes(df: DataFrame, votes=VOTES) -> DataFrame:
    n = sum(F.coalesce(F.col(v), F.lit(False)).cast("int") for v in votes)
    return df.withColumn("n_methods", n.cast("int")).withColumns(
        {"is_anomaly": F.col("n_methods") >= 1, "is_consensus": F.col("n_methods") >= 2}
    )


def with_classes(df: DataFrame) -> DataFrame:
    """Risk Signal / Data Error / Quality / Rare but Valid for flagged records, Normal otherwise, with evidence."""
    cc, tb, lb = F.col("cc_utilization"), F.col("transaction_to_balance_ratio"), F.col("loan_to_balance_ratio")
    risk_hits = [
        F.when(cc >= 2, F.format_string("card utilisation %.2f >= 2", cc)),
        F.when(tb >= 10, F.format_string("transaction-to-balance %.2f >= 10", tb)),
        F.when(lb >= 100, F.format_string("loan-to-balance %.2f >= 100", lb)),
    ]
    negative = F.coalesce(F.col("account_balance_after_transaction") < 0, F.lit(False))
    quality = [
        F.when(negative, F.lit("negative closing balance")),
        F.when(F.col("inconsistent"), F.lit("balance change does not match the amount")),
    ]
    is_risk = (F.col("n_methods") >= 2) & F.coalesce((cc >= 2) | (tb >= 10) | (lb >= 100), F.lit(False))
    is_error = negative | F.col("inconsistent")
    cls = (
        F.when(F.col("n_methods") < 1, F.lit("Normal"))
        .when(is_risk, F.lit("Risk Signal"))
        .when(is_error, F.lit("Data Error / Quality"))
        .otherwise(F.lit("Rare but Valid"))
    )
    evidence = (
        F.when(F.col("classification") == "Risk Signal", F.concat_ws("; ", *risk_hits))
        .when(F.col("classification") == "Data Error / Quality", F.concat_ws("; ", *quality))
        .when(F.col("classification") == "Rare but Valid", F.lit("unusual on the detectors' features only"))
        .otherwise(F.lit(""))
    )
    return df.withColumn("classification", cls).withColumn("evidence", evidence)


def variant_comparison(df: DataFrame, pairs=(("iqr", "flag_iqr", "flag_iqr_mod"), ("zscore", "flag_zscore", "flag_zscore_mod"), ("isolation", "flag_if_std", "flag_if"))) -> DataFrame:
    """Counts, percents, overlap and Jaccard of the standard and modified variant of each detector."""
    aggs = [F.count("*").alias("__n")]
    for name, s, m in pairs:
        aggs += [
            F.count(F.when(F.col(s), 1)).alias(f"{name}__s"),
            F.count(F.when(F.col(m), 1)).alias(f"{name}__m"),
            F.count(F.when(F.col(s) & F.col(m), 1)).alias(f"{name}__b"),
            F.count(F.when(F.col(s) | F.col(m), 1)).alias(f"{name}__e"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(name).alias("detector"),
            F.col(f"{name}__s").cast("long").alias("std_count"),
            (F.lit(100.0) * F.col(f"{name}__s") / F.col("__n")).alias("std_pct"),
            F.col(f"{name}__m").cast("long").alias("mod_count"),
            (F.lit(100.0) * F.col(f"{name}__m") / F.col("__n")).alias("mod_pct"),
            F.col(f"{name}__b").cast("long").alias("overlap"),
            F.when(F.col(f"{name}__e") > 0, F.col(f"{name}__b") / F.col(f"{name}__e")).alias("jaccard"),
        )
        for name, _, _ in pairs
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def detector_overlap(df: DataFrame, named=(("iqr", "flag_iqr_mod"), ("zscore", "flag_zscore_mod"), ("isolation", "flag_if"))) -> DataFrame:
    """Ordered pairs of voting detectors with the number of records both flag."""
    aggs = [
        F.count(F.when(F.col(fa) & F.col(fb), 1)).alias(f"{a}__{b}")
        for a, fa in named
        for b, fb in named
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(a).alias("detector_a"), F.lit(b).alias("detector_b"), F.col(f"{a}__{b}").cast("long").alias("both"))
        for a, _ in named
        for b, _ in named
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def class_distribution(classified: DataFrame) -> DataFrame:
    spark = classified.sparkSession
    counts = classified.groupBy("classification").agg(
        F.count(F.when(F.col("n_methods") >= 1, 1)).alias("flagged"),
        F.count(F.when(F.col("n_methods") >= 2, 1)).alias("consensus"),
    )
    names = spark.createDataFrame([(c,) for c in P.CLASS_ORDER[:3]], "classification string")
    return names.join(counts, "classification", "left").select(
        "classification",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
        F.coalesce("consensus", F.lit(0)).cast("long").alias("consensus"),
    )


def class_breakdown(classified: DataFrame) -> DataFrame:
    spark = classified.sparkSession
    counts = classified.groupBy("classification").agg(F.count("*").alias("records"))
    names = spark.createDataFrame([(i + 1, c) for i, c in enumerate(P.CLASS_ORDER)], "pos int, classification string")
    return names.join(counts, "classification", "left").select(
        "pos", "classification", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def label_validation(df: DataFrame, predicted: str = "is_consensus", label: str = "anomaly") -> DataFrame:
    """Confusion counts, base rate, precision, recall, F1 and lift of a prediction against the label."""
    actual = F.coalesce(F.col(label) == P.ANOMALY_LABEL, F.lit(False))
    pred = F.coalesce(F.col(predicted), F.lit(False))
    r = df.agg(
        F.count(F.when(pred & actual, 1)).alias("tp"),
        F.count(F.when(pred & ~actual, 1)).alias("fp"),
        F.count(F.when(~pred & actual, 1)).alias("fn"),
        F.count(F.when(~pred & ~actual, 1)).alias("tn"),
    ).first()
    tp, fp, fn, tn = (float(r[k]) for k in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    base = (tp + fn) / n if n else 0.0
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    lift = precision / base if base else None
    rows = [("tp", tp), ("fp", fp), ("fn", fn), ("tn", tn), ("base_rate", base), ("precision", precision),
            ("recall", recall), ("f1", f1), ("lift", lift)]
    return df.sparkSession.createDataFrame(rows, "metric string, value double")
