"""Exact quantiles by linear interpolation, at any scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive billions of distinct doubles. Here the rank is
bracketed with ``percentile_approx``; one counting pass gives the number of
values below each bracket; only the distinct values inside a bracket (about
``4 / accuracy`` of the group at most) are ranked by a window. If a bracket were ever
missed, that group falls back to ranking its whole range, so the result is
always exact.

Quantile p of n sorted values v is ``v[k] + f (v[k+1] - v[k])`` with
``k = floor(p (n - 1))`` and ``f = p (n - 1) - k`` (0-based), the same
definition as NumPy's default, pandas and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    groups: list[str] | tuple[str, ...],
    value: str,
    probs: list[float] | tuple[float, ...],
    accuracy: int = DEFAULT_ACCURACY,
    ranks: list[int] | None = None,
) -> DataFrame:
    """Rows ``(*groups, p, n, quantile)`` for each group that has at least one non-null value.

    ``groups`` should have few distinct values (columns, clusters): the per-group
    brackets are broadcast. With ``ranks`` (0-based, one per entry of ``probs``),
    entry i is instead the exact order statistic of that rank and ``probs[i]``
    only guides the bracket.
    """
    g = list(groups)
    probs = [float(p) for p in probs]
    n_probs = len(probs)
    vals = df.select(*g, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    if not g:
        vals = vals.withColumn("_g", F.lit(0))
        g = ["_g"]
    eps = 2.0 / accuracy
    lo_p = [max(0.0, p - eps) for p in probs]
    hi_p = [min(1.0, p + eps) for p in probs]

    stats = vals.groupBy(*g).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_ap"),
    )
    stats = stats.select(
        *g,
        "_n",
        F.array(*[F.col("_ap")[i] for i in range(n_probs)]).alias("_lo"),
        F.array(*[F.col("_ap")[n_probs + i] for i in range(n_probs)]).alias("_hi"),
    )
    tagged = vals.join(F.broadcast(stats), g)
    counts = tagged.groupBy(*g).agg(
        *[F.count(F.when(F.col("_v") < F.col("_lo")[i], 1)).alias(f"_b{i}") for i in range(n_probs)],
        *[F.count(F.when(F.col("_v") <= F.col("_hi")[i], 1)).alias(f"_u{i}") for i in range(n_probs)],
    )
    per_p = []
    for i, p in enumerate(probs):
        if ranks is None:
            pos = F.lit(p) * (F.col("_n") - 1)
            k0 = F.floor(pos).cast("long")
        else:
            pos = F.lit(int(ranks[i])).cast("double")
            k0 = F.lit(int(ranks[i])).cast("long")
        k1 = F.least(k0 + 1, F.col("_n") - 1)
        ok = (F.col(f"_b{i}") <= k0) & (k1 < F.col(f"_u{i}"))
        per_p.append(
            F.struct(
                F.lit(i).alias("i"),
                F.lit(p).alias("p"),
                k0.alias("k0"),
                k1.alias("k1"),
                (pos - k0).alias("frac"),
                F.when(ok, F.col("_lo")[i]).otherwise(F.lit(float("-inf"))).alias("lo"),
                F.when(ok, F.col("_hi")[i]).otherwise(F.lit(float("inf"))).alias("hi"),
                F.when(ok, F.col(f"_b{i}")).otherwise(F.lit(0)).cast("long").alias("base"),
            )
        )
    brackets = stats.join(counts, g).select(*g, "_n", F.array(*per_p).alias("_t"))

    cand = vals.join(F.broadcast(brackets), g).select(
        *g,
        "_v",
        F.explode(
            F.filter("_t", lambda t: (F.col("_v") >= t["lo"]) & (F.col("_v") <= t["hi"]))
        ).alias("t"),
    )
    # Equal values are counted before they are ranked, so ties do not meet in the window's task.
    tied = cand.groupBy(*g, "t.i", "t.k0", "t.k1", "t.base", "_v").agg(F.count("*").alias("ties"))
    upto = Window.partitionBy(*g, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = tied.withColumn("after", F.col("base") + F.sum("ties").over(upto))
    picked = ranked.groupBy(*g, "i").agg(
        F.min(F.when(F.col("after") > F.col("k0"), F.col("_v"))).alias("v0"),
        F.min(F.when(F.col("after") > F.col("k1"), F.col("_v"))).alias("v1"),
    )
    out = (
        brackets.select(*g, "_n", F.explode("_t").alias("t"))
        .select(*g, "_n", F.col("t.i").alias("i"), F.col("t.p").alias("p"), F.col("t.frac").alias("frac"))
        .join(picked, g + ["i"], "left")
        .select(
            *g,
            "p",
            F.col("_n").alias("n"),
            (F.col("v0") + F.col("frac") * (F.col("v1") - F.col("v0"))).alias("quantile"),
        )
    )
    if groups:
        return out
    return out.drop("_g")


def collect_quantiles(q: DataFrame, key: str = "column_name") -> dict:
    """Small quantile result as ``{(key value, p): quantile}`` for use as literals."""
    return {(r[key], r["p"]): r["quantile"] for r in q.collect()}


def pick(q: DataFrame, keys: list[str], named: dict[str, float]) -> DataFrame:
    """Wide form of a quantile result: one row per key, one column per named probability."""
    return q.groupBy(*keys).agg(
        *[F.max(F.when(F.col("p") == F.lit(float(p)), F.col("quantile"))).alias(name) for name, p in named.items()]
    )


def quantile_table(
    df: DataFrame,
    columns: list[str] | tuple[str, ...],
    probs: list[float] | tuple[float, ...],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact quantiles of several columns of a wide frame: rows ``(column_name, p, n, quantile)``."""
    long = unpivot(df, columns)
    return exact_quantiles(long, ["column_name"], "value", probs, accuracy)


def unpivot(df: DataFrame, columns: list[str] | tuple[str, ...], keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Long form ``(*keep, column_name, value)`` of numeric columns, values as double."""
    cells = F.explode(
        F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
        )
    ).alias("cell")
    return df.select(*keep, cells).select(*keep, "cell.column_name", "cell.value")


def medians_wide(df: DataFrame, columns: list[str] | tuple[str, ...], groups: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Exact medians of ``columns`` per group, one row per group, one column per input column."""
    long = unpivot(df, columns, keep=groups)
    q = exact_quantiles(long, list(groups) + ["column_name"], "value", [0.5])
    return (
        q.groupBy(*groups)
        .pivot("column_name", list(columns))
        .agg(F.first("quantile"))
    )
