"""Feature engineering: categories, dates, behaviour ratios, elapsed time, bins, encodings and scalings.

Fitted steps are split into *fit* (one small aggregation whose handful of
numbers come back as literals) and *apply* (a projection that stays inside
whole-stage code generation).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.clean import canonical, parse_date, round_half_even, safe_ratio
from ledgerlens.functions.quantiles import collect_quantiles, exact_quantiles, pick, quantile_table, unpivot


# --------------------------------------------------------------------------- categories and dates

def canonical_categories(df: DataFrame, columns=tuple(P.CANONICAL_LABELS)) -> DataFrame:
    """Replace category text by its canonical label (trimmed, case ignored); unknown text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: canonical(c, P.CANONICAL_LABELS[c]) for c in present})


def date_column(name: str) -> str:
    return f"{name}_dt"


def with_parsed_dates(df: DataFrame, columns=P.DATE_COLUMNS) -> DataFrame:
    """Add ``<column>_dt`` date columns parsed from the text columns."""
    return df.withColumns({date_column(c): parse_date(c) for c in columns})


def parse_date_report(df: DataFrame, columns=P.DATE_COLUMNS) -> DataFrame:
    """Per date column: null inputs, parsed values and failures, in one pass."""
    aggs = []
    for c in columns:
        parsed = parse_date(c)
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
            F.count(parsed).alias(f"{c}__parsed"),
            F.count(F.when(F.col(c).isNotNull() & parsed.isNull(), 1)).alias(f"{c}__failed"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("nulls"),
                    F.col(f"{c}__parsed").alias("parsed"),
                    F.col(f"{c}__failed").alias("failed"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


# --------------------------------------------------------------------------- behaviour ratios

def raw_column(ratio: str) -> str:
    return f"{ratio}_raw"


def with_raw_ratios(df: DataFrame) -> DataFrame:
    """The three behaviour ratios, null for a null input or a zero divisor."""
    return df.withColumns(
        {raw_column(r): safe_ratio(num, den) for r, (num, den) in P.RATIO_INPUTS.items()}
    )


def fit_medians(df: DataFrame, columns) -> dict[str, float | None]:
    """Exact medians of columns over their non-null values."""
    q = collect_quantiles(quantile_table(df, list(columns), [0.5]))
    return {c: q.get((c, 0.5)) for c in columns}


def with_filled_ratios(df: DataFrame, medians: dict[str, float | None] | None = None) -> DataFrame:
    """Raw ratios plus their median-filled versions and an ``imputed`` flag.

    Expects the raw ratio columns of :func:`with_raw_ratios`.
    """
    if medians is None:
        medians = fit_medians(df, [raw_column(r) for r in P.RATIOS])
        medians = {r: medians[raw_column(r)] for r in P.RATIOS}
    filled = {
        r: F.coalesce(F.col(raw_column(r)), F.lit(medians[r]).cast("double")) for r in P.RATIOS
    }
    imputed = None
    for r in P.RATIOS:
        term = F.col(raw_column(r)).isNull()
        imputed = term if imputed is None else imputed | term
    return df.withColumns(filled).withColumn("imputed", imputed)


# --------------------------------------------------------------------------- elapsed time

def fit_anchor(df: DataFrame, columns=P.DATE_COLUMNS):
    """Latest parsed date in any of the date columns, over all records."""
    return df.agg(F.max(F.greatest(*[F.col(date_column(c)) for c in columns])).alias("a")).first()["a"]


def with_temporal_features(df: DataFrame, anchor=None) -> DataFrame:
    """Account age in years (one decimal) and days since the last transaction, from the anchor date.

    Expects parsed date columns of :func:`with_parsed_dates`.
    """
    if anchor is None:
        anchor = fit_anchor(df)
    a = F.lit(anchor).cast("date")
    opened = F.col(date_column("date_of_account_opening"))
    last = F.col(date_column("last_transaction_date"))
    return df.withColumns(
        {
            "account_age_years": round_half_even(F.datediff(a, opened) / F.lit(365.0), 1),
            "days_since_last_transaction": F.datediff(a, last).cast("int"),
        }
    )


# --------------------------------------------------------------------------- bins

def bin_expr(spec: P.BinSpec) -> Column:
    """Right-closed labelled bins: a value equal to an edge falls in the lower bin."""
    x = F.col(spec.source)
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    if spec.floor is not None:
        expr = expr.when(x <= F.lit(spec.floor), F.lit(None).cast("string"))
    for edge, label in zip(spec.edges, spec.labels):
        expr = expr.when(x <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(spec.labels[-1]))


def with_domain_bins(df: DataFrame, specs=P.BIN_SPECS) -> DataFrame:
    """The six business binnings; ``cc_utilization`` must already be filled."""
    return df.withColumns({s.output: bin_expr(s) for s in specs})


def bin_counts(binned: DataFrame, specs=P.BIN_SPECS) -> DataFrame:
    """Records per bin label in bin order, empty bins included, plus a null-label row per binning."""
    spark = binned.sparkSession
    cells = binned.select(
        F.explode(
            F.array(*[F.struct(F.lit(s.output).alias("binning"), F.col(s.output).alias("label")) for s in specs])
        ).alias("c")
    ).select("c.binning", "c.label")
    counts = cells.groupBy("binning", "label").agg(F.count("*").alias("cnt"))
    grid_rows = []
    for s in specs:
        grid_rows.append((s.output, 0, None))
        grid_rows += [(s.output, i + 1, lab) for i, lab in enumerate(s.labels)]
    grid = spark.createDataFrame(grid_rows, "binning string, bin_order int, label string")
    total = binned.agg(F.count("*").alias("n")).first()["n"]
    joined = grid.alias("g").join(
        counts.alias("c"),
        (F.col("g.binning") == F.col("c.binning")) & F.col("g.label").eqNullSafe(F.col("c.label")),
        "left",
    )
    cnt = F.coalesce(F.col("c.cnt"), F.lit(0)).cast("long")
    return joined.select(
        F.col("g.binning").alias("binning"),
        F.col("g.bin_order").alias("bin_order"),
        F.col("g.label").alias("label"),
        cnt.alias("count"),
        (cnt / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("share"),
    )


# --------------------------------------------------------------------------- moments

def skew_expr(c: str) -> Column:
    """Bias-corrected sample skewness: Spark's population skewness times sqrt(n(n-1))/(n-2)."""
    n = F.count(c).cast("double")
    return F.when(
        (n >= 3) & (F.var_pop(c) > 0),
        F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def skewness_table(df: DataFrame, columns) -> DataFrame:
    """Rows ``(column_name, n, skew)`` over non-null values, one aggregation pass."""
    wide = df.agg(
        *[F.count(c).alias(f"{c}__n") for c in columns],
        *[skew_expr(c).alias(f"{c}__s") for c in columns],
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__s").alias("skew"))
                    for c in columns
                ]
            )
        ).alias("r")
    ).select("r.*")


# --------------------------------------------------------------------------- scaling advice and scalers

def scaler_advice(features: DataFrame, columns=P.SCALER_FEATURES) -> DataFrame:
    """IQR fences, outlier share (of all records) and skew per feature, and the suggested scaler."""
    q = quantile_table(features, columns, [0.25, 0.75])
    quart = pick(q, ["column_name"], {"q1": 0.25, "q3": 0.75}).withColumn("iqr", F.col("q3") - F.col("q1")).select(
        "column_name",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lower"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("upper"),
    )
    long = unpivot(features, columns)
    outs = (
        long.join(F.broadcast(quart), "column_name")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("records"),
            F.count(F.when((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), 1)).alias("outliers"),
        )
    )
    skews = skewness_table(features, columns)
    return (
        quart.join(outs, "column_name")
        .join(skews.select("column_name", "skew"), "column_name")
        .select(
            F.col("column_name").alias("feature"),
            "lower",
            "upper",
            F.col("outliers").cast("long").alias("outliers"),
            (F.lit(100.0) * F.col("outliers") / F.col("records")).alias("pct"),
            "skew",
        )
        .withColumn(
            "scaler",
            F.when((F.col("pct") > 5) | (F.abs(F.col("skew")) > 1), F.lit("robust")).otherwise(F.lit("minmax")),
        )
    )


def label_encode(df: DataFrame, columns=("account_type", "resolution_status")) -> DataFrame:
    """0-based codes in sorted label order, labels kept beside the codes."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    out = {}
    for c in columns:
        labels = row[c] or []
        mapping = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
        out[f"{c}_code"] = F.try_element_at(mapping, F.col(c)).cast("int") if labels else F.lit(None).cast("int")
    return df.withColumns(out)


def one_hot_long(df: DataFrame, key: str, columns) -> DataFrame:
    """Long indicators: one row per record, column and label present in that column."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in columns]).first()
    cells = []
    for c in columns:
        for lab in row[c] or []:
            cells.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(lab).alias("label"),
                    F.coalesce(F.col(c) == F.lit(lab), F.lit(False)).alias("indicator"),
                )
            )
    if not cells:
        return df.select(key).where(F.lit(False)).select(
            key, F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("label"),
            F.lit(None).cast("boolean").alias("indicator"))
    return df.select(key, F.explode(F.array(*cells)).alias("c")).select(key, "c.column_name", "c.label", "c.indicator")


def robust_scaled_long(features: DataFrame, key: str, columns) -> DataFrame:
    """(x - median) / IQR per feature, a zero IQR replaced by 1; long output."""
    if not columns:
        return _empty_scaled(features, key)
    q = collect_quantiles(quantile_table(features, columns, [0.25, 0.5, 0.75]))
    cells = []
    for c in columns:
        q1, med, q3 = q.get((c, 0.25)), q.get((c, 0.5)), q.get((c, 0.75))
        iqr = (q3 - q1) if (q1 is not None and q3 is not None) else None
        if iqr == 0:
            iqr = 1.0
        scaled = (F.col(c) - F.lit(med)) / F.lit(iqr) if iqr is not None else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(c).alias("feature"), scaled.cast("double").alias("scaled")))
    return features.select(key, F.explode(F.array(*cells)).alias("c")).select(key, "c.feature", "c.scaled")


def minmax_scaled_long(features: DataFrame, key: str, columns) -> DataFrame:
    """(x - min) / (max - min) per feature, 0 for a constant feature; long output."""
    if not columns:
        return _empty_scaled(features, key)
    row = features.agg(*[F.min(c).alias(f"{c}__lo") for c in columns], *[F.max(c).alias(f"{c}__hi") for c in columns]).first()
    cells = []
    for c in columns:
        lo, hi = row[f"{c}__lo"], row[f"{c}__hi"]
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi - lo))
        cells.append(F.struct(F.lit(c).alias("feature"), scaled.cast("double").alias("scaled")))
    return features.select(key, F.explode(F.array(*cells)).alias("c")).select(key, "c.feature", "c.scaled")


def _empty_scaled(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("scaled")).where(F.lit(False))


# --------------------------------------------------------------------------- capping and standardising

def fit_upper_caps(df: DataFrame, columns, limit: float = P.WINSOR_LIMIT) -> dict[str, float | None]:
    """Per column, the (n - floor(limit n))-th smallest non-null value (1-based), or None when nothing is capped."""
    counts = df.agg(*[F.count(c).alias(c) for c in columns]).first()
    caps = {}
    for c in columns:
        n = counts[c]
        drop = math.floor(limit * n) if n else 0
        if not n or drop == 0:
            caps[c] = None
            continue
        k = n - drop - 1
        q = exact_quantiles(df.select(F.col(c).alias("v")), [], "v", [k / max(n - 1, 1)], ranks=[k]).first()
        caps[c] = q["quantile"]
    return caps


def capped_expr(c: str, cap: float | None) -> Column:
    return F.col(c) if cap is None else F.least(F.col(c), F.lit(float(cap)))


def winsorized_long(df: DataFrame, key: str, columns, limit: float = P.WINSOR_LIMIT) -> DataFrame:
    """Upper-tail capping: one row per record and feature with the capped value and a flag."""
    caps = fit_upper_caps(df, columns, limit)
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            capped_expr(c, caps[c]).alias("capped_value"),
            (F.coalesce(F.col(c) > F.lit(caps[c]), F.lit(False)) if caps[c] is not None else F.lit(False)).alias("was_capped"),
        )
        for c in columns
    ]
    return df.select(key, F.explode(F.array(*cells)).alias("c")).select(key, "c.feature", "c.capped_value", "c.was_capped")


def fit_scale(df: DataFrame, columns, limit: float | None = P.WINSOR_LIMIT) -> dict[str, tuple]:
    """Per column its upper cap (None: uncapped), and the mean and population deviation of the capped values."""
    caps = fit_upper_caps(df, columns, limit) if limit else {c: None for c in columns}
    capped = {c: capped_expr(c, caps[c]) for c in columns}
    row = df.agg(
        *[F.avg(capped[c]).alias(f"{c}__m") for c in columns],
        *[F.stddev_pop(capped[c]).alias(f"{c}__s") for c in columns],
    ).first()
    return {c: (caps[c], row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def with_scale(df: DataFrame, scale: dict[str, tuple], prefix: str = "z_") -> DataFrame:
    """Apply a fitted scale, of this or another table, as ``<prefix><column>`` columns. A zero deviation gives 0."""
    out = {}
    for c, (cap, mean, sd) in scale.items():
        if mean is None:
            out[prefix + c] = F.lit(None).cast("double")
        elif not sd:
            out[prefix + c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[prefix + c] = (capped_expr(c, cap) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(out)


def standardized(df: DataFrame, columns, limit: float | None = P.WINSOR_LIMIT, prefix: str = "z_") -> DataFrame:
    """Cap each column's upper tail (skipped when ``limit`` is None), then z-score with the population deviation."""
    return with_scale(df, fit_scale(df, columns, limit), prefix)
