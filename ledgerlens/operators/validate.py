"""Validation predicates and reports. Validation reports problems and never removes a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.clean import canonical
from ledgerlens.presets import CANONICAL_LABELS


def with_balance_check(df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Adds ``residual`` (balance change against the amount) and ``inconsistent``.

    Deposit: abs(d - amount); Withdrawal: abs(d + amount); other types and null
    inputs: null. Inconsistent when the residual exceeds the tolerance.
    """
    kind = canonical("transaction_type", CANONICAL_LABELS["transaction_type"])
    d = F.col("account_balance_after_transaction") - F.col("account_balance")
    amount = F.col("transaction_amount")
    residual = (
        F.when(kind == "Deposit", F.abs(d - amount))
        .when(kind == "Withdrawal", F.abs(d + amount))
    )
    return df.withColumn("residual", residual).withColumn(
        "inconsistent", F.coalesce(F.col("residual") > F.lit(tolerance), F.lit(False))
    )


def inconsistency_rates(checked: DataFrame) -> DataFrame:
    """Per canonical transaction type and overall: rows, residuals present, inconsistent rows, rate."""
    kind = canonical("transaction_type", CANONICAL_LABELS["transaction_type"])
    agg = (
        checked.select(kind.alias("transaction_type"), "residual", "inconsistent")
        .rollup("transaction_type")
        .agg(
            F.count("*").alias("rows"),
            F.count("residual").alias("with_residual"),
            F.count(F.when(F.col("inconsistent"), 1)).alias("inconsistent"),
            F.grouping_id().alias("gid"),
        )
    )
    return agg.select(
        F.when(F.col("gid") == 1, F.lit("All")).otherwise(F.col("transaction_type")).alias("transaction_type"),
        F.col("rows").cast("long").alias("rows"),
        F.col("with_residual").cast("long").alias("with_residual"),
        F.col("inconsistent").cast("long").alias("inconsistent"),
        (F.col("inconsistent") / F.col("rows")).alias("rate"),
    )


def inconsistency_by_label(checked: DataFrame, label: str = "anomaly") -> DataFrame:
    """Crosstab of the inconsistency flag against the supplied label (-1 / 1), both flag values present."""
    spark = checked.sparkSession
    counts = checked.groupBy("inconsistent").agg(
        F.count(F.when(F.col(label) == -1, 1)).alias("label_neg"),
        F.count(F.when(F.col(label) == 1, 1)).alias("label_pos"),
    )
    both = spark.createDataFrame([(False,), (True,)], "inconsistent boolean")
    return both.join(counts, "inconsistent", "left").select(
        "inconsistent",
        F.coalesce("label_neg", F.lit(0)).cast("long").alias("label_neg"),
        F.coalesce("label_pos", F.lit(0)).cast("long").alias("label_pos"),
    )


def default_rules():
    """Underage customers, cards over limit and impossible interest rates."""
    return (
        ("age_under_17", F.col("age") < 17),
        ("card_over_limit", F.col("credit_card_balance") > F.col("credit_limit")),
        ("rate_out_of_range", (F.col("interest_rate") < 0) | (F.col("interest_rate") > 100)),
    )


def domain_checks(df: DataFrame, rules=None) -> DataFrame:
    """Violations and share for each named rule, all in one aggregation; a null input never violates."""
    rules = rules or default_rules()
    wide = df.agg(
        F.count("*").alias("__n"),
        *[F.count(F.when(F.coalesce(pred, F.lit(False)), 1)).alias(name) for name, pred in rules],
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(name).cast("long").alias("violations"),
                        (F.col(name) / F.col("__n")).alias("share"),
                    )
                    for name, _ in rules
                ]
            )
        ).alias("r")
    ).select("r.*")


def domain_violations(df: DataFrame, rules=None) -> DataFrame:
    """The rows breaking any rule, with the names of the rules they break."""
    rules = rules or default_rules()
    names = F.concat_ws(
        "; ", *[F.when(F.coalesce(pred, F.lit(False)), F.lit(name)) for name, pred in rules]
    )
    return df.withColumn("violations", names).where(F.col("violations") != "")
