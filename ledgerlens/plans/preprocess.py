"""Phase one jobs: scans, profiling, validation and feature engineering over the record extract.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame (small statistics may be computed while building it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.order import with_position
from ledgerlens.operators import features as FE
from ledgerlens.operators import profile as PR
from ledgerlens.operators import validate as VA
from ledgerlens.plans.base import KEY, cleaned, prepared, records, with_ratios
from ledgerlens.session import new_folder
from ledgerlens.sources import records as SRC
from ledgerlens.sources.csv_import import scan_csv

DEFAULT_REQUIRED = ("transaction_id", "account_balance", "transaction_amount", "loan_amount", "credit_limit", "credit_card_balance")
VALUE_COUNT_COLUMNS = P.NATIVE_CATEGORIES + ("channel", "anomaly")


# --------------------------------------------------------------------------- scans

def checked_scan(spark: SparkSession, data_dir: str, required=DEFAULT_REQUIRED) -> DataFrame:
    """The required feature columns of every row, or an error naming each missing column."""
    return SRC.checked_scan(spark.read.parquet(SRC.table_path(data_dir, "bank_records")), list(required))


def categorical_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct text values per column of the record table."""
    return SRC.categorical_scan(SRC.read_records(spark, data_dir))


def record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 0-based id per distinct record, in ascending key order."""
    keys = records(spark, data_dir).select(KEY)
    return with_position(keys, [F.col(KEY).asc()], "record_id").select("record_id", KEY)


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five records by key."""
    cols = [KEY, "customer_id", "account_balance", "transaction_type", "transaction_amount"]
    return PR.head_tail(records(spark, data_dir), KEY, cols)


# --------------------------------------------------------------------------- profiling

def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.describe(records(spark, data_dir), list(P.RAW_NUMERICS))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.histogram(records(spark, data_dir), list(P.RAW_NUMERICS))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.density_curve(records(spark, data_dir), list(P.RAW_NUMERICS))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.box_stats(records(spark, data_dir), list(P.RAW_NUMERICS))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = cleaned(spark, data_dir).withColumn(
        "anomaly", F.when(F.col("anomaly").isin(-1, 1), F.col("anomaly").cast("string"))
    )
    return PR.value_counts(df, list(VALUE_COUNT_COLUMNS))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.null_counts(SRC.read_records(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.duplicate_count(SRC.read_records(spark, data_dir), KEY)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.correlation_matrix(records(spark, data_dir), list(P.RAW_NUMERICS) + ["anomaly"])


def correlated_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    cols = list(P.RAW_NUMERICS)
    corr = PR.correlation_matrix(records(spark, data_dir), cols)
    return PR.correlated_pairs(corr, threshold, len(cols) * (len(cols) - 1) // 2)


def _raw_ratio_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.with_raw_ratios(records(spark, data_dir))
    return df.withColumns({r: F.col(FE.raw_column(r)) for r in P.RATIOS})


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(P.RAW_NUMERICS) + list(P.RATIOS)
    return FE.skewness_table(_raw_ratio_frame(spark, data_dir), cols)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = list(P.RAW_NUMERICS) + list(P.RATIOS)
    probs = [0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.75, 0.8, 0.9]
    return PR.approx_quantiles(_raw_ratio_frame(spark, data_dir), cols, probs)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = VA.with_balance_check(FE.with_parsed_dates(records(spark, data_dir), ["transaction_date"]))
    return PR.customer_summary(df)


# --------------------------------------------------------------------------- validation

def balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return VA.with_balance_check(records(spark, data_dir)).select(KEY, "residual", "inconsistent")


def inconsistency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return VA.inconsistency_rates(VA.with_balance_check(records(spark, data_dir)))


def inconsistency_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return VA.inconsistency_by_label(VA.with_balance_check(records(spark, data_dir)))


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return VA.domain_checks(records(spark, data_dir))


# --------------------------------------------------------------------------- features

def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.parse_date_report(records(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.with_temporal_features(FE.with_parsed_dates(records(spark, data_dir)))
    return df.select(KEY, "account_age_years", "days_since_last_transaction")


def behaviour_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_ratios(records(spark, data_dir)).select(KEY, *P.RATIOS, "imputed")


def domain_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.with_domain_bins(with_ratios(records(spark, data_dir)))
    return df.select(KEY, *[s.output for s in P.BIN_SPECS])


def bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.bin_counts(FE.with_domain_bins(with_ratios(records(spark, data_dir))))


def scaler_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.scaler_advice(prepared(spark, data_dir), P.SCALER_FEATURES)


def _advised(spark: SparkSession, data_dir: str, scaler: str):
    feats = prepared(spark, data_dir)
    advice = FE.scaler_advice(feats, P.SCALER_FEATURES).where(F.col("scaler") == scaler)
    chosen = {r["feature"] for r in advice.select("feature").collect()}
    return feats, [c for c in P.SCALER_FEATURES if c in chosen]


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, cols = _advised(spark, data_dir, "robust")
    return FE.robust_scaled_long(feats, KEY, cols)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    feats, cols = _advised(spark, data_dir, "minmax")
    return FE.minmax_scaled_long(feats, KEY, cols)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.label_encode(cleaned(spark, data_dir), ("account_type", "resolution_status"))
    return df.select(KEY, "account_type", "account_type_code", "resolution_status", "resolution_status_code")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("gender", "transaction_type", "loan_type", "loan_status", "card_type", "feedback_type")
    return FE.one_hot_long(cleaned(spark, data_dir), KEY, cols)


def winsorize(spark: SparkSession, data_dir: str, limit: float = P.WINSOR_LIMIT) -> DataFrame:
    return FE.winsorized_long(with_ratios(records(spark, data_dir)), KEY, list(P.RATIOS), limit)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FE.standardized(with_ratios(records(spark, data_dir)), list(P.RATIOS))
    return df.select(KEY, *[f"z_{r}" for r in P.RATIOS])


def import_extract(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a record extract from CSV: every record with the reason if it was rejected.

    The accepted records, and the rejected ones with their text, are written as two tables.
    """
    scanned = scan_csv(spark, csv_path)
    folder = new_folder(spark, "imports")
    scanned.where(F.col("reason").isNull()).drop("reason", "record").write.parquet(f"{folder}/bank_records.parquet")
    scanned.where(F.col("reason").isNotNull()).select(KEY, "reason", "record").write.parquet(f"{folder}/rejected_records.parquet")
    return scanned.drop("record")
