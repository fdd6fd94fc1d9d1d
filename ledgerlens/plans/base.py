"""The shared per-record frames every job starts from.

``prepared`` is the one table the feature, segmentation, rule and anomaly jobs
share: one row per record, canonical categories, parsed dates, raw and filled
behaviour ratios, elapsed-time features, business bins and the balance check.
It is written once to the checkpoint folder, so each later pass reads only
the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features as FE
from ledgerlens.operators.validate import with_balance_check
from ledgerlens.session import materialize
from ledgerlens.sources.records import distinct_records, read_records

KEY = "transaction_id"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record; copies of a row share its key."""
    return distinct_records(read_records(spark, data_dir), KEY)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with canonical category labels."""
    return FE.canonical_categories(records(spark, data_dir))


def with_ratios(df: DataFrame) -> DataFrame:
    """Raw and median-filled behaviour ratios."""
    return FE.with_filled_ratios(FE.with_raw_ratios(df))


def prepared(spark: SparkSession, data_dir: str, keep_materialized: bool = True) -> DataFrame:
    """The full per-record feature frame (see module docstring)."""
    base = FE.with_parsed_dates(cleaned(spark, data_dir))
    base = with_balance_check(FE.with_raw_ratios(base))
    if keep_materialized:
        base = materialize(base)
    out = FE.with_filled_ratios(base)
    out = FE.with_temporal_features(out)
    return FE.with_domain_bins(out)
