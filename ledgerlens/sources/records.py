"""Readers for the record extract, the delivery feed and the item glossary.

All readers use declared schemas, so a file with drifting types fails at the
scan instead of deep inside a job, and Parquet column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()

RECORD_FIELDS = (
    ("transaction_id", _L), ("customer_id", _L), ("first_name", _S), ("last_name", _S),
    ("age", _I), ("gender", _S), ("address", _S), ("contact_number", _S), ("email", _S),
    ("account_type", _S), ("account_balance", _D), ("date_of_account_opening", _S),
    ("last_transaction_date", _S), ("transaction_date", _S), ("transaction_type", _S),
    ("transaction_amount", _D), ("account_balance_after_transaction", _D), ("branch_id", _L),
    ("loan_id", _L), ("loan_amount", _D), ("loan_type", _S), ("interest_rate", _D),
    ("loan_term", _I), ("approval_rejection_date", _S), ("loan_status", _S), ("card_id", _L),
    ("card_type", _S), ("credit_limit", _D), ("credit_card_balance", _D),
    ("minimum_payment_due", _D), ("payment_due_date", _S), ("last_credit_card_payment_date", _S),
    ("rewards_points", _I), ("feedback_id", _L), ("feedback_date", _S), ("feedback_type", _S),
    ("resolution_status", _S), ("resolution_date", _S), ("anomaly", _I), ("channel", _S),
)
RECORD_COLUMNS = tuple(name for name, _ in RECORD_FIELDS)
RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", _L, True),
        T.StructField("batch_id", _L, True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + list(RECORD_SCHEMA.fields)
)
GLOSSARY_SCHEMA = T.StructType(
    [T.StructField(n, _S, True) for n in ("item", "column_name", "item_value", "phrase")]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw record extract, repeats included."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "bank_records"))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery feed: later images, corrections and re-deliveries of records."""
    return spark.read.schema(BATCH_SCHEMA).parquet(table_path(data_dir, "record_batches"))


def read_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-language phrases for basket items (small, fixed table)."""
    return spark.read.schema(GLOSSARY_SCHEMA).parquet(table_path(data_dir, "item_glossary"))


def distinct_records(records: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per record.

    Repeated rows in the extract are exact copies that share their key, so
    deduplicating on the key gives the same rows as deduplicating on every
    column while hashing one long instead of forty columns. The partial
    aggregate collapses copies before the shuffle.
    """
    return records.dropDuplicates([key])


def checked_scan(df: DataFrame, required: list[str] | tuple[str, ...]) -> DataFrame:
    """Select the required columns, failing with every missing name when any is absent."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    return df.select(*required)


def categorical_scan(df: DataFrame) -> DataFrame:
    """Per column, the number of distinct text values and their sorted list.

    One unpivot to (column, text), a distinct on the pair (a shuffle keyed by
    column and value, so a hot column spreads over its values), then a small
    per-column collection of the distinct texts.
    """
    as_text = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in df.columns
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    distinct_cells = as_text.where(F.col("value").isNotNull()).distinct()
    per_column = distinct_cells.groupBy("column_name").agg(
        F.count("*").alias("n_distinct"),
        F.sort_array(F.collect_list("value")).alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.col("distinct_values"), F.array().cast("array<string>")).alias("distinct_values"),
    )
