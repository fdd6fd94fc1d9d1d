"""Jobs over the delivery feed: latest-image upsert, streaming merge and scoring, re-delivery collapse, lateness."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import feeds as FD
from ledgerlens.plans.anomalies import fitted_detectors
from ledgerlens.plans.base import KEY, records
from ledgerlens.plans.results import results_root, table_state, write_result
from ledgerlens.session import is_file
from ledgerlens.sources.records import RECORD_COLUMNS, read_batches, table_path
from ledgerlens.streaming import alerts as SA
from ledgerlens.streaming import merge as SM


def record_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = FD.upsert(records(spark, data_dir), read_batches(spark, data_dir))
    return write_result(merged.select(*RECORD_COLUMNS, "delivery_id"), data_dir, "merged_records")


def state_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """A stable state folder for a streaming job over one feed, beside the results.

    A feed that is a folder keeps its state while files are added. A feed that is
    a single file starts anew when the file is replaced, since a stream takes a
    path that it has read as done.
    """
    feed = table_path(data_dir, "record_batches")
    version = table_state(spark, feed) if is_file(spark, feed) else ""
    tag = hashlib.sha1(f"{feed} {version}".encode()).hexdigest()[:12]
    return os.path.join(results_root(spark), "streams", job, tag)


def delivery_scoring(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Every delivery judged by the detectors fitted on the base extract; unusual ones are logged as alerts.

    A changed base extract gives new detectors, and its deliveries are scored anew.
    """
    fitted_on = table_state(spark, table_path(data_dir, "bank_records"))
    state = state_dir or f"{state_folder(spark, data_dir, 'delivery_scoring')}/{fitted_on}"
    SA.score_feed(spark, table_path(data_dir, "record_batches"), state, fitted_detectors(spark, data_dir))
    return SA.scores(spark, state)


def record_stream_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or state_folder(spark, data_dir, "record_stream_merge")
    merged = SM.refresh(spark, records(spark, data_dir), table_path(data_dir, "record_batches"), state)
    return merged.select(
        "transaction_id", "delivery_id", "received_at", "loan_status", "resolution_status",
        "credit_card_balance", "account_balance_after_transaction",
    )


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.collapse_redeliveries(read_batches(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_deliveries(read_batches(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that each record has had, to audit corrections; the full images are written beside it."""
    history = write_result(FD.version_history(records(spark, data_dir), read_batches(spark, data_dir), KEY, RECORD_COLUMNS), data_dir, "record_history")
    return history.select(KEY, "version", "delivery_id", "valid_from", "valid_to", "is_current", "changed")
