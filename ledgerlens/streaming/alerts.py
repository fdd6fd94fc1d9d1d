"""Score deliveries with saved anomaly detectors as they arrive, and log an alert for each unusual one.

Both logs only ever gain rows. A batch that comes again after a stop may append
its scores a second time, which reading collapses; alerts are first compared
with those already logged, so each delivery raises one alert.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.detectors import Detectors
from ledgerlens.session import path_exists
from ledgerlens.streaming.feed import consume

SCORE_SCHEMA = (
    "delivery_id bigint, transaction_id bigint, flag_iqr_mod boolean, flag_zscore_mod boolean, "
    "flag_if boolean, n_methods int, classification string"
)
SCORE_COLUMNS = [field.split()[0] for field in SCORE_SCHEMA.split(", ")]


def _read(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORE_SCHEMA)
    return spark.read.schema(SCORE_SCHEMA).parquet(path).select(SCORE_COLUMNS)


def _one_per_delivery(scores: DataFrame) -> DataFrame:
    """One row per delivery_id; if one id came with different values, the row with most votes."""
    rest = [c for c in SCORE_COLUMNS if c != "delivery_id"]
    best = F.max(F.struct("n_methods", *[c for c in rest if c != "n_methods"])).alias("best")
    return scores.groupBy("delivery_id").agg(best).select("delivery_id", *[f"best.{c}" for c in rest])


def scores(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per delivery scored so far. Deliveries without an id can't be told apart and count as one."""
    return _one_per_delivery(_read(spark, os.path.join(state_dir, "scores")))


def alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The unusual deliveries found so far, each logged once."""
    return _read(spark, os.path.join(state_dir, "alerts"))


def score_feed(
    spark: SparkSession, feed_path: str, state_dir: str, detectors: Detectors, min_votes: int = 2, files_per_trigger: int = 1
) -> None:
    """Score all new deliveries of the feed and log alerts; can be stopped and called again at any time."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        part = os.path.join(state_dir, "scores", f"part={uuid.uuid4().hex}")
        detectors.apply(batch).select(SCORE_COLUMNS).write.parquet(part)
        unusual = _one_per_delivery(spark.read.schema(SCORE_SCHEMA).parquet(part).where(F.col("n_methods") >= min_votes))
        new = unusual.join(alerts(spark, state_dir), "delivery_id", "left_anti")
        new.write.mode("append").parquet(os.path.join(state_dir, "alerts"))

    consume(spark, feed_path, state_dir, write, files_per_trigger)
