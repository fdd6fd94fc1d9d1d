"""Keep a merged record table current from the delivery feed with Structured Streaming.

The feed is read as a file stream with a declared schema. Each micro-batch is
written, by ``foreachBatch``, to its own epoch folder of an append-only change
log; a replayed epoch overwrites its own folder, so a restart after a failure
never applies a delivery twice, and the checkpoint makes the stream resume
where it stopped. The merged table is the base extract upserted with the whole
log, which is order-free (latest received_at, then larger delivery_id wins),
so any micro-batch split and any replay give the same rows. A new version
of it is published after each run of the stream.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.feeds import upsert
from ledgerlens.session import path_exists
from ledgerlens.sources.published import publish
from ledgerlens.sources.records import BATCH_SCHEMA
from ledgerlens.streaming import feed


def consume(spark: SparkSession, feed_path: str, state_dir: str, files_per_trigger: int = 1) -> None:
    """Log everything that is new in the feed, then stop (resumable)."""
    log = os.path.join(state_dir, "changes")

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(log, f"epoch={epoch_id}"))

    feed.consume(spark, feed_path, state_dir, write, files_per_trigger)


def change_log(spark: SparkSession, state_dir: str) -> DataFrame:
    path = os.path.join(state_dir, "changes")
    if not path_exists(spark, path):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(path)


def merged_table(spark: SparkSession, base: DataFrame, state_dir: str) -> DataFrame:
    """The base extract with every logged delivery applied."""
    return upsert(base, change_log(spark, state_dir))


def refresh(spark: SparkSession, base: DataFrame, feed_path: str, state_dir: str) -> DataFrame:
    """Consume new deliveries, publish a new version of the merged table and return it.

    The version before stays whole until the new one is complete.
    """
    consume(spark, feed_path, state_dir)
    out = os.path.join(state_dir, "merged", uuid.uuid4().hex)
    merged_table(spark, base, state_dir).write.parquet(out)
    return publish(spark, state_dir, {"merged": out}).read(spark, "merged")
