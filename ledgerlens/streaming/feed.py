"""The delivery feed as a stream: a folder that gains files, or a single file."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import is_file
from ledgerlens.sources.records import BATCH_SCHEMA


def read_feed(spark: SparkSession, feed_path: str, files_per_trigger: int = 1) -> DataFrame:
    """The feed as a file stream with its declared schema."""
    reader = spark.readStream.schema(BATCH_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if is_file(spark, feed_path):
        folder, name = feed_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(feed_path)


def consume(spark: SparkSession, feed_path: str, state_dir: str, write: Callable[[DataFrame, int], None], files_per_trigger: int = 1) -> None:
    """Pass everything that is new in the feed to ``write``, batch by batch, then stop.

    Progress is kept under ``state_dir``, so the next call goes on where this one
    stopped. A batch whose ``write`` was interrupted comes again with the same id.
    """
    query = (
        read_feed(spark, feed_path, files_per_trigger).writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
