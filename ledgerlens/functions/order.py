"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here rows are range-partitioned on the sort keys (Spark samples the keys, so
even a value shared by a third of the rows is split across partitions when the
keys end in a unique column), sorted inside each partition, and numbered
locally; a broadcast table of per-partition counts turns local numbers into
global 0-based positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize

_LOCAL_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based ``name`` column following ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off")
    )


def with_running_count(df: DataFrame, order: list[Column], flag: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows before this one (in ``order``) have ``flag`` = 1.

    Rows are range-partitioned on the order and counted within each partition;
    a small table of per-partition totals turns local counts into global ones.
    Rows are shuffled once. ``order`` must be total.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            flags = batch.column(flag).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            upto = before + np.cumsum(flags)
            yield pa.record_batch([*batch.columns, pa.array(upto - flags)], [*batch.schema.names, "_local"])
            before = int(upto[-1]) if len(upto) else before

    ordered = materialize(ordered.mapInArrow(count, T.StructType([*ordered.schema.fields, T.StructField("_local", T.LongType())])))
    totals = ordered.groupBy("_pid").agg(F.sum(F.col(flag)).alias("_t"))
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_t").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")
