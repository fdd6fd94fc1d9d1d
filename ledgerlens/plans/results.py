"""Where jobs keep their result tables, and how later jobs find them.

Results of one state of the record table lie together: the folder's name comes
from the paths, sizes and times of its files, so a changed table never meets
old results. Each run writes to a folder of its own. A phase notes its folder
in a log once all its tables are written, so a stopped run is never read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir, path_exists
from ledgerlens.sources.records import table_path


def table_state(spark: SparkSession, path: str) -> str:
    """A short text that changes whenever a file of the table is added, removed or replaced."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files.agg(F.count("*").alias("files"), F.sum(mark).alias("marks")).first()
    return hashlib.sha1(f"{state['files']} {state['marks']}".encode()).hexdigest()[:12]


def results_root(spark: SparkSession) -> str:
    """The folder for all results, beside the shared folder for intermediate tables."""
    return f"{checkpoint_dir(spark).rstrip('/').rpartition('/')[0]}/ledgerlens-results"


def results_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder for results of the record table as it is now."""
    return f"{results_root(spark)}/{table_state(spark, table_path(data_dir, 'bank_records'))}"


def write_result(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Write a job's result table under its name, in a new folder for each run, and read it back."""
    path = f"{results_folder(df.sparkSession, data_dir)}/tables/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def finished_phase(spark: SparkSession, root: str, phase: str) -> str | None:
    """The folder of the phase's latest complete run, or None."""
    log = f"{root}/{phase}/log"
    if not path_exists(spark, log):
        return None
    last = spark.read.schema("folder string, finished timestamp").parquet(log).orderBy(F.desc("finished")).first()
    return last["folder"] if last else None


def run_phase(spark: SparkSession, data_dir: str, root: str, phase: str, job: Callable[[SparkSession, str, str], DataFrame]) -> str:
    """Run a phase into a new folder, log it as complete and return the folder."""
    folder = f"{root}/{phase}/{uuid.uuid4().hex}"
    job(spark, data_dir, folder)
    done = spark.createDataFrame([(folder, dt.datetime.now(dt.timezone.utc))], "folder string, finished timestamp")
    done.coalesce(1).write.mode("append").parquet(f"{root}/{phase}/log")
    return folder
