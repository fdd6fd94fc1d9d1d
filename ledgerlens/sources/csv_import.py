"""Import records from CSV files: good rows get their declared types, malformed ones are set aside with a reason.

Files are standard CSV: a header, fields quoted where needed, quotes doubled,
line breaks allowed inside quotes. A file with such breaks can't be split, so
large extracts should come as many files; each is one task.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import materialize
from ledgerlens.sources.records import RECORD_SCHEMA

CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "encoding": "UTF-8"}
KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_RAW = "_raw_record"


def column_name(header: str) -> str:
    """A header such as ``Customer ID`` as a column name: ``customer_id``."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def typed(text: Column, kind: T.DataType) -> Column:
    """Text as a value of the declared type, or null. Whole numbers may be written as 12.0; numbers must be finite."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.IntegralType):
        exact = F.trim(text).try_cast("decimal(38,6)")
        return F.when(exact == F.floor(exact), exact.try_cast(kind))
    value = F.trim(text).try_cast(kind)
    return F.when(F.abs(value) < float("inf"), value) if isinstance(kind, T.FractionalType) else value


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = RECORD_SCHEMA, key: str = "transaction_id") -> DataFrame:
    """Every record of the CSV files, in the schema's columns, with ``reason`` and ``record``.

    Columns are found by name, in any order; all files share one header. Columns
    that the schema lacks are left out, and missing ones raise an error that names
    them all. ``reason`` is null for a good row, ``fields`` for one with too few or too
    many fields, and ``value`` for one with a field that does not fit its type. A
    rejected row keeps only its key, and ``record`` has its text as CSV. Values keep
    their white space; empty text is null.
    """
    names = [column_name(c) for c in spark.read.options(**CSV_OPTIONS).csv(path).columns]
    missing = [f.name for f in schema if f.name not in names]
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    fields = [f"f{i}" for i in range(len(names))]
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, _RAW]])
    rows = spark.read.schema(as_text).options(**CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=_RAW).csv(path)
    text = {f.name: F.nullif(F.col(fields[names.index(f.name)]), F.lit("")) for f in schema}
    values = {f.name: typed(text[f.name], f.dataType) for f in schema}
    unreadable = reduce(or_, [text[c].isNotNull() & values[c].isNull() for c in values])
    reason = F.when(F.col(_RAW).isNotNull(), "fields").when(unreadable, "value")
    # written once, as a scan of fewer columns would not see every wrong number of fields
    return materialize(rows.withColumn("reason", reason).select(
        *[(v if c == key else F.when(F.col("reason").isNull(), v)).alias(c) for c, v in values.items()],
        "reason",
        F.when(F.col("reason").isNotNull(), F.coalesce(_RAW, F.to_csv(F.struct(*fields), {"escape": '"', **KEEP_SPACE}))).alias("record"),
    ))
