"""Clustering jobs on a record table without rows."""

from __future__ import annotations

import pytest

from ledgerlens.operators.segments import segment_names
from ledgerlens.plans import density
from ledgerlens.sources.records import RECORD_SCHEMA


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(f"{folder}/bank_records.parquet")
    return folder


def test_no_clusters_have_no_names(spark):
    columns = "cluster int, cc_utilization double, transaction_to_balance_ratio double, loan_to_balance_ratio double"
    assert segment_names(spark.createDataFrame([], columns)).count() == 0


def test_no_records_have_no_density_labels(spark, empty):
    assert density.dbscan(spark, empty).count() == 0
