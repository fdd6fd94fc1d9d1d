"""The column guard reads what the file holds, not a declared schema."""

from __future__ import annotations

import pytest

from ledgerlens.plans import preprocess


def test_every_missing_column_is_named(spark, small, tmp_path):
    table = spark.read.parquet(f"{small}/bank_records.parquet")
    table.drop("credit_limit", "loan_amount").write.parquet(f"{tmp_path}/bank_records.parquet")
    with pytest.raises(ValueError, match="loan_amount, credit_limit"):
        preprocess.checked_scan(spark, str(tmp_path))


def test_all_rows_when_complete(spark, small):
    found = preprocess.checked_scan(spark, small)
    assert found.columns == list(preprocess.DEFAULT_REQUIRED)
    assert found.count() == spark.read.parquet(f"{small}/bank_records.parquet").count()
