"""Result folders: complete runs only, new folders for changed input, and fallbacks when results are missing."""

from __future__ import annotations

import pytest

from ledgerlens.plans import anomalies, results, runs


def one_row(spark, data_dir, folder):
    df = spark.range(1)
    df.write.parquet(f"{folder}/main")
    return df


def stops_halfway(spark, data_dir, folder):
    one_row(spark, data_dir, folder)
    raise RuntimeError("stopped")


def test_only_complete_runs_are_found(spark, tmp_path):
    root = str(tmp_path)
    assert results.finished_phase(spark, root, "phase") is None
    with pytest.raises(RuntimeError):
        results.run_phase(spark, "", root, "phase", stops_halfway)
    assert results.finished_phase(spark, root, "phase") is None
    first = results.run_phase(spark, "", root, "phase", one_row)
    assert results.finished_phase(spark, root, "phase") == first
    second = results.run_phase(spark, "", root, "phase", one_row)
    assert first != second == results.finished_phase(spark, root, "phase")


def test_changed_input_gets_its_own_folder(spark, tmp_path):
    table = str(tmp_path / "bank_records.parquet")
    spark.range(3).write.parquet(table)
    before = results.results_folder(spark, str(tmp_path))
    assert results.results_folder(spark, str(tmp_path)) == before
    spark.range(1).write.mode("append").parquet(table)
    assert results.results_folder(spark, str(tmp_path)) != before


def test_rules_fall_back(spark, tmp_path):
    folder = str(tmp_path)
    none = runs.load_rules(spark, folder)
    assert none.count() == 0
    rule = spark.createDataFrame([(1, "a", "b", 0.1, 0.5, 2.0)], none.drop("source").schema)
    rule.write.parquet(f"{folder}/rules_top")
    assert [r["source"] for r in runs.load_rules(spark, folder).collect()] == ["top"]
    rule.filter("rank > 1").write.parquet(f"{folder}/rules_all")
    assert runs.load_rules(spark, folder).count() == 0
    assert runs.load_rules(spark, folder).schema.simpleString() == none.schema.simpleString()
    with pytest.raises(FileNotFoundError, match="final"):
        runs.load_records(spark, folder, folder)


def test_report_is_written_in_order(spark, small):
    top = anomalies.anomaly_report(spark, small).collect()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{results.results_folder(spark, small)}/tables/flagged_records")
    runs_written = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    written = spark.read.parquet(runs_written[0].getPath().toString()).collect()
    order = [(-r["n_methods"], -r["if_score"], r["transaction_id"]) for r in written]
    assert order == sorted(order) and len(order) > len(top)
    assert [r["transaction_id"] for r in top] == [r["transaction_id"] for r in written[: len(top)]]
