"""Phase runs: each phase reads its inputs, writes its tables, and returns its main table.

Each run of a phase writes its tables to a new folder and is logged once it is
complete. ``full_run`` skips phases that are complete for the record table as
it is now, so a stopped run resumes after the last complete phase.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import anomaly as AN
from ledgerlens.operators import features as FE
from ledgerlens.operators import profile as PR
from ledgerlens.operators import rules as RU
from ledgerlens.operators import segments as SG
from ledgerlens.operators import validate as VA
from ledgerlens.plans import anomalies, rule_mining, segmentation
from ledgerlens.plans.base import KEY, prepared
from ledgerlens.plans.results import finished_phase, results_folder, run_phase
from ledgerlens.session import path_exists
from ledgerlens.sources.records import RECORD_SCHEMA, table_path

CATEGORICAL_COLUMNS = [s.output for s in P.BIN_SPECS] + list(P.NATIVE_CATEGORIES)


def _write(df: DataFrame, folder: str, name: str) -> str:
    path = os.path.join(folder, name)
    df.write.parquet(path)
    return path


# --------------------------------------------------------------------------- phase one

def run_preprocessing(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Profile and validate the raw records, derive features, write the feature and categorical tables."""
    raw = spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "bank_records"))
    feats = prepared(spark, data_dir)
    _write(PR.describe(feats, list(P.RAW_NUMERICS)), out, "profile_describe")
    _write(PR.value_counts(feats, list(P.NATIVE_CATEGORIES) + ["channel"]), out, "profile_value_counts")
    _write(PR.null_counts(raw), out, "profile_nulls")
    _write(PR.duplicate_count(raw, KEY), out, "profile_repeats")
    _write(VA.inconsistency_rates(feats), out, "validation_residuals")
    _write(VA.domain_checks(feats), out, "validation_domain")
    _write(FE.scaler_advice(feats, P.SCALER_FEATURES), out, "scaler_advice")
    numeric = feats.select(*P.FEATURE_TABLE_COLUMNS)
    categorical = feats.select(KEY, *CATEGORICAL_COLUMNS)
    _write(numeric, out, "features")
    _write(categorical, out, "categories")
    return spark.read.parquet(os.path.join(out, "features"))


def preprocess_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read(spark, data_dir, "preprocess").select(*P.FEATURE_TABLE_COLUMNS)


# --------------------------------------------------------------------------- phase two

def run_segmentation(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """K-means, DBSCAN and Ward segments with names and profiles; writes labelled records, the
    radius search, the method comparison and a metrics table (metric, param, value)."""
    from ledgerlens.plans import density, hierarchy

    lab = segmentation.labelled(spark, data_dir)
    names = SG.segment_names(lab)
    dens = density.Density(spark, data_dir)
    search = dens.search()
    _write(search, out, "eps_search")
    eps = density.chosen_radius(spark.read.parquet(os.path.join(out, "eps_search")))
    db = dens.labels(eps).select(KEY, F.col("cluster").alias("dbscan_cluster"), "is_noise")
    wd = hierarchy.ward_frame(spark, data_dir).select(KEY, F.col("cluster").alias("ward_cluster"))
    seg = lab.join(F.broadcast(names), "cluster").join(db, KEY).join(wd, KEY)
    _write(seg.select(KEY, F.col("cluster").alias("kmeans_cluster"), "segment", "dbscan_cluster", "is_noise", "ward_cluster",
                      *segmentation.Z, *P.RATIOS, *segmentation.CONTEXT, *P.SEGMENT_CATEGORIES), out, "segments")
    _write(SG.segment_profile(lab, names), out, "profile")
    written = spark.read.parquet(os.path.join(out, "segments"))
    comparison, metrics = hierarchy.compare_methods(written, eps, hierarchy.cophenetic(spark, data_dir))
    _write(comparison, out, "method_comparison")
    _write(metrics, out, "metrics")
    return spark.read.parquet(os.path.join(out, "segments"))


def segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read(spark, data_dir, "segmentation")


# --------------------------------------------------------------------------- phase three

def run_rule_mining(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Tune the support, mine and rank the rules; writes all rules, the top 20 and a summary."""
    ranked, m, s = rule_mining.mined_rules(spark, data_dir)
    table = ranked.select(*rule_mining.RULE_COLUMNS)
    _write(table, out, "rules_all")
    _write(table.where(F.col("rank") <= 20), out, "rules_top")
    _write(RU.rule_summary(m.itemsets_at(s), m.rules_at(s), s, m.min_confidence, m.min_lift), out, "summary")
    return spark.read.parquet(os.path.join(out, "rules_all"))


def rule_mining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read(spark, data_dir, "rule_mining")


# --------------------------------------------------------------------------- phase four

FINAL_COLUMNS = [
    KEY, *P.RATIOS, "account_balance", "account_balance_after_transaction", "anomaly",
    "flag_iqr", "flag_iqr_mod", "flag_zscore", "flag_zscore_mod", "flag_if_std", "flag_if", "if_score",
    "n_methods", "is_anomaly", "is_consensus", "classification", "evidence",
]


def run_anomaly(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Six detectors, votes and classes; writes the full table, the report and the comparisons."""
    df = anomalies.detector_frame(spark, data_dir)
    _write(df.select(*FINAL_COLUMNS), out, "final")
    _write(anomalies.report_rows(df).orderBy(*anomalies.report_order()).drop("if_score").withColumnRenamed("if_score_3", "if_score"), out, "report")
    _write(AN.variant_comparison(df), out, "variant_comparison")
    _write(AN.label_validation(df), out, "label_validation")
    return spark.read.parquet(os.path.join(out, "final"))


def anomaly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_and_read(spark, data_dir, "anomaly")


# --------------------------------------------------------------------------- all phases

#: Each phase's job and main table, in order.
PHASES = {
    "preprocess": (run_preprocessing, "features"),
    "segmentation": (run_segmentation, "segments"),
    "rule_mining": (run_rule_mining, "rules_all"),
    "anomaly": (run_anomaly, "final"),
}


def run_and_read(spark: SparkSession, data_dir: str, phase: str) -> DataFrame:
    """Run one phase anew and return its main table."""
    job, main = PHASES[phase]
    return spark.read.parquet(os.path.join(run_phase(spark, data_dir, results_folder(spark, data_dir), phase, job), main))


def phase_folder(spark: SparkSession, data_dir: str, phase: str, results: str | None = None) -> str:
    """The folder of a phase's latest complete run; runs the phase if there is none."""
    root = results or results_folder(spark, data_dir)
    return finished_phase(spark, root, phase) or run_phase(spark, data_dir, root, phase, PHASES[phase][0])


def full_run(spark: SparkSession, data_dir: str, results: str | None = None, restart: bool = False) -> DataFrame:
    """Run the four phases in order; those already complete are skipped unless ``restart`` is set.

    Returns one row per phase: whether it ran now or was resumed from its
    written output, the rows of its main table, and its folder.
    """
    root = results or results_folder(spark, data_dir)
    rows = []
    for phase, (job, main) in PHASES.items():
        folder = None if restart else finished_phase(spark, root, phase)
        status = "resumed" if folder else "ran"
        folder = folder or run_phase(spark, data_dir, root, phase, job)
        rows.append((phase, status, spark.read.parquet(os.path.join(folder, main)).count(), folder))
    return spark.createDataFrame(rows, "phase string, status string, rows bigint, output string")


# --------------------------------------------------------------------------- reading results

def load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The written rules: all of them, else the top rules, else none; ``source`` says which."""
    for source in ("all", "top"):
        path = os.path.join(folder, f"rules_{source}")
        if path_exists(spark, path):
            return spark.read.parquet(path).withColumn("source", F.lit(source))
    return spark.createDataFrame([], "rank int, antecedent string, consequent string, support double, confidence double, lift double, source string")


def load_records(spark: SparkSession, segmentation_folder: str, anomaly_folder: str) -> DataFrame:
    """The final record table with its cluster labels; density and Ward labels are text, for use as categories."""
    paths = os.path.join(anomaly_folder, "final"), os.path.join(segmentation_folder, "segments")
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"the final record table is missing: {path}")
    final, segments = (spark.read.parquet(path) for path in paths)
    labels = [F.col(c).cast("string").alias(c) for c in ("dbscan_cluster", "ward_cluster")]
    return final.join(segments.select(KEY, "kmeans_cluster", "segment", *labels), KEY, "left")


def result_scan(spark: SparkSession, data_dir: str, results: str | None = None) -> DataFrame:
    """The written rules for reports, once the final record table is known to be there.

    Without ``results``, phases that have no complete run yet are run first.
    """
    if results is None:
        folders = {phase: phase_folder(spark, data_dir, phase) for phase in PHASES}
    else:
        folders = {phase: finished_phase(spark, results, phase) or os.path.join(results, phase) for phase in PHASES}
    load_records(spark, folders["segmentation"], folders["anomaly"])
    return load_rules(spark, folders["rule_mining"])
