"""Phase four jobs: detectors, score cuts, votes, classes and their reports.

All detectors read the three median-filled behaviour ratios, neither capped
nor scaled. They are fitted once for each state of the record table and saved;
jobs that need all flags load the saved limits and apply them in one narrow
pass, so their only shuffle is the initial deduplication.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.clean import round_half_even
from ledgerlens.operators import anomaly as AN
from ledgerlens.operators import detectors as DT
from ledgerlens.operators import forest as FO
from ledgerlens.operators.medcouple import medcouples
from ledgerlens.operators.validate import with_balance_check
from ledgerlens.plans.base import KEY, records, with_ratios
from ledgerlens.plans.results import finished_phase, results_folder, run_phase, write_result
from ledgerlens.session import materialize

RATIOS = list(P.RATIOS)
BASE_COLUMNS = [KEY, *RATIOS, "account_balance", "account_balance_after_transaction", "anomaly", "inconsistent"]

#: What the ratios and the balance check read.
DETECTOR_INPUTS = [*dict.fromkeys(c for pair in P.RATIO_INPUTS.values() for c in pair), "account_balance_after_transaction", "transaction_type"]


def ratio_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with the filled ratios, the balance check and the label, written once."""
    df = with_balance_check(with_ratios(records(spark, data_dir)))
    return materialize(df.select(*BASE_COLUMNS))


def with_iqr(df: DataFrame, quartiles=None) -> DataFrame:
    quartiles = quartiles or AN.fit_quartiles(df, RATIOS)
    return AN.with_fence_flags(df, AN.iqr_fences(quartiles), "flag_iqr")


def fit_medcouples(df: DataFrame) -> dict:
    return {c: value for c, (value, _) in medcouples(df, RATIOS).items()}


def with_adjusted_iqr(df: DataFrame, quartiles=None, medcouples=None) -> DataFrame:
    quartiles = quartiles or AN.fit_quartiles(df, RATIOS)
    medcouples = medcouples if medcouples is not None else fit_medcouples(df)
    return AN.with_fence_flags(df, AN.iqr_fences(quartiles, medcouples=medcouples), "flag_iqr_mod", prefix="adj_")


def with_forest(df: DataFrame, seed: int = P.SEED) -> DataFrame:
    forest, psi, depth = FO.fit_forest(df, KEY, RATIOS, P.FOREST_TREES, P.FOREST_SAMPLE, seed)
    return materialize(FO.score(df, RATIOS, forest, psi, depth))


def with_cuts(scored: DataFrame) -> tuple[DataFrame, dict]:
    """Adds flag_if_std (95th percentile) and flag_if (largest gap); returns the cut values too."""
    n = scored.count()
    q_thr = AN.fit_quantile_cut(scored)
    ranked = materialize(AN.ranked_scores(scored, KEY))
    gap_thr, cut_rank = AN.fit_gap_cut(ranked, n)
    if gap_thr is None:
        gap_thr, cut_rank = q_thr, None
    out = scored.withColumns(
        {
            "flag_if_std": F.coalesce(F.col("if_score") >= F.lit(q_thr), F.lit(False)),
            "flag_if": F.coalesce(F.col("if_score") >= F.lit(gap_thr), F.lit(False)),
        }
    )
    return out, {"n": n, "quantile_threshold": q_thr, "gap_threshold": gap_thr, "cut_rank": cut_rank, "ranked": ranked}


def _save_detectors(spark: SparkSession, data_dir: str, out: str) -> None:
    DT.fit(records(spark, data_dir), KEY).save(spark, out)


def fitted_detectors(spark: SparkSession, data_dir: str) -> DT.Detectors:
    """All detectors fitted on the record table as it is now; they are fitted once and saved with its results."""
    root = results_folder(spark, data_dir)
    folder = finished_phase(spark, root, "detectors") or run_phase(spark, data_dir, root, "detectors", _save_detectors)
    return DT.load(spark, folder)


def detector_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with six flags, score, votes, class and evidence, written once."""
    flagged = fitted_detectors(spark, data_dir).apply(records(spark, data_dir).select(KEY, "anomaly", *DETECTOR_INPUTS))
    return materialize(flagged)


# --------------------------------------------------------------------------- detector queries

def iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_iqr(ratio_frame(spark, data_dir))
    return df.select(KEY, *[f"out_{r}" for r in RATIOS], "flag_iqr")


def medcouple(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(c, value, pairs) for c, (value, pairs) in medcouples(ratio_frame(spark, data_dir), RATIOS).items()]
    return spark.createDataFrame(rows, "feature string, medcouple double, pairs bigint")


def adjusted_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = with_adjusted_iqr(ratio_frame(spark, data_dir))
    return df.select(KEY, *[F.col(f"adj_{r}").alias(f"out_{r}") for r in RATIOS], "flag_iqr_mod")


def zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.with_zscore_flags(ratio_frame(spark, data_dir), RATIOS).select(KEY, "max_abs_z", "flag_zscore")


def modified_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return AN.with_modified_zscore_flags(ratio_frame(spark, data_dir), RATIOS).select(KEY, "max_abs_score", "flag_zscore_mod")


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_forest(ratio_frame(spark, data_dir)).select(KEY, "if_score")


def quantile_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = with_forest(ratio_frame(spark, data_dir))
    thr = AN.fit_quantile_cut(scored)
    return scored.select(KEY, F.lit(thr).cast("double").alias("threshold"), (F.col("if_score") >= F.lit(thr)).alias("flag_if_std"))


def gap_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, cuts = with_cuts(with_forest(ratio_frame(spark, data_dir)))
    return scored.select(
        KEY,
        F.lit(cuts["gap_threshold"]).cast("double").alias("threshold"),
        F.lit(cuts["cut_rank"]).cast("int").alias("cut_rank"),
        "flag_if",
    )


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cuts = with_cuts(with_forest(ratio_frame(spark, data_dir)))
    n = cuts["n"]
    cut = cuts["cut_rank"] or 0
    top = min(n, max(math.floor(0.2 * n), 2 * cut))
    return cuts["ranked"].where(F.col("rank") <= top).select(
        F.col("rank").cast("long").alias("rank"),
        F.col("if_score").alias("score"),
        (F.col("if_score") >= F.lit(cuts["gap_threshold"])).alias("above_gap"),
        (F.col("if_score") >= F.lit(cuts["quantile_threshold"])).alias("above_quantile"),
    )


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return AN.variant_comparison(df)


def consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return df.select(KEY, *AN.VOTES, "n_methods", "is_anomaly", "is_consensus")


def detector_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return AN.detector_overlap(df)


def classify_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    written = write_result(df, data_dir, "classified_records")
    write_result(report_rows(written).orderBy(*report_order()), data_dir, "flagged_records")
    return written.select(KEY, "n_methods", "classification", "evidence")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return AN.class_distribution(df)


def class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return AN.class_breakdown(df)


def label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    df = detector_frame(spark, data_dir)
    return AN.label_validation(df)


def report_order():
    """Votes descending, then score descending, then key."""
    return (F.col("n_methods").desc(), F.col("if_score").desc(), F.col(KEY).asc())


def report_rows(classified: DataFrame) -> DataFrame:
    """All flagged records with class, evidence, flags, score and key figures (three decimals)."""
    flagged = classified.where(F.col("n_methods") >= 1)
    doubles = [*RATIOS, "account_balance", "account_balance_after_transaction"]
    return flagged.select(
        KEY, "classification", "evidence", "n_methods",
        "flag_iqr", "flag_iqr_mod", "flag_zscore", "flag_zscore_mod", "flag_if_std", "flag_if",
        "if_score", round_half_even("if_score", 3).alias("if_score_3"),
        *[round_half_even(c, 3).alias(c) for c in doubles], "anomaly",
    )


def anomaly_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    df = detector_frame(spark, data_dir)
    report = write_result(report_rows(df).orderBy(*report_order()), data_dir, "flagged_records")
    rows = report.orderBy(*report_order()).limit(top)
    w = Window.orderBy(*report_order())
    return rows.select(
        F.row_number().over(w).cast("int").alias("pos"), KEY, "classification", "n_methods",
        F.col("if_score_3").alias("if_score"),
        *RATIOS, "account_balance", "account_balance_after_transaction", "anomaly",
    )
