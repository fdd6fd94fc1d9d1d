"""Cross-phase tables: headline figures, anomalies by segment, guarded attach, and the report tables.

The report tables are what a results dashboard draws; they are built from
the written phase outputs (running the phases first when missing) and written
beside them, so any client can read them without recomputing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import anomaly as AN
from ledgerlens.operators import features as FE
from ledgerlens.operators import rules as RU
from ledgerlens.operators import segments as SG
from ledgerlens.operators.pyramid import pyramid
from ledgerlens.plans import anomalies, rule_mining, runs, segmentation
from ledgerlens.plans.base import KEY
from ledgerlens.plans.results import write_result


def _segments_and_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    seg = segmentation.named(spark, data_dir).select(KEY, "cluster", "segment")
    det = anomalies.detector_frame(spark, data_dir)
    return seg.join(det.select(KEY, "n_methods", "is_consensus", "classification"), KEY)


def consensus_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _segments_and_classes(spark, data_dir)
    per = df.groupBy("segment").agg(
        F.count(F.when(F.col("is_consensus"), 1)).cast("long").alias("consensus"), F.count("*").cast("long").alias("size")
    )
    return per.where(F.col("consensus") > 0).withColumn("rate", F.col("consensus") / F.col("size"))


def class_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _segments_and_classes(spark, data_dir)
    return df.groupBy("segment", "classification").agg(F.count("*").cast("long").alias("records"))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _segments_and_classes(spark, data_dir)
    r = df.agg(
        F.count("*").alias("records"),
        F.countDistinct("segment").alias("segments"),
        F.count(F.when(F.col("is_consensus"), 1)).alias("consensus"),
        F.count(F.when(F.col("classification") == "Risk Signal", 1)).alias("risk"),
    ).first()
    n_rules = rule_mining.rule_table(spark, data_dir).count()
    return spark.createDataFrame(
        [(r["records"], r["segments"], n_rules, r["consensus"], r["risk"])],
        "records bigint, segments bigint, rules bigint, consensus bigint, risk_signals bigint",
    )


def guarded_attach(spark: SparkSession, data_dir: str, min_agreement: float = 0.999) -> DataFrame:
    """Attach the categorical table to the numeric feature table when both describe the same records.

    Reads the two tables the preprocessing phase writes (running it first if
    they are missing). The check is one aggregate over a full outer join on
    the key: both key sets must match and transaction_type must agree on at
    least ``min_agreement`` of the records.
    """
    out = runs.phase_folder(spark, data_dir, "preprocess")
    numeric = spark.read.parquet(os.path.join(out, "features"))
    cats = spark.read.parquet(os.path.join(out, "categories"))
    return attach_if_same(numeric, cats, min_agreement)


def attach_if_same(numeric: DataFrame, cats: DataFrame, min_agreement: float = 0.999) -> DataFrame:
    cols = list(P.SEGMENT_CATEGORIES)
    n = numeric.select(KEY, F.col("transaction_type").alias("_tn"))
    c = cats.select(KEY, F.col("transaction_type").alias("_tc"), *cols)
    check = n.join(c, KEY, "full_outer").agg(
        F.count("*").alias("rows"),
        F.count(F.when(n[KEY].isNull() | c[KEY].isNull(), 1)).alias("unmatched"),
        F.count(F.when(F.col("_tn").eqNullSafe(F.col("_tc")), 1)).alias("agree"),
    ).first()
    same = check["unmatched"] == 0 and check["rows"] > 0 and check["agree"] >= min_agreement * check["rows"]
    if same:
        joined = numeric.select(KEY).join(cats.select(KEY, *cols), KEY, "left")
        return joined.select(KEY, *cols, F.lit(True).alias("attached"))
    return numeric.select(KEY, *[F.lit(None).cast("string").alias(x) for x in cols], F.lit(False).alias("attached"))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write every dashboard table from the written phase outputs; returns an index of them."""
    done = {phase: runs.phase_folder(spark, data_dir, phase) for phase in runs.PHASES}
    seg = spark.read.parquet(os.path.join(done["segmentation"], "segments"))
    rules = spark.read.parquet(os.path.join(done["rule_mining"], "rules_all"))
    final = spark.read.parquet(os.path.join(done["anomaly"], "final"))
    joined = seg.select(KEY, "kmeans_cluster", "segment").join(final, KEY)
    tables = {
        "kpis": joined.agg(
            F.count("*").alias("records"), F.countDistinct("segment").alias("segments"),
            F.count(F.when(F.col("is_consensus"), 1)).alias("consensus"),
            F.count(F.when(F.col("classification") == "Risk Signal", 1)).alias("risk_signals"),
        ).withColumn("rules", F.lit(rules.count())),
        "segment_sizes": SG.segment_sizes(joined, "kmeans", "kmeans_cluster"),
        "segment_ratio_medians": SG.segment_ratio_medians(joined, "kmeans", "kmeans_cluster"),
        "feature_structure": feature_structure_from(spark.read.parquet(os.path.join(done["preprocess"], "scaler_advice"))),
        "rules_by_lift": rules.orderBy("rank"),
        "segment_composition": SG.composition(seg, "kmeans_cluster"),
        "lift_range": rules.agg(F.min("lift").alias("lowest"), F.max("lift").alias("highest")),
        "class_breakdown": AN.class_breakdown(final),
        "class_by_segment": joined.groupBy("segment", "classification").agg(F.count("*").cast("long").alias("records")),
        "rule_edges": RU.rule_edges(rules.withColumn("antecedent_items", F.split("antecedent", ", ")).withColumn("consequent_items", F.split("consequent", ", "))),
        "scatter_points": chart_bins(joined),
    }
    index = []
    for name, df in tables.items():
        written = write_result(df, data_dir, f"report_{name}")
        index.append((name, written.count(), written.inputFiles()[0].rpartition("/")[0]))
    return spark.createDataFrame(index, "table string, rows bigint, path string")


def chart_bins(records: DataFrame) -> DataFrame:
    """All records in bins of each pair of ratios at six zoom levels, counted by segment name and anomaly class."""
    named = {"mainstream": P.MAINSTREAM_NAME, "credit_stressed": P.CREDIT_NAME, "liquidity_stressed": P.LIQUIDITY_NAME}
    classes = dict(zip(("risk_signal", "data_error", "rare_but_valid", "normal"), P.CLASS_ORDER))
    counts = {c: F.col("segment") == name for c, name in named.items()}
    counts |= {c: F.col("classification") == classes[c] for c in ("normal", "rare_but_valid", "data_error", "risk_signal")}
    return pyramid(records, KEY, list(P.RATIOS), counts)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart table of segments and anomalies: small at any number of records, and written for charts to read."""
    classes = anomalies.detector_frame(spark, data_dir).select(KEY, "classification")
    return write_result(chart_bins(segmentation.named(spark, data_dir).join(classes, KEY)), data_dir, "scatter_points")


def feature_structure_from(advice: DataFrame) -> DataFrame:
    """Absolute skew, outlier percent, raw or ratio, and scaler per feature, ranked by skew."""
    from ledgerlens.functions.order import with_position

    df = advice.select(
        "feature", F.abs("skew").alias("abs_skew"), F.col("pct").alias("outlier_pct"),
        F.when(F.col("feature").isin(*P.RATIOS), "ratio").otherwise("raw").alias("kind"), "scaler",
    )
    ranked = with_position(df, [F.col("abs_skew").asc_nulls_last(), F.col("feature").asc()], "pos")
    return ranked.withColumn("pos", (F.col("pos") + 1).cast("int"))


def feature_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans.base import prepared

    return feature_structure_from(FE.scaler_advice(prepared(spark, data_dir), P.SCALER_FEATURES))
