"""Phase two jobs: K-means segments, their names and profiles, model selection and agreement.

The clustering points are the three median-filled ratios, upper-tail capped
and standardised. They are written once per job; K-means trains all restarts
(and all k of a sweep) together, one scan per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import features as FE
from ledgerlens.operators import kmeans as KM
from ledgerlens.operators import segments as SG
from ledgerlens.operators.silhouette import silhouettes
from ledgerlens.plans.base import KEY, cleaned, with_ratios
from ledgerlens.plans.results import write_result
from ledgerlens.session import materialize

Z = [f"z_{r}" for r in P.RATIOS]
CONTEXT = ["account_balance", "credit_limit", "credit_card_balance", "loan_amount", "transaction_amount", "age", "anomaly"]


def points_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: standardised points, unscaled ratios, context columns, categories and bins."""
    df = FE.with_domain_bins(with_ratios(cleaned(spark, data_dir)))
    df = FE.standardized(df, list(P.RATIOS))
    cats = [c for c in P.SEGMENT_CATEGORIES]
    return materialize(df.select(KEY, *Z, *P.RATIOS, *CONTEXT, *dict.fromkeys(cats + ["transaction_type"])))


def fit_kmeans(points: DataFrame, k: int = P.KMEANS_K, restarts: int = P.KMEANS_RESTARTS, seed: int = P.SEED):
    """Lowest-cost of ``restarts`` seeded K-means runs; returns (centres, cost)."""
    specs = [KM.Spec(tuple(range(len(Z))), k, r) for r in range(restarts)]
    fits = KM.fit_many(points, KEY, Z, specs, seed=seed, max_iter=P.KMEANS_MAX_ITER)
    best = KM.best_by_group(specs, fits)[(tuple(range(len(Z))), k)]
    return fits[best][0], fits[best][1]


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points with their K-means cluster (numbered by size, largest first), written once."""
    pts = points_frame(spark, data_dir)
    centres, _ = fit_kmeans(pts)
    lab = KM.assign(pts, Z, {"cluster": (tuple(range(len(Z))), centres)}, keep=pts.columns)
    return materialize(KM.relabel_by_size(lab, "cluster", KEY))


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    sizes = lab.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return lab.join(F.broadcast(sizes), "cluster").select(KEY, "cluster", F.col("cluster_size").cast("long"))


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    sil, pts, clusters = silhouettes(lab, KEY, Z, {"cluster": tuple(range(len(Z)))})["cluster"]
    return spark.createDataFrame([(sil, pts, clusters)], "silhouette double, points bigint, clusters int")


def k_sweep(spark: SparkSession, data_dir: str, ks=range(2, 11)) -> DataFrame:
    pts = points_frame(spark, data_dir)
    f = tuple(range(len(Z)))
    specs = [KM.Spec(f, k, r) for k in ks for r in range(P.KMEANS_RESTARTS)]
    fits = KM.fit_many(pts, KEY, Z, specs, seed=P.SEED, max_iter=P.KMEANS_MAX_ITER)
    best = KM.best_by_group(specs, fits)
    models = {f"k{k}": (f, fits[best[(f, k)]][0]) for k in ks}
    lab = materialize(KM.assign(pts, Z, models, keep=[KEY, *Z]))
    sil = silhouettes(lab, KEY, Z, {name: f for name in models}, grouped=True)
    rows = [(k, float(fits[best[(f, k)]][1]), sil[f"k{k}"][0]) for k in ks]
    top = max(rows, key=lambda r: (r[2] if r[2] is not None else float("-inf"), -r[0]))
    out = [(k, w, s, k == top[0], k == P.KMEANS_K) for k, w, s in rows]
    return spark.createDataFrame(out, "k int, wcss double, silhouette double, is_best boolean, is_used boolean")


def segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of each cluster; the records with their cluster and its name are written beside it."""
    lab = labelled(spark, data_dir)
    names = materialize(SG.segment_names(lab))
    write_result(lab.join(F.broadcast(names), "cluster"), data_dir, "labelled_records")
    return names


def named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points with the segment name of their cluster."""
    lab = labelled(spark, data_dir)
    names = SG.segment_names(lab)
    return lab.join(F.broadcast(names), "cluster")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = labelled(spark, data_dir)
    return SG.segment_profile(lab, SG.segment_names(lab))


def segment_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.segment_label_rate(labelled(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str, method: str = "kmeans") -> DataFrame:
    return SG.segment_sizes(method_labels(spark, data_dir, method), method, "label")


def segment_ratio_medians(spark: SparkSession, data_dir: str, method: str = "kmeans") -> DataFrame:
    return SG.segment_ratio_medians(method_labels(spark, data_dir, method), method, "label")


def method_labels(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    """Records with the labels of one clustering method in column ``label``."""
    if method == "kmeans":
        return labelled(spark, data_dir).withColumn("label", F.col("cluster"))
    if method == "dbscan":
        from ledgerlens.plans.density import dbscan_frame

        return dbscan_frame(spark, data_dir).withColumn("label", F.col("cluster"))
    if method == "ward":
        from ledgerlens.plans.hierarchy import ward_frame

        return ward_frame(spark, data_dir).withColumn("label", F.col("cluster"))
    raise ValueError(f"unknown clustering method: {method}")


def segment_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.composition(labelled(spark, data_dir), "cluster")


def category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return SG.category_spread(SG.composition(labelled(spark, data_dir), "cluster"))
