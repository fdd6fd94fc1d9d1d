"""Hierarchical clustering jobs: Ward segments of every record, linkage trees and cophenetic
correlation over a seeded sample, and agreement between clustering methods."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import agglomerative as AG
from ledgerlens.operators import kmeans as KM
from ledgerlens.operators import segments as SG
from ledgerlens.operators.silhouette import silhouettes
from ledgerlens.plans.base import KEY
from ledgerlens.plans.results import write_result
from ledgerlens.plans.segmentation import Z, labelled, points_frame
from ledgerlens.session import materialize

SAMPLE_SIZE = 1000


def ward_frame(spark: SparkSession, data_dir: str, k: int = P.KMEANS_K) -> DataFrame:
    """Points with their Ward cluster, numbered by size, largest first."""
    lab = materialize(AG.ward_labels(points_frame(spark, data_dir), KEY, Z, k))
    return materialize(KM.relabel_by_size(lab, "cluster", KEY))


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    lab = ward_frame(spark, data_dir)
    sizes = lab.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    return lab.join(F.broadcast(sizes), "cluster").select(KEY, "cluster", F.col("cluster_size").cast("long"))


def _sample(spark: SparkSession, data_dir: str) -> np.ndarray:
    rows = AG.seeded_sample(points_frame(spark, data_dir), KEY, SAMPLE_SIZE, P.SEED).select(KEY, *Z).orderBy(KEY).collect()
    return np.array([[r[c] for c in Z] for r in rows], dtype=float).reshape(-1, len(Z))


def linkage_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tables of the three linkages over the seeded sample (leaves numbered by key order)."""
    import pandas as pd

    pts = _sample(spark, data_dir)
    frames = [AG.tree_frame(AG.linkage_tree(pts, m), m) for m in AG.LINKAGES] if len(pts) > 1 else []
    pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["linkage", "step", "left", "right", "height", "size"])
    return spark.createDataFrame(pdf, "linkage string, step int, left long, right long, height double, size long")


def cophenetic(spark: SparkSession, data_dir: str) -> DataFrame:
    pts = _sample(spark, data_dir)
    rows = []
    for m in AG.LINKAGES:
        rows.append((m, AG.cophenetic_correlation(pts, AG.linkage_tree(pts, m)) if len(pts) > 2 else None))
    best = max((c for _, c in rows if c is not None), default=None)
    out = [(m, c, c is not None and c == best) for m, c in rows]
    return spark.createDataFrame(out, "linkage string, coph double, is_best boolean")


def _both(spark: SparkSession, data_dir: str) -> DataFrame:
    km = labelled(spark, data_dir).select(KEY, F.col("cluster").alias("a"))
    wd = ward_frame(spark, data_dir).select(KEY, F.col("cluster").alias("b"))
    return km.join(wd, KEY)


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    ari, n = SG.adjusted_rand(_both(spark, data_dir), "a", "b")
    return spark.createDataFrame([(float(ari), n)], "adjusted_rand double, records bigint")


#: The column that holds each clustering method's labels.
METHODS = {"kmeans": "kmeans_cluster", "dbscan": "dbscan_cluster", "ward": "ward_cluster"}


def compare_methods(labels: DataFrame, eps: float, coph: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare three labellings of the same points in one silhouette pass, noise left out.

    ``labels`` has the key, the points and the columns of ``METHODS``. Returns one row per
    method (clusters, noise rows, silhouette), and the metrics table (metric, param, value),
    which adds cophenetic correlations, the adjusted Rand index, the chosen k and the radius.
    """
    spark = labels.sparkSession
    sil = silhouettes(labels, KEY, Z, {c: tuple(range(len(Z))) for c in METHODS.values()})
    counts = labels.agg(
        *[F.countDistinct(F.when(F.col(c) != -1, F.col(c))).alias(f"c_{m}") for m, c in METHODS.items()],
        *[F.sum((F.col(c) == -1).cast("long")).alias(f"n_{m}") for m, c in METHODS.items()],
    ).first()
    rows = [(m, int(counts[f"c_{m}"] or 0), int(counts[f"n_{m}"] or 0), sil[c][0] if sil[c][2] >= 2 else None) for m, c in METHODS.items()]
    ari, _ = SG.adjusted_rand(labels, METHODS["kmeans"], METHODS["ward"])
    metrics = [(name, m, None if v is None else float(v)) for m, *values in rows for name, v in zip(("clusters", "noise", "silhouette"), values)]
    metrics += [("cophenetic", r["linkage"], r["coph"]) for r in coph.collect()]
    metrics += [("adjusted_rand", "kmeans_vs_ward", float(ari)), ("k", "chosen", float(P.KMEANS_K)), ("eps", "dbscan", float(eps))]
    return (
        spark.createDataFrame(rows, "method string, n_clusters int, n_noise bigint, silhouette double"),
        spark.createDataFrame(metrics, "metric string, param string, value double"),
    )


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters, noise rows and silhouette for K-means, DBSCAN and Ward; the metrics table is written beside it."""
    from ledgerlens.plans.density import Density, chosen_radius

    dens = Density(spark, data_dir)
    eps = chosen_radius(dens.search())
    km = labelled(spark, data_dir).select(KEY, *Z, F.col("cluster").alias(METHODS["kmeans"]))
    db = dens.labels(eps).select(KEY, F.col("cluster").alias(METHODS["dbscan"]))
    wd = ward_frame(spark, data_dir).select(KEY, F.col("cluster").alias(METHODS["ward"]))
    rows, metrics = compare_methods(materialize(km.join(db, KEY).join(wd, KEY)), eps, cophenetic(spark, data_dir))
    write_result(metrics, data_dir, "clustering_metrics")
    return rows
