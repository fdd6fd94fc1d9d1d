"""Density-clustering jobs on the standardised ratio points: k-distance, radius search, DBSCAN."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.order import with_position
from ledgerlens.operators import density as DE
from ledgerlens.plans.base import KEY
from ledgerlens.plans.segmentation import Z, points_frame
from ledgerlens.session import materialize


class Density:
    """Points, their distinct locations with k-distances, shared by the density jobs of one run."""

    def __init__(self, spark: SparkSession, data_dir: str, min_samples: int = P.MIN_SAMPLES):
        self.spark = spark
        self.points = points_frame(spark, data_dir)
        self.locs, self.mapping = DE.locations(self.points, KEY, Z)
        self.mapping = materialize(self.mapping)
        self.n = self.points.count()
        self.min_samples = min_samples
        kd = DE.k_distance(self.locs, Z, min_samples)
        self.locs_k = materialize(self.locs.join(kd, "loc", "left"))
        self._searched = None

    def search(self, radii=P.EPS_GRID) -> DataFrame:
        cap = max(radii)
        reach = DE.reach_radius(self.locs_k, Z, cap)
        weighted = reach.join(self.locs_k.select("loc", "w"), "loc")
        noise = weighted.agg(*[F.sum(F.when(F.col("r") > F.lit(e), F.col("w")).otherwise(0.0)).alias(f"n{i}") for i, e in enumerate(radii)]).first()
        labels = DE.core_clusters(self.locs_k, Z, list(radii))
        self._searched = ([float(r) for r in radii], labels)
        clusters = {r["e"]: r["c"] for r in labels.groupBy("e").agg(F.countDistinct("l").alias("c")).collect()}
        rows = []
        for i, e in enumerate(radii):
            n_noise = int(round(noise[f"n{i}"] or 0.0))
            rows.append((float(e), int(clusters.get(i, 0)), n_noise, 100.0 * n_noise / self.n if self.n else None))
        qualifying = [r for r in rows if r[3] is not None and 2 <= r[3] <= 15 and r[1] >= 1]
        pool = qualifying or [r for r in rows if r[3] is not None]
        chosen = min(pool, key=lambda r: (abs(r[3] - 5.0), r[0]))[0] if pool else None
        out = [(e, c, nn, pct, e == chosen) for e, c, nn, pct in rows]
        return self.spark.createDataFrame(out, "eps double, n_clusters int, n_noise bigint, noise_pct double, chosen boolean")

    def labels(self, eps: float) -> DataFrame:
        """Per record: cluster (-1 for noise, others numbered by size), is_core, is_noise."""
        if self._searched and float(eps) in self._searched[0]:
            core_labels = self._searched[1].where(F.col("e") == self._searched[0].index(float(eps)))
        else:
            core_labels = DE.core_clusters(self.locs_k, Z, [eps])
        reps = DE.core_reps(self.locs_k, Z, [eps])
        comp = reps.select("loc", "rep").join(core_labels.select(F.col("v").alias("rep"), "l"), "rep").select(F.col("loc").alias("v"), "l")
        border = DE.border_links(self.locs_k, Z, eps).join(comp.select(F.col("v").alias("core"), F.col("l").alias("bl")), "core")
        per_loc = (
            self.locs_k.select("loc", "w", "kdist")
            .join(comp.select(F.col("v").alias("loc"), "l"), "loc", "left")
            .join(border.select("loc", "bl"), "loc", "left")
            .select("loc", "w", F.coalesce(F.col("kdist") <= F.lit(eps), F.lit(False)).alias("is_core"), F.coalesce("l", "bl").alias("comp"))
        )
        per_loc = materialize(per_loc)
        sizes = per_loc.where(F.col("comp").isNotNull()).groupBy("comp").agg(F.sum("w").alias("size"), F.min("loc").alias("first"))
        numbered = sizes.select("comp", (F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("first").asc())) - 1).alias("cluster"))
        per_loc = per_loc.join(numbered, "comp", "left").withColumn("cluster", F.coalesce(F.col("cluster"), F.lit(-1)).cast("int"))
        return self.mapping.join(per_loc.select("loc", "cluster", "is_core"), "loc").select(
            KEY, "cluster", "is_core", (F.col("cluster") == -1).alias("is_noise")
        )


def k_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    d = Density(spark, data_dir)
    per_key = d.mapping.join(d.locs_k.select("loc", "kdist"), "loc").select(KEY, "kdist")
    ranked = with_position(per_key, [F.col("kdist").asc_nulls_last(), F.col(KEY).asc()], "pos")
    return ranked.select(KEY, "kdist", (F.col("pos") + 1).alias("pos"))


def eps_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return Density(spark, data_dir).search()


def chosen_radius(search: DataFrame) -> float:
    """The radius that a search chose; the smallest one when there was nothing to search."""
    chosen = search.where(F.col("chosen")).first()
    return float(chosen["eps"]) if chosen else float(P.EPS_GRID[0])


def dbscan_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with their DBSCAN labels at the chosen radius, plus the point columns."""
    d = Density(spark, data_dir)
    return materialize(d.points.join(d.labels(chosen_radius(d.search())), KEY))


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    return dbscan_frame(spark, data_dir).select(KEY, "cluster", "is_core", "is_noise")


def noise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.operators.segments import grouped_medians

    df = dbscan_frame(spark, data_dir)
    agg = df.groupBy("is_noise").agg(
        F.count("*").alias("records"), F.avg((F.col("anomaly") == P.ANOMALY_LABEL).cast("double")).alias("label_rate")
    )
    med = grouped_medians(df, "is_noise", P.RATIOS).groupBy("is_noise").agg(
        *[F.max(F.when(F.col("column_name") == r, F.col("median"))).alias(f"med_{r}") for r in P.RATIOS]
    )
    both = spark.createDataFrame([(False,), (True,)], "is_noise boolean")
    return both.join(agg, "is_noise", "left").join(med, "is_noise", "left").select(
        "is_noise", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        *[f"med_{r}" for r in P.RATIOS], "label_rate",
    )


def consensus_vs_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans.anomalies import detector_frame

    det = detector_frame(spark, data_dir)
    df = dbscan_frame(spark, data_dir).select(KEY, "is_noise").join(det.select(KEY, "is_consensus"), KEY)
    counts = df.groupBy("is_consensus", "is_noise").agg(F.count("*").alias("records"))
    grid = spark.createDataFrame([(a, b) for a in (False, True) for b in (False, True)], "is_consensus boolean, is_noise boolean")
    return grid.join(counts, ["is_consensus", "is_noise"], "left").select(
        "is_consensus", "is_noise", F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )
