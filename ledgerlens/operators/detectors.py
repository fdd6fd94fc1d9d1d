"""The anomaly detectors as a fitted model that can be saved, loaded and applied to any records.

Fitting reads the whole table; applying is one narrow pass, since all limits are
numbers and the forest is a node table of bounded size. Equal values therefore
get equal flags, whichever table or batch they arrive in.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import anomaly as AN
from ledgerlens.operators import features as FE
from ledgerlens.operators import forest as FO
from ledgerlens.operators.medcouple import medcouples
from ledgerlens.operators.validate import with_balance_check
from ledgerlens.session import materialize

LIMIT_SCHEMA = "kind string, feature string, first double, second double, third double"


@dataclass(frozen=True)
class Detectors:
    """Fitted limits per ratio, the isolation forest's nodes and the two cuts of its score."""

    medians: dict[str, tuple]
    fences: dict[str, tuple]
    adjusted_fences: dict[str, tuple]
    zscores: dict[str, tuple]
    modified_zscores: dict[str, tuple]
    forest: dict[str, tuple]
    cuts: dict[str, tuple]
    nodes: pd.DataFrame

    LIMITS = ("medians", "fences", "adjusted_fences", "zscores", "modified_zscores", "forest", "cuts")

    def apply(self, records: DataFrame) -> DataFrame:
        """Records with filled ratios, the balance check, six flags, the score, votes, class and evidence.

        ``records`` needs the columns that the ratios and the balance check read.
        Missing ratios take the medians of the table that the model was fitted on.
        """
        df = FE.with_filled_ratios(FE.with_raw_ratios(records), {r: m for r, (m,) in self.medians.items()})
        df = AN.with_fence_flags(with_balance_check(df), self.fences, "flag_iqr")
        df = AN.with_fence_flags(df, self.adjusted_fences, "flag_iqr_mod", prefix="adj_")
        df = AN.with_score_flags(df, self.zscores, AN.Z_LIMIT, "max_abs_z", "flag_zscore")
        df = AN.with_score_flags(df, self.modified_zscores, AN.MODIFIED_Z_LIMIT, "max_abs_score", "flag_zscore_mod")
        sample, depth = self.forest["size"]
        df = FO.score(df, list(P.RATIOS), FO.pack(self.nodes, P.FOREST_TREES), int(sample), int(depth))
        over = {
            flag: F.coalesce(F.col("if_score") >= F.lit(self.cuts[cut][0]).cast("double"), F.lit(False))
            for flag, cut in (("flag_if_std", "quantile"), ("flag_if", "gap"))
        }
        return AN.with_classes(AN.with_votes(df.withColumns(over)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the limits and the forest's nodes as two tables under ``folder``."""
        rows = [
            (kind, name, *[None if v is None else float(v) for v in values], *[None] * (3 - len(values)))
            for kind in self.LIMITS for name, values in getattr(self, kind).items()
        ]
        spark.createDataFrame(rows, LIMIT_SCHEMA).coalesce(1).write.parquet(f"{folder}/limits")
        nodes = [tuple(row) for row in self.nodes.astype(object).itertuples(index=False)]
        spark.createDataFrame(nodes, FO.NODE_SCHEMA).coalesce(1).write.parquet(f"{folder}/forest")


#: How many of a saved row's numbers belong to each kind of limit.
WIDTHS = {"medians": 1, "fences": 2, "adjusted_fences": 2, "zscores": 3, "modified_zscores": 3, "forest": 2, "cuts": 1}


def load(spark: SparkSession, folder: str) -> Detectors:
    """Read a model written by :meth:`Detectors.save`."""
    limits: dict[str, dict] = {kind: {} for kind in Detectors.LIMITS}
    for row in spark.read.schema(LIMIT_SCHEMA).parquet(f"{folder}/limits").collect():
        limits[row["kind"]][row["feature"]] = tuple(row)[2:2 + WIDTHS[row["kind"]]]
    nodes = spark.read.schema(FO.NODE_SCHEMA).parquet(f"{folder}/forest").orderBy("tree", "node").toPandas()
    return Detectors(**limits, nodes=nodes)


def fit(records: DataFrame, key: str, seed: int = P.SEED) -> Detectors:
    """Fit all detectors on a table with one row per record."""
    ratios = list(P.RATIOS)
    raw = materialize(FE.with_raw_ratios(records).select(key, *[FE.raw_column(r) for r in ratios]))
    found = FE.fit_medians(raw, [FE.raw_column(r) for r in ratios])
    medians = {r: found[FE.raw_column(r)] for r in ratios}  # also those of the filled ratios
    base = FE.with_filled_ratios(raw, medians).select(key, *ratios)
    quartiles = AN.fit_quartiles(base, ratios)
    skew = {c: value for c, (value, _) in medcouples(base, ratios, medians).items()}
    nodes, sample, depth = FO.grow_forest(base, key, ratios, P.FOREST_TREES, P.FOREST_SAMPLE, seed)
    scored = materialize(FO.score(base, ratios, FO.pack(nodes, P.FOREST_TREES), sample, depth))
    quantile = AN.fit_quantile_cut(scored)
    gap, _ = AN.fit_gap_cut(materialize(AN.ranked_scores(scored, key)), scored.count())
    return Detectors(
        medians={r: (m,) for r, m in medians.items()},
        fences=AN.iqr_fences(quartiles),
        adjusted_fences=AN.iqr_fences(quartiles, medcouples=skew),
        zscores=AN.fit_zscores(base, ratios),
        modified_zscores=AN.fit_modified_zscores(base, ratios, medians),
        forest={"size": (sample, depth)},
        cuts={"quantile": (quantile,), "gap": (quantile if gap is None else gap,)},
        nodes=nodes,
    )
