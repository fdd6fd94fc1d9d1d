"""Phase three jobs: baskets, itemsets, rules, support tuning and the rule reports.

One mining run at the lowest support of the tuning grid answers every
higher support: the itemsets and rules at support s are exactly those of the
low run whose support reaches s. The chosen support then filters that one
result instead of mining again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.functions.order import with_position
from ledgerlens.functions.quantiles import exact_quantiles
from ledgerlens.operators import rules as RU
from ledgerlens.operators.features import with_domain_bins
from ledgerlens.plans.base import KEY, cleaned, with_ratios
from ledgerlens.session import materialize
from ledgerlens.sources.records import read_glossary


def basket_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """One basket per record from the fourteen categorical attributes."""
    df = with_domain_bins(with_ratios(cleaned(spark, data_dir)))
    return RU.with_baskets(df).select(KEY, "items", "n_items")


class Mining:
    """The shared mining state of one job: baskets, mining runs by support, and the chosen support.

    The chosen support is found in descending bands: mining at a band's
    support answers every grid support at or above it, and rule counts only
    grow as support falls, so the search stops at the first band whose grid
    values include one with enough rules. Only a full tuning table needs the
    run at the lowest support.
    """

    BANDS = (0.05, 0.04, 0.025, 0.005)

    def __init__(self, spark: SparkSession, data_dir: str, min_confidence: float = P.MIN_CONFIDENCE, min_lift: float = P.MIN_LIFT):
        self.baskets = materialize(basket_frame(spark, data_dir))
        self.n = self.baskets.count()
        self.min_confidence = min_confidence
        self.min_lift = min_lift
        self._runs: dict[float, tuple[DataFrame, DataFrame]] = {}
        self._chosen = None

    def run_at(self, support: float) -> tuple[DataFrame, DataFrame]:
        """Itemsets and rules of one mining run, reusing any run at a lower support."""
        lower = [s for s in self._runs if s <= support]
        if lower:
            sets, rules = self._runs[max(lower)]
            return sets.where(F.col("support") >= F.lit(support)), rules.where(F.col("support") >= F.lit(support))
        sets = materialize(RU.frequent_itemsets(self.baskets, support, self.n))
        rules = materialize(RU.association_rules(sets, self.n, self.min_confidence, self.min_lift))
        self._runs[support] = (sets, rules)
        return sets, rules

    def itemsets_at(self, support: float) -> DataFrame:
        return self.run_at(support)[0]

    def rules_at(self, support: float) -> DataFrame:
        return self.run_at(support)[1]

    def tuning(self, grid=P.SUPPORT_GRID) -> DataFrame:
        table = RU.tune_support(self.rules_at(min(grid)), grid)
        self._chosen = table.where(F.col("chosen")).first()["min_support"]
        return table

    def chosen_support(self, grid=P.SUPPORT_GRID, target: int = P.TARGET_RULES) -> float:
        if self._chosen is not None:
            return self._chosen
        for band in self.BANDS:
            rules = self.rules_at(band)
            covered = [g for g in grid if g >= band - 1e-12]
            counts = rules.agg(*[F.count(F.when(F.col("support") >= F.lit(g), 1)).alias(f"g{i}") for i, g in enumerate(covered)]).first()
            ok = [g for i, g in enumerate(covered) if counts[f"g{i}"] >= target]
            if ok:
                self._chosen = max(ok)
                return self._chosen
        self._chosen = min(grid)
        return self._chosen


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_frame(spark, data_dir)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = P.MIN_SUPPORT) -> DataFrame:
    return Mining(spark, data_dir).itemsets_at(min_support)


def itemset_summary(spark: SparkSession, data_dir: str, min_support: float | None = None) -> DataFrame:
    m = Mining(spark, data_dir)
    s = m.chosen_support() if min_support is None else min_support
    return RU.itemset_summary(m.itemsets_at(s))


def association_rules(spark: SparkSession, data_dir: str, min_support: float = P.MIN_SUPPORT) -> DataFrame:
    return Mining(spark, data_dir).rules_at(min_support)


def tune_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return Mining(spark, data_dir).tuning()


def mined_rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Mining, float]:
    """Ranked rules at the tuned support, with the mining state."""
    m = Mining(spark, data_dir)
    s = m.chosen_support()
    return materialize(RU.ranked_rules(m.rules_at(s))), m, s


RULE_COLUMNS = ("rank", "antecedent", "consequent", "support", "confidence", "lift")


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept rule at the tuned support, ranked by lift."""
    ranked, _, _ = mined_rules(spark, data_dir)
    return ranked.select(*RULE_COLUMNS)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = Mining(spark, data_dir)
    s = m.chosen_support()
    return RU.rule_summary(m.itemsets_at(s), m.rules_at(s), s, m.min_confidence, m.min_lift)


def lift_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    return RU.lift_grid(ranked)


def rule_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    return RU.with_themes(ranked).select("antecedent", "consequent", "theme")


def glossary_map(spark: SparkSession, data_dir: str) -> dict:
    """The item glossary (a small fixed table) as an item -> phrase dictionary."""
    return {r["item"]: r["phrase"] for r in read_glossary(spark, data_dir).select("item", "phrase").collect()}


def rule_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    return RU.rule_explanations(ranked, glossary_map(spark, data_dir))


def rule_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    return RU.rule_edges(ranked)


def median_lift(ranked: DataFrame) -> float | None:
    """Exact median lift of the kept rules."""
    row = exact_quantiles(ranked, [], "lift", [0.5]).first()
    return None if row is None else row["quantile"]


def rule_network(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    if threshold is None:
        med = median_lift(ranked)
        threshold = round(med, 2) if med is not None else 0.0
    return RU.rule_network(RU.rule_edges(ranked), threshold)


def rules_by_lift(spark: SparkSession, data_dir: str, threshold: float = P.MIN_LIFT, page: int = 1, page_size: int = 10) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    kept = ranked.where(F.col("lift") >= F.lit(threshold))
    first = page_size * (page - 1) + 1
    pos = with_position(kept.select(*RULE_COLUMNS), [F.col("rank").asc()], "p")
    return pos.where((F.col("p") + 1 >= first) & (F.col("p") + 1 < first + page_size)).select(*RULE_COLUMNS)


def lift_range(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked, _, _ = mined_rules(spark, data_dir)
    r = ranked.agg(F.min("lift").alias("lo"), F.max("lift").alias("hi")).first()
    if r["lo"] is None:
        lo, hi, default = 1.0, 2.0, 1.0
    else:
        lo = math.floor(100 * r["lo"]) / 100
        hi = math.floor(100 * r["hi"]) / 100
        default = min(max(round(median_lift(ranked), 2), lo), hi)
    return spark.createDataFrame([(float(lo), float(hi), float(default))], "lo double, hi double, default double")

