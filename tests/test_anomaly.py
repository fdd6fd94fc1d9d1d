"""Fences, score cuts, classes and agreement reports on made-up rows, with results worked out in plain Python."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens import presets as P
from ledgerlens.operators import anomaly as AN


@pytest.mark.parametrize("mc, below, above", [(0.0, 1.5, 1.5), (0.4, 1.5 * math.exp(-1.6), 1.5 * math.exp(1.2)), (-0.4, 1.5 * math.exp(1.2), 1.5 * math.exp(-1.6))])
def test_skewed_fences_reach_further_on_the_long_side(mc, below, above):
    low, high = AN.iqr_fences({"a": (10.0, 14.0)}, medcouples={"a": mc})["a"]
    assert low == pytest.approx(10 - 4 * below) and high == pytest.approx(14 + 4 * above)


def test_values_on_a_fence_and_nulls_are_inside(spark):
    df = spark.createDataFrame([(1, 4.0), (2, 20.0), (3, 20.1), (4, 3.9), (5, None)], "id int, a double")
    flagged = AN.with_fence_flags(df, {"a": (4.0, 20.0)}, "flag").where("flag").orderBy("id").collect()
    assert [r["id"] for r in flagged] == [3, 4]
    assert AN.with_fence_flags(df, {"a": (None, None)}, "flag").where("flag").count() == 0


def test_median_scores_fall_back_to_the_mean_deviation(spark):
    rows = [(i, 5.0, float(i)) for i in range(9)] + [(9, 95.0, 100.0)]
    out = AN.with_modified_zscore_flags(spark.createDataFrame(rows, "id int, a double, b double"), ["a", "b"]).orderBy("id").collect()
    for r in out:
        a = abs(r["a"] - 5.0) / (1.253314 * 9.0)
        b = 0.6745 * abs(r["b"] - 4.5) / 2.5
        assert r["max_abs_score"] == pytest.approx(max(a, b))
        assert r["flag_zscore_mod"] == (r["id"] == 9)


def test_gap_cut_takes_the_widest_gap_in_its_window(spark):
    # the gap below the first score is widest, but 0.5% to 15% of 400 ranks start at the second
    scores = [0.99] + [0.70 - 0.001 * i for i in range(20)] + [0.60 - 0.0001 * i for i in range(379)]
    scored = spark.createDataFrame(list(enumerate(scores)), "id int, if_score double")
    cut, rank = AN.fit_gap_cut(AN.ranked_scores(scored, "id"), len(scores))
    assert rank == 21 and cut == pytest.approx((scores[20] + scores[21]) / 2)


def test_equal_scores_have_no_gap(spark):
    scored = spark.createDataFrame([(i, 0.5) for i in range(50)], "id int, if_score double")
    assert AN.fit_gap_cut(AN.ranked_scores(scored, "id"), 50) == (None, None)


def test_classes_follow_votes_and_values(spark):
    rows = [
        ("risk", True, True, 2.0, 0.0, 0.0, 5.0, False, "Risk Signal"),
        ("one vote is no risk", True, False, 2.0, 0.0, 0.0, 5.0, False, "Rare but Valid"),
        ("overdrawn", True, False, 9.0, 0.0, 0.0, -1.0, False, "Data Error / Quality"),
        ("inconsistent", True, True, 1.9, 9.9, 99.0, None, True, "Data Error / Quality"),
        ("no votes", False, None, 9.0, 99.0, 999.0, -1.0, True, "Normal"),
    ]
    schema = (
        "name string, flag_iqr_mod boolean, flag_zscore_mod boolean, cc_utilization double, transaction_to_balance_ratio double, "
        "loan_to_balance_ratio double, account_balance_after_transaction double, inconsistent boolean, expected string"
    )
    out = AN.with_classes(AN.with_votes(spark.createDataFrame(rows, schema).withColumn("flag_if", F.lit(False))))
    assert {r["name"]: r["classification"] for r in out.collect()} == {r[0]: r[-1] for r in rows}
    assert {r["classification"]: r["records"] for r in AN.class_breakdown(out).collect()} == dict(zip(P.CLASS_ORDER, (1, 2, 1, 1)))
    assert {r["classification"]: (r["flagged"], r["consensus"]) for r in AN.class_distribution(out).collect()} == dict(
        zip(P.CLASS_ORDER, ((1, 1), (2, 1), (1, 0)))
    )


def test_agreement_with_the_label(spark):
    rows = [(True, P.ANOMALY_LABEL)] * 3 + [(True, 1)] * 1 + [(False, P.ANOMALY_LABEL)] * 2 + [(False, None)] * 4
    found = {r["metric"]: r["value"] for r in AN.label_validation(spark.createDataFrame(rows, "is_consensus boolean, anomaly int")).collect()}
    assert [found[m] for m in ("tp", "fp", "fn", "tn")] == [3, 1, 2, 4]
    assert found["precision"] == 0.75 and found["recall"] == 0.6 and found["lift"] == 1.5
    assert found["f1"] == pytest.approx(2 * 0.75 * 0.6 / 1.35)
