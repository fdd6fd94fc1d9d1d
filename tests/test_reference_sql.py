"""Every query with reference SQL matches it on the small tables and on the odd tables
(nulls, repeated rows, repeated keys, junk text)."""

from __future__ import annotations

import pytest

from ledgerlens import sql
from ledgerlens.plans import anomalies, feeds, preprocess
from tests.compare import assert_same, duck

QUERIES = {
    "behaviour_ratios": preprocess.behaviour_ratios,
    "balance_check": preprocess.balance_check,
    "inconsistency_rates": preprocess.inconsistency_rates,
    "inconsistency_by_label": preprocess.inconsistency_by_label,
    "domain_checks": preprocess.domain_checks,
    "null_counts": preprocess.null_counts,
    "duplicate_count": preprocess.duplicate_count,
    "value_counts": preprocess.value_counts,
    "parse_dates": preprocess.parse_dates,
    "temporal_features": preprocess.temporal_features,
    "domain_bins": preprocess.domain_bins,
    "bin_counts": preprocess.bin_counts,
    "record_ids": preprocess.record_ids,
    "head_tail": preprocess.head_tail,
    "describe": preprocess.describe,
    "skewness": preprocess.skewness,
    "correlation_matrix": preprocess.correlation_matrix,
    "histogram": preprocess.histogram,
    "customer_summary": preprocess.customer_summary,
    "label_encode": preprocess.label_encode,
    "checked_scan": preprocess.checked_scan,
    "iqr_flags": anomalies.iqr_flags,
    "zscore_flags": anomalies.zscore_flags,
    "record_upsert": feeds.record_upsert,
    "redelivery_dedup": feeds.redelivery_dedup,
    "late_deliveries": feeds.late_deliveries,
}
REFERENCE = sql.reference_queries()


def test_every_reference_has_a_query():
    assert set(REFERENCE) <= set(QUERIES)


@pytest.mark.parametrize("name", sorted(REFERENCE))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same(QUERIES[name](spark, folder), duck(folder, REFERENCE[name]))
