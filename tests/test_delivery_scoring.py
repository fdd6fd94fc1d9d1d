"""Saved detectors and the scoring stream, on made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import detectors as DT
from ledgerlens.sources.records import BATCH_SCHEMA, RECORD_SCHEMA
from ledgerlens.streaming import alerts as SA

KEY = "transaction_id"


def _record(key, card=300.0, amount=100.0, loan=5000.0, balance=1000.0, after=1100.0):
    values = {
        KEY: key, "credit_card_balance": card, "credit_limit": 1000.0, "transaction_amount": amount, "loan_amount": loan,
        "account_balance": balance, "account_balance_after_transaction": after, "transaction_type": "Deposit",
    }
    return tuple(values.get(f) for f in RECORD_SCHEMA.fieldNames())


@pytest.fixture(scope="module")
def base(spark):
    rows = [_record(i, 200.0 + 7 * (i % 40), 80.0 + 3 * (i % 17), 4000.0 + 90 * (i % 23)) for i in range(300)]
    rows += [_record(300, None, None, None), _record(301, 9000.0, 40000.0, 900000.0)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def model(base):
    return DT.fit(base, KEY)


def _deliver(spark, feed, name, deliveries):
    at = dt.datetime(2024, 1, 1)
    rows = [(i, 1, at, *record) for i, record in deliveries]
    spark.createDataFrame(rows, BATCH_SCHEMA).coalesce(1).write.mode("append").parquet(f"{feed}/{name}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_saved_model_gives_the_same_flags(spark, base, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    again = DT.load(spark, str(tmp_path / "model"))
    columns = [KEY, "if_score", "flag_iqr", "flag_iqr_mod", "flag_zscore", "flag_zscore_mod", "flag_if_std", "flag_if", "classification"]
    flagged = _rows(model.apply(base).select(columns))
    assert _rows(again.apply(base).select(columns)) == flagged
    by_key = {r[0]: r for r in flagged}
    assert by_key[301][-1] == "Risk Signal" and by_key[300][-1] == "Normal"


def test_flags_do_not_depend_on_the_other_rows(base, model):
    columns = [KEY, "if_score", "flag_iqr_mod", "flag_zscore_mod", "flag_if", "n_methods", "classification"]
    alone = _rows(model.apply(base.where(F.col(KEY).isin(5, 300, 301))).select(columns))
    assert alone == [r for r in _rows(model.apply(base).select(columns)) if r[0] in (5, 300, 301)]


def test_stream_survives_stops_and_replays(spark, model, tmp_path, monkeypatch):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    odd, plain = _record(301, 9000.0, 40000.0, 900000.0), _record(7)
    _deliver(spark, feed, "day=1", [(1, odd), (2, plain), (3, odd)])
    SA.score_feed(spark, feed, state, model)
    assert [r[0] for r in _rows(SA.scores(spark, state))] == [1, 2, 3]
    assert [r[0] for r in _rows(SA.alerts(spark, state))] == [1, 3]

    # the job dies after a batch is scored and its alerts are logged, before its progress is
    _deliver(spark, feed, "day=2", [(4, odd), (5, plain), (1, odd)])
    consume = SA.consume

    def dying(spark, path, folder, write, files):
        def write_then_die(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("stopped")

        consume(spark, path, folder, write_then_die, files)

    monkeypatch.setattr(SA, "consume", dying)
    with pytest.raises(Exception, match="stopped"):
        SA.score_feed(spark, feed, state, model)
    monkeypatch.setattr(SA, "consume", consume)
    SA.score_feed(spark, feed, state, model)
    SA.score_feed(spark, feed, state, model)
    scores = _rows(SA.scores(spark, state))
    assert [r[0] for r in scores] == [1, 2, 3, 4, 5]
    assert len({r[1:] for r in scores if r[1] == 301}) == 1
    assert [r[0] for r in _rows(SA.alerts(spark, state))] == [1, 3, 4]


def test_an_empty_feed_has_no_scores(spark, tmp_path):
    assert SA.scores(spark, str(tmp_path)).count() == SA.alerts(spark, str(tmp_path)).count() == 0
