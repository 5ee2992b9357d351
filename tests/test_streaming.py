"""Streaming jobs over hand-made landing files, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from cardlake.operators.cleaning import clean_transactions
from cardlake.operators.transactions import billing_run
from cardlake.schemas import TXN_FEED
from cardlake.streaming import jobs as S


def _rows(day: str, received: dt.datetime, txn_id: int, value: float, card="4000000000000001"):
    # Card numbers and SSNs are made up for the test.
    return (card, day, 100000001, 7, "Food", value, txn_id, received)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, TXN_FEED).coalesce(1).write.mode("append").parquet(folder)


def test_restarts_keep_every_row_once_and_late_rows_count(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, table, ckpt_a = f"{base}/landing", f"{base}/table", f"{base}/ckpt-a"
    changes, ckpt_b = f"{base}/changes", f"{base}/ckpt-b"
    first = [_rows("20200110", dt.datetime(2020, 1, 10, 12), 1, 10.005),
             _rows("20200110", dt.datetime(2020, 1, 10, 12), 1, 10.005),
             _rows("20200201", dt.datetime(2020, 2, 1, 12), 2, 5.0),
             _rows("bad", dt.datetime(2020, 2, 1, 13), 3, 1.0)]
    later = [_rows("20200115", dt.datetime(2020, 4, 10, 12), 4, 2.5),
             _rows("20200501", dt.datetime(2020, 5, 1, 12), 5, 1.0, card=None)]
    _land(spark, first, landing)
    S.run_available(S.append_transactions(S.feed_stream(spark, landing), table, ckpt_a))
    S.run_available(S.card_month_totals(S.feed_stream(spark, landing), changes, ckpt_b))
    _land(spark, later, landing)
    S.run_available(S.append_transactions(S.feed_stream(spark, landing), table, ckpt_a))
    S.run_available(S.card_month_totals(S.feed_stream(spark, landing), changes, ckpt_b))
    S.run_available(S.append_transactions(S.feed_stream(spark, landing), table, ckpt_a))

    everything = spark.createDataFrame(first + later, TXN_FEED)
    stored = S.read_appended_transactions(spark, table)
    expected = clean_transactions(everything)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0

    totals = S.read_card_month_totals(spark, changes)
    batch = billing_run(clean_transactions(everything))
    assert totals.exceptAll(batch).count() == 0 and batch.exceptAll(totals).count() == 0
    january = totals.filter("month = 202001").first()
    assert january.transaction_count == 3 and january.total_value == 22.52


def test_card_totals_keep_rows_after_a_future_date_and_very_late_ones(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, changes, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    for rows in ([_rows("20200110", dt.datetime(2020, 1, 10), 1, 2.0), _rows("20231231", dt.datetime(2020, 1, 10), 2, 1.0)],
                 [_rows("20200120", dt.datetime(2020, 1, 20), 3, 4.0)],
                 [_rows("20200121", dt.datetime(2020, 8, 8), 4, 8.0)]):
        _land(spark, rows, landing)
        S.run_available(S.card_month_totals(S.feed_stream(spark, landing), changes, ckpt))
    got = {r.month: (r.transaction_count, r.total_value) for r in S.read_card_month_totals(spark, changes).collect()}
    assert got == {202001: (3, 14.0), 202312: (1, 1.0)}


def test_first_arrival_wins_whatever_the_batch_order(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, changes, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    late_copy = _rows("20200110", dt.datetime(2020, 1, 12), 1, 99.0)
    first_copy = _rows("20200110", dt.datetime(2020, 1, 10), 1, 10.0)
    _land(spark, [late_copy], landing)
    S.run_available(S.first_arrivals(S.feed_stream(spark, landing), changes, ckpt))
    _land(spark, [first_copy], landing)
    S.run_available(S.first_arrivals(S.feed_stream(spark, landing), changes, ckpt))
    out = S.latest_from_changelog(spark, changes, ["TRANSACTION_ID"], TXN_FEED).collect()
    assert len(out) == 1 and out[0].TRANSACTION_VALUE == 10.0


def test_lower_sequence_never_overwrites(spark):
    from cardlake.schemas import EMAIL_UPDATES
    base = tempfile.mkdtemp(prefix="stream-")
    landing, changes, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    # Email addresses are made up for the test.
    newer = (1, "new@example.com", 5, dt.datetime(2024, 1, 1))
    older = (1, "old@example.com", 3, dt.datetime(2024, 1, 2))
    spark.createDataFrame([newer], EMAIL_UPDATES).write.mode("append").parquet(landing)
    S.run_available(S.email_winners(S.feed_stream(spark, landing, EMAIL_UPDATES), changes, ckpt))
    spark.createDataFrame([older, newer], EMAIL_UPDATES).write.mode("append").parquet(landing)
    S.run_available(S.email_winners(S.feed_stream(spark, landing, EMAIL_UPDATES), changes, ckpt))
    winners = S.latest_from_changelog(spark, changes, ["SSN"], S.EMAIL_WINNER_SCHEMA).collect()
    assert [(w.SSN, w.CUST_EMAIL) for w in winners] == [(1, "new@example.com")]


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def session_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_daily_totals_are_final_and_drop_rows_past_the_allowance(spark, session_zone):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, sink, ckpt = f"{base}/landing", f"{base}/sink", f"{base}/ckpt"
    _land(spark, [_rows("20200101", dt.datetime(2020, 1, 1, 12), 1, 1.0),
                  _rows("20200101", dt.datetime(2020, 1, 1, 13), 2, 2.0),
                  _rows("20200102", dt.datetime(2020, 1, 2, 12), 3, 4.0)], landing)
    S.run_available(S.branch_daily_totals(S.feed_stream(spark, landing), sink, ckpt, "1 day"))
    _land(spark, [_rows("20200110", dt.datetime(2020, 1, 10, 12), 4, 8.0)], landing)
    S.run_available(S.branch_daily_totals(S.feed_stream(spark, landing), sink, ckpt, "1 day"))
    # Arrives after the watermark passed January 1st: too late, dropped.
    _land(spark, [_rows("20200101", dt.datetime(2020, 1, 11, 12), 5, 16.0),
                  _rows("20200120", dt.datetime(2020, 1, 20, 12), 6, 32.0)], landing)
    S.run_available(S.branch_daily_totals(S.feed_stream(spark, landing), sink, ckpt, "1 day"))
    got = {str(r.day): (r.transaction_count, r.total_value)
           for r in S.read_sink(spark, sink, S.BRANCH_DAY_SCHEMA).collect()}
    assert got["2020-01-01"] == (2, 3.0)
    assert got["2020-01-02"] == (1, 4.0)
    assert got["2020-01-10"] == (1, 8.0)
    assert "2020-01-20" not in got


def test_many_small_files_make_one_batch_and_state_is_kept_on_disk(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    landing, changes, ckpt = f"{base}/landing", f"{base}/changes", f"{base}/ckpt"
    for i in range(6):
        _land(spark, [_rows("20200110", dt.datetime(2020, 1, 10, i), i % 3, float(i))], landing)
    S.run_available(S.first_arrivals(S.feed_stream(spark, landing, max_bytes_per_trigger=1 << 30), changes, ckpt))
    assert [p.name for p in Path(changes).glob("batch_id=*")] == ["batch_id=0"]
    assert not list(Path(ckpt, "state").rglob("*.delta")) and list(Path(ckpt, "state").rglob("*.zip"))
    got = S.latest_from_changelog(spark, changes, ["TRANSACTION_ID"], TXN_FEED)
    assert {(r.TRANSACTION_ID, r.TRANSACTION_VALUE) for r in got.collect()} == {(0, 0.0), (1, 1.0), (2, 2.0)}
