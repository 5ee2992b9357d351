"""The month-end ledger: hand-made corrections and the laws of closing."""

from __future__ import annotations

import datetime as dt

from compare import diff, duck, rows_of_duck, rows_of_spark

from cardlake.operators.cleaning import clean_transactions
from cardlake.operators.ledger import LEDGER_POSTINGS_SQL, ledger_postings
from cardlake.plans.feedset import FeedSet
from cardlake.plans.month_end import LEDGER, close_months
from cardlake.schemas import TXN_FEED
from cardlake.sources.part_tables import PartTable


def landed(spark, rows):
    """``(id, day, branch, value, landing time)`` as cleaned transactions."""
    return clean_transactions(spark.createDataFrame(
        [("4000000000000001", day, 1, branch, "Food", value, i, dt.datetime.fromisoformat(at)) for i, day, branch, value, at in rows], TXN_FEED))


def test_corrections_are_booked_when_they_land(spark):
    txns = landed(spark, [
        (1, "20200131", 10, 5.0, "2020-01-31T12:00:00"), (1, "20200131", 10, 5.0, "2020-02-01T00:00:00"),   # sent again
        (2, "20200130", 10, 7.0, "2020-01-30T12:00:00"), (2, "20200130", 11, 9.0, "2020-03-02T00:00:00"),   # moved and changed
        (3, "20200115", 10, 1.0, "2020-01-15T12:00:00"), (3, "20200115", 10, 2.0, "2020-01-16T12:00:00"),   # within a month
        (4, "20200131", 12, 4.0, "2020-01-31T23:59:59"), (4, "20200131", 12, None, "2020-02-29T12:00:00"),  # withdrawn
        (5, "bad", None, 3.0, "2020-02-10T12:00:00"), (None, "20200101", 10, 99.0, "2020-01-02T12:00:00")])
    expected = {(10, 202001, 202001, 14.0), (12, 202001, 202001, 4.0), (12, 202001, 202002, -4.0), (None, None, 202002, 3.0),
                (10, 202001, 202003, -7.0), (11, 202001, 202003, 9.0)}
    assert set(map(tuple, ledger_postings(txns).collect())) == expected


def test_one_more_month_leaves_closed_ones_alone(spark, odd_dir, tmp_path):
    txns = FeedSet(spark, odd_dir).transactions
    table = PartTable(spark, f"{tmp_path}/ledger", LEDGER)
    close_months(spark, table.root, txns, 202006)
    first = table.manifest().parts
    assert first and max(first) <= "202006"
    close_months(spark, table.root, txns, 202007)
    second = table.manifest().parts
    assert first.items() < second.items() and second.keys() - first.keys() == {"202007"}
    close_months(spark, table.root, txns, 202007)
    close_months(spark, table.root, txns, 202003)
    assert table.manifest().parts == second
    whole = rows_of_spark(close_months(spark, table.root, txns))[1]
    assert diff(whole, rows_of_duck(duck(odd_dir), LEDGER_POSTINGS_SQL)[1]) == []
    assert diff(whole, rows_of_spark(close_months(spark, f"{tmp_path}/at-once", txns))[1]) == []


def test_ledger_adds_up_to_the_latest_versions(spark, odd_dir):
    from cardlake.functions.money import cent_sum_or_zero
    from cardlake.operators.keys import latest_transaction_versions
    txns = FeedSet(spark, odd_dir).transactions
    totals = latest_transaction_versions(txns).groupBy("BRANCH_CODE", "TXN_MONTH").agg(cent_sum_or_zero("TRANSACTION_VALUE").alias("v")).filter("v != 0")
    booked = ledger_postings(txns).groupBy("BRANCH_CODE", "TXN_MONTH").agg(cent_sum_or_zero("posted_value").alias("v")).filter("v != 0")
    assert diff(rows_of_spark(totals)[1], rows_of_spark(booked)[1]) == []


def test_empty_feed(spark, tmp_path):
    assert close_months(spark, f"{tmp_path}/ledger", landed(spark, [])).collect() == []
