"""Spend on replaced cards, on hand-made histories."""

from __future__ import annotations

import datetime as dt

from cardlake.operators.cleaning import clean_customers, clean_transactions
from cardlake.operators.replaced_cards import card_reissue_spend
from cardlake.schemas import CUSTOMER_FEED, TXN_FEED


def spend(spark, versions, uses):
    customers = spark.createDataFrame([(ssn, *["x"] * 3, card, *["x"] * 8, at) for ssn, card, at in versions], CUSTOMER_FEED)
    txns = spark.createDataFrame([(card, day, None, 1, "Food", value, i, dt.datetime(2024, 1, 1)) for i, (card, day, value) in enumerate(uses)], TXN_FEED)
    return {tuple(r) for r in card_reissue_spend(clean_transactions(txns), clean_customers(customers)).collect()}


def test_only_use_after_the_replacement_day_counts(spark):
    versions = [(1, "old", "2020-01-01T10:00:00Z"), (1, "new", "2020-03-05T00:00:00Z"), (1, None, "2020-03-07T00:00:00Z")]
    uses = [("old", "20200304", 1.0), ("old", "20200305", 2.0), ("old", "20200306", 4.0), ("old", "20200306", 4.0), ("old", "20210101", None), ("new", "20210101", 8.0)]
    assert spend(spark, versions, uses) == {(1, 3, 8.0, dt.date(2021, 1, 1))}


def test_a_card_that_becomes_current_again_is_not_replaced(spark):
    versions = [(1, "a", "2020-01-01T10:00:00Z"), (1, "b", "2020-02-01T10:00:00Z"), (1, "a", "2020-03-01T10:00:00Z"), (1, "a", "2020-04-01T10:00:00Z"),
                (1, "b", "2020-05-01T10:00:00Z"), (1, "c", "2020-05-01T12:00:00Z"), (2, "a", "2020-01-01T10:00:00Z"), (2, "d", "2020-06-01T10:00:00Z")]
    uses = [("a", "20200215", 1.0), ("a", "20200302", 2.0), ("a", "20200415", 4.0), ("a", "20200502", 8.0), ("b", "20200415", 16.0),
            ("b", "20200502", 32.0), ("b", "20200215", 64.0), ("c", "20200701", 128.0), ("a", "20200701", 256.0)]
    assert spend(spark, versions, uses) == {(1, 5, 1.0 + 8 + 16 + 32 + 256, dt.date(2020, 7, 1)), (2, 1, 256.0, dt.date(2020, 7, 1))}


def test_cards_without_a_number_and_nothing_replaced(spark):
    assert spend(spark, [(1, "a", "2020-01-01T10:00:00Z")], [("a", "20210101", 1.0), (None, "20210101", 1.0)]) == set()
