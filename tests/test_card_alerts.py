"""Cards used in two states within an hour, on made-up uses."""

from __future__ import annotations

import datetime as dt

from cardlake.operators.card_alerts import cloned_card_alerts
from cardlake.operators.cleaning import clean_branches, clean_transactions
from cardlake.schemas import BRANCH_FEED, TXN_FEED


def alerts(spark, uses):
    """``uses``: card, day, time and branch of each transaction; its place in the list is its id."""
    branches = spark.createDataFrame([(code, "b", "s", "c", state, None, None, None) for code, state in ((1, "ny"), (2, "CA"), (3, None), (4, "NY"))], BRANCH_FEED)
    txns = spark.createDataFrame([(card, day, 1, branch, "Food", 1.0, i, dt.datetime(2024, 1, 1 + again)) for i, (card, day, _, branch) in enumerate(uses) for again in (0, 1)], TXN_FEED)
    log = spark.createDataFrame([(i, time) for i, (_, _, time, _) in enumerate(uses) if time for _ in range(2)], "TRANSACTION_ID long, TIME_OF_DAY string")
    found = cloned_card_alerts(clean_transactions(txns), log, clean_branches(branches)).collect()
    return {(r.TRANSACTION_ID, r.previous_id, r.previous_state, r.state, r.minutes) for r in found}


def test_midnight_and_the_last_minute(spark):
    uses = [("a", "20200229", "23:00", 1), ("a", "20200301", "00:00", 2), ("a", "20200301", "01:01", 1), ("a", "20200301", "02:00", 2), ("a", "20200301", "02:00", 4)]
    assert alerts(spark, uses) == {(1, 0, "NY", "CA", 60), (3, 2, "NY", "CA", 59), (4, 3, "CA", "NY", 0)}


def test_only_the_previous_use_counts(spark):
    uses = [("a", "20200301", "10:00", 1), ("a", "20200301", "10:10", 4), ("a", "20200301", "10:20", 3), ("a", "20200301", "10:30", 2),
            ("b", "20200301", "10:15", 2), (None, "20200301", "10:16", 1), ("b", "20200301", "10:20", 1), ("b", "20200301", None, 2), ("b", "20200301", "24:00", 2)]
    assert alerts(spark, uses) == {(3, 1, "NY", "CA", 20), (6, 4, "CA", "NY", 5)}
