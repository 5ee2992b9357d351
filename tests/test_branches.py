"""Branch planning on hand-made rows and against a plain count."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cardlake.operators.branches import branch_closure_options, branch_hours_heatmap, shared_customers


def uses_of(spark, rows):
    return spark.createDataFrame(rows, "customer long, branch long, grp string")


@pytest.mark.parametrize("chunk", [4, 256])
def test_counts_match_all_pairs(spark, chunk):
    rng = random.Random(6)
    rows = [(rng.randrange(40), b := rng.randrange(30), "PA" if b % 2 else "NY") for _ in range(400)]
    rows += [(99, b, "PA" if b % 2 else "NY") for b in range(30)] + rows[:50]  # one customer at every branch, and repeated rows
    plain = Counter()
    for customer in {r[0] for r in rows}:
        own = {(b, s) for c, b, s in rows if c == customer}
        plain.update((a, b) for a, s in own for b, t in own if s == t)
    got = {(r.a, r.b): r.customers for r in shared_customers(uses_of(spark, rows), chunk).collect()}
    assert got == dict(plain)


def test_closure_options_by_hand(spark):
    txns = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (3, 13), (4, 14), (None, 10), (5, 10), (5, 99)],
                                 "CUST_SSN long, BRANCH_CODE long")
    branches = spark.createDataFrame([(10, "pa", 1), (11, "PA", 1), (12, "Pa", 1), (13, "NY", 1), (14, "PA", 1), (12, "NY", 0)],
                                     "BRANCH_CODE long, BRANCH_STATE string, at int")
    branches = branches.selectExpr("BRANCH_CODE", "BRANCH_STATE", "timestamp_seconds(at) AS LAST_UPDATED")
    got = {tuple(r) for r in branch_closure_options(txns, branches).collect()}
    assert got == {(10, 1, 11, 2, 0.5), (10, 2, 12, 1, 0.25), (11, 1, 10, 2, 1.0), (11, 2, 12, 1, 0.5), (12, 1, 10, 1, 1.0), (12, 2, 11, 1, 1.0)}


def test_heatmap_by_hand(spark):
    txns = spark.createDataFrame([(1, 10, "2024-01-01"), (1, 10, "2024-01-01"), (2, 10, "2024-01-01"), (3, 11, "2024-01-07"), (4, 11, "2024-01-07"),
                                  (5, 11, None), (6, None, "2024-01-07"), (7, 11, "2024-01-07")],
                                 "TRANSACTION_ID long, BRANCH_CODE long, d string").selectExpr("TRANSACTION_ID", "BRANCH_CODE", "date(d) AS TXN_DATE")
    log = spark.createDataFrame([(1, "09:59"), (1, "09:59"), (2, "09:00"), (3, "23:59"), (4, "24:00"), (5, "10:00"), (6, "10:00"), (7, "9:05"), (8, "10:00"), (4, None)],
                                "TRANSACTION_ID long, TIME_OF_DAY string")
    assert {tuple(r) for r in branch_hours_heatmap(txns, log).collect()} == {(10, 1, 9, 2), (11, 7, 23, 1)}


def test_heatmap_tells_ids_apart_once(spark):
    txns = spark.createDataFrame([(1, 10, "2024-01-01")], "TRANSACTION_ID long, BRANCH_CODE long, d string").selectExpr(
        "TRANSACTION_ID", "BRANCH_CODE", "date(d) AS TXN_DATE")
    log = spark.createDataFrame([(1, "09:59")], "TRANSACTION_ID long, TIME_OF_DAY string")
    plan = branch_hours_heatmap(txns, log)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan.lower()
