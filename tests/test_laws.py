"""Laws the jobs must obey: reruns, batch splits, partitioning and totals."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardlake.operators import customers as cust_ops
from cardlake.operators import quality, transactions
from cardlake.plans.feedset import FeedSet


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bill_sums_equal_billing_run(spark, medium_dir):
    f = FeedSet(spark, medium_dir)
    run = transactions.billing_run(f.transactions).cache()
    card_months = run.filter(F.col("CUST_CC_NO").isNotNull() & F.col("month").isNotNull()) \
        .orderBy(F.col("transaction_count").desc()).limit(3).collect()
    for row in card_months:
        bill = transactions.monthly_bill(f.transactions, row.CUST_CC_NO, row.month // 100, row.month % 100)
        total = bill.agg(F.sum(F.col("TRANSACTION_VALUE").cast("decimal(38,2)")).cast("double")).first()[0]
        assert bill.count() == row.transaction_count
        assert total == row.total_value
    assert run.agg(F.sum("transaction_count")).first()[0] == f.transactions.count()


def test_repartitioning_changes_no_result(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    a = transactions.billing_run(f.transactions)
    b = transactions.billing_run(f.transactions.repartition(13, "TRANSACTION_ID"))
    assert _same(a, b)


def test_email_batch_applied_twice_is_the_same(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    changes = f.raw("email_updates")
    once = cust_ops.update_customer_emails(f.customers, changes)
    twice = cust_ops.update_customer_emails(once, changes)
    assert once.count() == f.customers.count()
    assert _same(once, twice)


def test_dedupe_is_idempotent(spark, odd_dir):
    feed = FeedSet(spark, odd_dir).raw("card_txn_feed")
    once = quality.dedupe_transactions(feed)
    assert once.count() == once.distinct().count()
    assert _same(once, quality.dedupe_transactions(once))


def test_statement_requests_rejected_with_reasons(spark):
    rows = [(1, "ssn", "100000001", "20200101", "20200131"),
            (2, "ssn", "100000001", "20200131", "20200101"),
            (3, "card", "4000000000000001", "20211301", "20211231"),
            (4, "card", "4000000000000001", "", "20211231")]
    requests = spark.createDataFrame(rows, "request_id long, lookup_kind string, lookup_key string, "
                                           "start_date string, end_date string")
    got = {r.request_id: r.reason for r in transactions.statement_rejections(requests).collect()}
    assert got == {2: "reversed_bounds", 3: "malformed_bound", 4: "malformed_bound"}


def test_between_rejects_bad_arguments(spark, odd_dir):
    import pytest
    txns = FeedSet(spark, odd_dir).transactions
    with pytest.raises(ValueError):
        transactions.transactions_between(txns, "20200101", "20200131")
    with pytest.raises(ValueError):
        transactions.transactions_between(txns, "20200101", "20200131", ssn=1, card_number="x")
    with pytest.raises(ValueError):
        transactions.transactions_between(txns, "20200230", "20200301", ssn=1)
    assert transactions.transactions_between(txns, "20200301", "20200101", ssn=1).count() == 0


def test_statement_batch_with_only_rejected_requests(spark, odd_dir):
    rows = [(1, "ssn", "100000001", "20200131", "20200101"), (2, "card", "4000000000000001", "", "20200101")]
    requests = spark.createDataFrame(rows, "request_id long, lookup_kind string, lookup_key string, "
                                           "start_date string, end_date string")
    out = transactions.statement_batch(requests, FeedSet(spark, odd_dir).transactions)
    assert out.count() == 0
    assert out.columns == ["request_id", "CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE",
                           "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TRANSACTION_ID"]
