"""Physical plans: pushdown, pruning, partial aggregation, no Python workers."""

from __future__ import annotations

from cardlake.operators import reports, transactions
from cardlake.plans.feedset import FeedSet


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_month_filter_reaches_the_scan(spark, small_dir):
    f = FeedSet(spark, small_dir)
    plan = _plan(transactions.monthly_bill(f.transactions, "4000000000000001", 2019, 12))
    assert "StringStartsWith(TIMEID,201912)" in plan
    assert "EqualTo(CUST_CC_NO,4000000000000001)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    f = FeedSet(spark, small_dir)
    plan = _plan(transactions.totals_for_type(f.transactions, "food"))
    assert "ReadSchema: struct<TRANSACTION_TYPE:string,TRANSACTION_VALUE:double>" in plan


def test_top_k_is_not_a_global_sort(spark, small_dir):
    plan = _plan(reports.top_customers(FeedSet(spark, small_dir).transactions, 10))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_combine_map_side(spark, small_dir):
    plan = _plan(transactions.billing_run(FeedSet(spark, small_dir).transactions))
    assert plan.count("HashAggregate") >= 2 and "partial_sum" in plan
