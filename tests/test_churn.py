"""The churn model: held-out accuracy, and no look into the future."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardlake.operators.churn import customer_churn
from cardlake.plans.feedset import FeedSet


def test_held_out_accuracy(spark, medium_dir):
    scored = customer_churn(FeedSet(spark, medium_dir).transactions).withColumn("label", F.col("churned").cast("double")).cache()
    assert scored.count() >= 500 and scored.filter("p_churn between 0 and 1").count() == scored.count()
    assert BinaryClassificationEvaluator(rawPredictionCol="p_churn").evaluate(scored) >= 0.85


def test_later_rows_change_no_score(spark, medium_dir):
    txns, as_of = FeedSet(spark, medium_dir).transactions, dt.date(2022, 6, 30)
    scores = lambda rows: {r.CUST_SSN: r.p_churn for r in customer_churn(rows, as_of).collect()}
    known = txns.filter(F.col("TXN_DATE") <= F.lit(as_of))
    moved = txns.filter(F.col("TXN_DATE") > F.lit(as_of)).withColumn("CUST_SSN", F.col("CUST_SSN") % 100 + 1)
    assert scores(txns) == scores(known) == scores(known.unionByName(moved).repartition(7))
    assert all(r.churned is None for r in customer_churn(known, as_of).collect())


def test_outcome_by_hand(spark):
    rows = [(1, "2020-01-01"), (1, "2020-07-10"), (2, "2020-03-01"), (2, "2020-04-30"), (3, "2020-05-01"), (4, "2020-01-05"), (4, "2020-07-30"), (None, "2020-01-01"), (5, None)]
    txns = spark.createDataFrame(rows, "CUST_SSN long, d string").select("CUST_SSN", F.to_date("d").alias("TXN_DATE"))
    got = {r.CUST_SSN: r.churned for r in customer_churn(txns, dt.date(2020, 4, 30)).collect()}
    assert got == {1: False, 2: True, 4: True}  # day 90 is 29 July
    assert customer_churn(txns.limit(0)).collect() == []
