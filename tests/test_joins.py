"""A key with most of the rows is split when the other side is stored."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardlake.operators import joins
from cardlake.operators.joins import join_stored
from cardlake.operators.key_repair import repair_transaction_keys


def test_hot_key_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        big = spark.range(200_000, numPartitions=16).select(F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(7).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
        small = spark.range(900).select((F.col("id") % 450).alias("s")).groupBy("s").count()
        joined = join_stored(big, small, F.col("k") == F.col("s"))
        assert joined.agg(F.count(F.lit(1)), F.count("s")).first() == (200_000, big.filter("k < 450").count())
        joined.write.format("noop").mode("overwrite").save()
        rows = joined.collect()
        assert len(rows) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_transactions_of_a_hot_card_are_repaired_unsorted(spark, monkeypatch):
    monkeypatch.setattr(joins, "TASK_ROWS", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        customers = spark.range(300).selectExpr("id AS SSN", "concat('c', id) AS CREDIT_CARD_NO")
        txns = spark.range(5000).selectExpr("id AS TRANSACTION_ID", "if(id % 5 = 0, null, 7L) AS CUST_SSN", "if(id % 5 = 1, null, 'c7') AS CUST_CC_NO")
        repaired = repair_transaction_keys(txns, customers)
        rows = repaired.collect()
        assert len(rows) == 5000 and {(r.CUST_SSN, r.CUST_CC_NO) for r in rows} == {(7, "c7")}
        assert [sum(r.repaired == kind for r in rows) for kind in ("customer", "card", None)] == [1000, 1000, 3000]
        plan = repaired._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
