"""The analysts' extract: tokens, areas, and a secret that stays secret."""

from __future__ import annotations

import hmac

from compare import diff, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from cardlake.operators.extracts import EXTRACT_AREAS_SQL, analyst_extract, home_areas, keyed_token
from cardlake.plans.feedset import FeedSet

SECRET = "a secret made up for this test"


def test_tokens_are_hmacs_and_stable(spark):
    rows = spark.createDataFrame([(1,), (12,), (None,)], "v long")
    for secret in (SECRET, SECRET * 3):
        token = keyed_token(spark, secret)
        got = [r[0] for r in rows.select(token("customer", F.col("v"))).collect()]
        assert got == [hmac.digest(secret.encode(), f"customer:{v}".encode(), "sha256").hex() for v in (1, 12)] + [None]


def test_plans_hide_the_secret(spark, odd_dir):
    f = FeedSet(spark, odd_dir)
    extract = analyst_extract(f.transactions, f.customers, SECRET)
    extract.count()
    inner = bytes(b ^ 0x36 for b in SECRET.encode().ljust(64, b"\0"))
    plans = extract._jdf.queryExecution().toString() + extract._jdf.queryExecution().stringWithStats()
    for shown in (SECRET, SECRET.encode().hex(), inner.hex(), str(list(inner[:8]))[1:-1]):
        assert shown.lower() not in plans.lower()


def test_areas_match_reference_and_hide_everyone(spark, medium_dir):
    f = FeedSet(spark, medium_dir)
    extract = analyst_extract(f.transactions, f.customers, SECRET)
    assert diff(rows_of_spark(extract.drop("customer_token", "card_token"))[1], rows_of_duck(duck(medium_dir), EXTRACT_AREAS_SQL)[1]) == []
    sizes = home_areas(f.customers).filter("home_area is not null").groupBy("home_area").count()
    assert sizes.count() > 5 and sizes.agg(F.min("count")).first()[0] >= 10
    pairs = f.transactions.select("CUST_SSN").distinct().count(), extract.select("customer_token").distinct().count()
    assert pairs[0] == pairs[1]
