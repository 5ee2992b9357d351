"""Approximate operators against brute-force answers, within their promised error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from cardlake.operators.ranking import cumulative_counts, nearest_rank_quantiles


def test_exact_quantiles_brute_force(spark):
    # Hand-made values with ties, a NULL group and a single-value group.
    rows = [("a", float(x)) for x in [5, 1, 3, 3, 9, 7, 2, 2, 2, 10]] + [(None, 4.0), (None, -1.0), ("b", 8.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in nearest_rank_quantiles(df, ["g"], "v", [50, 90, 99]).collect()}
    for g in ("a", None, "b"):
        vals = sorted(v for k, v in rows if k == g)
        for p in (50, 90, 99):
            rank = max(math.ceil(p * len(vals) / 100), 1)
            assert getattr(got[g], f"p{p}") == vals[rank - 1]
        assert got[g].n == len(vals)


def test_cumulative_counts_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("v"), (F.col("id") % 3).alias("g"))
    out = cumulative_counts(df, ["g"], "v", partitions=11).collect()
    for r in out:
        assert r.n_before == sum(1 for i in range(5000) if i % 3 == r.g and i % 37 < r.v)
