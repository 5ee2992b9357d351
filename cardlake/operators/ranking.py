"""Exact ranks over huge groups without moving a group into one task.

``cumulative_counts`` answers, for every distinct value of a column within a
group, how many rows of the group sort before it.  It is the building block
of exact quantiles and of rank-based scores.

Plan: (1) a hash aggregate turns rows into a histogram of distinct values;
(2) the histogram is range-partitioned on (group, value), so a group spanning
many partitions is split across tasks; (3) a window inside each range
partition gives local running counts; (4) per-partition totals (at most
partitions x groups rows) give each partition's offset.  The range-partitioned
histogram is checkpointed so that both branches see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.config import reliable_checkpoint


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    joined = left.join(right, cond)
    return joined.select(*[left[c] for c in left.columns],
                         *[right[c] for c in right.columns if c not in cols])


def cumulative_counts(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Histogram of ``value_col`` per group with running counts.

    Returns ``group_cols + [value_col, n, n_before, n_upto, group_n]``: ``n``
    rows hold the value, ``n_before`` rows of the group are strictly smaller,
    ``n_upto = n_before + n`` and ``group_n`` is the group's row count.
    NULL values are not counted; NULL groups are groups.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    nparts = int(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    hist = (df.filter(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("n")))
    ranged = reliable_checkpoint(
        hist.repartitionByRange(nparts, *[F.col(c).asc_nulls_first() for c in group_cols],
                                F.col(value_col).asc())
        .withColumn("_pid", F.spark_partition_id()))
    local_w = (Window.partitionBy("_pid", *group_cols).orderBy(value_col)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local_upto", F.sum("n").over(local_w))
    part_totals = ranged.groupBy("_pid", *group_cols).agg(F.sum("n").alias("_part_n"))
    before_w = (Window.partitionBy(*group_cols).orderBy("_pid")
                .rowsBetween(Window.unboundedPreceding, -1))
    group_w = Window.partitionBy(*group_cols)
    offsets = (part_totals
               .withColumn("_offset", F.coalesce(F.sum("_part_n").over(before_w), F.lit(0)))
               .withColumn("group_n", F.sum("_part_n").over(group_w))
               .drop("_part_n"))
    joined = _null_safe_join(local, offsets, ["_pid", *group_cols])
    n_upto = (F.col("_offset") + F.col("_local_upto")).cast("bigint")
    return joined.select(*group_cols, value_col, F.col("n").cast("bigint").alias("n"),
                         (n_upto - F.col("n")).alias("n_before"), n_upto.alias("n_upto"),
                         F.col("group_n").cast("bigint").alias("group_n"))


def nearest_rank_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                           percents: Sequence[int]) -> DataFrame:
    """Exact nearest-rank percentiles per group.

    For a group of ``n`` values the p-quantile is the smallest value ``v``
    with at least ``ceil(p * n)`` values ``<= v``.  ``percents`` are whole
    percentages, so the rank is computed in exact integer arithmetic.
    Returns ``group_cols + ['n', 'p<pct>' ...]``.
    """
    group_cols = list(group_cols)
    cum = cumulative_counts(df, group_cols, value_col)
    aggs = [F.first("group_n").alias("n")]
    hit_any = None
    for p in percents:
        rank = F.greatest(F.expr(f"(group_n * {int(p)} + 99) div 100"), F.lit(1))
        hit = (F.col("n_before") < rank) & (F.col("n_upto") >= rank)
        hit_any = hit if hit_any is None else hit_any | hit
        aggs.append(F.max(F.when(hit, F.col(value_col))).alias(f"p{p}"))
    return cum.filter(hit_any).groupBy(*group_cols).agg(*aggs)


def better_counts(df: DataFrame, value_col: str, larger_is_better: bool) -> DataFrame:
    """Per distinct value: how many rows are strictly better, and the total."""
    cum = cumulative_counts(df, [], value_col)
    better = (F.col("group_n") - F.col("n_upto")) if larger_is_better else F.col("n_before")
    return cum.select(value_col, better.alias("better"), F.col("group_n").alias("total"))
