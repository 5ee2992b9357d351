"""Places of rows in a total order, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.config import stored


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``_index``, their place from 0 within ``group`` by ``order``, and ``_size``, the group's row count.

    Rows are sorted over range partitions, so that a large group spreads over
    many tasks; each partition then needs only its number of earlier rows.
    Rows that tie in ``order`` spread too, and are numbered in any order.
    ``group`` must not be null.  ``rows`` is read twice and should be stored.
    """
    keys = [F.col(group), *order, F.xxhash64(F.monotonically_increasing_id())]
    names = [f"_key{i}" for i in range(len(keys))]
    ranged = (rows.select("*", *[key.alias(name) for key, name in zip(keys, names)])
              .repartitionByRange(*names).sortWithinPartitions(*names).drop(*names))
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "order")
    part = F.shiftright("_id", 33)
    counts = ranged.groupBy(F.col(group).alias("_counted"), part.alias("_part")).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy("_counted")
    earlier = own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(counts.select("_counted", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                                  F.sum("_n").over(own).alias("_size")), "order")
    placed = ranged.join(starts, (F.col(group) == F.col("_counted")) & (part == F.col("_part")))
    return placed.select(*rows.columns, (F.col("_id") + F.col("_shift")).alias("_index"), "_size")
