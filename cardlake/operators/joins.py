"""Joins of a large table with a much smaller one on keys that may be skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from cardlake.config import stored

TASK_ROWS = 500_000


def join_stored(big: DataFrame, small: DataFrame, condition: Column, how: str = "left", unique: bool = False) -> DataFrame:
    """``big`` joined to ``small``, which is computed once and stored first.

    A stored side is a plain scan of known size.  Adaptive execution can then
    broadcast it if its bytes allow, and otherwise split a key that carries a
    large share of ``big``; it does neither reliably for a side that is itself
    an aggregate.  Write a semi or anti join as a left join and a NULL test,
    since only inner and left joins are split.

    A sort join holds all of a key's rows that it doesn't split, and those of
    ``big`` may be many.  With ``unique``, which says that ``small`` has one narrow
    row per key, a side of more than ``TASK_ROWS`` rows is hashed in each task
    instead, and ``big`` streams past it unsorted.
    """
    held = stored(small, "join")
    return big.join(held.hint("shuffle_hash") if unique and held.count() > TASK_ROWS else held, condition, how)


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows``, at most ``count``, dealt by ``keys`` to tasks of about ``TASK_ROWS`` rows each.

    Adaptive execution sizes tasks by their compressed bytes.  Rows that are
    much alike take few of them, but all of their memory once they are sorted.
    Where every core gets no more than ``TASK_ROWS`` anyway, nothing is dealt anew.
    """
    tasks = -(-count // TASK_ROWS)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows
