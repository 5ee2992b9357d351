"""Cleaned tables exposed to SQL by name, queried with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Branch totals of one state as parameterized SQL over the registered views.
# ``:state`` is a bound parameter, never pasted into the text.
BRANCH_TOTALS_BY_STATE_QUERY = """
SELECT t.BRANCH_CODE,
       COUNT(*) AS transaction_count,
       CAST(SUM(CAST(t.TRANSACTION_VALUE AS DECIMAL(38, 2))) AS DOUBLE) AS total_value
FROM transactions t
WHERE t.BRANCH_CODE IN (SELECT b.BRANCH_CODE FROM branches b WHERE lower(b.BRANCH_STATE) = lower(:state))
GROUP BY t.BRANCH_CODE
"""


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def branch_totals_by_state_sql(spark: SparkSession, state: str) -> DataFrame:
    """Run the branch-totals question as SQL with ``state`` bound as a parameter."""
    return spark.sql(BRANCH_TOTALS_BY_STATE_QUERY, args={"state": state})
