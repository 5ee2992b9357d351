"""Multi-level totals: rollups, a month-by-type pivot and branch shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.money import cent_sum, cent_sum_sql, cents, cents_sql
from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.keys import CURRENT_BRANCHES_SQL
from cardlake.schemas import TRANSACTION_TYPES


def _level(gid, names: dict[int, str]):
    expr = None
    for value, name in names.items():
        expr = (F.when(gid == value, F.lit(name)) if expr is None
                else expr.when(gid == value, F.lit(name)))
    return expr


def state_branch_rollup(enriched: DataFrame) -> DataFrame:
    """Totals per (state, branch), per state and overall (``ROLLUP``).

    ``grouping_id()`` separates subtotal rows from groups whose state is a
    real NULL (orphan branch codes).
    """
    rolled = (enriched.withColumn("state", F.upper("BRANCH_STATE"))
              .rollup("state", "BRANCH_CODE")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("transaction_count"),
                   cent_sum("TRANSACTION_VALUE").alias("total_value")))
    level = _level(F.col("_gid"), {0: "branch", 1: "state", 3: "all"})
    return rolled.select(level.alias("level"), "state", "BRANCH_CODE",
                         "transaction_count", "total_value")


def monthly_type_rollup(txns: DataFrame) -> DataFrame:
    """Totals per (month, lower-cased type), per month and overall."""
    rolled = (txns.withColumn("type", F.lower("TRANSACTION_TYPE"))
              .rollup(F.col("TXN_MONTH").alias("month"), "type")
              .agg(F.grouping_id().alias("_gid"),
                   F.count(F.lit(1)).alias("transaction_count"),
                   cent_sum("TRANSACTION_VALUE").alias("total_value")))
    level = _level(F.col("_gid"), {0: "month_type", 1: "month", 3: "all"})
    return rolled.select(level.alias("level"), "month", "type", "transaction_count", "total_value")


def type_month_pivot(txns: DataFrame) -> DataFrame:
    """One row per month, one exact-total column per transaction type.

    Conditional sums over a fixed list of types: one aggregation pass and no
    extra job to discover the pivot values.
    """
    known = [t.lower() for t in TRANSACTION_TYPES]
    folded = F.lower("TRANSACTION_TYPE")
    amount = cents("TRANSACTION_VALUE")
    cells = [F.coalesce(F.sum(F.when(folded == t, amount)).cast("double"), F.lit(0.0)).alias(t)
             for t in known]
    other = F.coalesce(F.sum(F.when(folded.isNull() | ~folded.isin(*known), amount))
                       .cast("double"), F.lit(0.0)).alias("other_total")
    return (txns.filter(F.col("TXN_MONTH").isNotNull())
            .groupBy(F.col("TXN_MONTH").alias("month"))
            .agg(*cells, other))


def busy_branches(txns: DataFrame, min_percent: int = 1) -> DataFrame:
    """Branch codes (NULL a group) carrying at least ``min_percent`` % of all rows.

    The grand total comes from the per-branch totals (a table the size of the
    branch dimension) as a scalar subquery, so the transactions are scanned
    once.
    """
    per_branch = (txns.groupBy("BRANCH_CODE")
                  .agg(F.count(F.lit(1)).alias("transaction_count"),
                       cent_sum("TRANSACTION_VALUE").alias("total_value")))
    total = per_branch.select(F.sum("transaction_count")).scalar()
    share = F.col("transaction_count") / total
    threshold = F.col("transaction_count") * 100 >= total * int(min_percent)
    return (per_branch.filter(threshold)
            .select("BRANCH_CODE", "transaction_count", "total_value", share.alias("share")))


# ------------------------------------------------------------ reference SQL

_CT = f"({CLEANED_TRANSACTIONS_SQL})"
_SUM = cent_sum_sql("TRANSACTION_VALUE")

STATE_BRANCH_ROLLUP_SQL = (
    "WITH e AS (SELECT t.BRANCH_CODE, t.TRANSACTION_VALUE, upper(b.BRANCH_STATE) AS state "
    f"FROM {_CT} t LEFT JOIN ({CURRENT_BRANCHES_SQL}) b ON t.BRANCH_CODE = b.BRANCH_CODE) "
    "SELECT CASE GROUPING(state, BRANCH_CODE) WHEN 0 THEN 'branch' WHEN 1 THEN 'state' ELSE 'all' END "
    f"AS level, state, BRANCH_CODE, CAST(count(*) AS BIGINT) AS transaction_count, {_SUM} AS total_value "
    "FROM e GROUP BY ROLLUP (state, BRANCH_CODE)")

MONTHLY_TYPE_ROLLUP_SQL = (
    "SELECT CASE GROUPING(TXN_MONTH, type) WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' ELSE 'all' END "
    "AS level, TXN_MONTH AS month, type, CAST(count(*) AS BIGINT) AS transaction_count, "
    f"{_SUM} AS total_value FROM (SELECT *, lower(TRANSACTION_TYPE) AS type FROM {_CT}) "
    "GROUP BY ROLLUP (TXN_MONTH, type)")

_KNOWN = [t.lower() for t in TRANSACTION_TYPES]
TYPE_MONTH_PIVOT_SQL = (
    "SELECT TXN_MONTH AS month, "
    + ", ".join(f"coalesce(CAST(sum(CASE WHEN lower(TRANSACTION_TYPE) = '{t}' "
                f"THEN {cents_sql('TRANSACTION_VALUE')} END) AS DOUBLE), 0.0) AS {t}" for t in _KNOWN)
    + ", coalesce(CAST(sum(CASE WHEN TRANSACTION_TYPE IS NULL OR lower(TRANSACTION_TYPE) NOT IN ("
    + ", ".join(f"'{t}'" for t in _KNOWN)
    + f") THEN {cents_sql('TRANSACTION_VALUE')} END) AS DOUBLE), 0.0) AS other_total "
    f"FROM {_CT} WHERE TXN_MONTH IS NOT NULL GROUP BY TXN_MONTH")

BUSY_BRANCHES_SQL = (
    f"WITH g AS (SELECT BRANCH_CODE, count(*) AS c, {_SUM} AS total_value FROM {_CT} GROUP BY BRANCH_CODE), "
    f"n AS (SELECT count(*) AS total FROM {_CT}) "
    "SELECT BRANCH_CODE, CAST(c AS BIGINT) AS transaction_count, total_value, "
    "CAST(c AS DOUBLE) / total AS share FROM g, n WHERE c * 100 >= total")
