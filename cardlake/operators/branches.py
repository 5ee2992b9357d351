"""Branch planning: customers that branches share, and when branches are busy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.joins import join_stored
from cardlake.operators.keys import CURRENT_BRANCHES_SQL, current_branches

CHUNK = 256


def shared_customers(uses: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``(a, b, customers)``: how many customers two branches of a group share, from ``uses (customer, branch, grp)``.

    A pair of a branch with itself counts all of its customers.  Repeated rows
    count once.  Customers with the same branches are counted together, and a
    customer with very many branches is split into chunks of them, so that no
    task has to pair up all of its branches.
    """
    sets = uses.groupBy("customer", "grp").agg(F.sort_array(F.collect_set("branch")).alias("branches"))
    parts = sets.select("branches", F.explode(F.sequence(F.lit(1), F.size("branches"), F.lit(chunk))).alias("first"))
    alike = parts.groupBy("branches", "first").agg(F.count(F.lit(1)).alias("n"))
    firsts = alike.select("branches", "n", F.explode(F.slice("branches", F.col("first"), F.lit(chunk))).alias("a"))
    return firsts.select("a", "n", F.explode("branches").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("customers"))


def branch_closure_options(txns: DataFrame, branches: DataFrame, options: int = 3) -> DataFrame:
    """For each branch, the branches of its state that already serve most of its customers.

    ``share`` is the part of the branch's customers that the other one serves;
    ties go to the smaller code.  The state is that of the current branch
    record, whatever its letter case; branches without one are left out.
    """
    states = current_branches(branches).select(F.col("BRANCH_CODE").alias("_code"), F.upper("BRANCH_STATE").alias("grp")).filter("grp is not null")
    known = txns.filter(F.col("CUST_SSN").isNotNull()).select(F.col("CUST_SSN").alias("customer"), F.col("BRANCH_CODE").alias("branch"))
    pairs = shared_customers(join_stored(known, states, F.col("branch") == F.col("_code"), "inner"))
    own = Window.partitionBy("a")
    ranked = (pairs.withColumn("_all", F.max(F.when(F.col("a") == F.col("b"), F.col("customers"))).over(own)).filter("a != b")
              .withColumn("rank", F.row_number().over(own.orderBy(F.desc("customers"), "b"))).filter(F.col("rank") <= options))
    return ranked.select(F.col("a").alias("BRANCH_CODE"), "rank", F.col("b").alias("other_branch"),
                         F.col("customers").alias("shared_customers"), (F.col("customers") / F.col("_all")).alias("share"))


def valid_times(terminal_log: DataFrame) -> DataFrame:
    """``(_id, _time)``: one row for each logged transaction with a time from ``00:00`` to ``23:59``."""
    return (terminal_log.filter(F.col("TIME_OF_DAY").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"))
            .groupBy(F.col("TRANSACTION_ID").alias("_id")).agg(F.min("TIME_OF_DAY").alias("_time")))


def branch_hours_heatmap(txns: DataFrame, terminal_log: DataFrame) -> DataFrame:
    """Distinct transactions of each branch by weekday (1 is Monday) and hour of the day, in UTC.

    The terminals' log gives the hour.  Transactions without a valid one are left out.
    A transaction comes once for each branch and weekday and has one hour, so
    that cells are counted without telling ids apart again.
    """
    dated = (txns.filter(F.col("TRANSACTION_ID").isNotNull() & F.col("BRANCH_CODE").isNotNull() & F.col("TXN_DATE").isNotNull())
             .select("TRANSACTION_ID", "BRANCH_CODE", (F.weekday("TXN_DATE") + 1).alias("weekday")).distinct())
    timed = dated.join(valid_times(terminal_log), F.col("TRANSACTION_ID") == F.col("_id"))
    return (timed.groupBy("BRANCH_CODE", "weekday", F.substring("_time", 1, 2).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("transaction_count")))


# ------------------------------------------------------------ reference SQL

BRANCH_CLOSURE_OPTIONS_SQL = (
    "WITH u AS (SELECT DISTINCT t.CUST_SSN AS customer, t.BRANCH_CODE AS branch, upper(b.BRANCH_STATE) AS state "
    f"FROM card_txn_feed t JOIN ({CURRENT_BRANCHES_SQL}) b ON t.BRANCH_CODE = b.BRANCH_CODE "
    "WHERE t.CUST_SSN IS NOT NULL AND b.BRANCH_STATE IS NOT NULL), "
    "n AS (SELECT branch, count(*) AS n FROM u GROUP BY 1), "
    "p AS (SELECT x.branch AS a, y.branch AS b, count(*) AS shared FROM u x JOIN u y ON x.customer = y.customer "
    "AND x.state = y.state AND x.branch <> y.branch GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY shared DESC, b) AS rn FROM p) "
    "SELECT a AS BRANCH_CODE, CAST(rn AS INTEGER) AS rank, b AS other_branch, shared AS shared_customers, "
    "shared / n AS share FROM r JOIN n ON r.a = n.branch WHERE rn <= 3")

BRANCH_HOURS_HEATMAP_SQL = (
    "SELECT BRANCH_CODE, CAST(isodow(TXN_DATE) AS INTEGER) AS weekday, CAST(substr(TIME_OF_DAY, 1, 2) AS INTEGER) AS hour, "
    f"count(DISTINCT TRANSACTION_ID) AS transaction_count FROM ({CLEANED_TRANSACTIONS_SQL}) JOIN terminal_log USING (TRANSACTION_ID) "
    "WHERE BRANCH_CODE IS NOT NULL AND TXN_DATE IS NOT NULL "
    "AND regexp_full_match(TIME_OF_DAY, '([01][0-9]|2[0-3]):[0-5][0-9]') GROUP BY ALL")
