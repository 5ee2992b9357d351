"""Alerts on cards that are used in two places at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.operators.branches import valid_times
from cardlake.operators.joins import join_stored
from cardlake.operators.keys import CURRENT_BRANCHES_SQL, LATEST_TRANSACTIONS_SQL, current_branches, latest_transaction_versions

DAY_MINUTES = 24 * 60


def cloned_card_alerts(txns: DataFrame, terminal_log: DataFrame, branches: DataFrame, within: int = 60) -> DataFrame:
    """Transactions that follow the card's previous one within so many minutes, but in another state.

    A card that is copied shows up in two states within an hour.  Sent-again
    transactions count once.  Those without a card, a day, a valid time in the
    terminals' log or a branch of known state are left out.

    Rows are ordered for each card and day, not for a whole card, so that a
    corporate card spreads over many tasks.  The last minutes of a day are
    copied to the next one, where they can only be somebody's previous use.
    """
    if not 0 <= within < DAY_MINUTES:
        raise ValueError("within must be less than a day")
    states = current_branches(branches).select(F.col("BRANCH_CODE").alias("_code"), F.upper("BRANCH_STATE").alias("state")).filter("state is not null")
    used = latest_transaction_versions(txns).filter(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull())
    timed = used.select("TRANSACTION_ID", "CUST_CC_NO", "BRANCH_CODE", "TXN_DATE").join(valid_times(terminal_log), F.col("TRANSACTION_ID") == F.col("_id"))
    placed = join_stored(timed, states, F.col("BRANCH_CODE") == F.col("_code"), "inner")

    minute = F.substring("_time", 1, 2).cast("int") * 60 + F.substring("_time", 4, 2).cast("int")
    day = F.unix_date("TXN_DATE")
    uses = placed.select("TRANSACTION_ID", "CUST_CC_NO", "state", day.alias("_day"), (day.cast("long") * DAY_MINUTES + minute).alias("_at"))
    late = F.col("_at") % DAY_MINUTES >= DAY_MINUTES - within
    both = uses.withColumn("_seen", F.explode(F.when(late, F.array(F.col("_day"), F.col("_day") + 1)).otherwise(F.array("_day"))))
    order = Window.partitionBy("CUST_CC_NO", "_seen").orderBy("_at", "TRANSACTION_ID")
    previous = both.withColumn("_previous", F.lag(F.struct("_at", "TRANSACTION_ID", "state")).over(order)).filter("_seen = _day")
    gap = F.col("_at") - F.col("_previous._at")
    return previous.filter((gap <= within) & (F.col("_previous.state") != F.col("state"))).select(
        "TRANSACTION_ID", "CUST_CC_NO", F.timestamp_seconds(F.col("_at") * 60).alias("used_at"), "state",
        F.col("_previous.TRANSACTION_ID").alias("previous_id"), F.col("_previous.state").alias("previous_state"), gap.cast("int").alias("minutes"))


# ------------------------------------------------------------ reference SQL

CLONED_CARD_ALERTS_SQL = (
    "WITH l AS (SELECT DISTINCT TRANSACTION_ID, TRY_CAST(TIME_OF_DAY || ':00' AS TIME) AS t FROM terminal_log "
    "WHERE regexp_full_match(TIME_OF_DAY, '([01][0-9]|2[0-3]):[0-5][0-9]')), "
    "u AS (SELECT x.TRANSACTION_ID, x.CUST_CC_NO, upper(b.BRANCH_STATE) AS state, x.TXN_DATE + l.t AS used_at "
    f"FROM ({LATEST_TRANSACTIONS_SQL}) x JOIN l ON x.TRANSACTION_ID = l.TRANSACTION_ID "
    f"JOIN ({CURRENT_BRANCHES_SQL}) b ON x.BRANCH_CODE = b.BRANCH_CODE "
    "WHERE x.CUST_CC_NO IS NOT NULL AND x.TXN_DATE IS NOT NULL AND b.BRANCH_STATE IS NOT NULL), "
    "p AS (SELECT *, lag(TRANSACTION_ID) OVER w AS previous_id, lag(state) OVER w AS previous_state, lag(used_at) OVER w AS previous_at "
    "FROM u WINDOW w AS (PARTITION BY CUST_CC_NO ORDER BY used_at, TRANSACTION_ID)) "
    "SELECT TRANSACTION_ID, CUST_CC_NO, used_at, state, previous_id, previous_state, "
    "CAST(date_diff('minute', previous_at, used_at) AS INTEGER) AS minutes FROM p "
    "WHERE previous_state <> state AND date_diff('minute', previous_at, used_at) <= 60")
