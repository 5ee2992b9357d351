"""Branch totals booked by the month in which they became known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import utc_date, year_month
from cardlake.functions.money import cents, cents_sql
from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.joins import join_stored
from cardlake.operators.keys import latest_transaction_versions
from cardlake.schemas import CLEAN_TXN_COLUMNS


def posting_month():
    """The UTC month (``yyyyMM``) in which a row landed."""
    return year_month(utc_date("RECEIVED_AT"))


def _month_start(month: int):
    return F.timestamp_seconds(F.unix_date(F.make_date(F.lit(month // 100), F.lit(month % 100), F.lit(1))).cast("long") * 86_400)


def ledger_postings(txns: DataFrame, after: int | None = None, through: int | None = None) -> DataFrame:
    """``(BRANCH_CODE, TXN_MONTH, posting_month, posted_value)`` of cleaned transactions.

    Each version of a transaction posts its value in the month in which it
    lands, and takes back the version before it.  Within one month all but the
    last version cancel out, so one row for each transaction and month of
    landing is enough, however often it was sent.  Groups that add up to zero
    are left out; a NULL value counts as zero.

    ``after`` and ``through`` limit the posting months.  Rows that landed before
    are then only read for transactions that landed again.
    """
    keyed = txns.filter(F.col("TRANSACTION_ID").isNotNull()).select(*CLEAN_TXN_COLUMNS)
    if through is not None:
        following = through + 1 if through % 100 < 12 else through + 89
        keyed = keyed.filter(F.col("RECEIVED_AT") < _month_start(following))
    if after is not None:
        start = _month_start(after + 1 if after % 100 < 12 else after + 89)
        landed = keyed.filter(F.col("RECEIVED_AT") >= start)
        again = landed.select(F.col("TRANSACTION_ID").alias("_id")).distinct()
        earlier = join_stored(keyed.filter(F.col("RECEIVED_AT") < start), again, F.col("TRANSACTION_ID") == F.col("_id"), "inner")
        keyed = landed.unionByName(earlier.drop("_id"))
    last = latest_transaction_versions(keyed.withColumn("posting_month", posting_month()), "posting_month").select(
        "TRANSACTION_ID", "posting_month",
        F.struct("BRANCH_CODE", "TXN_MONTH", F.coalesce(cents("TRANSACTION_VALUE"), F.lit(0)).alias("value")).alias("own"))
    before = F.lag("own").over(Window.partitionBy("TRANSACTION_ID").orderBy("posting_month"))
    reversal = F.when(F.col("before").isNotNull(), F.col("before").withField("value", -F.col("before.value")))
    posted = (last.withColumn("before", before).select("posting_month", F.explode(F.array_compact(F.array("own", reversal))).alias("p"))
              .groupBy("p.BRANCH_CODE", "p.TXN_MONTH", "posting_month").agg(F.sum("p.value").alias("_sum")).filter("_sum != 0"))
    if after is not None:
        posted = posted.filter(F.col("posting_month") > after)
    return posted.select("BRANCH_CODE", "TXN_MONTH", "posting_month", F.col("_sum").cast("double").alias("posted_value"))


# ------------------------------------------------------------ reference SQL

LEDGER_POSTINGS_SQL = (
    "WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID, RECEIVED_AT ORDER BY "
    "TRANSACTION_VALUE DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_TXN_COLUMNS if c not in ("TRANSACTION_ID", "RECEIVED_AT", "TRANSACTION_VALUE"))
    + f") AS rn FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE TRANSACTION_ID IS NOT NULL) WHERE rn = 1), "
    "p AS (SELECT BRANCH_CODE, TXN_MONTH, CAST(strftime(timezone('UTC', RECEIVED_AT), '%Y%m') AS INTEGER) AS posting_month, "
    f"coalesce({cents_sql('TRANSACTION_VALUE')}, 0) AS value, lag(BRANCH_CODE) OVER w AS old_branch, lag(TXN_MONTH) OVER w AS old_month, "
    f"lag(coalesce({cents_sql('TRANSACTION_VALUE')}, 0)) OVER w AS old_value FROM v "
    "WINDOW w AS (PARTITION BY TRANSACTION_ID ORDER BY RECEIVED_AT)) "
    "SELECT BRANCH_CODE, TXN_MONTH, posting_month, CAST(sum(value) AS DOUBLE) AS posted_value FROM ("
    "SELECT BRANCH_CODE, TXN_MONTH, posting_month, value FROM p UNION ALL "
    "SELECT old_branch, old_month, posting_month, -old_value FROM p WHERE old_value IS NOT NULL) "
    "GROUP BY ALL HAVING sum(value) <> 0")
