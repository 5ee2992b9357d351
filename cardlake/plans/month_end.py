"""The month-end close: one more month of the ledger, without touching earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.operators.ledger import ledger_postings, posting_month
from cardlake.sources.part_tables import PartTable

LEDGER = T.StructType([T.StructField("BRANCH_CODE", T.LongType()), T.StructField("TXN_MONTH", T.IntegerType()),
                       T.StructField("posting_month", T.IntegerType()), T.StructField("posted_value", T.DoubleType())])


def close_months(spark: SparkSession, ledger_root: str, txns: DataFrame, through: int | None = None) -> DataFrame:
    """Close all open months up to ``through`` (``yyyyMM``) and return the whole ledger.

    Default is the last month in which a transaction landed.  Every posting month
    is a part of the stored ledger, written once.  A closed month is never
    computed again: late and corrected transactions are booked in the month in
    which they land.  Closing a month that is closed changes nothing.
    """
    ledger = PartTable(spark, ledger_root, LEDGER)
    closed = ledger.manifest().info.get("closed_through")
    if through is None:
        through = txns.filter(F.col("TRANSACTION_ID").isNotNull()).agg(F.max("RECEIVED_AT").alias("RECEIVED_AT")).select(posting_month()).first()[0]
    if through is not None and (closed is None or closed < through):
        postings = ledger_postings(txns, closed, through)
        months = [str(month) for month in range((closed or 0) + 1, through + 1) if 1 <= month % 100 <= 12]
        ledger.replace(postings, F.col("posting_month"), months, {"closed_through": through})
    return ledger.read()
