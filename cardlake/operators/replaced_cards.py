"""Use of cards after they were replaced by a reissued one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import utc_date
from cardlake.functions.money import cents, cents_sql
from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.customers import CUSTOMER_HISTORY_SCD2_SQL, customer_versions
from cardlake.operators.joins import join_stored


def replaced_periods(customers: DataFrame) -> DataFrame:
    """``(SSN, card, from_day, until_day)``: when each card was replaced by another one of the same customer.

    A version counts from the day after its update.  The period ends when the
    card becomes current again; ``until_day`` is exclusive, and NULL while the
    card stays replaced.  Versions that keep the card are merged first, so the
    rows grow with the number of replacements.
    """
    versions = customer_versions(customers).filter(F.col("Credit_card_no").isNotNull())
    held = versions.select("SSN", F.col("Credit_card_no").alias("card"), "LAST_UPDATED", F.date_add(utc_date("LAST_UPDATED"), 1).alias("day"))
    in_time = Window.partitionBy("SSN").orderBy("LAST_UPDATED")
    changes = held.withColumn("_before", F.lag("card").over(in_time)).filter("_before is null or _before != card")
    periods = (changes.withColumn("from_day", F.lead("day").over(in_time))
               .withColumn("until_day", F.lead("day").over(Window.partitionBy("SSN", "card").orderBy("LAST_UPDATED"))))
    return periods.filter("from_day is not null and (until_day is null or from_day < until_day)").select("SSN", "card", "from_day", "until_day")


def card_reissue_spend(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: count, exact value and last day of transactions on cards that were replaced by then.

    The card decides whose transaction it is.  Transactions are first added up
    by card and day, so a card that carries a large share of them is small in
    the join.
    """
    days = (txns.filter(F.col("CUST_CC_NO").isNotNull() & F.col("TXN_DATE").isNotNull()).groupBy("CUST_CC_NO", "TXN_DATE")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("TRANSACTION_VALUE")).cast("decimal(38,2)").alias("value")))
    during = ((F.col("CUST_CC_NO") == F.col("card")) & (F.col("TXN_DATE") >= F.col("from_day"))
              & (F.col("until_day").isNull() | (F.col("TXN_DATE") < F.col("until_day"))))
    return (join_stored(days, replaced_periods(customers), during, "inner").groupBy("SSN")
            .agg(F.sum("n").alias("transaction_count"), F.sum("value").cast("double").alias("total_value"), F.max("TXN_DATE").alias("last_used")))


# ------------------------------------------------------------ reference SQL

CARD_REISSUE_SPEND_SQL = (
    f"WITH v AS (SELECT SSN, Credit_card_no AS card, valid_from FROM ({CUSTOMER_HISTORY_SCD2_SQL}) WHERE Credit_card_no IS NOT NULL), "
    f"t AS (SELECT row_number() OVER () AS id, * FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE TXN_DATE IS NOT NULL), "
    "h AS (SELECT t.id, h.SSN, t.TXN_DATE, t.TRANSACTION_VALUE, t.CUST_CC_NO FROM t JOIN (SELECT DISTINCT SSN, card FROM v) h ON t.CUST_CC_NO = h.card), "
    "s AS (SELECT h.id, h.SSN, any_value(h.TXN_DATE) AS TXN_DATE, any_value(h.TRANSACTION_VALUE) AS TRANSACTION_VALUE, "
    "max(h.CUST_CC_NO) AS card, bool_or(v.card = h.CUST_CC_NO) AS known, arg_max(v.card, v.valid_from) AS latest "
    "FROM h JOIN v ON v.SSN = h.SSN AND timezone('UTC', v.valid_from) < h.TXN_DATE GROUP BY 1, 2) "
    "SELECT SSN, count(*) AS transaction_count, "
    f"CAST(sum({cents_sql('TRANSACTION_VALUE')}) AS DOUBLE) AS total_value, max(TXN_DATE) AS last_used FROM s WHERE known AND latest <> card GROUP BY 1")
