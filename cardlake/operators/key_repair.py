"""Customers and cards that a transaction lacks, where the customer master leaves one answer only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.joins import join_stored


def _only(column: str):
    """The group's only value that isn't null, or null if there are several."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def repair_transaction_keys(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """``txns`` with missing keys filled in and ``repaired``: ``customer``, ``card`` or null.

    ``customers (SSN, CREDIT_CARD_NO)`` holds all versions ever sent.  A customer
    who is missing or unknown becomes the only one who ever had the card.  A
    missing card becomes the only one that the customer ever had.  Known customers
    and sent cards stay, even if they don't match each other.
    """
    pairs = customers.select("SSN", "CREDIT_CARD_NO").distinct()
    people = pairs.filter("SSN is not null").groupBy(F.col("SSN").alias("_ssn")).agg(_only("CREDIT_CARD_NO").alias("_only_card"))
    cards = pairs.filter("CREDIT_CARD_NO is not null").groupBy(F.col("CREDIT_CARD_NO").alias("_card")).agg(_only("SSN").alias("_owner")).filter("_owner is not null")
    known = join_stored(txns, people, F.col("CUST_SSN") == F.col("_ssn"), unique=True)
    joined = join_stored(known, cards, F.col("CUST_CC_NO") == F.col("_card"), unique=True)
    repaired = (F.when(F.col("_ssn").isNull() & F.col("_owner").isNotNull(), "customer")
                .when(F.col("CUST_CC_NO").isNull() & F.col("_only_card").isNotNull(), "card"))
    fixed = {"CUST_SSN": F.when(F.col("repaired") == "customer", F.col("_owner")).otherwise(F.col("CUST_SSN")),
             "CUST_CC_NO": F.when(F.col("repaired") == "card", F.col("_only_card")).otherwise(F.col("CUST_CC_NO"))}
    return joined.withColumn("repaired", repaired).select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in txns.columns], "repaired")


# ------------------------------------------------------------ reference SQL

REPAIRED_TRANSACTIONS_SQL = (
    "WITH o AS (SELECT CREDIT_CARD_NO, any_value(SSN) AS owner FROM customer_feed WHERE SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT SSN) = 1), "
    "c AS (SELECT SSN, any_value(CREDIT_CARD_NO) AS card FROM customer_feed WHERE SSN IS NOT NULL AND CREDIT_CARD_NO IS NOT NULL "
    "GROUP BY 1 HAVING count(DISTINCT CREDIT_CARD_NO) = 1), "
    "k AS (SELECT DISTINCT SSN FROM customer_feed WHERE SSN IS NOT NULL), "
    "j AS (SELECT t.*, CASE WHEN k.SSN IS NULL AND o.owner IS NOT NULL THEN 'customer' "
    "WHEN t.CUST_CC_NO IS NULL AND c.card IS NOT NULL THEN 'card' END AS repaired, o.owner, c.card "
    f"FROM ({CLEANED_TRANSACTIONS_SQL}) t LEFT JOIN k ON t.CUST_SSN = k.SSN LEFT JOIN o ON t.CUST_CC_NO = o.CREDIT_CARD_NO "
    "LEFT JOIN c ON t.CUST_SSN = c.SSN) "
    "SELECT * EXCLUDE (owner, card) REPLACE (CASE WHEN repaired = 'customer' THEN owner ELSE CUST_SSN END AS CUST_SSN, "
    "CASE WHEN repaired = 'card' THEN card ELSE CUST_CC_NO END AS CUST_CC_NO) FROM j")
