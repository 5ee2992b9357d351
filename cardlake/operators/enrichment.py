"""Joining transactions to branch and customer master data.

Both are stored first, so that adaptive execution knows their size: it
broadcasts what is small, such as the branches, and otherwise splits an SSN
that carries a large share of the transactions, such as a corporate card
holder's.  Storing starts a job when an operator is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.cleaning import day_end_instant
from cardlake.functions.money import cents, cents_sql
from cardlake.operators.cleaning import CLEANED_CUSTOMERS_SQL, CLEANED_TRANSACTIONS_SQL
from cardlake.operators.customers import customer_versions
from cardlake.operators.keys import (
    CURRENT_BRANCHES_SQL,
    CURRENT_CUSTOMERS_SQL,
    current_branches,
    current_customers,
)
from cardlake.operators.joins import join_stored
from cardlake.schemas import CLEAN_CUSTOMER_COLUMNS


def enriched_transactions(txns: DataFrame, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Every transaction row with its current branch and current customer attributes.

    Both dimensions are stored first, so that adaptive execution can broadcast
    a small one and split an SSN that carries a large share of the transactions.
    """
    cb = current_branches(branches).select(
        F.col("BRANCH_CODE").alias("_bc"), "BRANCH_STATE", "BRANCH_CITY")
    cc = current_customers(customers).select(
        F.col("SSN").alias("_ssn"), "CUST_STATE", "CUST_ZIP", "LAST_NAME")
    with_branch = join_stored(txns, cb, F.col("BRANCH_CODE") == F.col("_bc"), unique=True)
    joined = join_stored(with_branch, cc, F.col("CUST_SSN") == F.col("_ssn"), unique=True)
    return joined.select("TRANSACTION_ID", "CUST_SSN", "BRANCH_CODE", "TXN_DATE", "TRANSACTION_VALUE",
                         "BRANCH_STATE", "BRANCH_CITY", "CUST_STATE", "CUST_ZIP", "LAST_NAME")


def version_intervals(customers: DataFrame) -> DataFrame:
    """Customer versions with ``[valid_from, valid_to)`` intervals per SSN."""
    versions = customer_versions(customers)
    w = Window.partitionBy("SSN").orderBy("LAST_UPDATED")
    return versions.withColumn("_valid_to", F.lead("LAST_UPDATED").over(w))


def txn_customer_asof(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Each transaction joined to the customer version in effect on its day.

    An as-of join expressed as an equi-join on SSN plus an interval test:
    each customer version carries the start of the next one, so exactly one
    version (or none) covers the end of the transaction day.
    """
    t = (txns.filter(F.col("CUST_SSN").isNotNull() & F.col("TXN_DATE").isNotNull())
         .select("TRANSACTION_ID", "CUST_SSN", "TXN_DATE")
         .withColumn("_day_end", day_end_instant("TXN_DATE")))
    v = version_intervals(customers).select(
        F.col("SSN").alias("_ssn"), "CUST_STATE", "CUST_ZIP",
        F.col("LAST_UPDATED").alias("version_updated"), "_valid_to")
    within = ((F.col("version_updated") < F.col("_day_end"))
              & (F.col("_valid_to").isNull() | (F.col("_valid_to") >= F.col("_day_end"))))
    joined = join_stored(t, v, (F.col("CUST_SSN") == F.col("_ssn")) & within)
    return joined.select("TRANSACTION_ID", "CUST_SSN", "TXN_DATE", "CUST_STATE", "CUST_ZIP", "version_updated")


def out_of_state_spend(enriched: DataFrame) -> DataFrame:
    """Per customer: rows and exact value spent at branches outside the home state."""
    away = (F.col("BRANCH_STATE").isNotNull() & F.col("CUST_STATE").isNotNull()
            & (F.upper("BRANCH_STATE") != F.upper("CUST_STATE")))
    per = (enriched.filter(F.col("CUST_SSN").isNotNull())
           .groupBy("CUST_SSN")
           .agg(F.count_if(away).alias("out_of_state_count"),
                F.sum(F.when(away, cents("TRANSACTION_VALUE"))).cast("double").alias("out_of_state_value"),
                F.count(F.lit(1)).alias("_rows")))
    return (per.filter(F.col("out_of_state_count") > 0)
            .select("CUST_SSN", "out_of_state_count", "out_of_state_value",
                    (F.col("out_of_state_count") / F.col("_rows")).alias("share_of_rows")))


# ------------------------------------------------------------ reference SQL

_CT = f"({CLEANED_TRANSACTIONS_SQL})"

ENRICHED_TRANSACTIONS_SQL = (
    "SELECT t.TRANSACTION_ID, t.CUST_SSN, t.BRANCH_CODE, t.TXN_DATE, t.TRANSACTION_VALUE, "
    "b.BRANCH_STATE, b.BRANCH_CITY, c.CUST_STATE, c.CUST_ZIP, c.LAST_NAME "
    f"FROM {_CT} t LEFT JOIN ({CURRENT_BRANCHES_SQL}) b ON t.BRANCH_CODE = b.BRANCH_CODE "
    f"LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON t.CUST_SSN = c.SSN")

_VERSIONS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY SSN, LAST_UPDATED ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_CUSTOMER_COLUMNS if c not in ("SSN", "LAST_UPDATED"))
    + f") AS _rn FROM ({CLEANED_CUSTOMERS_SQL}) WHERE SSN IS NOT NULL AND LAST_UPDATED IS NOT NULL) "
    "WHERE _rn = 1")

TXN_CUSTOMER_ASOF_SQL = (
    "SELECT t.TRANSACTION_ID, t.CUST_SSN, t.TXN_DATE, v.CUST_STATE, v.CUST_ZIP, "
    "v.LAST_UPDATED AS version_updated FROM (SELECT TRANSACTION_ID, CUST_SSN, TXN_DATE, "
    "to_timestamp((date_diff('day', DATE '1970-01-01', TXN_DATE) + 1) * 86400) AS day_end "
    f"FROM {_CT} WHERE CUST_SSN IS NOT NULL AND TXN_DATE IS NOT NULL) t "
    f"ASOF LEFT JOIN ({_VERSIONS_SQL}) v ON t.CUST_SSN = v.SSN AND t.day_end > v.LAST_UPDATED")

OUT_OF_STATE_SPEND_SQL = (
    "WITH e AS (SELECT *, BRANCH_STATE IS NOT NULL AND CUST_STATE IS NOT NULL "
    f"AND upper(BRANCH_STATE) <> upper(CUST_STATE) AS away FROM ({ENRICHED_TRANSACTIONS_SQL}) "
    "WHERE CUST_SSN IS NOT NULL) "
    "SELECT CUST_SSN, CAST(count(*) FILTER (WHERE away) AS BIGINT) AS out_of_state_count, "
    f"CAST(sum({cents_sql('TRANSACTION_VALUE')}) FILTER (WHERE away) AS DOUBLE) AS out_of_state_value, "
    "CAST(count(*) FILTER (WHERE away) AS DOUBLE) / count(*) AS share_of_rows "
    "FROM e GROUP BY CUST_SSN HAVING count(*) FILTER (WHERE away) > 0")
