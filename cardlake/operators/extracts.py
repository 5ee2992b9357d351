"""Transactions for analysts, without identities."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.joins import join_stored
from cardlake.operators.keys import CURRENT_CUSTOMERS_SQL, current_customers

LEAST_CUSTOMERS = 10


def keyed_token(spark: SparkSession, secret: str):
    """A function from columns to their HMAC-SHA256 under ``secret``, made of built-in expressions.

    The key enters plans as the result of a subquery, so neither plans nor event logs show it.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = spark.createDataFrame([(bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = pads.select("inner").scalar(), pads.select("outer").scalar()

    def token(kind: str, value: Column) -> Column:
        message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    return token


def home_areas(customers: DataFrame, least: int = LEAST_CUSTOMERS) -> DataFrame:
    """``(_ssn, home_area)`` of current customers: an area that at least ``least`` of them share, or NULL.

    First choice are the first three digits of the ZIP code, then the state among
    those whose ZIP area is too small.
    """
    zip_area = F.when(F.col("CUST_ZIP").between(1, 99998), F.substring(F.lpad(F.col("CUST_ZIP").cast("string"), 5, "0"), 1, 3))
    known = current_customers(customers).select(F.col("SSN").alias("_ssn"), zip_area.alias("_zip"), F.upper("CUST_STATE").alias("_state"))

    def large(rows: DataFrame, area: str, name: str) -> DataFrame:
        return rows.filter(F.col(area).isNotNull()).groupBy(F.col(area).alias(name)).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= least).drop("_n")

    placed = join_stored(known, large(known, "_zip", "_zip_area"), F.col("_zip") == F.col("_zip_area"))
    rest = placed.filter("_zip_area is null")
    placed = join_stored(placed, large(rest, "_state", "_state_area"), F.col("_zip_area").isNull() & (F.col("_state") == F.col("_state_area")))
    return placed.select("_ssn", F.coalesce("_zip_area", "_state_area").alias("home_area"))


def analyst_extract(txns: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """Every transaction with tokens for its customer and card, and a home area that singles nobody out.

    The same ``secret`` gives the same tokens, so extracts can be joined with
    each other; without it, trying all numbers finds no token's key.
    """
    token = keyed_token(txns.sparkSession, secret)
    joined = join_stored(txns, home_areas(customers), F.col("CUST_SSN") == F.col("_ssn"), unique=True)
    return joined.select(token("customer", F.col("CUST_SSN")).alias("customer_token"), token("card", F.col("CUST_CC_NO")).alias("card_token"),
                         "TXN_MONTH", "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "home_area")


# ------------------------------------------------------------ reference SQL

# The extract without its tokens.
EXTRACT_AREAS_SQL = (
    "WITH c AS (SELECT SSN, CASE WHEN CUST_ZIP BETWEEN 1 AND 99998 THEN substr(lpad(CAST(CUST_ZIP AS VARCHAR), 5, '0'), 1, 3) END AS zip, "
    f"upper(CUST_STATE) AS state FROM ({CURRENT_CUSTOMERS_SQL})), "
    "z AS (SELECT *, zip IS NOT NULL AND count(*) OVER (PARTITION BY zip) >= 10 AS by_zip FROM c), "
    "a AS (SELECT SSN, CASE WHEN by_zip THEN zip WHEN count(*) FILTER (WHERE NOT by_zip) OVER (PARTITION BY state) >= 10 THEN state END AS home_area FROM z) "
    "SELECT TXN_MONTH, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, home_area "
    f"FROM ({CLEANED_TRANSACTIONS_SQL}) t LEFT JOIN a ON t.CUST_SSN = a.SSN")
