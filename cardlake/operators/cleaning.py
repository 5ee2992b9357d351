"""Cleaning jobs: raw feed rows in, warehouse rows out, one row per feed row.

Each is a single projection, so Spark fuses it with the scan and with
whatever runs after it; nothing is shuffled and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions.cleaning import (
    clean_zip,
    format_phone,
    instant_sql,
    iso_instant,
    phone_sql,
    title_sql,
    title_words,
    year_month,
    yyyymmdd_date,
    yyyymmdd_sql,
    zip_sql,
)
from cardlake.schemas import CLEAN_TXN_COLUMNS


def _instant(df: DataFrame, name: str):
    """Parse text update times; keep values that are already timestamps."""
    if isinstance(df.schema[name].dataType, T.TimestampType):
        return F.col(name)
    return iso_instant(F.col(name).cast("string"))


def clean_branches(raw: DataFrame) -> DataFrame:
    """Integer ZIP (99999 default), ``(XXX)XXX-XXXX`` phone, parsed update time.

    Accepts the feed's text fields or the inferred/typed JSON equivalents.
    """
    return raw.select(
        F.col("BRANCH_CODE").cast("bigint").alias("BRANCH_CODE"),
        "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE",
        clean_zip("BRANCH_ZIP").alias("BRANCH_ZIP"),
        format_phone("BRANCH_PHONE").alias("BRANCH_PHONE"),
        _instant(raw, "LAST_UPDATED").alias("LAST_UPDATED"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """14 feed columns in, 13 out: names cased, one address line, ZIP, phone, time."""
    return raw.select(
        F.col("SSN").cast("bigint").alias("SSN"),
        title_words("FIRST_NAME").alias("FIRST_NAME"),
        F.lower("MIDDLE_NAME").alias("MIDDLE_NAME"),
        title_words("LAST_NAME").alias("LAST_NAME"),
        F.col("CREDIT_CARD_NO").alias("Credit_card_no"),
        F.concat_ws(", ", "APT_NO", "STREET_NAME").alias("FULL_STREET_ADDRESS"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY",
        clean_zip("CUST_ZIP").alias("CUST_ZIP"),
        format_phone("CUST_PHONE").alias("CUST_PHONE"),
        "CUST_EMAIL",
        _instant(raw, "LAST_UPDATED").alias("LAST_UPDATED"),
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Feed columns unchanged plus ``TXN_DATE`` (from ``TIMEID``) and ``TXN_MONTH``.

    A malformed ``TIMEID`` keeps its row with NULL date and month, so it
    still counts in totals but matches no date filter.
    """
    txn_date = yyyymmdd_date("TIMEID")
    out = raw.withColumn("TXN_DATE", txn_date).withColumn("TXN_MONTH", year_month("TXN_DATE"))
    cols = [c for c in CLEAN_TXN_COLUMNS if c in out.columns]
    return out.select(*cols)


def month_prefix_filter(year: int, month: int):
    """A filter on raw ``TIMEID`` implied by ``TXN_MONTH = year*100+month``.

    It is redundant with the month test but, unlike it, reaches the Parquet
    reader as a pushed ``StringStartsWith`` so row groups of other months are
    skipped.
    """
    return F.col("TIMEID").startswith(f"{int(year):04d}{int(month):02d}")


# ------------------------------------------------------------ reference SQL
# DuckDB restatements of the cleaning rules over the landed feeds; tests
# compare the jobs with them and other reference queries nest them.

CLEANED_TRANSACTIONS_SQL = (
    "SELECT CUST_CC_NO, TIMEID, CUST_SSN, BRANCH_CODE, TRANSACTION_TYPE, TRANSACTION_VALUE, "
    "TRANSACTION_ID, RECEIVED_AT, TXN_DATE, "
    "CAST(year(TXN_DATE) * 100 + month(TXN_DATE) AS INTEGER) AS TXN_MONTH "
    f"FROM (SELECT *, {yyyymmdd_sql('TIMEID')} AS TXN_DATE FROM card_txn_feed)"
)

CLEANED_BRANCHES_SQL = (
    "SELECT BRANCH_CODE, BRANCH_NAME, BRANCH_STREET, BRANCH_CITY, BRANCH_STATE, "
    f"{zip_sql('BRANCH_ZIP')} AS BRANCH_ZIP, {phone_sql('BRANCH_PHONE')} AS BRANCH_PHONE, "
    f"{instant_sql('LAST_UPDATED')} AS LAST_UPDATED FROM branch_feed"
)

CLEANED_CUSTOMERS_SQL = (
    f"SELECT SSN, {title_sql('FIRST_NAME')} AS FIRST_NAME, lower(MIDDLE_NAME) AS MIDDLE_NAME, "
    f"{title_sql('LAST_NAME')} AS LAST_NAME, CREDIT_CARD_NO AS Credit_card_no, "
    "concat_ws(', ', APT_NO, STREET_NAME) AS FULL_STREET_ADDRESS, CUST_CITY, CUST_STATE, CUST_COUNTRY, "
    f"{zip_sql('CUST_ZIP')} AS CUST_ZIP, {phone_sql('CUST_PHONE')} AS CUST_PHONE, CUST_EMAIL, "
    f"{instant_sql('LAST_UPDATED')} AS LAST_UPDATED FROM customer_feed"
)
