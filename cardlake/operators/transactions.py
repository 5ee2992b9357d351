"""Transaction searches, totals and statements over cleaned transactions.

Listings return the seven feed columns newest first (``TIMEID`` descending,
then ``TRANSACTION_ID``).  Filters on month or date are paired with an
equivalent test on the raw ``TIMEID`` text so that Parquet row groups of other
months are skipped at the scan.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake import params
from cardlake.functions.cleaning import yyyymmdd_date, yyyymmdd_sql
from cardlake.functions.money import cent_sum, cent_sum_sql
from cardlake.operators.cleaning import (
    CLEANED_BRANCHES_SQL,
    CLEANED_CUSTOMERS_SQL,
    CLEANED_TRANSACTIONS_SQL,
    month_prefix_filter,
)
from cardlake.operators.joins import join_stored
from cardlake.schemas import FEED_TXN_COLUMNS


def listing_order() -> list:
    """Newest first: ``TIMEID`` descending, then ``TRANSACTION_ID`` ascending."""
    return [F.col("TIMEID").desc(), F.col("TRANSACTION_ID").asc()]


def parse_zip_argument(zip_code: int | str) -> int:
    """A ZIP argument as an integer: ``'07501'`` and ``7501`` are the same."""
    text = str(zip_code).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError("ZIP code must be a whole number")
    return int(text)


def parse_yyyymmdd(text: str) -> _dt.date:
    """A strict ``yyyyMMdd`` argument; anything else raises ``ValueError``."""
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{8}", text):
        raise ValueError("dates must be given as yyyyMMdd")
    return _dt.datetime.strptime(text, "%Y%m%d").date()


def _month_key(year: int, month: int) -> int:
    year, month = int(year), int(month)
    if not 1 <= month <= 12:
        raise ValueError("month must be between 1 and 12")
    return year * 100 + month


def listing(txns: DataFrame) -> DataFrame:
    return txns.select(*FEED_TXN_COLUMNS).orderBy(*listing_order())


def transactions_by_zip(txns: DataFrame, customers: DataFrame, zip_code: int | str,
                        year: int, month: int) -> DataFrame:
    """Transactions of one month made by customers living in a ZIP code.

    A left-semi join on SSN: several matching customer rows never repeat a
    transaction, orphans and NULL SSNs never match.
    """
    zip_int = parse_zip_argument(zip_code)
    key = _month_key(year, month)
    in_month = txns.filter(month_prefix_filter(year, month) & (F.col("TXN_MONTH") == key))
    residents = (customers.filter(F.col("CUST_ZIP") == zip_int)
                 .select(F.col("SSN").alias("_ssn")).filter(F.col("_ssn").isNotNull()))
    matched = in_month.join(residents, in_month["CUST_SSN"] == residents["_ssn"], "left_semi")
    return listing(matched)


def totals_for_type(txns: DataFrame, transaction_type: str) -> DataFrame:
    """Exactly one row ``(transaction_count, total_value)`` for a type, any case."""
    matched = txns.filter(F.lower("TRANSACTION_TYPE") == F.lower(F.lit(transaction_type)))
    return matched.agg(F.count(F.lit(1)).alias("transaction_count"),
                       cent_sum("TRANSACTION_VALUE").alias("total_value"))


def branch_totals_in_state(txns: DataFrame, branches: DataFrame, state: str) -> DataFrame:
    """Per branch of a state (any case): count and exact total of its transactions.

    Branch codes of the state are de-duplicated before the semi-join, so
    repeated or versioned branch rows never double count.
    """
    codes = (branches.filter(F.lower("BRANCH_STATE") == F.lower(F.lit(state)))
             .select(F.col("BRANCH_CODE").alias("_code")).distinct())
    matched = txns.join(codes, txns["BRANCH_CODE"] == codes["_code"], "left_semi")
    return (matched.groupBy("BRANCH_CODE")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 cent_sum("TRANSACTION_VALUE").alias("total_value")))


def monthly_bill(txns: DataFrame, card_number: str, year: int, month: int) -> DataFrame:
    """Line items of one card in one calendar month, newest first."""
    key = _month_key(year, month)
    rows = txns.filter((F.col("CUST_CC_NO") == F.lit(str(card_number)))
                       & month_prefix_filter(year, month)
                       & (F.col("TXN_MONTH") == key))
    return listing(rows)


def billing_run(txns: DataFrame) -> DataFrame:
    """Per card and month: row count and exact total.  NULL keys are groups.

    The hash aggregate combines map-side first, so a corporate card carrying
    a large share of all rows is reduced before the shuffle.
    """
    return (txns.groupBy("CUST_CC_NO", F.col("TXN_MONTH").alias("month"))
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 cent_sum("TRANSACTION_VALUE").alias("total_value")))


def transactions_between(txns: DataFrame, start: str, end: str, *, ssn: int | str | None = None,
                         card_number: str | None = None) -> DataFrame:
    """One customer's or one card's transactions between two dates, inclusive."""
    if (ssn is None) == (card_number is None):
        raise ValueError("give exactly one of ssn or card_number")
    first, last = parse_yyyymmdd(start), parse_yyyymmdd(end)
    if ssn is not None:
        key_filter = F.col("CUST_SSN") == F.lit(int(ssn))
    else:
        key_filter = F.col("CUST_CC_NO") == F.lit(str(card_number))
    # TIMEID text of a valid date sorts like the date, so the text range is
    # a pushed-down superset of the date range.
    rows = txns.filter(key_filter
                       & (F.col("TIMEID") >= start) & (F.col("TIMEID") <= end)
                       & F.col("TXN_DATE").between(F.lit(first), F.lit(last)))
    return listing(rows)


def _requests_with_bounds(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "lookup_kind", "lookup_key", "start_date", "end_date",
        yyyymmdd_date("start_date").alias("_start"),
        yyyymmdd_date("end_date").alias("_end"))


def statement_rejections(requests: DataFrame) -> DataFrame:
    """Statement requests that cannot be answered, with the reason."""
    r = _requests_with_bounds(requests)
    reason = (F.when(F.col("_start").isNull() | F.col("_end").isNull(), F.lit("malformed_bound"))
              .when(F.col("_start") > F.col("_end"), F.lit("reversed_bounds")))
    return (r.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("request_id", "lookup_kind", "start_date", "end_date", "reason"))


def statement_batch(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """All statement requests at once: one row per (request, matching transaction).

    SSN requests and card requests are two equi-joins (on ``CUST_SSN`` and
    ``CUST_CC_NO``) with the date range as a join condition; adaptive
    execution broadcasts the request side when it is small at run time, and
    otherwise splits a card or SSN that carries a large share of the
    transactions.
    """
    r = _requests_with_bounds(requests)
    valid = r.filter(F.col("_start").isNotNull() & F.col("_end").isNotNull()
                     & (F.col("_start") <= F.col("_end")))
    by_ssn = (valid.filter((F.col("lookup_kind") == "ssn") & F.col("lookup_key").rlike(r"\A[0-9]+\z"))
              .select("request_id", F.col("lookup_key").try_cast("bigint").alias("_ssn"),
                      "_start", "_end"))
    by_card = (valid.filter(F.col("lookup_kind") == "card")
               .select("request_id", F.col("lookup_key").alias("_card"), "_start", "_end"))
    # The overall date span of the valid requests (one row from the request
    # table) becomes a TIMEID text range that the Parquet scans can push down.
    span = valid.agg(F.min("_start").alias("lo"), F.max("_end").alias("hi")).first()
    if span is None or span.lo is None:
        return txns.filter(F.lit(False)).select(F.lit(None).cast("bigint").alias("request_id"),
                                                *FEED_TXN_COLUMNS)
    lo, hi = span.lo.strftime("%Y%m%d"), span.hi.strftime("%Y%m%d")
    dated = (txns.filter((F.col("TIMEID") >= lo) & (F.col("TIMEID") <= hi)
                                          & F.col("TXN_DATE").isNotNull()))
    out_cols = ["request_id"] + FEED_TXN_COLUMNS
    in_range = F.col("TXN_DATE").between(F.col("_start"), F.col("_end"))
    ssn_rows = join_stored(dated, by_ssn, (F.col("CUST_SSN") == F.col("_ssn")) & in_range, "inner")
    card_rows = join_stored(dated, by_card, (F.col("CUST_CC_NO") == F.col("_card")) & in_range, "inner")
    return ssn_rows.select(*out_cols).unionByName(card_rows.select(*out_cols))


# ------------------------------------------------------------ reference SQL
# DuckDB restatements of the scheduled runs, used by the tests.

_CT = f"({CLEANED_TRANSACTIONS_SQL})"
_LISTING_COLS = ", ".join(FEED_TXN_COLUMNS)
_YM = int(params.YEAR) * 100 + int(params.MONTH)

TRANSACTIONS_BY_ZIP_SQL = (
    f"SELECT {_LISTING_COLS} FROM {_CT} WHERE TXN_MONTH = {_YM} AND CUST_SSN IN "
    f"(SELECT SSN FROM ({CLEANED_CUSTOMERS_SQL}) WHERE SSN IS NOT NULL "
    f"AND CUST_ZIP = {parse_zip_argument(params.ZIP_CODE)}) "
    "ORDER BY TIMEID DESC, TRANSACTION_ID")

TOTALS_FOR_TYPE_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS transaction_count, {cent_sum_sql('TRANSACTION_VALUE')} AS total_value "
    f"FROM {_CT} WHERE lower(TRANSACTION_TYPE) = lower('{params.TRANSACTION_TYPE}')")

BRANCH_TOTALS_IN_STATE_SQL = (
    "SELECT BRANCH_CODE, CAST(count(*) AS BIGINT) AS transaction_count, "
    f"{cent_sum_sql('TRANSACTION_VALUE')} AS total_value FROM {_CT} WHERE BRANCH_CODE IN "
    f"(SELECT BRANCH_CODE FROM ({CLEANED_BRANCHES_SQL}) "
    f"WHERE lower(BRANCH_STATE) = lower('{params.BRANCH_STATE}')) GROUP BY BRANCH_CODE")

MONTHLY_BILL_SQL = (
    f"SELECT {_LISTING_COLS} FROM {_CT} WHERE CUST_CC_NO = '{params.CARD_NUMBER}' "
    f"AND TXN_MONTH = {_YM} ORDER BY TIMEID DESC, TRANSACTION_ID")

BILLING_RUN_SQL = (
    "SELECT CUST_CC_NO, TXN_MONTH AS month, CAST(count(*) AS BIGINT) AS transaction_count, "
    f"{cent_sum_sql('TRANSACTION_VALUE')} AS total_value FROM {_CT} GROUP BY CUST_CC_NO, TXN_MONTH")


def _iso(text: str) -> str:
    return parse_yyyymmdd(text).isoformat()


TRANSACTIONS_BETWEEN_SQL = (
    f"SELECT {_LISTING_COLS} FROM {_CT} WHERE CUST_SSN = {int(params.SSN)} "
    f"AND TXN_DATE BETWEEN DATE '{_iso(params.RANGE_START)}' AND DATE '{_iso(params.RANGE_END)}' "
    "ORDER BY TIMEID DESC, TRANSACTION_ID")

STATEMENT_BATCH_SQL = (
    f"WITH r AS (SELECT request_id, lookup_kind, lookup_key, {yyyymmdd_sql('start_date')} AS s, "
    f"{yyyymmdd_sql('end_date')} AS e FROM statement_requests), "
    "v AS (SELECT * FROM r WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e) "
    f"SELECT v.request_id, {', '.join('t.' + c for c in FEED_TXN_COLUMNS)} FROM v JOIN {_CT} t "
    "ON t.TXN_DATE BETWEEN v.s AND v.e AND ("
    "(v.lookup_kind = 'ssn' AND regexp_full_match(v.lookup_key, '[0-9]+') "
    "AND TRY_CAST(v.lookup_key AS BIGINT) = t.CUST_SSN) "
    "OR (v.lookup_kind = 'card' AND v.lookup_key = t.CUST_CC_NO))")
