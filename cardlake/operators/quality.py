"""Data-quality operators: duplicates, quarantine, orphans, owner checks, feed report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import ZIP_DEFAULT, clean_zip, format_phone, iso_instant
from cardlake.operators.cleaning import (
    CLEANED_BRANCHES_SQL,
    CLEANED_CUSTOMERS_SQL,
    CLEANED_TRANSACTIONS_SQL,
)
from cardlake.operators.joins import join_stored
from cardlake.schemas import FEED_TXN_COLUMNS, TRANSACTION_TYPES

_FORMATTED_PHONE = r"\A\([0-9]{3}\)[0-9]{3}-[0-9]{4}\z"


def duplicate_transaction_report(txn_feed: DataFrame) -> DataFrame:
    """Transaction ids seen in two or more rows, with version count and arrival span.

    ``version_count`` counts distinct rows over the seven business columns
    (NULL equal to NULL); above 1 means a correction was sent.
    """
    body = F.struct(*[F.col(c) for c in FEED_TXN_COLUMNS])
    return (txn_feed.filter(F.col("TRANSACTION_ID").isNotNull())
            .groupBy("TRANSACTION_ID")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(body).alias("version_count"),
                 F.min("RECEIVED_AT").alias("first_received"),
                 F.max("RECEIVED_AT").alias("last_received"))
            .filter(F.col("row_count") >= 2))


def dedupe_transactions(txn_feed: DataFrame) -> DataFrame:
    """One row per distinct feed row over all eight columns (NULL equal to NULL)."""
    return txn_feed.distinct()


def with_quarantine_reasons(txns: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted distinct reasons a cleaned row is invalid."""
    known = [t.lower() for t in TRANSACTION_TYPES]
    checks = [
        ("bad_date", F.col("TXN_DATE").isNull()),
        ("no_id", F.col("TRANSACTION_ID").isNull()),
        ("no_card", F.col("CUST_CC_NO").isNull()),
        ("no_customer", F.col("CUST_SSN").isNull()),
        ("no_branch", F.col("BRANCH_CODE").isNull()),
        ("no_value", F.col("TRANSACTION_VALUE").isNull()),
        ("bad_type", F.col("TRANSACTION_TYPE").isNull()
         | ~F.lower("TRANSACTION_TYPE").isin(*known)),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in checks])))
    return txns.withColumn("reasons", reasons)


def quarantine_bad_transactions(txns: DataFrame) -> DataFrame:
    """Invalid cleaned rows (repeats repeated) with the reasons they failed."""
    return (with_quarantine_reasons(txns).filter(F.size("reasons") > 0)
            .select("TRANSACTION_ID", "RECEIVED_AT", "TIMEID", "reasons"))


def orphan_transactions(txns: DataFrame, branch_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """One row per (transaction row, missing or unknown branch/customer key)."""
    codes = (branch_feed.select(F.col("BRANCH_CODE").alias("_code")).filter(F.col("_code").isNotNull())
             .distinct().withColumn("_known_branch", F.lit(True)))
    ssns = (customer_feed.select(F.col("SSN").alias("_ssn")).filter(F.col("_ssn").isNotNull())
            .distinct().withColumn("_known_customer", F.lit(True)))
    t = txns.select("TRANSACTION_ID", "BRANCH_CODE", "CUST_SSN")
    flagged = join_stored(join_stored(t, codes, F.col("BRANCH_CODE") == F.col("_code"), unique=True), ssns,
                          F.col("CUST_SSN") == F.col("_ssn"), unique=True)
    reasons = F.array_compact(F.array(
        F.when(F.col("BRANCH_CODE").isNull(), F.lit("missing_branch")),
        F.when(F.col("BRANCH_CODE").isNotNull() & F.col("_known_branch").isNull(), F.lit("unknown_branch")),
        F.when(F.col("CUST_SSN").isNull(), F.lit("missing_customer")),
        F.when(F.col("CUST_SSN").isNotNull() & F.col("_known_customer").isNull(), F.lit("unknown_customer")),
    ))
    return flagged.select("TRANSACTION_ID", "BRANCH_CODE", "CUST_SSN",
                          F.explode(reasons).alias("reason"))


def card_owner_mismatch(txn_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Rows whose card is not held by the (known) customer named on them.

    A customer's cards are the few numbers in that customer's versions.
    """
    t = (txn_feed.filter(F.col("CUST_CC_NO").isNotNull() & F.col("CUST_SSN").isNotNull())
         .select("TRANSACTION_ID", "CUST_SSN", "CUST_CC_NO"))
    cards = (customer_feed.filter(F.col("SSN").isNotNull()).groupBy(F.col("SSN").alias("_ssn"))
             .agg(F.collect_set("CREDIT_CARD_NO").alias("_cards")))
    mismatched = (join_stored(t, cards, F.col("CUST_SSN") == F.col("_ssn"), unique=True)
                  .filter(F.col("_ssn").isNotNull() & ~F.array_contains("_cards", F.col("CUST_CC_NO"))))
    owners = (customer_feed.filter(F.col("CREDIT_CARD_NO").isNotNull())
              .groupBy(F.col("CREDIT_CARD_NO").alias("_card"))
              .agg(F.min("SSN").alias("owner_ssn")))
    joined = join_stored(mismatched, owners, F.col("CUST_CC_NO") == F.col("_card"), unique=True)
    return joined.select("TRANSACTION_ID", "CUST_SSN", "CUST_CC_NO", "owner_ssn")


def _feed_checks(raw: DataFrame, key: str, zip_col: str, phone_col: str) -> DataFrame:
    """Failing-row counts of one feed, from a single aggregation.

    Cleaning is row-wise, so checks over distinct rows weighted by their
    multiplicity equal checks over all rows; one shuffle serves every check,
    the repeated-row count included.  The checks reuse the cleaning
    expressions, so the report always agrees with what cleaning produces.
    """
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_cnt"))
    phone = format_phone(phone_col)
    stamp = F.col("LAST_UPDATED")
    parsed = stamp if raw.schema["LAST_UPDATED"].dataType.typeName() == "timestamp" \
        else iso_instant(stamp.cast("string"))

    def weighted(test):
        return F.coalesce(F.sum(F.when(test, F.col("_cnt"))), F.lit(0)).cast("bigint")

    return grouped.agg(
        weighted(F.col(key).isNull()).alias("null_key"),
        weighted(clean_zip(zip_col) == ZIP_DEFAULT).alias("zip_defaulted"),
        weighted(phone.isNull() | ~phone.rlike(_FORMATTED_PHONE)).alias("phone_unformatted"),
        weighted(parsed.isNull()).alias("bad_timestamp"),
        (F.coalesce(F.sum("_cnt"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_row"),
        F.coalesce(F.sum("_cnt"), F.lit(0)).cast("bigint").alias("total_rows"))


def master_data_quality(branch_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Ten rows: per feed, how many rows fail each cleaning check."""
    parts = []
    for table, raw, key, zip_col, phone_col in (
            ("branches", branch_feed, "BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE"),
            ("customers", customer_feed, "SSN", "CUST_ZIP", "CUST_PHONE")):
        stats = _feed_checks(raw, key, zip_col, phone_col)
        parts.append(stats.select(
            F.lit(table).alias("table_name"),
            F.expr("stack(5, 'null_key', null_key, 'zip_defaulted', zip_defaulted, "
                   "'phone_unformatted', phone_unformatted, 'bad_timestamp', bad_timestamp, "
                   "'repeated_row', repeated_row) as (check, failing_rows)"),
            "total_rows"))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------ reference SQL

_CT = f"({CLEANED_TRANSACTIONS_SQL})"
_BODY = ", ".join(FEED_TXN_COLUMNS)

DUPLICATE_TRANSACTION_REPORT_SQL = (
    "WITH r AS (SELECT * FROM card_txn_feed WHERE TRANSACTION_ID IS NOT NULL), "
    f"v AS (SELECT TRANSACTION_ID, count(*) AS versions FROM (SELECT DISTINCT {_BODY} FROM r) "
    "GROUP BY TRANSACTION_ID) "
    "SELECT TRANSACTION_ID, CAST(count(*) AS BIGINT) AS row_count, CAST(any_value(versions) AS BIGINT) "
    "AS version_count, min(RECEIVED_AT) AS first_received, max(RECEIVED_AT) AS last_received "
    "FROM r JOIN v USING (TRANSACTION_ID) GROUP BY TRANSACTION_ID HAVING count(*) >= 2")

DEDUPED_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_txn_feed"

_REASONS_SQL = (
    "list_sort(list_filter([" + ", ".join([
        "CASE WHEN TXN_DATE IS NULL THEN 'bad_date' END",
        "CASE WHEN TRANSACTION_ID IS NULL THEN 'no_id' END",
        "CASE WHEN CUST_CC_NO IS NULL THEN 'no_card' END",
        "CASE WHEN CUST_SSN IS NULL THEN 'no_customer' END",
        "CASE WHEN BRANCH_CODE IS NULL THEN 'no_branch' END",
        "CASE WHEN TRANSACTION_VALUE IS NULL THEN 'no_value' END",
        "CASE WHEN TRANSACTION_TYPE IS NULL OR lower(TRANSACTION_TYPE) NOT IN ("
        + ", ".join(f"'{t.lower()}'" for t in TRANSACTION_TYPES) + ") THEN 'bad_type' END",
    ]) + "], lambda x: x IS NOT NULL))")

QUARANTINED_TRANSACTIONS_SQL = (
    f"SELECT TRANSACTION_ID, RECEIVED_AT, TIMEID, reasons FROM (SELECT *, {_REASONS_SQL} AS reasons "
    f"FROM {_CT}) WHERE len(reasons) > 0")

ORPHAN_TRANSACTIONS_SQL = (
    f"WITH t AS (SELECT TRANSACTION_ID, BRANCH_CODE, CUST_SSN FROM {_CT}) "
    "SELECT TRANSACTION_ID, BRANCH_CODE, CUST_SSN, 'missing_branch' AS reason FROM t WHERE BRANCH_CODE IS NULL "
    "UNION ALL SELECT *, 'unknown_branch' FROM t WHERE BRANCH_CODE IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM branch_feed b WHERE b.BRANCH_CODE = t.BRANCH_CODE) "
    "UNION ALL SELECT *, 'missing_customer' FROM t WHERE CUST_SSN IS NULL "
    "UNION ALL SELECT *, 'unknown_customer' FROM t WHERE CUST_SSN IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM customer_feed c WHERE c.SSN = t.CUST_SSN)")

CARD_OWNER_MISMATCH_SQL = (
    "SELECT t.TRANSACTION_ID, t.CUST_SSN, t.CUST_CC_NO, "
    "(SELECT min(c.SSN) FROM customer_feed c WHERE c.CREDIT_CARD_NO = t.CUST_CC_NO) AS owner_ssn "
    "FROM card_txn_feed t WHERE t.CUST_CC_NO IS NOT NULL AND t.CUST_SSN IS NOT NULL "
    "AND EXISTS (SELECT 1 FROM customer_feed c WHERE c.SSN = t.CUST_SSN) "
    "AND NOT EXISTS (SELECT 1 FROM customer_feed c WHERE c.SSN = t.CUST_SSN "
    "AND c.CREDIT_CARD_NO = t.CUST_CC_NO)")


def _quality_sql(table: str, feed: str, cleaned: str, key: str, zip_col: str, phone_col: str) -> str:
    phone_bad = (f"{phone_col} IS NULL OR NOT regexp_full_match({phone_col}, "
                 "'\\([0-9]{3}\\)[0-9]{3}-[0-9]{4}')")
    checks = [("null_key", f"{key} IS NULL"), ("zip_defaulted", f"{zip_col} = {ZIP_DEFAULT}"),
              ("phone_unformatted", phone_bad), ("bad_timestamp", "LAST_UPDATED IS NULL")]
    parts = [f"SELECT '{table}' AS table_name, '{name}' AS \"check\", "
             f"CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS failing_rows, "
             f"CAST(count(*) AS BIGINT) AS total_rows FROM ({cleaned})" for name, test in checks]
    parts.append(f"SELECT '{table}', 'repeated_row', CAST((SELECT count(*) FROM {feed}) - "
                 f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS BIGINT), "
                 f"CAST((SELECT count(*) FROM {feed}) AS BIGINT)")
    return " UNION ALL ".join(parts)


MASTER_DATA_QUALITY_SQL = (
    _quality_sql("branches", "branch_feed", CLEANED_BRANCHES_SQL, "BRANCH_CODE", "BRANCH_ZIP", "BRANCH_PHONE")
    + " UNION ALL "
    + _quality_sql("customers", "customer_feed", CLEANED_CUSTOMERS_SQL, "SSN", "CUST_ZIP", "CUST_PHONE"))
