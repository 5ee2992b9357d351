"""Erasing customers from stored tables, as privacy laws ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.config import work_path
from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.sources.part_tables import PartTable, delete_folder

BUCKETS = 64


class BankTables:
    """Customer versions in buckets by SSN, and transactions in one part for each month."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, txns: DataFrame):
        """``customers`` and ``txns`` give the tables' schemas; see ``load``."""
        self.spark = spark
        self.customers = PartTable(spark, f"{root.rstrip('/')}/customers", customers.schema)
        self.txns = PartTable(spark, f"{root.rstrip('/')}/transactions", txns.schema)

    @staticmethod
    def _bucket() -> Column:
        return F.pmod(F.xxhash64("SSN"), F.lit(BUCKETS)).cast("string")

    @staticmethod
    def _month() -> Column:
        return F.coalesce(F.col("TXN_MONTH").cast("string"), F.lit("undated"))

    def load(self, customers: DataFrame, txns: DataFrame) -> None:
        """Replace both tables."""
        for table, rows, part in ((self.customers, customers, self._bucket()), (self.txns, txns, self._month())):
            parts = [r[0] for r in rows.select(part).distinct().collect()]
            table.replace(rows, part, {*parts, *table.manifest().parts})

    def erase(self, ssns: DataFrame) -> list[str]:
        """Remove the customers whom ``ssns (SSN)`` names, and every link from a transaction to them.

        A transaction that names an erased customer, or a card that one of them
        ever had, loses both keys.  It keeps its branch, day, type and value, so
        that the bank's totals stay the same.  Only parts with something to erase
        are rewritten; doing it again changes nothing.

        Transactions come first: if the job is interrupted, the customers' cards
        are still known when it runs again.  At the end, the old copies that this
        object has written are deleted.  Folders with old copies from earlier jobs
        are returned, for the tables' owner to delete.
        """
        wanted = work_path(self.spark, "erasure")
        try:
            ssns.select("SSN").filter("SSN is not null").distinct().write.parquet(f"{wanted}/ssns")
            erased = self.spark.read.schema("SSN long").parquet(f"{wanted}/ssns").select(F.col("SSN").alias("_ssn"))
            versions = self.customers.read().join(erased, F.col("SSN") == F.col("_ssn"))
            versions.select(F.col("Credit_card_no").alias("card")).filter("card is not null").distinct().write.parquet(f"{wanted}/cards")
            cards = self.spark.read.schema("card string").parquet(f"{wanted}/cards")

            linked = lambda rows: rows.join(erased, F.col("CUST_SSN") == F.col("_ssn"), "left").join(cards, F.col("CUST_CC_NO") == F.col("card"), "left")
            gone = F.col("_ssn").isNotNull() | F.col("card").isNotNull()
            months = [r[0] for r in linked(self.txns.read()).filter(gone).select(self._month()).distinct().collect()]
            if months:
                names = self.txns.schema.fieldNames()
                cut = [F.when(~gone, F.col(c)).alias(c) if c in ("CUST_SSN", "CUST_CC_NO") else F.col(c) for c in names]
                self.txns.replace(linked(self.txns.read(months)).select(*cut), self._month(), months)

            buckets = [r[0] for r in versions.select(self._bucket()).distinct().collect()]
            if buckets:
                others = self.customers.read(buckets).join(erased, F.col("SSN") == F.col("_ssn"), "left").filter("_ssn is null")
                self.customers.replace(others, self._bucket(), buckets)
            return self.txns.drop_replaced() + self.customers.drop_replaced()
        finally:
            delete_folder(self.spark, wanted)


def requested_ssns(requests: DataFrame) -> DataFrame:
    """The distinct SSNs that customer-service requests name."""
    key = F.when(F.col("lookup_key").rlike(r"\A[+-]?[0-9]+\z"), F.col("lookup_key")).try_cast("long")
    return requests.filter("lookup_kind = 'ssn'").select(key.alias("SSN")).filter("SSN is not null").distinct()


# ------------------------------------------------------------ reference SQL

ERASED_TRANSACTIONS_SQL = (
    "WITH e AS (SELECT DISTINCT TRY_CAST(lookup_key AS BIGINT) AS ssn FROM statement_requests "
    "WHERE lookup_kind = 'ssn' AND regexp_full_match(lookup_key, '[+-]?[0-9]+')), "
    "c AS (SELECT DISTINCT CREDIT_CARD_NO AS card FROM customer_feed JOIN e USING (ssn) WHERE CREDIT_CARD_NO IS NOT NULL), "
    "t AS (SELECT t.*, e.ssn IS NOT NULL OR c.card IS NOT NULL AS gone "
    f"FROM ({CLEANED_TRANSACTIONS_SQL}) t LEFT JOIN e ON t.CUST_SSN = e.ssn LEFT JOIN c ON t.CUST_CC_NO = c.card) "
    "SELECT * EXCLUDE (gone) REPLACE (CASE WHEN NOT gone THEN CUST_CC_NO END AS CUST_CC_NO, CASE WHEN NOT gone THEN CUST_SSN END AS CUST_SSN) FROM t")
