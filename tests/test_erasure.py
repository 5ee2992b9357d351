"""Erased customers leave no trace in stored tables, and repaired keys follow the customer master."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardlake.operators.cleaning import clean_customers, clean_transactions
from cardlake.operators.key_repair import repair_transaction_keys
from cardlake.plans.erasure import BankTables, requested_ssns
from cardlake.schemas import CUSTOMER_FEED, TXN_FEED


def bank(spark, owned, uses):
    """Made-up customers, from SSN and card, and transactions, from card, day and SSN."""
    customers = spark.createDataFrame([(ssn, *["x"] * 3, card, *["x"] * 8, None) for ssn, card in owned], CUSTOMER_FEED)
    txns = spark.createDataFrame([(card, day, ssn, 1, "Food", float(i), i, dt.datetime(2024, 1, 1)) for i, (card, day, ssn) in enumerate(uses)], TXN_FEED)
    return customers, clean_transactions(txns)


OWNED = [(1, "old"), (1, "new"), (2, "other"), (None, "stray"), (3, None)]
USES = [("old", "20200101", 2), ("new", "20200101", None), ("other", "20200201", 1), ("other", "20200301", 2), (None, "20200301", 3), (None, "bad", 9), ("x", None, 1)]


def test_all_links_and_old_copies_go(spark, tmp_path):
    customers, txns = bank(spark, OWNED, USES)
    tables = BankTables(spark, f"{tmp_path}/bank", clean_customers(customers), txns)
    tables.load(clean_customers(customers), txns)
    before = tables.txns.manifest()
    assert tables.erase(spark.createDataFrame([(1,), (9,), (9,), (None,)], "SSN long")) == []
    keys = {r.TRANSACTION_ID: (r.CUST_CC_NO, r.CUST_SSN) for r in tables.txns.read().collect()}
    assert keys == {i: (None, None) for i in (0, 1, 2, 5, 6)} | {3: ("other", 2), 4: (None, 3)}
    assert sorted(str(r.SSN) for r in tables.customers.read().collect()) == ["2", "3", "None"]
    others = [c for c in txns.columns if c not in ("CUST_CC_NO", "CUST_SSN")]
    assert tables.txns.read().select(others).exceptAll(txns.select(others)).isEmpty()

    after = tables.txns.manifest()
    assert after.parts["202003"] == before.parts["202003"] and after.parts["202001"] != before.parts["202001"]
    files = [str(p) for p in Path(tmp_path).rglob("*.parquet")]
    left = spark.read.option("recursiveFileLookup", True)
    assert left.schema(txns.schema).parquet(*[f for f in files if "/transactions/" in f]).filter("CUST_SSN = 1 or CUST_CC_NO in ('old', 'new')").isEmpty()
    assert left.schema("SSN long").parquet(*[f for f in files if "/customers/" in f]).filter("SSN = 1").isEmpty()

    tables.erase(spark.createDataFrame([(1,)], "SSN long"))
    assert tables.txns.manifest() == after


def test_old_copies_of_other_jobs_are_named_but_kept(spark, tmp_path):
    customers, txns = bank(spark, OWNED, USES)
    people = clean_customers(customers)
    BankTables(spark, str(tmp_path), people, txns).load(people, txns)
    stale = BankTables(spark, str(tmp_path), people, txns).erase(spark.createDataFrame([(2,)], "SSN long"))
    assert stale and all(Path(folder).is_dir() for folder in stale)


def test_requests_name_whole_numbers(spark):
    rows = [("ssn", "12"), ("ssn", "012"), ("ssn", "1.5"), ("ssn", " 7"), ("ssn", "9" * 30), ("card", "13"), ("ssn", "")]
    assert [r.SSN for r in requested_ssns(spark.createDataFrame(rows, "lookup_kind string, lookup_key string")).collect()] == [12]


def test_keys_are_repaired_only_where_one_answer_is_left(spark):
    owned = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "c"), (4, None), (None, "d")]
    uses = [("a", "20200101", None), ("a", "20200101", 99), ("a", "20200101", 2), ("c", "20200101", None), ("d", "20200101", 99),
            (None, "20200101", 1), (None, "20200101", 2), (None, "20200101", 4), (None, "20200101", None), ("zz", "20200101", 1)]
    customers, txns = bank(spark, owned, uses)
    once = repair_transaction_keys(txns, customers)
    found = {r.TRANSACTION_ID: (r.CUST_CC_NO, r.CUST_SSN, r.repaired) for r in once.collect()}
    kept = {i: (card, ssn, None) for i, (card, _, ssn) in enumerate(uses)}
    assert found == kept | {0: ("a", 1, "customer"), 1: ("a", 1, "customer"), 5: ("a", 1, "card")}
    again = repair_transaction_keys(once.drop("repaired"), customers)
    assert again.filter(F.col("repaired").isNotNull()).isEmpty()


@pytest.mark.parametrize("uses", [[], USES[:1]])
def test_empty_tables(spark, tmp_path, uses):
    customers, txns = bank(spark, [], uses)
    people = clean_customers(customers)
    tables = BankTables(spark, str(tmp_path), people, txns)
    tables.load(people, txns)
    tables.erase(spark.createDataFrame([], "SSN long"))
    assert tables.txns.read().count() == repair_transaction_keys(txns, customers).count() == len(uses)
