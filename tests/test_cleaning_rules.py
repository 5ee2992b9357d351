"""Cleaning rules on hand-written rows, including the odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardlake.operators.cleaning import clean_branches, clean_customers, clean_transactions
from cardlake.schemas import BRANCH_FEED, CUSTOMER_FEED, TXN_FEED


def _branch(**kw):
    row = {f.name: None for f in BRANCH_FEED.fields}
    row.update(kw)
    return tuple(row[f.name] for f in BRANCH_FEED.fields)


def test_phone_and_zip_rules(spark):
    rows = [
        _branch(BRANCH_CODE=1, BRANCH_PHONE="2025550143", BRANCH_ZIP="07501"),
        _branch(BRANCH_CODE=2, BRANCH_PHONE="5550143", BRANCH_ZIP=" 12345 "),
        _branch(BRANCH_CODE=3, BRANCH_PHONE="12025550143", BRANCH_ZIP="N/A"),
        _branch(BRANCH_CODE=4, BRANCH_PHONE="(202)555-0143", BRANCH_ZIP="12345-6789"),
        _branch(BRANCH_CODE=5, BRANCH_PHONE="2025550143\n", BRANCH_ZIP=""),
        _branch(BRANCH_CODE=6, BRANCH_PHONE=None, BRANCH_ZIP=None),
        _branch(BRANCH_CODE=7, BRANCH_PHONE="２０２５５５０１４３", BRANCH_ZIP="0000O"),
        _branch(BRANCH_CODE=8, BRANCH_ZIP="99999999999"),
    ]
    out = {r.BRANCH_CODE: r for r in clean_branches(spark.createDataFrame(rows, BRANCH_FEED)).collect()}
    assert out[1].BRANCH_PHONE == "(202)555-0143" and out[1].BRANCH_ZIP == 7501
    assert out[2].BRANCH_PHONE == "5550143" and out[2].BRANCH_ZIP == 12345
    assert out[3].BRANCH_PHONE == "12025550143" and out[3].BRANCH_ZIP == 99999
    assert out[4].BRANCH_PHONE == "(202)555-0143" and out[4].BRANCH_ZIP == 99999
    assert out[5].BRANCH_PHONE == "2025550143\n" and out[5].BRANCH_ZIP == 99999
    assert out[6].BRANCH_PHONE is None and out[6].BRANCH_ZIP == 99999
    assert out[7].BRANCH_PHONE == "２０２５５５０１４３" and out[7].BRANCH_ZIP == 99999
    assert out[8].BRANCH_ZIP == 99999


def test_update_time_needs_an_offset(spark):
    rows = [
        _branch(BRANCH_CODE=1, LAST_UPDATED="2020-03-01T22:30:00.000-05:00"),
        _branch(BRANCH_CODE=2, LAST_UPDATED="2021-08-19T17:20:36.000Z"),
        _branch(BRANCH_CODE=3, LAST_UPDATED="2021/08/19 17:20"),
        _branch(BRANCH_CODE=4, LAST_UPDATED="2021-08-19T17:20:36"),
        _branch(BRANCH_CODE=5, LAST_UPDATED=None),
    ]
    out = clean_branches(spark.createDataFrame(rows, BRANCH_FEED)) \
        .select("BRANCH_CODE", F.unix_seconds("LAST_UPDATED").alias("s")).collect()
    got = {r.BRANCH_CODE: r.s for r in out}
    utc = dt.timezone.utc
    assert got[1] == int(dt.datetime(2020, 3, 2, 3, 30, tzinfo=utc).timestamp())
    assert got[2] == int(dt.datetime(2021, 8, 19, 17, 20, 36, tzinfo=utc).timestamp())
    assert got[3] is None and got[4] is None and got[5] is None


def _customer(**kw):
    row = {f.name: None for f in CUSTOMER_FEED.fields}
    row.update(kw)
    return tuple(row[f.name] for f in CUSTOMER_FEED.fields)


def test_names_and_address(spark):
    # Names, SSNs and streets are made up for the test.
    rows = [
        _customer(SSN=1, FIRST_NAME="jo-ann", MIDDLE_NAME="LeE", LAST_NAME="McKAY",
                  APT_NO="12", STREET_NAME="Elm Way"),
        _customer(SSN=2, FIRST_NAME=" o'neil ", LAST_NAME="ñol dÉl", APT_NO=None, STREET_NAME="Elm Way"),
        _customer(SSN=3, FIRST_NAME=None, LAST_NAME="ÉLODIE", APT_NO=None, STREET_NAME=None),
    ]
    out = {r.SSN: r for r in clean_customers(spark.createDataFrame(rows, CUSTOMER_FEED)).collect()}
    assert (out[1].FIRST_NAME, out[1].MIDDLE_NAME, out[1].LAST_NAME) == ("Jo-ann", "lee", "Mckay")
    assert out[1].FULL_STREET_ADDRESS == "12, Elm Way"
    assert out[2].FIRST_NAME == " O'neil " and out[2].LAST_NAME == "Ñol Dél"
    assert out[2].FULL_STREET_ADDRESS == "Elm Way"
    assert out[3].FIRST_NAME is None and out[3].LAST_NAME == "Élodie"
    assert out[3].FULL_STREET_ADDRESS == ""
    assert len(clean_customers(spark.createDataFrame(rows, CUSTOMER_FEED)).columns) == 13


def _txn(timeid, value=1.0, txn_id=1):
    # Card numbers and SSNs are made up for the test.
    return ("4000000000000001", timeid, 100000001, 1, "Food", value, txn_id,
            dt.datetime(2020, 1, 1, 12, 0))


def test_transaction_dates(spark):
    rows = [_txn("20200314"), _txn("20200230"), _txn("2021-03-14"), _txn(""), _txn(None), _txn("0"),
            _txn("2019131"), _txn("00000101"), _txn("20201231")]
    out = clean_transactions(spark.createDataFrame(rows, TXN_FEED)).select("TIMEID", "TXN_DATE", "TXN_MONTH")
    got = {r.TIMEID: (r.TXN_DATE, r.TXN_MONTH) for r in out.collect()}
    assert got["20200314"] == (dt.date(2020, 3, 14), 202003)
    assert got["20201231"] == (dt.date(2020, 12, 31), 202012)
    for bad in ("20200230", "2021-03-14", "", None, "0", "2019131", "00000101"):
        assert got[bad] == (None, None)
    assert out.count() == len(rows)


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    from cardlake.plans.feedset import FeedSet
    feeds = FeedSet(spark, odd_dir)
    once = feeds.branches
    again = clean_branches(once.withColumn("BRANCH_ZIP", F.col("BRANCH_ZIP").cast("string")))
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert feeds.transactions.count() == feeds.raw("card_txn_feed").count()
    assert feeds.customers.count() == feeds.raw("customer_feed").count()
