"""Nightly loads: one run or many, small rewrites, and what each night reports."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import diff, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from cardlake import config
from cardlake.operators.cleaning import clean_transactions
from cardlake.operators.keys import latest_transaction_versions
from cardlake.plans import nightly
from cardlake.plans.feedset import FeedSet
from cardlake.plans.nightly import NIGHTLY_REPORT_SQL, load_nights, load_report, transaction_store
from cardlake.schemas import CLEAN_TXN_COLUMNS, TXN_FEED


def landed(spark, rows):
    return clean_transactions(spark.createDataFrame(
        [("4000000000000001", "20200101", 1, 1, "Food", value, i, at and dt.datetime.fromisoformat(at)) for i, value, at in rows], TXN_FEED))


def test_report_by_hand_and_small_rewrites(spark, tmp_path):
    root, day = str(tmp_path), lambda n: dt.date(2020, 1, n)
    txns = landed(spark, [(1, 5.0, "2020-01-01T10:00:00"), (1, 5.0, "2020-01-01T11:00:00"), (2, 1.0, "2020-01-01T10:00:00"), (None, 9.0, "2020-01-01T10:00:00"),
                          (1, 5.0, "2020-01-02T10:00:00"), (3, None, "2020-01-02T10:00:00"),
                          (3, 4.0, "2020-01-03T10:00:00"), (4, 1.0, "2020-01-03T10:00:00"), (None, 1.0, "2020-01-04T00:00:00"), (None, 1.0, "2020-01-04T00:00:00")])
    assert [tuple(r) for r in load_nights(spark, root, txns, day(1)).collect()] == [(day(1), 2, 0, 0, 1)]
    load_nights(spark, root, txns, day(2))
    before = transaction_store(spark, root).manifest().parts
    load_nights(spark, root, txns, day(3))
    after = transaction_store(spark, root).manifest().parts
    assert {part for part in after if after[part] != before.get(part)} == {"2020-01-02", "2020-01-03"}
    report = {tuple(r) for r in load_nights(spark, root, txns).collect()}
    assert report == {(day(1), 2, 0, 0, 1), (day(2), 1, 0, 1, 0), (day(3), 1, 1, 0, 0), (day(4), 0, 0, 0, 2)}
    assert {tuple(r) for r in load_nights(spark, root, txns).collect()} == report
    assert {(r.TRANSACTION_ID, r.TRANSACTION_VALUE) for r in transaction_store(spark, root).read().collect()} == {(1, 5.0), (2, 1.0), (3, 4.0), (4, 1.0)}


def test_any_number_of_nights_in_a_run(spark, small_dir, tmp_path):
    txns = FeedSet(spark, small_dir).transactions
    for through in (dt.date(2020, 5, 1), dt.date(2020, 5, 2), dt.date(2022, 12, 31), None):
        report = load_nights(spark, f"{tmp_path}/many", txns, through)
    assert diff(rows_of_spark(report)[1], rows_of_duck(duck(small_dir), NIGHTLY_REPORT_SQL)[1]) == []
    table = transaction_store(spark, f"{tmp_path}/many").read().select(*CLEAN_TXN_COLUMNS)
    assert diff(rows_of_spark(table)[1], rows_of_spark(latest_transaction_versions(txns))[1]) == []
    assert report.agg(F.sum("inserted")).first()[0] == table.count()


def test_interrupted_night_changes_nothing(spark, tmp_path):
    txns = landed(spark, [(1, 5.0, "2020-01-01T10:00:00")])
    load_nights(spark, str(tmp_path), txns)
    lost = landed(spark, [(2, 5.0, "2020-01-02T10:00:00")]).withColumn("BRANCH_CODE", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        load_nights(spark, str(tmp_path), lost)
    assert transaction_store(spark, str(tmp_path)).read().count() == 1 and load_report(spark, str(tmp_path)).count() == 1


def test_first_load_stores_its_transactions_once(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(nightly, "stored", lambda df, name: kept.append(df.columns) or config.stored(df, name))
    load_nights(spark, str(tmp_path), landed(spark, [(1, 5.0, "2020-01-01T10:00:00"), (None, 5.0, "2020-01-01T10:00:00")]))
    assert sum("TRANSACTION_VALUE" in columns for columns in kept) == 1


def test_load_without_news_reads_no_stored_rows(spark, tmp_path, monkeypatch):
    txns, asked = landed(spark, [(1, 5.0, "2020-01-01T10:00:00")]), []
    report = load_nights(spark, str(tmp_path), txns).collect()
    read = nightly.PartTable.read
    monkeypatch.setattr(nightly.PartTable, "read", lambda table, parts=None: asked.append(parts) or read(table, parts))
    assert load_nights(spark, str(tmp_path), txns).collect() == report
    assert None not in asked


def test_corrections_keep_the_other_rows_of_a_day(spark, tmp_path):
    root, day = str(tmp_path), dt.date(2020, 1, 1)
    txns = landed(spark, [(1, 5.0, "2020-01-01T10:00:00"), (2, 6.0, "2020-01-01T10:00:00"), (2, 6.0, "2020-01-01T10:00:00"),
                          (1, 7.0, "2020-01-02T10:00:00"), (1, 7.0, "2020-01-03T10:00:00"), (3, 1.0, "2020-01-03T10:00:00")])
    load_nights(spark, root, txns, day)
    assert {tuple(r) for r in load_nights(spark, root, txns).collect()} == {
        (day, 2, 0, 0, 0), (dt.date(2020, 1, 2), 0, 1, 0, 0), (dt.date(2020, 1, 3), 1, 0, 1, 0)}
    rows = transaction_store(spark, root).read().select("TRANSACTION_ID", "TRANSACTION_VALUE", "FIRST_LOADED").collect()
    assert sorted(map(tuple, rows)) == [(1, 7.0, day), (2, 6.0, day), (3, 1.0, dt.date(2020, 1, 3))]


def test_rows_without_arrival_time(spark, tmp_path):
    txns = landed(spark, [(1, 5.0, None), (1, 6.0, "2020-01-01T10:00:00"), (None, 1.0, None), (None, 1.0, "2020-01-01T10:00:00")])
    report = {tuple(r) for r in load_nights(spark, f"{tmp_path}/a", txns).collect()}
    assert report == {(None, 0, 0, 0, 1), (dt.date(2020, 1, 1), 0, 1, 0, 1)}
    assert load_nights(spark, f"{tmp_path}/b", txns.filter("RECEIVED_AT is null")).collect() == []
    with pytest.raises(ValueError):
        load_nights(spark, f"{tmp_path}/c", txns.unionByName(landed(spark, [(2, 5.0, None)])))


def test_compared_values_are_shuffled_once(spark):
    nights = landed(spark, [(1, None, "2020-01-01T10:00:00"), (1, None, "2020-01-02T10:00:00")]).withColumn("_night", F.to_date("RECEIVED_AT"))
    known = spark.createDataFrame([], nightly.STORED_TXNS)
    states = nightly._classified(nights, known)
    assert "struct(" not in states._jdf.queryExecution().executedPlan().toString()
    assert [r._change for r in states.sort("_night").collect()] == ["inserted", "resent"]
