"""Loan batches: all-or-nothing appends, validation reasons and body parsing."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.operators import loans
from cardlake.plans.loan_ingest import ingest_loans
from cardlake.schemas import LOAN_FIELDS, LOAN_TABLE


def _app(app_id, status="Y", **kw):
    row = {"Application_ID": app_id, "Gender": "Male", "Married": "Yes", "Dependents": "0",
           "Education": "Degree", "Self_Employed": "No", "Credit_History": 1, "Property_Area": "City",
           "Income": "low", "Application_Status": status}
    row.update(kw)
    return tuple(row[f] for f in LOAN_FIELDS)


def _table(spark, rows):
    path = tempfile.mkdtemp(prefix="loans-") + "/t"
    spark.createDataFrame(rows, LOAN_TABLE).write.parquet(path)
    return path


BATCH_SCHEMA = ("Application_ID string, Gender string, Married string, Dependents string, "
                "Education string, Self_Employed string, Credit_History int, "
                "Property_Area string, Income string, Application_Status string")


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA)


@pytest.mark.parametrize("bad", [
    _app(None),
    _app("A" * 21),
    _app("A2", Property_Area="x" * 21),
])
def test_bad_rows_reject_the_whole_batch(spark, bad):
    path = _table(spark, [_app("A0")])
    with pytest.raises(loans.LoanBatchRejected):
        loans.append_loans(spark, _batch(spark, [_app("A1"), bad]), path, on_conflict="skip")
    assert sorted(r.Application_ID for r in spark.read.parquet(path).collect()) == ["A0"]


def test_differing_rows_with_one_key_reject(spark):
    path = _table(spark, [])
    with pytest.raises(loans.LoanBatchRejected):
        loans.append_loans(spark, _batch(spark, [_app("A1", "Y"), _app("A1", "N")]), path, on_conflict="skip")


def test_error_and_skip_modes(spark):
    path = _table(spark, [_app("A0")])
    with pytest.raises(loans.LoanBatchRejected):
        loans.append_loans(spark, _batch(spark, [_app("A0"), _app("A1")]), path)
    with pytest.raises(loans.LoanBatchRejected):
        loans.append_loans(spark, _batch(spark, [_app("A1"), _app("A1")]), path)
    out = loans.append_loans(spark, _batch(spark, [_app("A0", "N"), _app("A1"), _app("A1")]), path,
                             on_conflict="skip")
    got = {r.Application_ID: r.Application_Status for r in out.collect()}
    assert got == {"A0": "Y", "A1": "Y"}
    again = loans.append_loans(spark, _batch(spark, [_app("A1")]), path, on_conflict="skip")
    assert again.count() == 2


def test_table_is_created_when_absent(spark):
    path = tempfile.mkdtemp(prefix="loans-") + "/new"
    out = loans.append_loans(spark, _batch(spark, [_app("A1")]), path)
    assert out.count() == 1 and out.schema == spark.read.schema(LOAN_TABLE).parquet(path).schema


def _responses(spark, bodies):
    rows = [(f"https://loans.example/page/{i}", code, body, None, None) for i, (code, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "url string, status_code int, body string, error string, "
                                       "fetched_at timestamp")


def test_bodies_explode_with_loose_fields(spark):
    # Application objects are made up for the test.
    body = json.dumps([{"Application_ID": "LP1", "Gender": "Male", "Credit_History": "1",
                        "Application_Date": "2020-02-30", "Extra": 5},
                       {"Application_ID": "LP2", "Credit_History": 1.0, "Application_Date": "2020-02-03"}])
    out = loans.explode_loans(_responses(spark, [(200, body), (200, "[]"), (404, "nope"), (None, None)]))
    got = {r.Application_ID: r for r in out.collect()}
    assert set(got) == {"LP1", "LP2"}
    assert got["LP1"].Credit_History == 1 and got["LP1"].Application_Date is None
    assert got["LP2"].Credit_History is None and got["LP2"].Gender is None
    assert str(got["LP2"].Application_Date) == "2020-02-03"


@pytest.mark.parametrize("broken", ['{"Application_ID": "LP1"}', "[{broken", "not json", "[1, 2]", "[null]",
                                    '[{"Application_ID": "LP1"}, 5]', "[[]]"])
def test_broken_body_fails_the_job(spark, broken):
    with pytest.raises(Exception):
        loans.explode_loans(_responses(spark, [(200, broken)])).collect()


def test_ingest_twice_adds_nothing(spark, odd_dir):
    from cardlake.plans.feedset import FeedSet
    f = FeedSet(spark, odd_dir)
    path = _table(spark, [])
    f.raw("loan_store").select(*[F.col(c).cast(LOAN_TABLE[c].dataType) for c in LOAN_FIELDS]) \
        .write.mode("append").parquet(path)
    reports = tempfile.mkdtemp(prefix="loan-reports-")
    first = ingest_loans(spark, f.raw("loan_responses"), path, reports)
    n = first.count()
    second = ingest_loans(spark, f.raw("loan_responses"), path, reports)
    assert second.count() == n
    assert n == first.select("Application_ID").distinct().count()
    quarantine = spark.read.parquet(f"{reports}/quarantine")
    assert quarantine.filter(~F.col("reason").isin("null_key", "too_long", "conflict", "stored")).count() == 0
    stored_before = f.raw("loan_store").select("Application_ID")
    loaded = first.select("Application_ID").subtract(stored_before)
    assert loaded.join(quarantine, "Application_ID").count() == 0
    statuses = spark.read.parquet(f"{reports}/endpoint_status")
    assert statuses.count() == f.raw("loan_responses").count()
