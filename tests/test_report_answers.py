"""Reports and running totals on a few hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

from cardlake.operators import reports


def _rows(df):
    return [tuple(row) for row in df.collect()]


def test_types_ignore_case_and_null_comes_last(spark):
    txns = spark.createDataFrame([(t,) for t in ("Food", "FOOD", "Retail", "retail", "Fuel", None)],
                                 "TRANSACTION_TYPE string")
    assert _rows(reports.top_transaction_types(txns, 3)) == [("FOOD", 2), ("Retail", 2), ("Fuel", 1)]


def test_states_count_every_row(spark):
    customers = spark.createDataFrame([("pa",), ("PA",), ("NY",), (None,)], "CUST_STATE string")
    assert _rows(reports.top_customer_states(customers, 2)) == [("PA", 2), ("NY", 1)]


def test_top_customers_sum_cents_and_break_ties_by_number(spark):
    txns = spark.createDataFrame([(2, 5.005), (1, 5.01), (3, None), (None, 9.0), (2, -1.0), (4, 5.01)],
                                 "CUST_SSN long, TRANSACTION_VALUE double")
    expected = [(None, 9.0), (1, 5.01), (4, 5.01), (2, 4.01), (3, None)]
    assert _rows(reports.top_customers(txns)) == expected
    assert _rows(reports.highest_spender(txns)) == expected[:1]


def test_busiest_months_prefer_the_earlier_one(spark):
    days = [dt.date(2020, 2, 1), dt.date(2020, 2, 9), dt.date(2020, 1, 5), dt.date(2020, 1, 5), dt.date(2019, 12, 1), None]
    txns = spark.createDataFrame([(day,) for day in days], "TXN_DATE date")
    assert _rows(reports.busiest_transaction_months(txns, 2)) == [("2020-01", 2), ("2020-02", 2)]


def test_an_application_counts_once_a_month(spark):
    rows = [("A", dt.date(2020, 1, 5)), ("A", dt.date(2020, 1, 9)), ("B", dt.date(2020, 2, 1)),
            ("C", dt.date(2020, 2, 2)), (None, dt.date(2020, 1, 1)), ("D", None)]
    applications = spark.createDataFrame(rows, "Application_ID string, Application_Date date")
    assert _rows(reports.busiest_loan_months(applications)) == [("2020-02", 2), ("2020-01", 1)]


def test_rates_keep_applicants_without_a_status(spark):
    rows = [("Yes", "Y"), ("Yes", "N"), ("Yes", None), ("Yes", "y"), ("No", "Y"), (None, "Y")]
    loans = spark.createDataFrame([("Female", "No", *row) for row in rows],
                                  "Gender string, Married string, Self_Employed string, Application_Status string")
    assert _rows(reports.self_employed_approval_rate(loans)) == [(4, 1, 25.0)]
    assert _rows(reports.married_male_rejection_rate(loans)) == [(0, 0, None)]
