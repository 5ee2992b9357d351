"""The fair-lending audit on made-up applications."""

from __future__ import annotations

import pytest

from cardlake.operators.fairness import loan_fairness_audit
from cardlake.schemas import LOAN_TABLE


def test_expected_share_is_that_of_equal_applicants(spark):
    # Two kinds of applicants: rich ones, of whom 3 in 4 are approved, and poor ones, of whom 1 in 4 is.
    kinds = [("Male", "high", "Y"), ("Male", "high", "Y"), ("Male", "high", "N"), ("Female", "high", "Y"),
             ("Male", "low", "y"), ("Female", "low", "Y"), ("Female", "low", None), (None, "low", "N")]
    rows = [(str(i), gender, "Yes", "0", "Degree", None, 1, "City", income, status) for i, (gender, income, status) in enumerate(kinds)]
    found = {(r.attribute, r.value): (r.application_count, r.approval_pct, r.expected_pct) for r in loan_fairness_audit(spark.createDataFrame(rows, LOAN_TABLE)).collect()}
    assert found[("Gender", "Male")] == (4, 50.0, pytest.approx((3 * 75 + 25) / 4))
    assert found[("Gender", "Female")] == (3, pytest.approx(200 / 3), pytest.approx((75 + 2 * 25) / 3))
    assert found[("Gender", None)] == (1, 0.0, pytest.approx(25))
    assert found[("Married", "Yes")] == found[("Self_Employed", None)] == (8, 50.0, pytest.approx(50))
    assert len(found) == 5


def test_means_agree(spark, odd_dir):
    rows = loan_fairness_audit(spark.read.parquet(f"{odd_dir}/loan_store.parquet")).collect()
    for attribute in ("Gender", "Married", "Self_Employed"):
        own = [r for r in rows if r.attribute == attribute]
        assert sum(r.application_count * r.approval_pct for r in own) == pytest.approx(sum(r.application_count * r.expected_pct for r in own))
