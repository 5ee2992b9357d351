"""Cleaning rules against a plain-Python statement of each rule, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlake.functions.cleaning import clean_zip, format_phone, yyyymmdd_date


def zip_rule(text):
    if text is None:
        return 99999
    t = text.strip(" \t\n\x0b\f\r")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return 99999
    v = int(t)
    return v if -2**31 <= v < 2**31 else 99999


def phone_rule(text):
    if text is not None and re.fullmatch(r"[0-9]{10}", text) and "\n" not in text:
        return f"({text[:3]}){text[3:6]}-{text[6:]}"
    return text


def date_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text) or "\n" in text or text[:4] == "0000":
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=0, max_size=12)
noisy = st.text(alphabet="0123456789 -+Na/\n\tO", min_size=0, max_size=12)
values = st.lists(st.one_of(st.none(), digits, noisy), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = df.select("v", clean_zip("v").alias("z"), format_phone("v").alias("p"),
                    yyyymmdd_date("v").alias("d")).collect()
    for row in out:
        assert row.z == zip_rule(row.v), row.v
        assert row.p == phone_rule(row.v), row.v
        assert row.d == date_rule(row.v), row.v


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)), min_size=1, max_size=40))
def test_valid_dates_round_trip(spark, days):
    df = spark.createDataFrame([(d.strftime("%Y%m%d"),) for d in days], "v string")
    got = [r.d for r in df.select(yyyymmdd_date("v").alias("d")).collect()]
    assert got == days
    assert F is not None
