"""Fetches with retries that go on where they were stopped."""

from __future__ import annotations

import time
from collections import Counter
from pathlib import Path

import pytest

from cardlake.sources.resumable import ANSWERS, fetch_until_final

# What a made-up server says to each page's first, second, ... request.
SAYS = {"http://a/ok": [200], "http://a/late": [503, None, 200], "http://b/gone": [404], "http://b/down": [500], "http://b/odd": [None, 401]}


def server(log: Path, deadly: str = ""):
    """Answers from ``SAYS``; every request leaves a file in ``log``.  At the ``deadly`` page the whole job dies."""
    says, folder = dict(SAYS), str(log)

    def answer(row):
        open(f"{folder}/{row.url.replace('/', '_')}-{row.attempt}-{time.time_ns()}", "w").close()
        if row.url == deadly:
            raise SystemExit("the job is stopped")
        if row.url == "http://b/down":
            raise OSError("refused")
        status = says[row.url][min(row.attempt, len(says[row.url])) - 1]
        return status, None if status is None else f"page {status}", "no answer" if status is None else None

    return answer


EXPECTED = {("http://a/ok", 1, 200), ("http://a/late", 3, 200), ("http://b/gone", 1, 404), ("http://b/down", 3, None), ("http://b/odd", 2, 401)}


def asked(log: Path) -> Counter:
    return Counter(f.name.rsplit("-", 2)[0] for f in log.iterdir())


@pytest.fixture
def log(tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    return folder


def test_failures_are_retried_until_an_answer_is_final(spark, tmp_path, log):
    urls = spark.createDataFrame([(url, 1) for url in [*SAYS, *SAYS, None]], "url string, other int")
    rows = fetch_until_final(spark, urls, f"{tmp_path}/record", server(log), first_wait=0.01).collect()
    assert {(r.url, r.attempts, r.status_code) for r in rows} == EXPECTED and len(rows) == 5
    assert {r.url: r.error for r in rows}["http://b/down"] == "OSError: refused"
    assert sum(asked(log).values()) == 10


def test_a_stopped_job_goes_on(spark, tmp_path, log):
    urls = spark.createDataFrame([(url,) for url in SAYS], "url string")
    record = f"{tmp_path}/record"
    with pytest.raises(Exception):
        fetch_until_final(spark, urls, record, server(log, "http://b/odd"), first_wait=0.01, wave=1)
    stored = {r.url for r in spark.read.schema(ANSWERS).parquet(record).collect()}
    before = asked(log)
    rows = fetch_until_final(spark, urls, record, server(log), first_wait=0.01)
    assert {(r.url, r.attempts, r.status_code) for r in rows.collect()} == EXPECTED
    again = asked(log) - before
    assert not {url.replace("/", "_") for url in stored & {"http://a/ok", "http://b/gone"}} & again.keys()
    assert fetch_until_final(spark, urls, record, server(log, "http://a/ok")).count() == 5
    assert asked(log) == before + again


def test_no_urls(spark, tmp_path):
    assert fetch_until_final(spark, spark.createDataFrame([], "url string"), f"{tmp_path}/record").collect() == []
