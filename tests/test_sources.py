"""Sources: JSON round trips, JDBC round trips and endpoint fetching."""

from __future__ import annotations

import base64
import os
import tempfile
import uuid

import pytest
from cardlake.sources.http import fetch_endpoints, http_fetcher


def test_fetch_reports_status_per_url(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    with open(os.path.join(folder, "p1.json"), "w", encoding="utf-8") as fh:
        fh.write("[]")
    urls = spark.createDataFrame([(f"file://{folder}/p1.json",), (f"file://{folder}/missing.json",),
                                  ("http://127.0.0.1:9/loans",)], "url string")
    out = {r.url: r for r in fetch_endpoints(urls, http_fetcher(timeout=2.0), partitions=2).collect()}
    assert out[f"file://{folder}/p1.json"].status_code == 200
    assert out[f"file://{folder}/p1.json"].body == "[]"
    assert out[f"file://{folder}/missing.json"].status_code == 404
    unreachable = out["http://127.0.0.1:9/loans"]
    assert unreachable.status_code is None and unreachable.error


def test_long_bodies_arrive_whole():
    body = "0123456789" * (7 << 20)
    url = "data:text/plain;base64," + base64.b64encode(body.encode()).decode()
    assert http_fetcher()(url) == (200, body, None)
