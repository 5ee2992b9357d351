"""Fetching HTTP endpoints on executors.

The fetch is a side effect: every task retry or second action repeats it.
Callers should store the fetched table once (``fetch_endpoints(...).write``)
and run every later step on the stored copy.
"""

from __future__ import annotations

import datetime as dt
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Fetcher = Callable[[str], tuple]

FETCH_SCHEMA = "status_code int, body string, error string, fetched_at timestamp"


def http_fetcher(timeout: float = 10.0) -> Fetcher:
    """GET a URL; returns ``(status_code, body, error)``.

    ``file:`` URLs are served from the file system (200, or 404 when the file
    is missing) and ``data:`` URLs hold their own body (200), which lets
    recorded responses be replayed without a server.
    No answer (timeout, refused connection) gives a NULL status and the
    reason in ``error``.
    """
    def fetch(url: str) -> tuple:
        parsed = urllib.parse.urlparse(url)
        if parsed.scheme == "file":
            path = urllib.parse.unquote(parsed.path)
            if not os.path.exists(path):
                return 404, "not found", None
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read(), None
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return 200 if parsed.scheme == "data" else resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", "replace"), None
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"
    return fetch


def fetch_endpoints(urls: DataFrame, fetcher: Fetcher | None = None, url_col: str = "url",
                    partitions: int | None = None) -> DataFrame:
    """Fetch every URL of a table on the executors.

    Returns the input columns plus ``status_code, body, error, fetched_at``.
    ``partitions`` bounds the number of concurrent fetching tasks (and so the
    load on the endpoint).  The fetcher must be importable or self-contained
    so that executors can run it.
    """
    fetch = fetcher or http_fetcher()
    src = urls.repartition(partitions) if partitions else urls
    in_fields = src.schema.simpleString()[len("struct<"):-1]
    out_schema = f"{in_fields},{FETCH_SCHEMA}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [fetch(u) if isinstance(u, str) else (None, None, "no url") for u in batch[url_col]]
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            out = batch.copy()
            out["status_code"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["error"] = [r[2] for r in results]
            out["fetched_at"] = pd.Series([now] * len(out), dtype="datetime64[us]")
            yield out

    return src.mapInPandas(run, out_schema)
