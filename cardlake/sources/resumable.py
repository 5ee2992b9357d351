"""Fetching many URLs with retries, from a stored record that survives interruptions."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.config import stored
from cardlake.sources.http import http_fetcher
from cardlake.sources.tables import ensure_table

ANSWERS = T.StructType([T.StructField("url", T.StringType()), T.StructField("attempt", T.IntegerType()), T.StructField("status_code", T.IntegerType()),
                        T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])
ROWS_AT_ONCE = 64

Request = Callable[[Any], tuple]


def _get(timeout: float) -> Request:
    fetch = http_fetcher(timeout)
    return lambda row: fetch(row.url)


def _ask(requests: DataFrame, request: Request, per_host: int) -> DataFrame:
    """The answer to each row of ``requests``.

    A host's URLs are dealt into ``per_host`` groups, each of which one task
    works through, so that no more requests than that reach the host at a time.
    """
    placed = requests.withColumn("_host", F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    hosts = placed.select("_host").distinct().count()

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                try:
                    answer = request(row)
                except Exception as problem:
                    answer = None, None, f"{type(problem).__name__}: {problem}"
                found.append((row.url, row.attempt, *answer))
                if len(found) == ROWS_AT_ONCE:
                    yield _frame(found)
                    found = []
            yield _frame(found)

    def _frame(found: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(found, columns=["url", "attempt", "status_code", "body", "error"])
        return frame.astype({"attempt": "Int32", "status_code": "Int32"})

    slot = F.pmod(F.xxhash64("url"), F.lit(per_host))
    return placed.repartition(min(2 * hosts * per_host, 10_000), "_host", slot).drop("_host").mapInPandas(ask, ANSWERS)


def fetch_until_final(spark: SparkSession, urls: DataFrame, record: str, request: Request | None = None, max_attempts: int = 3,
                      first_wait: float = 1.0, per_host: int = 4, wave: int = 100_000) -> DataFrame:
    """``(url, attempts, status_code, body, error)``: the last answer of every distinct URL.

    An answer is final unless there was none (no status) or the server failed
    (500 or more).  Other URLs are asked again, up to ``max_attempts`` times, with
    a pause of ``first_wait`` seconds before the second attempt that doubles
    before each further one.  A URL that fails never stops the others.

    All answers are kept in the Parquet table ``record``, which is created if it
    doesn't exist.  A job that was stopped goes on from there: it asks only for
    what isn't final yet.  Requests go out in waves of about ``wave`` URLs, each
    stored at its end, so a stopped job loses the answers of one wave at most.

    ``request`` gets a row of ``urls`` with ``attempt`` added, for URLs that need
    more than a plain GET, and returns status, body and error.  Of several rows
    with the same URL, any one is used.  One job at a time may use a record.
    """
    answers = ensure_table(spark, record, ANSWERS)
    targets = stored(urls.filter(F.col("url").isNotNull()).dropDuplicates(["url"]), "fetch")
    while True:
        answers = spark.read.schema(ANSWERS).parquet(record)
        final = F.coalesce(F.col("status_code") < 500, F.lit(False))
        asked = answers.groupBy(F.col("url").alias("_url")).agg(F.count(F.lit(1)).cast("int").alias("_asked"), F.max(final).alias("_final"))
        left = targets.join(asked, F.col("url") == F.col("_url"), "left").filter(
            "_url is null or (not _final and _asked < %d)" % max_attempts).withColumn("attempt", F.coalesce("_asked", F.lit(0)) + 1)
        left = stored(left.drop("_url", "_asked", "_final"), "fetch")
        first = left.groupBy("attempt").count().orderBy("attempt").first()
        if first is None:
            break
        if first["attempt"] > 1:
            time.sleep(first_wait * 2 ** (first["attempt"] - 2))
        waves = -(-first["count"] // wave)
        for i in range(waves):
            part = left.filter((F.col("attempt") == first["attempt"]) & (F.pmod(F.xxhash64(F.lit(waves), "url"), F.lit(waves)) == i))
            _ask(part, request or _get(10.0), per_host).write.mode("append").parquet(record)
    last = answers.groupBy(F.col("url").alias("_url")).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max_by(F.struct("status_code", "body", "error"), "attempt").alias("_last"))
    return targets.join(last, F.col("url") == F.col("_url")).select("url", "attempts", "_last.*")


# ------------------------------------------------------------ reference SQL

# Each URL answers with its recorded responses in order, and then with the last one again.
REPLAYED_FETCH_SQL = (
    "WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, status_code NULLS FIRST, body NULLS FIRST, "
    "error NULLS FIRST) AS n FROM loan_responses), "
    "a AS (SELECT url, coalesce(min(n) FILTER (WHERE n <= 3 AND status_code < 500), 3) AS attempts, max(n) AS n_rows FROM r GROUP BY 1) "
    "SELECT r.url, CAST(attempts AS INTEGER) AS attempts, status_code, body, error FROM a JOIN r ON a.url = r.url AND r.n = least(attempts, n_rows)")
