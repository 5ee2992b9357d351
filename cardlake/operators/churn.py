"""Which customers are about to stop using their cards.

A customer is described by coarse steps of recency and use, so that any number
of customers comes down to a small table of cells with counts.  The model is
fitted to that table: its cost does not grow with the data, and equal data give
equal scores, however Spark splits them.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_DAYS = 90
STEPS = ("recency", "rate", "year")


def _as_seen(cutoff: dt.date, first_day: dt.date) -> Column:
    """A customer's steps on ``cutoff`` from earlier days only, and whether the next 90 days were without use."""
    day = F.col("TXN_DATE")
    known, coming = day <= F.lit(cutoff), (day > F.lit(cutoff)) & (day <= F.lit(cutoff + dt.timedelta(WINDOW_DAYS)))
    years = max((cutoff - first_day).days, 1) / 365
    steps = lambda value, width: F.floor(width * F.log2(value)).cast("int")
    return F.struct(steps(1 + F.datediff(F.lit(cutoff), F.max(F.when(known, day))), 2).alias("recency"),
                    steps(F.count_if(known) / years, 3).alias("rate"),
                    steps(1 + F.count_if(known & (day > F.lit(cutoff - dt.timedelta(365)))), 2).alias("year"),
                    (F.count_if(coming) == 0).alias("churned"))


def _terms(recency, rate, year) -> list:
    """The model's terms; works on columns and on arrays."""
    r, q, y = recency / 10.0, rate / 10.0, year / 10.0
    return [r, q, y, r * q, q * q, r * r, y * q]


def fit_cells(steps: np.ndarray, counts: np.ndarray, churned: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression on counted cells by Newton's method; with a little ridge, it also has a solution for one class."""
    x = np.column_stack([np.ones(len(steps)), *_terms(*steps.T.astype(float))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (churned - counts * p) - ridge * weights
        change = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-10:
            break
    return weights


def customer_churn(txns: DataFrame, as_of: dt.date | None = None, past_windows: int = 4) -> DataFrame:
    """``(CUST_SSN, p_churn, churned)`` for every customer with a transaction on or before ``as_of``.

    ``p_churn`` is the estimated chance of no transaction in the 90 days after
    ``as_of``; ``churned`` says what happened, and is NULL if those days are not
    over.  Default is 90 days before the last transaction.

    The model learns from the same customers as they looked ``past_windows`` times
    90 days ago and later, each time with what they did in the following 90
    days.  Nothing after ``as_of`` enters a score.  Without any earlier window
    all scores are 0.5.
    """
    rows = txns.filter(F.col("CUST_SSN").isNotNull() & F.col("TXN_DATE").isNotNull()).select("CUST_SSN", "TXN_DATE")
    first_day, last_day = rows.agg(F.min("TXN_DATE"), F.max("TXN_DATE")).first()
    if last_day is None:
        return rows.select("CUST_SSN", F.lit(0.5).alias("p_churn"), F.lit(None).cast("boolean").alias("churned"))
    as_of = as_of or last_day - dt.timedelta(WINDOW_DAYS)
    cutoffs = [as_of - dt.timedelta(WINDOW_DAYS * back) for back in range(past_windows + 1)]
    seen = rows.groupBy("CUST_SSN").agg(*[_as_seen(cutoff, first_day).alias(f"_{i}") for i, cutoff in enumerate(cutoffs)])

    past = seen.select(F.explode(F.array(*[f"_{i}" for i in range(1, len(cutoffs))])).alias("s")).filter("s.recency is not null")
    cells = np.array([tuple(r) for r in past.groupBy(*[f"s.{c}" for c in STEPS])
                      .agg(F.count(F.lit(1)).alias("n"), F.count_if("s.churned").alias("churned")).orderBy(*STEPS).collect()], float)
    weights = fit_cells(cells[:, :3], cells[:, 3], cells[:, 4]).tolist() if len(cells) else [0.0] * 8

    now = seen.select("CUST_SSN", "_0.*").filter("recency is not null")
    score = sum((w * term for w, term in zip(weights[1:], _terms(*map(F.col, STEPS)))), F.lit(weights[0]))
    over = last_day >= as_of + dt.timedelta(WINDOW_DAYS)
    return now.select("CUST_SSN", (1 / (1 + F.exp(-score))).alias("p_churn"), F.when(F.lit(over), F.col("churned")).alias("churned"))
