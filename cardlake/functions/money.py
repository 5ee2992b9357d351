"""Exact money arithmetic.

Card amounts arrive as doubles.  Summing doubles makes totals depend on the
order rows are added, so on a cluster the same query could give different
cents from run to run.  Every amount is therefore rounded half-up to cents as
a ``decimal(38,2)`` (the rounding uses the shortest decimal text of the
double, i.e. the value as it was sent), summed exactly, and turned back into a
double only at the end.  Decimal sums stay on 64-bit arithmetic while totals
fit in 18 digits, so the exact path costs little over a double sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTS = T.DecimalType(38, 2)


def cents(value: Column | str) -> Column:
    """The amount rounded half-up to whole cents, as an exact decimal."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast(CENTS)


def cent_sum(value: Column | str) -> Column:
    """Exact cent sum of the non-NULL amounts; NULL when there are none."""
    return F.sum(cents(value)).cast("double")


def cent_sum_or_zero(value: Column | str) -> Column:
    """Exact cent sum of the non-NULL amounts; 0.0 when there are none."""
    return F.coalesce(cent_sum(value), F.lit(0.0))


def cents_sql(column: str) -> str:
    """DuckDB SQL for ``cents``: half-up rounding of the value's decimal text."""
    return f"CAST(CAST({column} AS VARCHAR) AS DECIMAL(38,2))"


def cent_sum_sql(column: str) -> str:
    return f"CAST(sum({cents_sql(column)}) AS DOUBLE)"
