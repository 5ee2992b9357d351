"""Picking one row per key, and the current version of master records.

``first_per_key`` packs the ordering and the payload into one struct and
takes its ``min`` per key.  That is an ordinary hash aggregate with a
map-side partial step, so a key carrying a third of all rows is reduced on
every mapper before the shuffle; no window ever holds a whole key group.
Struct ordering compares fields left to right, ascending, NULL first, which is
exactly the tie-break the master-data rules ask for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake import params
from cardlake.operators.cleaning import CLEANED_BRANCHES_SQL, CLEANED_CUSTOMERS_SQL, CLEANED_TRANSACTIONS_SQL
from cardlake.schemas import CLEAN_TXN_COLUMNS

_LONG_MAX = 9_223_372_036_854_775_807


def newest_first(ts: Column | str) -> Column:
    """Sort key putting the latest instant first and NULL instants last."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(col), F.lit(_LONG_MAX))


def oldest_first(ts: Column | str) -> Column:
    """Sort key putting the earliest instant first and NULL instants last."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.unix_micros(col), F.lit(_LONG_MAX))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order``, then by ``tie_columns``.

    ``order`` holds ascending sort keys (use ``newest_first`` and friends for
    other directions); ``tie_columns`` default to every non-key column in
    stored order.  The output keeps ``df``'s column order.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    ties = list(tie_columns) if tie_columns is not None else payload
    rest = [c for c in payload if c not in ties]
    fields = ([o.alias(f"_o{i}") for i, o in enumerate(order)]
              + [F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)]
              + [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    packed = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    lookup = {c: f"_best._t{i}" for i, c in enumerate(ties)}
    lookup.update({c: f"_best._r{i}" for i, c in enumerate(rest)})
    return packed.select(*[F.col(c) if c in keys else F.col(lookup[c]).alias(c)
                           for c in df.columns])


def newest_per_key(df: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """The row with the latest ``ts_col`` per key (NULL oldest).

    Ties go to the smallest row by the remaining columns in stored order,
    NULL first.
    """
    ties = [c for c in df.columns if c not in keys and c != ts_col]
    return first_per_key(df, keys, [newest_first(ts_col)], ties)


def latest_transaction_versions(rows: DataFrame, *within: str) -> DataFrame:
    """Per TRANSACTION_ID: latest RECEIVED_AT, then largest value, then smallest row.

    With further columns ``within``, one row for each id and their values.
    """
    keyed = rows.filter(F.col("TRANSACTION_ID").isNotNull()).select(*CLEAN_TXN_COLUMNS, *within)
    value_desc = F.coalesce(-F.col("TRANSACTION_VALUE"), F.lit(float("inf")))
    ties = [c for c in CLEAN_TXN_COLUMNS
            if c not in ("TRANSACTION_ID", "RECEIVED_AT", "TRANSACTION_VALUE")]
    return first_per_key(keyed, ["TRANSACTION_ID", *within],
                         [newest_first("RECEIVED_AT"), value_desc], ties)


def current_customers(customers: DataFrame) -> DataFrame:
    """The current record of every non-NULL SSN of cleaned customers."""
    return newest_per_key(customers.filter(F.col("SSN").isNotNull()), ["SSN"], "LAST_UPDATED")


def current_branches(branches: DataFrame) -> DataFrame:
    """The current record of every non-NULL branch code of cleaned branches."""
    return newest_per_key(branches.filter(F.col("BRANCH_CODE").isNotNull()),
                          ["BRANCH_CODE"], "LAST_UPDATED")


def customer_details(customers: DataFrame, ssn: int | str) -> DataFrame:
    """At most one row: the current record of one SSN, all 13 columns.

    The SSN equality reaches the Parquet scan, so only row groups whose SSN
    range covers it are read.
    """
    key = int(ssn)
    return newest_per_key(customers.filter(F.col("SSN") == F.lit(key)), ["SSN"], "LAST_UPDATED")


# ------------------------------------------------------------ reference SQL

def newest_row_sql(source_sql: str, key: str, tie_columns: list[str]) -> str:
    """DuckDB: the newest row per key (NULL update time oldest), ties by columns."""
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in tie_columns)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY LAST_UPDATED DESC NULLS LAST, {ties}) AS _rn FROM ({source_sql}) "
            f"WHERE {key} IS NOT NULL) WHERE _rn = 1")


_CUSTOMER_TIES = ["FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "Credit_card_no", "FULL_STREET_ADDRESS",
                  "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL"]
_BRANCH_TIES = ["BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY", "BRANCH_STATE", "BRANCH_ZIP",
                "BRANCH_PHONE"]

CURRENT_CUSTOMERS_SQL = newest_row_sql(CLEANED_CUSTOMERS_SQL, "SSN", _CUSTOMER_TIES)
CURRENT_BRANCHES_SQL = newest_row_sql(CLEANED_BRANCHES_SQL, "BRANCH_CODE", _BRANCH_TIES)
CUSTOMER_DETAILS_SQL = f"SELECT * FROM ({CURRENT_CUSTOMERS_SQL}) WHERE SSN = {int(params.SSN)}"
LATEST_TRANSACTIONS_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY "
    "RECEIVED_AT DESC, TRANSACTION_VALUE DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_TXN_COLUMNS
                if c not in ("TRANSACTION_ID", "RECEIVED_AT", "TRANSACTION_VALUE"))
    + f") AS _rn FROM ({CLEANED_TRANSACTIONS_SQL}) WHERE TRANSACTION_ID IS NOT NULL) WHERE _rn = 1")
