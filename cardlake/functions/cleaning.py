"""Cleaning rules as column expressions.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.  Regular expressions use
``\\A``/``\\z`` anchors because ``$`` would also accept a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_DEFAULT = 99999

_WHOLE_INTEGER = r"\A[+-]?[0-9]+\z"
_TEN_DIGITS = r"\A[0-9]{10}\z"
_EIGHT_DIGITS = r"\A[0-9]{8}\z"
_ISO_INSTANT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_zip(value: Column | str) -> Column:
    """ZIP text read as a base-10 integer after trimming white space.

    ``'07501'`` gives 7501; NULL, empty text, ``'N/A'``, ZIP+4 and anything
    else that is not a whole integer fitting an int give 99999.
    """
    text = F.regexp_replace(_col(value).cast("string"), r"\A\s+|\s+\z", "")
    parsed = F.when(text.rlike(_WHOLE_INTEGER), text.try_cast("int"))
    return F.coalesce(parsed, F.lit(ZIP_DEFAULT))


def format_phone(value: Column | str) -> Column:
    """Exactly ten ASCII digits become ``(XXX)XXX-XXXX``; anything else passes."""
    v = _col(value)
    formatted = F.concat(F.lit("("), F.substring(v, 1, 3), F.lit(")"),
                         F.substring(v, 4, 3), F.lit("-"), F.substring(v, 7, 4))
    return F.when(v.rlike(_TEN_DIGITS), formatted).otherwise(v)


def iso_instant(value: Column | str) -> Column:
    """ISO-8601 ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with ``Z`` or ``+hh:mm``.

    The offset fixes the instant, so the result does not depend on the
    session time zone.  Other text, including local times without an offset,
    gives NULL.
    """
    v = _col(value)
    return F.when(v.rlike(_ISO_INSTANT), v.try_cast("timestamp"))


def title_words(value: Column | str) -> Column:
    """Each word between white space: first character upper case, the rest lower."""
    return F.array_join(F.transform(F.split(_col(value), r"(?<=\s)"), F.initcap), "")


def yyyymmdd_date(value: Column | str) -> Column:
    """Text of exactly eight digits forming a valid calendar date, else NULL."""
    v = _col(value)
    return F.when(v.rlike(_EIGHT_DIGITS) & (F.substring(v, 1, 4) != "0000"),
                  F.try_to_date(v, "yyyyMMdd"))


def year_month(date: Column | str) -> Column:
    """``yyyyMM`` as an int (year * 100 + month); NULL for a NULL date."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_label(date: Column | str) -> Column:
    """The calendar month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def day_end_instant(date: Column | str) -> Column:
    """The first instant of the next UTC day (exclusive end of ``date``)."""
    days = F.unix_date(_col(date)).cast("long") + 1
    return F.timestamp_seconds(days * 86_400)


# ---------------------------------------------------------------- SQL text
# The same rules as DuckDB SQL snippets.  Tests use them to build reference
# queries that restate each job in plain SQL.

def trimmed_sql(column: str) -> str:
    return f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"


def zip_sql(column: str) -> str:
    t = trimmed_sql(column)
    return (f"COALESCE(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({t} AS INTEGER) END, {ZIP_DEFAULT})")


def phone_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{10}}') THEN '(' || substr({column}, 1, 3) "
            f"|| ')' || substr({column}, 4, 3) || '-' || substr({column}, 7, 4) ELSE {column} END")


def instant_sql(column: str) -> str:
    pattern = ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
               "(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})")
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS TIMESTAMPTZ) END"


def title_sql(column: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({column}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def yyyymmdd_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') AND substr({column}, 1, 4) <> '0000' "
            f"THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) END")
