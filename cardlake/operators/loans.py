"""Loan applications: from endpoint fetches to the keyed loan table.

Bodies are parsed with ``from_json`` on executors (no driver-side JSON), the
batch is validated with aggregations before anything is written, and new
applications are appended under a unique key with an anti-join against the
stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.config import reliable_checkpoint
from pyspark.sql import types as T

from cardlake.schemas import LOAN_FIELDS, LOAN_LENGTH_LIMITS, LOAN_TABLE
from cardlake.sources.tables import ensure_table

_WHOLE_INTEGER = r"\A[+-]?[0-9]+\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Every field is read as text: a JSON number or a quoted number both keep
# their text, so one quoted value cannot fail a whole body.
_APPLICATION_TEXT = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in LOAN_FIELDS + ["Application_Date"]]))


class LoanBatchRejected(ValueError):
    """A loan batch failed validation; nothing was written."""

    def __init__(self, problems: dict[str, int]):
        self.problems = {k: v for k, v in problems.items() if v}
        detail = ", ".join(f"{k}={v}" for k, v in self.problems.items())
        super().__init__(f"loan batch rejected: {detail}")


def endpoint_status(responses: DataFrame) -> DataFrame:
    """Every fetch with ``ok`` true exactly for HTTP 200 (no answer is not ok)."""
    return responses.select("url", "fetched_at", "status_code", "error",
                            F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("ok"))


def explode_loans(responses: DataFrame) -> DataFrame:
    """One row per application object of every HTTP-200 body.

    A body that is not a JSON array of objects fails the job (FAILFAST
    parsing plus an explicit array check), so a broken page is never loaded
    partially.
    """
    ok = responses.filter((F.col("status_code") == 200) & F.col("body").isNotNull())
    parsed = F.from_json("body", _APPLICATION_TEXT, {"mode": "FAILFAST"})
    not_objects = F.json_array_length("body").isNull() | F.exists(parsed, lambda e: e.isNull())
    checked = F.when(not_objects, F.raise_error(F.lit("loan endpoint body is not a JSON array of objects"))) \
        .otherwise(parsed)
    rows = ok.select("url", "fetched_at", F.inline(checked))
    history = F.col("Credit_History")
    app_date = F.col("Application_Date")
    return rows.select(
        "url", "fetched_at",
        *[F.when(history.rlike(_WHOLE_INTEGER), history.try_cast("int")).alias(name)
          if name == "Credit_History" else F.col(name) for name in LOAN_FIELDS],
        F.when(app_date.rlike(_ISO_DATE), F.try_to_date(app_date, "yyyy-MM-dd"))
        .alias("Application_Date"))


def _too_long(df: DataFrame):
    tests = [F.coalesce(F.length(name) > limit, F.lit(False)) for name, limit in LOAN_LENGTH_LIMITS.items()]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _per_key_summary(batch: DataFrame) -> DataFrame:
    """Per Application_ID (NULL is a key): rows, distinct versions, any over-long value."""
    fields = batch.select(*LOAN_FIELDS)
    return (fields.groupBy("Application_ID")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct(F.struct(*LOAN_FIELDS)).alias("_versions"),
                 F.max(_too_long(fields)).alias("_too_long")))


def _stored_keys(store: DataFrame) -> DataFrame:
    return store.select(F.col("Application_ID").alias("_stored_id")).distinct() \
        .withColumn("_stored", F.lit(True))


def validate_loans(applications: DataFrame, store: DataFrame) -> DataFrame:
    """Per (Application_ID, reason) that prevents storing: null_key, too_long, conflict, stored."""
    summary = _per_key_summary(applications)
    stored = _stored_keys(store)
    flagged = summary.join(stored, summary["Application_ID"] == stored["_stored_id"], "left")
    key = F.col("Application_ID")
    reasons = F.array_compact(F.array(
        F.when(key.isNull(), F.lit("null_key")),
        F.when(F.col("_too_long"), F.lit("too_long")),
        F.when(key.isNotNull() & (F.col("_versions") > 1), F.lit("conflict")),
        F.when(key.isNotNull() & F.col("_stored").isNotNull(), F.lit("stored"))))
    return flagged.select("Application_ID", F.explode(reasons).alias("reason"),
                          F.col("row_count").cast("bigint").alias("row_count"))


def ensure_loan_table(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty typed loan table at ``path`` unless one exists; return it."""
    return ensure_table(spark, path, LOAN_TABLE)


def batch_problems(batch: DataFrame, store: DataFrame) -> dict[str, int]:
    """Counts of every reason a batch could be rejected (one small aggregate)."""
    summary = _per_key_summary(batch)
    stored = _stored_keys(store)
    flagged = summary.join(stored, summary["Application_ID"] == stored["_stored_id"], "left")
    key = F.col("Application_ID")
    row = flagged.agg(
        F.coalesce(F.sum(F.when(key.isNull(), F.col("row_count"))), F.lit(0)).alias("null_key"),
        F.count_if(F.col("_too_long")).alias("too_long"),
        F.count_if(key.isNotNull() & (F.col("_versions") > 1)).alias("conflict"),
        F.count_if(key.isNotNull() & (F.col("row_count") > 1)).alias("repeated_key"),
        F.count_if(key.isNotNull() & F.col("_stored").isNotNull()).alias("stored")).first()
    return {k: int(row[k] or 0) for k in ("null_key", "too_long", "conflict", "repeated_key", "stored")}


def append_loans(spark: SparkSession, batch: DataFrame, table_path: str,
                 on_conflict: str = "error") -> DataFrame:
    """Append a batch of applications under a unique non-NULL key, all or nothing.

    The batch is checkpointed so validation and write see the same rows.  Any
    NULL key, over-long value or two differing rows with one key reject it;
    with ``on_conflict='error'`` a repeated or already stored key also
    rejects it, with ``'skip'`` identical repeats collapse and stored keys
    are ignored.  A rejected batch raises ``LoanBatchRejected`` and writes
    nothing.  Assumes a single writer per table.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    store = ensure_loan_table(spark, table_path)
    rows = reliable_checkpoint(batch.select(*[F.col(c).cast(LOAN_TABLE[c].dataType).alias(c)
                                              for c in LOAN_FIELDS]))
    problems = batch_problems(rows, store)
    fatal = ["null_key", "too_long", "conflict"]
    if on_conflict == "error":
        fatal += ["repeated_key", "stored"]
    if any(problems[k] for k in fatal):
        raise LoanBatchRejected({k: problems[k] for k in fatal})
    stored = store.select(F.col("Application_ID").alias("_sid"))
    new_rows = rows.distinct().join(stored, F.col("Application_ID") == F.col("_sid"), "left_anti")
    new_rows.write.mode("append").parquet(table_path)
    return spark.read.schema(LOAN_TABLE).parquet(table_path)


# Reasons that keep an application out of the table (a stored ID is only skipped).
BLOCKING_REASONS = ("null_key", "too_long", "conflict")


def loadable_applications(applications: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split applications into new loadable rows and quarantined (ID, reason) rows.

    An ID loads when it is not stored, all its rows agree and no value is
    too long.  Stored IDs are skipped silently; every other rejected ID is
    quarantined with all its reasons (a window over at most four reason rows
    per ID).
    """
    report = validate_loans(applications, store)
    blocking = F.col("reason").isin(*BLOCKING_REASONS)
    per_id = Window.partitionBy("Application_ID")
    quarantined = (report.withColumn("_blocked", F.max(blocking.cast("int")).over(per_id))
                   .filter(F.col("_blocked") == 1).drop("_blocked"))
    blocked_ids = report.filter(blocking).select(F.col("Application_ID").alias("_bad")).distinct()
    stored = store.select(F.col("Application_ID").alias("_sid"))
    rows = applications.filter(F.col("Application_ID").isNotNull()).select(*LOAN_FIELDS).distinct()
    rows = (rows.join(blocked_ids, rows["Application_ID"] == blocked_ids["_bad"], "left_anti")
            .join(stored, rows["Application_ID"] == stored["_sid"], "left_anti"))
    return rows, quarantined


def loan_attribute_profile(applications: DataFrame) -> DataFrame:
    """Per (attribute, value sent): rows and share of all exploded rows."""
    fields = [f for f in LOAN_FIELDS if f != "Application_ID"]
    pairs = ", ".join(f"'{f}', CAST({f} AS STRING)" for f in fields)
    long_form = applications.select(F.expr(f"stack({len(fields)}, {pairs}) AS (field, value)"))
    counts = long_form.groupBy("field", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # Every exploded row contributes one value to each field, so the per-field
    # sum of counts is the row total; no second pass over the bodies is needed.
    total = F.sum("row_count").over(Window.partitionBy("field"))
    return counts.select("field", "value", "row_count", (F.col("row_count") / total).alias("share"))


# ------------------------------------------------------------ reference SQL

def _json_text(field: str) -> str:
    return f"json_extract_string(e, '$.{field}')"


_TEXT_FIELDS = [f for f in LOAN_FIELDS if f != "Credit_History"]

EXPLODED_LOANS_SQL = (
    "SELECT url, fetched_at, "
    + ", ".join(
        f"CASE WHEN regexp_full_match({_json_text(f)}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({_json_text(f)} AS INTEGER) END AS {f}" if f == "Credit_History"
        else f"{_json_text(f)} AS {f}" for f in LOAN_FIELDS)
    + ", CASE WHEN regexp_full_match(" + _json_text("Application_Date") + ", '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    + "THEN CAST(try_strptime(" + _json_text("Application_Date") + ", '%Y-%m-%d') AS DATE) END "
    + "AS Application_Date FROM (SELECT url, fetched_at, unnest(json_extract(body, '$[*]')) AS e "
    + "FROM loan_responses WHERE status_code = 200 AND body IS NOT NULL)")

ENDPOINT_STATUS_SQL = ("SELECT url, fetched_at, status_code, error, coalesce(status_code = 200, false) AS ok "
                       "FROM loan_responses")

_TOO_LONG_SQL = " OR ".join(f"coalesce(length({f}) > {n}, false)" for f, n in LOAN_LENGTH_LIMITS.items())
_FIELDS_SQL = ", ".join(LOAN_FIELDS)
_KEY_SUMMARY_SQL = (
    f"WITH a AS (SELECT {_FIELDS_SQL} FROM ({EXPLODED_LOANS_SQL})), "
    f"per AS (SELECT Application_ID, count(*) AS row_count, bool_or({_TOO_LONG_SQL}) AS too_long "
    "FROM a GROUP BY Application_ID), "
    "ver AS (SELECT Application_ID, count(*) AS versions FROM (SELECT DISTINCT * FROM a) GROUP BY Application_ID), "
    "j AS (SELECT per.*, ver.versions, coalesce(per.Application_ID IN (SELECT Application_ID FROM loan_store), "
    "false) AS stored FROM per JOIN ver ON per.Application_ID IS NOT DISTINCT FROM ver.Application_ID), "
    "blocked AS (SELECT Application_ID FROM j WHERE Application_ID IS NULL OR too_long OR versions > 1) ")

VALIDATE_LOANS_SQL = (
    _KEY_SUMMARY_SQL
    + "SELECT Application_ID, 'null_key' AS reason, CAST(row_count AS BIGINT) AS row_count FROM j "
    "WHERE Application_ID IS NULL "
    "UNION ALL SELECT Application_ID, 'too_long', row_count FROM j WHERE too_long "
    "UNION ALL SELECT Application_ID, 'conflict', row_count FROM j WHERE Application_ID IS NOT NULL AND versions > 1 "
    "UNION ALL SELECT Application_ID, 'stored', row_count FROM j WHERE Application_ID IS NOT NULL AND stored")

# The batch is all or nothing: any blocking key rejects it and the table stays as stored.
APPENDED_LOANS_SKIP_SQL = (
    _KEY_SUMMARY_SQL
    + f"SELECT {_FIELDS_SQL} FROM loan_store UNION ALL SELECT DISTINCT {_FIELDS_SQL} FROM a "
    "WHERE (SELECT count(*) FROM blocked) = 0 "
    "AND Application_ID NOT IN (SELECT Application_ID FROM loan_store)")

INGESTED_LOANS_SQL = (
    _KEY_SUMMARY_SQL
    + f"SELECT {_FIELDS_SQL} FROM loan_store UNION ALL SELECT DISTINCT {_FIELDS_SQL} FROM a "
    "WHERE Application_ID IS NOT NULL "
    "AND Application_ID NOT IN (SELECT Application_ID FROM loan_store) "
    "AND Application_ID NOT IN (SELECT Application_ID FROM blocked WHERE Application_ID IS NOT NULL)")

LOAN_ATTRIBUTE_PROFILE_SQL = (
    f"WITH a AS ({EXPLODED_LOANS_SQL}), l AS ("
    + " UNION ALL ".join(f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM a"
                         for f in LOAN_FIELDS if f != "Application_ID")
    + ") SELECT field, value, CAST(count(*) AS BIGINT) AS row_count, "
    "CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM a) AS share FROM l GROUP BY field, value")
