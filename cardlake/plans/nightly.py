"""The nightly load: each day's landed transactions merged into the stored table."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.config import stored
from cardlake.functions.cleaning import utc_date
from cardlake.operators.cleaning import CLEANED_TRANSACTIONS_SQL
from cardlake.operators.joins import join_stored
from cardlake.operators.keys import latest_transaction_versions
from cardlake.schemas import CLEAN_TXN_COLUMNS, TXN_FEED
from cardlake.sources.part_tables import PartTable

STORED_TXNS = T.StructType([*TXN_FEED.fields, T.StructField("TXN_DATE", T.DateType()), T.StructField("TXN_MONTH", T.IntegerType()),
                            T.StructField("FIRST_LOADED", T.DateType())])
REPORT = T.StructType([T.StructField("load_date", T.DateType()),
                       *[T.StructField(c, T.LongType()) for c in ("inserted", "corrected", "resent", "rejected")]])
COMPARED = [c for c in CLEAN_TXN_COLUMNS if c not in ("TRANSACTION_ID", "RECEIVED_AT")]


def transaction_store(spark: SparkSession, root: str) -> PartTable:
    """Stored transactions, one row for each id, in a part for each day on which ids were first loaded."""
    return PartTable(spark, f"{root.rstrip('/')}/transactions", STORED_TXNS)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """What every night added or corrected."""
    folders = transaction_store(spark, root).manifest().info.get("reports", [])
    return spark.read.schema(REPORT).parquet(*folders) if folders else spark.createDataFrame([], REPORT)


def _classified(nights: DataFrame, known: DataFrame) -> DataFrame:
    """Each id's state after every night, how it differs from the one before, and the id's part."""
    states = nights.withColumn("FIRST_LOADED", F.lit(None).cast("date")).unionByName(known.withColumn("_night", F.lit(None).cast("date")))
    own = Window.partitionBy("TRANSACTION_ID")
    in_time = own.orderBy("_night")
    same = reduce(and_, [F.lag(c).over(in_time).eqNullSafe(F.col(c)) for c in COMPARED])
    change = F.when(F.lag("TRANSACTION_ID").over(in_time).isNull(), "inserted").when(same, "resent").otherwise("corrected")
    return states.select(*CLEAN_TXN_COLUMNS, "_night", change.alias("_change"), F.lead("TRANSACTION_ID").over(in_time).isNull().alias("_last"),
                         F.min(F.coalesce("FIRST_LOADED", "_night")).over(own).alias("FIRST_LOADED"))


def load_nights(spark: SparkSession, root: str, txns: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Merge all nights up to ``through`` that are not loaded yet, and return the report of all nights.

    A night's batch is what landed on one UTC date.  The table keeps the newest
    version of each id, whatever the number of nights in one run.  A run rewrites
    only the parts that hold ids of its batches: new ids get parts of their own,
    and a transaction that was sent again changes the part of the day on which it
    was first loaded.  Table and report appear together; a run that is
    interrupted leaves both as they were.  Loading a night again changes nothing.
    """
    table = transaction_store(spark, root)
    _, parts, info = table.manifest()
    rows = txns.select(*CLEAN_TXN_COLUMNS)
    if "loaded_through" in info:
        rows = rows.filter(F.col("RECEIVED_AT") >= _midnight_after(dt.date.fromisoformat(info["loaded_through"])))
    if through is not None:
        rows = rows.filter(F.col("RECEIVED_AT") < _midnight_after(through))
    rows = rows.withColumn("_night", utc_date("RECEIVED_AT"))
    nights, known = latest_transaction_versions(rows, "_night"), table.read([])
    if parts:  # a first load has nothing to look up, so it uses the batch only once
        nights = stored(nights, "nightly")
        if not nights.isEmpty():
            known = table.read().join(nights.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_semi")
    states = stored(_classified(nights, known), "nightly")

    changes = states.filter("_night is not null").groupBy("_night", "FIRST_LOADED").agg(
        *[F.count_if(F.col("_change") == kind).alias(kind) for kind in ("inserted", "corrected", "resent")])
    rejected = rows.filter(F.col("TRANSACTION_ID").isNull()).groupBy("_night").agg(F.count(F.lit(1)).alias("rejected"))
    counts = stored(changes.unionByName(rejected, allowMissingColumns=True), "nightly")
    newest = counts.agg(F.max("_night")).first()[0]
    if newest is None:
        return load_report(spark, root)
    report = counts.groupBy(F.col("_night").alias("load_date")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in REPORT.fieldNames()[1:]])
    folder = f"{root.rstrip('/')}/report-{uuid.uuid4().hex}"
    report.write.parquet(folder)

    latest = states.filter("_last")
    changed = [str(r[0]) for r in counts.filter("FIRST_LOADED is not null").select("FIRST_LOADED").distinct().collect()]
    replaced = states.filter("_night is null").select("TRANSACTION_ID")
    others = table.read(changed).join(replaced, "TRANSACTION_ID", "left_anti")
    table.replace(others.unionByName(latest.select(*STORED_TXNS.fieldNames())), F.col("FIRST_LOADED"), changed,
                  {"loaded_through": str(max(newest, through or newest)), "reports": [*info.get("reports", []), folder]})
    return load_report(spark, root)


def _midnight_after(day: dt.date):
    return F.timestamp_seconds(F.lit((day - dt.date(1969, 12, 31)).days * 86_400))


# ------------------------------------------------------------ reference SQL

NIGHTLY_REPORT_SQL = (
    f"WITH t AS (SELECT *, CAST(timezone('UTC', RECEIVED_AT) AS DATE) AS night FROM ({CLEANED_TRANSACTIONS_SQL})), "
    "s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TRANSACTION_ID, night ORDER BY RECEIVED_AT DESC, "
    "TRANSACTION_VALUE DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in COMPARED if c != "TRANSACTION_VALUE")
    + ") AS rn FROM t WHERE TRANSACTION_ID IS NOT NULL) WHERE rn = 1), "
    f"l AS (SELECT night, lag(night) OVER w AS earlier, row({', '.join(COMPARED)}) IS DISTINCT FROM lag(row({', '.join(COMPARED)})) OVER w AS differs "
    "FROM s WINDOW w AS (PARTITION BY TRANSACTION_ID ORDER BY night)), "
    "c AS (SELECT night, count(*) FILTER (WHERE earlier IS NULL) AS inserted, count(*) FILTER (WHERE earlier IS NOT NULL AND differs) AS corrected, "
    "count(*) FILTER (WHERE earlier IS NOT NULL AND NOT differs) AS resent FROM l GROUP BY 1), "
    "r AS (SELECT night, count(*) FILTER (WHERE TRANSACTION_ID IS NULL) AS rejected FROM t GROUP BY 1) "
    "SELECT night AS load_date, coalesce(inserted, 0) AS inserted, coalesce(corrected, 0) AS corrected, coalesce(resent, 0) AS resent, rejected "
    "FROM r LEFT JOIN c USING (night)")
