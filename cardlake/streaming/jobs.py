"""Structured Streaming jobs over landed feed files.

Sources are file streams over a landing folder; every job keeps its offsets
and state in a checkpoint folder, so a stopped job restarts where it left off.
Stateful jobs use update mode and write each micro-batch's changed rows to a
changelog folder named after the batch id, replacing that folder if a batch
is replayed after a failure; readers take the newest row per key.  That makes
every sink idempotent without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlake.config import RECOMMENDED_CONF
from cardlake.functions.cleaning import utc_date
from cardlake.functions.money import cents
from cardlake.operators.cleaning import clean_transactions
from cardlake.operators.customers import apply_email_changes
from cardlake.operators.keys import first_per_key
from cardlake.schemas import CLEAN_TXN_COLUMNS, TXN_FEED

# Process what has landed, then stop.  A job that keeps running takes another
# trigger, such as {"processingTime": "1 minute"}.
AVAILABLE_NOW = {"availableNow": True}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def feed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType = TXN_FEED,
                max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, oldest first.

    A micro-batch takes at most so many files or about so many bytes.
    Stateful jobs commit all their state partitions in every batch, so where
    many files land, batches should be cut by bytes.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, then surface errors."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _changelog(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")
    return write


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so that it needn't fit in the executors' memory.

    A query that goes on from a checkpoint stays with the store it began with.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _start_changelog(updates: DataFrame, changes_root: str, checkpoint: str, trigger: Mapping) -> StreamingQuery:
    with _state_on_disk(updates.sparkSession):
        return (updates.writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint)
                .foreachBatch(_changelog(changes_root))
                .trigger(**trigger).start())


def latest_from_changelog(spark: SparkSession, changes_root: str, keys: Sequence[str],
                          schema: T.StructType) -> DataFrame:
    """Current rows of a changelog: per key, the row of the newest batch."""
    try:
        changes = spark.read.parquet(changes_root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    newest = first_per_key(changes, list(keys), [-F.col("batch_id")], [])
    return newest.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


# ---------------------------------------------------------------- appends

def append_transactions(stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Clean each arriving row and append it to the month-partitioned table.

    The file sink commits each batch in its metadata log under the table, and
    readers list only committed files, so a restart neither loses nor
    duplicates rows.
    """
    return (clean_transactions(stream).writeStream.format("parquet")
            .option("path", table_path).option("checkpointLocation", checkpoint)
            .partitionBy("TXN_MONTH").outputMode("append")
            .trigger(**trigger).start())


def late_arrivals(stream: DataFrame, sink_path: str, checkpoint: str, days: int = 7,
                  trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Append rows that landed more than ``days`` calendar days after their date."""
    clean = clean_transactions(stream).filter(F.col("TXN_DATE").isNotNull())
    delay = F.datediff(utc_date("RECEIVED_AT"), F.col("TXN_DATE")).cast("int")
    flagged = (clean.select("TRANSACTION_ID", "TXN_DATE", "RECEIVED_AT", delay.alias("delay_days"))
               .filter(F.col("delay_days") > days))
    return (flagged.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger).start())


def read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a file sink (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# ----------------------------------------------------------- stateful jobs

CARD_MONTH_SCHEMA = T.StructType([
    T.StructField("CUST_CC_NO", T.StringType()), T.StructField("month", T.IntegerType()),
    T.StructField("transaction_count", T.LongType()), T.StructField("total_value", T.DoubleType())])


CARD_MONTH_PARTS = T.StructType([*CARD_MONTH_SCHEMA.fields[:3], T.StructField("cents", T.DecimalType(38, 2))])


def card_month_totals(stream: DataFrame, changes_root: str, checkpoint: str,
                      trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Per-card monthly billing totals kept current as rows stream in.

    Every micro-batch is totalled on its own and stored under its batch id;
    ``read_card_month_totals`` adds the batches up.  No state is kept between
    batches, so a row counts however late it lands.
    """
    write = _changelog(changes_root)

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        parts = (clean_transactions(batch).groupBy("CUST_CC_NO", F.col("TXN_MONTH").alias("month"))
                 .agg(F.count(F.lit(1)).alias("transaction_count"),
                      F.sum(cents("TRANSACTION_VALUE")).cast("decimal(38,2)").alias("cents")))
        write(parts, batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write_totals).trigger(**trigger).start())


def read_card_month_totals(spark: SparkSession, changes_root: str) -> DataFrame:
    """Current totals of ``card_month_totals``."""
    return (read_sink(spark, changes_root, CARD_MONTH_PARTS).groupBy("CUST_CC_NO", "month")
            .agg(F.sum("transaction_count").alias("transaction_count"),
                 F.sum("cents").cast("double").alias("total_value")))


FEED_SCHEMA_ORDER = ["CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE", "TRANSACTION_TYPE",
                     "TRANSACTION_VALUE", "TRANSACTION_ID", "RECEIVED_AT"]


def first_arrivals(stream: DataFrame, changes_root: str, checkpoint: str,
                   trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the first arrival of every transaction id, dropping re-sends.

    The state holds, per id, the smallest (RECEIVED_AT, other columns) seen so
    far, so the result does not depend on how rows are split into batches.
    """
    order = [c for c in FEED_SCHEMA_ORDER if c not in ("TRANSACTION_ID", "RECEIVED_AT")]
    first = F.min(F.struct(F.col("RECEIVED_AT"), *[F.col(c) for c in order]))
    updates = (stream.filter(F.col("TRANSACTION_ID").isNotNull())
               .groupBy("TRANSACTION_ID").agg(first.alias("_first"))
               .select(*[F.col("TRANSACTION_ID") if c == "TRANSACTION_ID" else F.col(f"_first.{c}").alias(c)
                         for c in FEED_SCHEMA_ORDER]))
    return _start_changelog(updates, changes_root, checkpoint, trigger)


EMAIL_WINNER_SCHEMA = T.StructType([
    T.StructField("SSN", T.LongType()), T.StructField("change_seq", T.LongType()),
    T.StructField("CUST_EMAIL", T.StringType())])


def email_winners(stream: DataFrame, changes_root: str, checkpoint: str,
                  trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Per SSN, the change with the highest sequence number seen so far.

    A lower sequence arriving after a higher one never wins; repeats change
    nothing.
    """
    updates = (stream.filter(F.col("SSN").isNotNull()).groupBy("SSN")
               .agg(F.max(F.struct("change_seq", "CUST_EMAIL")).alias("_w"))
               .select("SSN", F.col("_w.change_seq").alias("change_seq"),
                       F.col("_w.CUST_EMAIL").alias("CUST_EMAIL")))
    return _start_changelog(updates, changes_root, checkpoint, trigger)


def email_snapshot(spark: SparkSession, customers: DataFrame, changes_root: str) -> DataFrame:
    """The customer snapshot with every streamed winning change applied."""
    winners = latest_from_changelog(spark, changes_root, ["SSN"], EMAIL_WINNER_SCHEMA)
    return apply_email_changes(customers, winners.select(F.col("SSN").alias("_ssn"),
                                                         F.col("CUST_EMAIL").alias("_email")))


BRANCH_DAY_SCHEMA = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("transaction_count", T.LongType()), T.StructField("total_value", T.DoubleType())])


def branch_daily_totals(stream: DataFrame, sink_path: str, checkpoint: str,
                        lateness: str = "2 days", trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
    """Daily totals per branch, each emitted once when the day is final.

    A day is final when the watermark (latest transaction day seen minus
    ``lateness``) passes its end; rows arriving later than that are dropped.
    Append mode writes each finished (branch, day) exactly once.  Days are those
    of ``TXN_DATE`` in any session time zone.
    """
    clean = (clean_transactions(stream).filter(F.col("TXN_DATE").isNotNull())
             .withColumn("_event", F.timestamp_seconds(F.unix_date("TXN_DATE").cast("long") * 86_400)))
    daily = (clean.withWatermark("_event", lateness)
             .groupBy(F.window("_event", "1 day"), "BRANCH_CODE")
             .agg(F.count(F.lit(1)).alias("transaction_count"),
                  F.sum(cents("TRANSACTION_VALUE")).cast("double").alias("total_value"))
             .select("BRANCH_CODE", utc_date("window.start").alias("day"),
                     "transaction_count", "total_value"))
    return (daily.writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**trigger).start())


CLEAN_TXN_SCHEMA = T.StructType(
    [f for f in TXN_FEED.fields] + [T.StructField("TXN_DATE", T.DateType()),
                                    T.StructField("TXN_MONTH", T.IntegerType())])


def read_appended_transactions(spark: SparkSession, table_path: str) -> DataFrame:
    return read_sink(spark, table_path, CLEAN_TXN_SCHEMA).select(*CLEAN_TXN_COLUMNS)
