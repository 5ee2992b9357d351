"""Feed tables landed as Parquet: one ``<name>.parquet`` per feed in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_NAMES = ("branch_feed", "customer_feed", "card_txn_feed", "loan_responses",
              "loan_store", "email_updates", "statement_requests")


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed feed.  Parquet keeps filters and projections pushed down."""
    return spark.read.parquet(feed_path(data_dir, name))
