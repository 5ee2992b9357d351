"""A folder of landed feeds, with their cleaned forms as lazy DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators.cleaning import clean_branches, clean_customers, clean_transactions
from cardlake.operators.keys import current_branches, current_customers
from cardlake.operators.loans import explode_loans
from cardlake.sources.feeds import read_feed


class FeedSet:
    """Raw and cleaned views of the feeds stored under one folder.

    Nothing is read until a DataFrame is used; each property is a plan, so
    Spark prunes columns and pushes filters into the Parquet scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return clean_transactions(self.raw("card_txn_feed"))

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw("customer_feed"))

    @cached_property
    def branches(self) -> DataFrame:
        return clean_branches(self.raw("branch_feed"))

    @cached_property
    def current_customers(self) -> DataFrame:
        return current_customers(self.customers)

    @cached_property
    def current_branches(self) -> DataFrame:
        return current_branches(self.branches)

    @cached_property
    def applications(self) -> DataFrame:
        return explode_loans(self.raw("loan_responses"))
