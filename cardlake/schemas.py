"""Schemas of the raw feeds and of the stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- raw feeds
# Feeds land as Parquet with every field as sent: text stays text, keys are
# 64-bit integers.

BRANCH_FEED = T.StructType([
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("BRANCH_NAME", T.StringType()),
    T.StructField("BRANCH_STREET", T.StringType()),
    T.StructField("BRANCH_CITY", T.StringType()),
    T.StructField("BRANCH_STATE", T.StringType()),
    T.StructField("BRANCH_ZIP", T.StringType()),
    T.StructField("BRANCH_PHONE", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

CUSTOMER_FEED = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.StringType()),
    T.StructField("CUST_PHONE", T.StringType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.StringType()),
])

TXN_FEED = T.StructType([
    T.StructField("CUST_CC_NO", T.StringType()),
    T.StructField("TIMEID", T.StringType()),
    T.StructField("CUST_SSN", T.LongType()),
    T.StructField("BRANCH_CODE", T.LongType()),
    T.StructField("TRANSACTION_TYPE", T.StringType()),
    T.StructField("TRANSACTION_VALUE", T.DoubleType()),
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("RECEIVED_AT", T.TimestampType()),
])

LOAN_RESPONSES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

EMAIL_UPDATES = T.StructType([
    T.StructField("SSN", T.LongType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("change_seq", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

# Customer JSON as the original load job declares it: ZIP is an integer and
# the update time a timestamp, so values that do not fit become NULL.
CUSTOMER_JSON_DECLARED = T.StructType([
    T.StructField("SSN", T.IntegerType()),
    T.StructField("FIRST_NAME", T.StringType()),
    T.StructField("MIDDLE_NAME", T.StringType()),
    T.StructField("LAST_NAME", T.StringType()),
    T.StructField("CREDIT_CARD_NO", T.StringType()),
    T.StructField("STREET_NAME", T.StringType()),
    T.StructField("APT_NO", T.StringType()),
    T.StructField("CUST_CITY", T.StringType()),
    T.StructField("CUST_STATE", T.StringType()),
    T.StructField("CUST_COUNTRY", T.StringType()),
    T.StructField("CUST_ZIP", T.IntegerType()),
    T.StructField("CUST_PHONE", T.StringType()),
    T.StructField("CUST_EMAIL", T.StringType()),
    T.StructField("LAST_UPDATED", T.TimestampType()),
])

# ------------------------------------------------------------ stored tables

FEED_TXN_COLUMNS = ["CUST_CC_NO", "TIMEID", "CUST_SSN", "BRANCH_CODE",
                    "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TRANSACTION_ID"]
CLEAN_TXN_COLUMNS = FEED_TXN_COLUMNS + ["RECEIVED_AT", "TXN_DATE", "TXN_MONTH"]

CLEAN_BRANCH_COLUMNS = ["BRANCH_CODE", "BRANCH_NAME", "BRANCH_STREET", "BRANCH_CITY",
                        "BRANCH_STATE", "BRANCH_ZIP", "BRANCH_PHONE", "LAST_UPDATED"]

CLEAN_CUSTOMER_COLUMNS = ["SSN", "FIRST_NAME", "MIDDLE_NAME", "LAST_NAME", "Credit_card_no",
                          "FULL_STREET_ADDRESS", "CUST_CITY", "CUST_STATE", "CUST_COUNTRY",
                          "CUST_ZIP", "CUST_PHONE", "CUST_EMAIL", "LAST_UPDATED"]

LOAN_FIELDS = ["Application_ID", "Gender", "Married", "Dependents", "Education",
               "Self_Employed", "Credit_History", "Property_Area", "Income",
               "Application_Status"]

LOAN_TABLE = T.StructType([
    T.StructField("Application_ID", T.StringType(), nullable=False),
    T.StructField("Gender", T.StringType()),
    T.StructField("Married", T.StringType()),
    T.StructField("Dependents", T.StringType()),
    T.StructField("Education", T.StringType()),
    T.StructField("Self_Employed", T.StringType()),
    T.StructField("Credit_History", T.IntegerType()),
    T.StructField("Property_Area", T.StringType()),
    T.StructField("Income", T.StringType()),
    T.StructField("Application_Status", T.StringType()),
])

# Column length limits of the stored loan table, in characters (its DDL).
LOAN_LENGTH_LIMITS = {
    "Application_ID": 20,
    "Gender": 10,
    "Married": 10,
    "Dependents": 10,
    "Education": 20,
    "Self_Employed": 10,
    "Property_Area": 20,
    "Income": 20,
    "Application_Status": 10,
}

# The eight transaction categories of the card system, in the order reports
# lay them out.
TRANSACTION_TYPES = ["Retail", "Food", "Fuel", "Travel", "Utilities",
                     "Health", "Education", "Entertainment"]
