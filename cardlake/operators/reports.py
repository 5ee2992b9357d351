"""Top-k reports and cohort rates (the tables behind the system's bar charts).

Top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every partition keeps its own k best rows and only
those reach the final merge, so no global sort of the groups is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import month_label
from cardlake.functions.money import cent_sum, cent_sum_sql
from cardlake.operators.cleaning import CLEANED_CUSTOMERS_SQL, CLEANED_TRANSACTIONS_SQL
from cardlake.operators.loans import EXPLODED_LOANS_SQL


def top_k(groups: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The ``k`` groups with the highest measure; ties by key ascending, NULL last."""
    if int(k) < 0:
        raise ValueError("k must not be negative")
    return groups.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(int(k))


def _case_folded_counts(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Rows grouped by a text column ignoring case; shows the smallest spelling."""
    return (df.groupBy(F.lower(column).alias("_folded"))
            .agg(F.min(column).alias(column), F.count(F.lit(1)).alias(count_name))
            .select(column, count_name))


def top_transaction_types(txns: DataFrame, k: int = 1) -> DataFrame:
    """Most frequent transaction types, case variants counted together."""
    counts = _case_folded_counts(txns, "TRANSACTION_TYPE", "transaction_count")
    return top_k(counts, "transaction_count", "TRANSACTION_TYPE", k)


def top_customer_states(customers: DataFrame, k: int = 1) -> DataFrame:
    """States with the most customer rows (versions and repeats each count)."""
    counts = _case_folded_counts(customers, "CUST_STATE", "customer_count")
    return top_k(counts, "customer_count", "CUST_STATE", k)


def customer_spend(txns: DataFrame) -> DataFrame:
    """Exact cent total per ``CUST_SSN`` (NULL SSN is a group)."""
    return txns.groupBy("CUST_SSN").agg(cent_sum("TRANSACTION_VALUE").alias("total_transaction_amount"))


def top_customers(txns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest spenders; NULL totals last, ties by SSN ascending."""
    return top_k(customer_spend(txns), "total_transaction_amount", "CUST_SSN", k)


def highest_spender(txns: DataFrame) -> DataFrame:
    """The single largest spender (the first row of ``top_customers``)."""
    return top_customers(txns, 1)


def busiest_months(df: DataFrame, date_col: str, k: int = 3, count_name: str = "row_count") -> DataFrame:
    """Calendar months (``yyyy-MM``) with the most rows; the earlier month wins ties."""
    counts = (df.filter(F.col(date_col).isNotNull())
              .groupBy(month_label(date_col).alias("month"))
              .agg(F.count(F.lit(1)).alias(count_name)))
    return top_k(counts, count_name, "month", k)


def busiest_transaction_months(txns: DataFrame, k: int = 3) -> DataFrame:
    return busiest_months(txns, "TXN_DATE", k)


def busiest_loan_months(applications: DataFrame, k: int = 3) -> DataFrame:
    """Months by distinct (application, month) pairs, so re-sent objects count once."""
    pairs = (applications
             .filter(F.col("Application_ID").isNotNull() & F.col("Application_Date").isNotNull())
             .select("Application_ID", month_label("Application_Date").alias("_m"))
             .distinct())
    counts = pairs.groupBy(F.col("_m").alias("month")).agg(F.count(F.lit(1)).alias("row_count"))
    return top_k(counts, "row_count", "month", k)


def cohort_rate(df: DataFrame, cohort: Column, outcome: Column) -> DataFrame:
    """``(cohort_count, outcome_count, percentage)``; one row, NULL % when empty.

    The denominator is every cohort row, including rows whose outcome column
    is NULL; an average of a nullable boolean would silently drop those.
    """
    rows = df.filter(cohort)
    cohort_count = F.count(F.lit(1))
    outcome_count = F.count_if(F.coalesce(outcome, F.lit(False)))
    return rows.agg(cohort_count.alias("cohort_count"),
                    outcome_count.alias("outcome_count")) \
        .select("cohort_count", "outcome_count",
                F.try_divide(F.col("outcome_count") * F.lit(100.0), F.col("cohort_count"))
                .alias("percentage"))


def self_employed_approval_rate(loans: DataFrame) -> DataFrame:
    """Approved (status exactly ``Y``) among applicants with ``Self_Employed = 'Yes'``."""
    return cohort_rate(loans, F.col("Self_Employed") == "Yes", F.col("Application_Status") == "Y")


def married_male_rejection_rate(loans: DataFrame) -> DataFrame:
    """Rejected (status exactly ``N``) among married male applicants."""
    return cohort_rate(loans, (F.col("Gender") == "Male") & (F.col("Married") == "Yes"),
                       F.col("Application_Status") == "N")


def loan_approval_by_segment(loans: DataFrame) -> DataFrame:
    """Approval rates over the cube of four applicant attributes.

    ``grouping()`` tells a subtotal (attribute outside the set) from a real
    NULL value.
    """
    dims = ["Gender", "Married", "Self_Employed", "Property_Area"]
    flags = ["gender_total", "married_total", "self_employed_total", "property_area_total"]
    cubed = loans.cube(*dims).agg(
        *[F.grouping(d).cast("boolean").alias(f) for d, f in zip(dims, flags)],
        F.count(F.lit(1)).alias("application_count"),
        F.count_if(F.coalesce(F.col("Application_Status") == "Y", F.lit(False))).alias("approved_count"))
    return cubed.select(*dims, *flags, "application_count", "approved_count",
                        (F.col("approved_count") * F.lit(100.0) / F.col("application_count"))
                        .alias("approval_pct"))


# ------------------------------------------------------------ reference SQL

_CT = f"({CLEANED_TRANSACTIONS_SQL})"
_CC = f"({CLEANED_CUSTOMERS_SQL})"

TOP_TRANSACTION_TYPES_SQL = (
    "SELECT min(TRANSACTION_TYPE) AS TRANSACTION_TYPE, CAST(count(*) AS BIGINT) AS transaction_count "
    f"FROM {_CT} GROUP BY lower(TRANSACTION_TYPE) "
    "ORDER BY transaction_count DESC, TRANSACTION_TYPE ASC NULLS LAST LIMIT 1")

TOP_CUSTOMER_STATES_SQL = (
    "SELECT min(CUST_STATE) AS CUST_STATE, CAST(count(*) AS BIGINT) AS customer_count "
    f"FROM {_CC} GROUP BY lower(CUST_STATE) "
    "ORDER BY customer_count DESC, CUST_STATE ASC NULLS LAST LIMIT 1")

_SPEND_SQL = (f"SELECT CUST_SSN, {cent_sum_sql('TRANSACTION_VALUE')} AS total_transaction_amount "
              f"FROM {_CT} GROUP BY CUST_SSN "
              "ORDER BY total_transaction_amount DESC NULLS LAST, CUST_SSN ASC NULLS LAST")
TOP_CUSTOMERS_SQL = _SPEND_SQL + " LIMIT 10"
HIGHEST_SPENDER_SQL = _SPEND_SQL + " LIMIT 1"

BUSIEST_TRANSACTION_MONTHS_SQL = (
    "SELECT strftime(TXN_DATE, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS row_count "
    f"FROM {_CT} WHERE TXN_DATE IS NOT NULL GROUP BY 1 ORDER BY row_count DESC, month ASC LIMIT 3")

BUSIEST_LOAN_MONTHS_SQL = (
    "SELECT month, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT Application_ID, "
    f"strftime(Application_Date, '%Y-%m') AS month FROM ({EXPLODED_LOANS_SQL}) "
    "WHERE Application_ID IS NOT NULL AND Application_Date IS NOT NULL) "
    "GROUP BY month ORDER BY row_count DESC, month ASC LIMIT 3")

SELF_EMPLOYED_APPROVAL_RATE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS cohort_count, "
    "CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS BIGINT) AS outcome_count, "
    "CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS DOUBLE) "
    "* 100.0 / count(*) END AS percentage FROM loan_store WHERE Self_Employed = 'Yes'")

MARRIED_MALE_REJECTION_RATE_SQL = (
    "SELECT CAST(count(*) AS BIGINT) AS cohort_count, "
    "CAST(count(*) FILTER (WHERE Application_Status = 'N') AS BIGINT) AS outcome_count, "
    "CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE Application_Status = 'N') AS DOUBLE) "
    "* 100.0 / count(*) END AS percentage FROM loan_store WHERE Gender = 'Male' AND Married = 'Yes'")

LOAN_APPROVAL_BY_SEGMENT_SQL = (
    "SELECT Gender, Married, Self_Employed, Property_Area, "
    "GROUPING(Gender) = 1 AS gender_total, GROUPING(Married) = 1 AS married_total, "
    "GROUPING(Self_Employed) = 1 AS self_employed_total, GROUPING(Property_Area) = 1 AS property_area_total, "
    "CAST(count(*) AS BIGINT) AS application_count, "
    "CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS BIGINT) AS approved_count, "
    "CAST(count(*) FILTER (WHERE Application_Status = 'Y') AS DOUBLE) * 100.0 / count(*) AS approval_pct "
    "FROM loan_store GROUP BY CUBE (Gender, Married, Self_Employed, Property_Area)")
