"""Runnable jobs over a folder of landed feeds: ``job(spark, data_dir) -> DataFrame``.

Each job wires feeds to one operator with the parameters a scheduled run
would use.  Jobs that store tables write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), one fresh folder per run.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake import params
from cardlake.config import work_path
from cardlake.operators import (
    analytics,
    branches as branch_ops,
    customers as cust_ops,
    distributions,
    enrichment,
    loans,
    quality,
    reports,
    rollups,
    transactions as txn_ops,
)
from cardlake.operators.card_alerts import cloned_card_alerts
from cardlake.operators.churn import customer_churn
from cardlake.operators.extracts import analyst_extract
from cardlake.operators.fairness import loan_fairness_audit
from cardlake.operators.key_repair import repair_transaction_keys
from cardlake.operators.keys import customer_details
from cardlake.operators.replaced_cards import card_reissue_spend
from cardlake.plans import warehouse
from cardlake.plans.erasure import BankTables, requested_ssns
from cardlake.plans.feedset import FeedSet
from cardlake.plans.month_end import close_months
from cardlake.plans.nightly import load_nights
from cardlake.schemas import CLEAN_CUSTOMER_COLUMNS, CLEAN_TXN_COLUMNS, LOAN_TABLE
from cardlake.sources.jdbc import export_tables

DEFAULT_ZIP = params.ZIP_CODE
DEFAULT_MONTH = (params.YEAR, params.MONTH)
DEFAULT_TYPE = params.TRANSACTION_TYPE
DEFAULT_STATE = params.BRANCH_STATE
DEFAULT_SSN = params.SSN
DEFAULT_CARD = params.CARD_NUMBER
DEFAULT_RANGE = (params.RANGE_START, params.RANGE_END)


# ------------------------------------------------------------ cleaning

def clean_branches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedSet(spark, data_dir).branches


def clean_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedSet(spark, data_dir).customers


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedSet(spark, data_dir).transactions


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three warehouse tables into a fresh target and report their row counts."""
    return warehouse.load_warehouse(spark, data_dir, work_path(spark, "warehouse"))


def load_warehouse_from_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same load from JSON Lines feeds (``<feed>.json``); all rows of the three stored tables.

    If ``spark.cardlake.jdbc.url`` names a database, its tables are replaced too.
    """
    target = work_path(spark, "warehouse")
    warehouse.load_warehouse(spark, data_dir, target, file_format="json")
    if url := spark.conf.get("spark.cardlake.jdbc.url", None):
        export_tables(spark, warehouse.stored_tables(spark, target), url)
    return warehouse.read_warehouse(spark, target)


def nightly_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all nights of the feed into a fresh table; what each one added or corrected."""
    return load_nights(spark, work_path(spark, "nightly"), FeedSet(spark, data_dir).transactions)


def export_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the warehouse tables of the database that ``spark.cardlake.jdbc.url`` names."""
    return warehouse.export_warehouse(spark, data_dir, spark.conf.get("spark.cardlake.jdbc.url"))


# ------------------------------------------------------ account queries

def transactions_by_zip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return txn_ops.transactions_by_zip(f.transactions, f.customers, DEFAULT_ZIP, *DEFAULT_MONTH)


def totals_for_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.totals_for_type(FeedSet(spark, data_dir).transactions, DEFAULT_TYPE)


def branch_totals_in_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return txn_ops.branch_totals_in_state(f.transactions, f.branches, DEFAULT_STATE)


def customer_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_details(FeedSet(spark, data_dir).customers, DEFAULT_SSN)


def current_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedSet(spark, data_dir).current_customers


def update_customer_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the email batch and store the snapshot in a new folder."""
    f = FeedSet(spark, data_dir)
    snapshot = cust_ops.update_customer_emails(f.customers, f.raw("email_updates"))
    target = work_path(spark, "customers-snapshot")
    snapshot.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*CLEAN_CUSTOMER_COLUMNS)


def monthly_bill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.monthly_bill(FeedSet(spark, data_dir).transactions, DEFAULT_CARD, *DEFAULT_MONTH)


def billing_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return txn_ops.billing_run(FeedSet(spark, data_dir).transactions)


def transactions_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    start, end = DEFAULT_RANGE
    return txn_ops.transactions_between(FeedSet(spark, data_dir).transactions, start, end,
                                        ssn=DEFAULT_SSN)


def statement_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every statement request; rejected requests are stored as a report."""
    f = FeedSet(spark, data_dir)
    requests = f.raw("statement_requests")
    txn_ops.statement_rejections(requests).write.mode("errorifexists") \
        .parquet(work_path(spark, "statement-rejections"))
    return txn_ops.statement_batch(requests, f.transactions)


# ------------------------------------------------------------- rollups

def state_branch_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.state_branch_rollup(enriched_transactions_job(spark, data_dir))


def monthly_type_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.monthly_type_rollup(FeedSet(spark, data_dir).transactions)


def type_month_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.type_month_pivot(FeedSet(spark, data_dir).transactions)


def busy_branches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.busy_branches(FeedSet(spark, data_dir).transactions)


def month_end_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close all months of the feed in a fresh ledger."""
    return close_months(spark, work_path(spark, "ledger"), FeedSet(spark, data_dir).transactions)


def branch_closure_options_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return branch_ops.branch_closure_options(f.transactions, f.branches)


def branch_hours_heatmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return branch_ops.branch_hours_heatmap(f.transactions, f.raw("terminal_log"))


# ------------------------------------------------------- distributions

def distinct_customers_per_branch_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.distinct_customers_per_branch_month(FeedSet(spark, data_dir).transactions)


def approx_distinct_cards_per_branch_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_distinct_cards_per_branch_month(FeedSet(spark, data_dir).transactions)


def value_quantiles_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.value_quantiles_by_type(FeedSet(spark, data_dir).transactions)


def approx_value_quantiles_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.approx_value_quantiles_by_type(FeedSet(spark, data_dir).transactions)


def heavy_hitter_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.heavy_hitter_cards(FeedSet(spark, data_dir).raw("card_txn_feed"))


def stratified_txn_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.stratified_txn_sample(FeedSet(spark, data_dir).raw("card_txn_feed"))


# ----------------------------------------------------------- analytics

def customer_lifetime_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_lifetime_summary(FeedSet(spark, data_dir).transactions)


def card_running_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.card_running_totals(FeedSet(spark, data_dir).transactions)


def branch_month_over_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.branch_month_over_month(FeedSet(spark, data_dir).transactions)


def top_customers_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return analytics.top_customers_per_state(f.transactions, f.current_customers)


def card_daily_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.card_daily_velocity(FeedSet(spark, data_dir).transactions)


def unusual_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.unusual_transactions(FeedSet(spark, data_dir).transactions)


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_rfm_scores(FeedSet(spark, data_dir).transactions)


def inactive_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.inactive_customers(FeedSet(spark, data_dir).transactions)


def first_month_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.first_month_cohort_retention(FeedSet(spark, data_dir).transactions)


def card_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.card_type_mix(FeedSet(spark, data_dir).transactions)


# ------------------------------------------------------------- reports

def top_transaction_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_transaction_types(FeedSet(spark, data_dir).transactions, 1)


def top_customer_states_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customer_states(FeedSet(spark, data_dir).customers, 1)


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_customers(FeedSet(spark, data_dir).transactions, 10)


def highest_spender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.highest_spender(FeedSet(spark, data_dir).transactions)


def busiest_transaction_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_transaction_months(FeedSet(spark, data_dir).transactions, 3)


def busiest_loan_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_loan_months(FeedSet(spark, data_dir).applications, 3)


def self_employed_approval_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.self_employed_approval_rate(FeedSet(spark, data_dir).raw("loan_store"))


def married_male_rejection_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.married_male_rejection_rate(FeedSet(spark, data_dir).raw("loan_store"))


def loan_approval_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loan_approval_by_segment(FeedSet(spark, data_dir).raw("loan_store"))


# ------------------------------------------------------- master data

def enriched_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return enrichment.enriched_transactions(f.transactions, f.branches, f.customers)


def txn_customer_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return enrichment.txn_customer_asof(f.transactions, f.customers)


def out_of_state_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.out_of_state_spend(enriched_transactions_job(spark, data_dir))


def idle_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return cust_ops.idle_customers(f.raw("customer_feed"), f.raw("card_txn_feed"))


def states_without_branches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return cust_ops.states_without_branches(f.raw("customer_feed"), f.raw("branch_feed"))


def state_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return cust_ops.state_presence(f.raw("branch_feed"), f.raw("customer_feed"))


def shared_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust_ops.shared_identity_groups(FeedSet(spark, data_dir).customers)


def customer_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer feed into a fresh history table twice; the second merge is a no-op."""
    f = FeedSet(spark, data_dir)
    root = work_path(spark, "customer-history")
    warehouse.merge_customer_history(spark, root, f.customers)
    return warehouse.merge_customer_history(spark, root, f.customers)


# ------------------------------------------------------------ quality

def duplicate_transaction_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_transaction_report(FeedSet(spark, data_dir).raw("card_txn_feed"))


def dedupe_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedupe_transactions(FeedSet(spark, data_dir).raw("card_txn_feed"))


def upsert_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into a fresh table keyed by TRANSACTION_ID."""
    root = work_path(spark, "transactions-keyed")
    return warehouse.merge_transactions(spark, root, FeedSet(spark, data_dir).transactions)


def quarantine_bad_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid rows and quarantined rows; return the quarantine."""
    target = work_path(spark, "validated-transactions")
    _, bad = warehouse.split_quarantine(spark, FeedSet(spark, data_dir).transactions, target)
    return bad.select("TRANSACTION_ID", "RECEIVED_AT", "TIMEID", "reasons")


def orphan_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return quality.orphan_transactions(f.transactions, f.raw("branch_feed"), f.raw("customer_feed"))


def card_owner_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return quality.card_owner_mismatch(f.raw("card_txn_feed"), f.raw("customer_feed"))


def master_data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed validation report and store it in the warehouse folder.

    The load job stores the same report beside the tables it writes.
    """
    return warehouse.write_quality_report(spark, data_dir, work_path(spark, "warehouse"))


# -------------------------------------------------------------- loans

def endpoint_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.endpoint_status(FeedSet(spark, data_dir).raw("loan_responses"))


def explode_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FeedSet(spark, data_dir).applications


def validate_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return loans.validate_loans(f.applications, f.raw("loan_store"))


def _copy_loan_store(spark: SparkSession, f: FeedSet) -> str:
    table = work_path(spark, "loan-table")
    loans.ensure_loan_table(spark, table)
    f.raw("loan_store").select(*[F.col(c).cast(LOAN_TABLE[c].dataType) for c in LOAN_TABLE.fieldNames()]) \
        .write.mode("append").parquet(table)
    return table


def append_loans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetched batch to a copy of the loan table with ``on_conflict='skip'``.

    A batch that breaks the key or length rules is rejected as a whole: the job
    fails and the table stays as it is.
    """
    f = FeedSet(spark, data_dir)
    table = _copy_loan_store(spark, f)
    return loans.append_loans(spark, f.applications, table, on_conflict="skip")


def loan_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole loan job over a copy of the loan table."""
    from cardlake.plans.loan_ingest import ingest_loans
    f = FeedSet(spark, data_dir)
    table = _copy_loan_store(spark, f)
    return ingest_loans(spark, f.raw("loan_responses"), table, work_path(spark, "loan-ingest-reports"))


def loan_attribute_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_attribute_profile(FeedSet(spark, data_dir).applications)


# --------------------------------------------------------------- SQL

def sql_over_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register cleaned branches and transactions and answer branch totals in SQL."""
    from cardlake.plans.sql_views import branch_totals_by_state_sql, register_views
    f = FeedSet(spark, data_dir)
    register_views({"branches": f.branches, "transactions": f.transactions})
    return branch_totals_by_state_sql(spark, DEFAULT_STATE)


# ------------------------------------------------------------- models

def loan_approval_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.operators.models import loan_approval_model
    return loan_approval_model(FeedSet(spark, data_dir).raw("loan_store"))


def customer_churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_churn(FeedSet(spark, data_dir).transactions)


def customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.operators.models import customer_segments
    return customer_segments(FeedSet(spark, data_dir).transactions)


def monthly_spend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from cardlake.operators.models import monthly_spend_forecast
    return monthly_spend_forecast(FeedSet(spark, data_dir).transactions)


# ------------------------------------------------------ further reports

def card_reissues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust_ops.card_reissues(FeedSet(spark, data_dir).customers)


def refund_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.refund_summary(FeedSet(spark, data_dir).transactions)


def arrival_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.arrival_delay_profile(FeedSet(spark, data_dir).transactions)


def card_reissue_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return card_reissue_spend(f.transactions, f.customers)


def analyst_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract under the secret in ``spark.cardlake.extract.secret``.

    Without that setting, the tokens of this extract match no other one's.
    """
    f = FeedSet(spark, data_dir)
    secret = spark.conf.get("spark.cardlake.extract.secret", None) or secrets.token_hex(32)
    return analyst_extract(f.transactions, f.customers, secret)


def cloned_card_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    f = FeedSet(spark, data_dir)
    return cloned_card_alerts(f.transactions, f.raw("terminal_log"), f.branches)


def loan_fairness_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_fairness_audit(FeedSet(spark, data_dir).raw("loan_store"))


def repair_transaction_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired transactions, stored by month."""
    f = FeedSet(spark, data_dir)
    path = work_path(spark, "repaired-transactions")
    (repair_transaction_keys(f.transactions, f.raw("customer_feed")).hint("rebalance", "TXN_MONTH")
     .write.partitionBy("TXN_MONTH").parquet(path))
    return spark.read.parquet(path).select(*CLEAN_TXN_COLUMNS, "repaired")


def erase_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customers and transactions, erase all customers who asked for a statement, and return what is left of the transactions."""
    f = FeedSet(spark, data_dir)
    tables = BankTables(spark, work_path(spark, "bank"), f.customers, f.transactions)
    tables.load(f.customers, f.transactions)
    tables.erase(requested_ssns(f.raw("statement_requests")))
    return tables.txns.read()
