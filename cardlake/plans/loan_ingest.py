"""The whole loan job: fetched responses to the stored loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.config import stored
from cardlake.operators import loans
from cardlake.schemas import LOAN_TABLE


def ingest_loans(spark: SparkSession, responses: DataFrame, table_path: str,
                 reports_root: str, run_id: str = "latest") -> DataFrame:
    """Report every fetch, load valid new applications, quarantine the rest.

    ``responses`` must be a stored fetch log (not a live fetch).  Only HTTP-200
    bodies are parsed, once.  Valid new applications go through
    ``append_loans`` in skip mode, so a rerun over the same responses adds
    nothing.  The reports ``endpoint_status`` and ``quarantine`` under
    ``reports_root`` are partitioned by ``run``; a run replaces its own part
    if it is repeated.
    """
    root = reports_root.rstrip("/")
    loans.endpoint_status(responses).write.mode("overwrite").parquet(f"{root}/endpoint_status/run={run_id}")
    store = loans.ensure_loan_table(spark, table_path)
    applications = stored(loans.explode_loans(responses), "loan-applications")
    loadable, quarantined = loans.loadable_applications(applications, store)
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/run={run_id}")
    loans.append_loans(spark, loadable, table_path, on_conflict="skip")
    return spark.read.schema(LOAN_TABLE).parquet(table_path)
