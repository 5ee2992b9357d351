"""Fair-lending audit: approvals of a group against those of otherwise equal applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDITED = ("Gender", "Married", "Self_Employed")
TRAITS = ("Gender", "Married", "Dependents", "Education", "Self_Employed", "Credit_History", "Property_Area", "Income")


def loan_fairness_audit(applications: DataFrame) -> DataFrame:
    """Per audited attribute and value: how many applications are approved, and how many would be if the value didn't matter.

    The expected share of an application is that of all applications which agree
    with it in every other trait, whatever their value of the attribute.  A null
    is a value like any other; only the status ``Y`` is an approval.

    Applications are first counted by their traits.  All later steps work on
    these counts, whose number depends on the variety of traits.
    """
    cells = applications.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Application_Status") == "Y").alias("approved"))
    views = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value"), F.struct(*[F.col(t).cast("string").alias(t) for t in TRAITS if t != a]).cast(
            "struct<" + ",".join(f"t{i}:string" for i in range(len(TRAITS) - 1)) + ">").alias("others"))
        for a in AUDITED])
    alike = Window.partitionBy("attribute", "others")
    share = F.sum("approved").over(alike) / F.sum("n").over(alike)
    judged = cells.select(F.explode(views).alias("v"), "n", "approved").select("v.*", "n", "approved").withColumn("expected", share * F.col("n"))
    return judged.groupBy("attribute", "value").agg(
        F.sum("n").alias("application_count"), (100 * F.sum("approved") / F.sum("n")).alias("approval_pct"),
        (100 * F.sum("expected") / F.sum("n")).alias("expected_pct"))


# ------------------------------------------------------------ reference SQL

LOAN_FAIRNESS_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {a} AS value, count(*) AS application_count, 100 * avg(y) AS approval_pct, 100 * avg(e) AS expected_pct "
    f"FROM (SELECT {a}, y, avg(y) OVER (PARTITION BY {', '.join(t for t in TRAITS if t != a)}) AS e "
    "FROM (SELECT *, CASE WHEN Application_Status = 'Y' THEN 1 ELSE 0 END AS y FROM loan_store)) GROUP BY 2"
    for a in AUDITED)
