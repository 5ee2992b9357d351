"""Customer master data: email updates, version history, identity groups, presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from cardlake.config import stored

from cardlake.operators.cleaning import CLEANED_CUSTOMERS_SQL
from cardlake.operators.components import connected_components
from cardlake.operators.keys import first_per_key
from cardlake.operators.joins import join_stored
from cardlake.schemas import CLEAN_CUSTOMER_COLUMNS


def winning_email_changes(changes: DataFrame) -> DataFrame:
    """Per SSN, the change with the highest ``change_seq`` as ``(SSN, _email)``.

    ``max`` over ``struct(change_seq, email)`` is a partial aggregate; equal
    sequence numbers are exact re-sends, so the email is never a tie-break.
    """
    return (changes.filter(F.col("SSN").isNotNull())
            .groupBy("SSN")
            .agg(F.max(F.struct("change_seq", "CUST_EMAIL")).alias("_w"))
            .select(F.col("SSN").alias("_ssn"), F.col("_w.CUST_EMAIL").alias("_email")))


def apply_email_changes(customers: DataFrame, winners: DataFrame) -> DataFrame:
    """Set ``CUST_EMAIL`` on every row of an SSN that has a winning change.

    ``winners`` holds ``(_ssn, _email)``; a NULL email clears the field.  Row
    count and ``LAST_UPDATED`` are kept; unknown SSNs change nothing.
    """
    joined = join_stored(customers, winners, F.col("SSN") == F.col("_ssn"))
    email = F.when(F.col("_ssn").isNotNull(), F.col("_email")).otherwise(F.col("CUST_EMAIL"))
    return joined.select(*[email.alias(c) if c == "CUST_EMAIL" else F.col(c)
                           for c in CLEAN_CUSTOMER_COLUMNS])


def update_customer_emails(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """New customer snapshot after a batch of ``(SSN, CUST_EMAIL, change_seq)`` changes."""
    return apply_email_changes(customers, winning_email_changes(changes))


def customer_versions(customers: DataFrame) -> DataFrame:
    """Distinct versions per (SSN, LAST_UPDATED), smallest row kept on ties."""
    dated = customers.filter(F.col("SSN").isNotNull() & F.col("LAST_UPDATED").isNotNull())
    ties = [c for c in CLEAN_CUSTOMER_COLUMNS if c not in ("SSN", "LAST_UPDATED")]
    return first_per_key(dated.select(*CLEAN_CUSTOMER_COLUMNS), ["SSN", "LAST_UPDATED"], [], ties)


def customer_history_scd2(customers: DataFrame) -> DataFrame:
    """Type-2 history: one row per kept version with ``valid_from``/``valid_to``.

    The window runs over de-duplicated versions of one SSN, i.e. over a
    handful of rows per customer, not over transactions.
    """
    versions = customer_versions(customers)
    w = Window.partitionBy("SSN").orderBy("LAST_UPDATED")
    nxt = F.lead("LAST_UPDATED").over(w)
    return (versions
            .withColumn("valid_from", F.col("LAST_UPDATED"))
            .withColumn("valid_to", nxt)
            .withColumn("is_current", nxt.isNull()))


def idle_customers(customer_feed: DataFrame, txn_feed: DataFrame) -> DataFrame:
    """Distinct non-NULL SSNs of the customer feed with no transaction."""
    ssns = customer_feed.select("SSN").filter(F.col("SSN").isNotNull()).distinct()
    used = txn_feed.select(F.col("CUST_SSN").alias("_ssn")).filter(F.col("_ssn").isNotNull()).distinct()
    return ssns.join(used, ssns["SSN"] == used["_ssn"], "left_anti")


def states_without_branches(customer_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    """Upper-cased customer states with no branch, with distinct-SSN counts."""
    cust = (customer_feed.select(F.upper("CUST_STATE").alias("state"), "SSN")
            .filter(F.col("state").isNotNull()))
    branch_states = (branch_feed.select(F.upper("BRANCH_STATE").alias("_bs"))
                     .filter(F.col("_bs").isNotNull()).distinct())
    missing = cust.join(branch_states, cust["state"] == branch_states["_bs"], "left_anti")
    return missing.groupBy("state").agg(F.countDistinct("SSN").alias("customer_count"))


def state_presence(branch_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Per upper-cased state: distinct branch codes and distinct SSNs found there."""
    b = (branch_feed.select(F.upper("BRANCH_STATE").alias("state"), "BRANCH_CODE")
         .filter(F.col("state").isNotNull())
         .groupBy("state").agg(F.countDistinct("BRANCH_CODE").alias("branch_count")))
    c = (customer_feed.select(F.upper("CUST_STATE").alias("state"), "SSN")
         .filter(F.col("state").isNotNull())
         .groupBy("state").agg(F.countDistinct("SSN").alias("customer_count")))
    return (b.join(c, "state", "full_outer")
            .select("state",
                    F.coalesce("branch_count", F.lit(0)).cast("bigint").alias("branch_count"),
                    F.coalesce("customer_count", F.lit(0)).cast("bigint").alias("customer_count")))


def shared_identity_groups(customers: DataFrame) -> DataFrame:
    """Connected components of SSNs linked by a shared phone or email.

    Each contact links its SSNs to the smallest of them, which gives one edge
    for each holder of a contact, however many share it.
    """
    rows = customers.filter(F.col("SSN").isNotNull())
    phones = (rows.filter(F.col("CUST_PHONE").isNotNull())
              .select("SSN", F.concat(F.lit("p:"), F.col("CUST_PHONE")).alias("contact")))
    emails = (rows.filter(F.col("CUST_EMAIL").isNotNull())
              .select("SSN", F.concat(F.lit("e:"), F.lower(F.regexp_replace("CUST_EMAIL", r"\A\s+|\s+\z", ""))).alias("contact")))
    held = phones.unionByName(emails)
    first = (held.groupBy("contact").agg(F.min("SSN").alias("b"), F.max("SSN").alias("_last"))
             .filter(F.col("b") < F.col("_last")).select(F.col("contact").alias("_contact"), "b"))
    edges = join_stored(held, first, F.col("contact") == F.col("_contact"), "inner").select(F.col("SSN").alias("a"), "b")
    groups = stored(connected_components(edges), "identity")
    sizes = groups.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return (join_stored(groups, sizes, F.col("component") == F.col("group_id"), "inner")
            .select(F.col("node").alias("SSN"), "group_id", "group_size"))


def card_reissues(customers: DataFrame) -> DataFrame:
    """Card changes between consecutive versions of each customer.

    One row per version whose card number differs from the previous
    version's (both non-NULL): ``(SSN, old_card, new_card, changed_at)``.
    """
    versions = customer_versions(customers).select("SSN", "LAST_UPDATED", "Credit_card_no")
    w = Window.partitionBy("SSN").orderBy("LAST_UPDATED")
    prev = F.lag("Credit_card_no").over(w)
    return (versions.select("SSN", prev.alias("old_card"), F.col("Credit_card_no").alias("new_card"),
                            F.col("LAST_UPDATED").alias("changed_at"))
            .filter(F.col("old_card").isNotNull() & F.col("new_card").isNotNull()
                    & (F.col("old_card") != F.col("new_card"))))


# ------------------------------------------------------------ reference SQL

_CC = f"({CLEANED_CUSTOMERS_SQL})"

UPDATED_CUSTOMER_EMAILS_SQL = (
    "WITH w AS (SELECT SSN, CUST_EMAIL FROM (SELECT *, row_number() OVER (PARTITION BY SSN "
    "ORDER BY change_seq DESC) AS rn FROM email_updates WHERE SSN IS NOT NULL) WHERE rn = 1) "
    "SELECT c.SSN, c.FIRST_NAME, c.MIDDLE_NAME, c.LAST_NAME, c.Credit_card_no, c.FULL_STREET_ADDRESS, "
    "c.CUST_CITY, c.CUST_STATE, c.CUST_COUNTRY, c.CUST_ZIP, c.CUST_PHONE, "
    "CASE WHEN w.SSN IS NOT NULL THEN w.CUST_EMAIL ELSE c.CUST_EMAIL END AS CUST_EMAIL, c.LAST_UPDATED "
    f"FROM {_CC} c LEFT JOIN w ON c.SSN = w.SSN")

_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in CLEAN_CUSTOMER_COLUMNS if c not in ("SSN", "LAST_UPDATED"))
CUSTOMER_HISTORY_SCD2_SQL = (
    "WITH v AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY SSN, LAST_UPDATED "
    f"ORDER BY {_TIES}) AS _rn FROM {_CC} WHERE SSN IS NOT NULL AND LAST_UPDATED IS NOT NULL) WHERE _rn = 1) "
    "SELECT *, LAST_UPDATED AS valid_from, lead(LAST_UPDATED) OVER w AS valid_to, "
    "lead(LAST_UPDATED) OVER w IS NULL AS is_current FROM v "
    "WINDOW w AS (PARTITION BY SSN ORDER BY LAST_UPDATED)")

IDLE_CUSTOMERS_SQL = (
    "SELECT DISTINCT SSN FROM customer_feed c WHERE SSN IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM card_txn_feed t WHERE t.CUST_SSN = c.SSN)")

STATES_WITHOUT_BRANCHES_SQL = (
    "SELECT upper(CUST_STATE) AS state, CAST(count(DISTINCT SSN) AS BIGINT) AS customer_count "
    "FROM customer_feed WHERE CUST_STATE IS NOT NULL AND upper(CUST_STATE) NOT IN "
    "(SELECT upper(BRANCH_STATE) FROM branch_feed WHERE BRANCH_STATE IS NOT NULL) GROUP BY 1")

STATE_PRESENCE_SQL = (
    "WITH b AS (SELECT upper(BRANCH_STATE) AS state, count(DISTINCT BRANCH_CODE) AS branch_count "
    "FROM branch_feed WHERE BRANCH_STATE IS NOT NULL GROUP BY 1), "
    "c AS (SELECT upper(CUST_STATE) AS state, count(DISTINCT SSN) AS customer_count "
    "FROM customer_feed WHERE CUST_STATE IS NOT NULL GROUP BY 1) "
    "SELECT coalesce(b.state, c.state) AS state, CAST(coalesce(branch_count, 0) AS BIGINT) AS branch_count, "
    "CAST(coalesce(customer_count, 0) AS BIGINT) AS customer_count FROM b FULL OUTER JOIN c ON b.state = c.state")

SHARED_IDENTITY_GROUPS_SQL = (
    "WITH RECURSIVE k AS (SELECT DISTINCT SSN, 'p:' || CUST_PHONE AS contact "
    f"FROM {_CC} WHERE SSN IS NOT NULL AND CUST_PHONE IS NOT NULL UNION "
    "SELECT DISTINCT SSN, 'e:' || lower(regexp_replace(CUST_EMAIL, '^\\s+|\\s+$', '', 'g')) "
    f"FROM {_CC} WHERE SSN IS NOT NULL AND CUST_EMAIL IS NOT NULL), "
    "e AS (SELECT DISTINCT a.SSN AS src, b.SSN AS dst FROM k a JOIN k b ON a.contact = b.contact "
    "AND a.SSN <> b.SSN), "
    "reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src), "
    "g AS (SELECT src AS SSN, least(src, min(dst)) AS group_id FROM reach GROUP BY src) "
    "SELECT SSN, group_id, CAST(count(*) OVER (PARTITION BY group_id) AS BIGINT) AS group_size FROM g")

CARD_REISSUES_SQL = (
    "WITH v AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY SSN, LAST_UPDATED "
    f"ORDER BY {_TIES}) AS _rn FROM {_CC} WHERE SSN IS NOT NULL AND LAST_UPDATED IS NOT NULL) WHERE _rn = 1), "
    "l AS (SELECT SSN, lag(Credit_card_no) OVER (PARTITION BY SSN ORDER BY LAST_UPDATED) AS old_card, "
    "Credit_card_no AS new_card, LAST_UPDATED AS changed_at FROM v) "
    "SELECT * FROM l WHERE old_card IS NOT NULL AND new_card IS NOT NULL AND old_card <> new_card")
