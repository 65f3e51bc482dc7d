"""Customer quality and identity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.emails import derive_email, email_status
from salesloom.operators.graph import connected_components


def derived_emails(customers: DataFrame) -> DataFrame:
    """first.last@domain for every customer row, beside the stored address."""
    return customers.select(
        "customer_id", "email", derive_email(F.col("first_name"), F.col("last_name"), F.col("email")).alias("derived_email")
    )


def customer_email_audit(customers: DataFrame) -> DataFrame:
    """Distinct customer rows with their email status."""
    rows = customers.select("customer_id", "first_name", "last_name", "email").distinct()
    return rows.withColumn("status", email_status(F.col("first_name"), F.col("last_name"), F.col("email")))


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customer ids linked through shared emails, transitively.

    Nodes are lower-case ids; an id and a trimmed lower-case email form an
    edge. Connected components of this id-email graph group the ids; each
    group is named by its smallest id.
    """
    rows = customers.where(F.col("customer_id").isNotNull()).select(
        F.lower("customer_id").alias("node"), F.lower(F.trim("email")).alias("email")
    )
    nodes = rows.select("node").distinct()
    edges = rows.where(F.col("email").isNotNull()).select("node", F.col("email").alias("hub")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


# Reference SQL (DuckDB) for the customer jobs.
DERIVED_EMAILS_SQL = """SELECT customer_id, email,
  CASE WHEN strpos(email, '@') > 0 THEN first_name || '.' || last_name || '@' || split_part(email, '@', 2) END AS derived_email
FROM customers"""

CUSTOMER_EMAIL_AUDIT_SQL = """SELECT customer_id, first_name, last_name, email,
  CASE WHEN email IS NULL THEN 'missing'
       WHEN len(string_split(email, '@')) <> 2 OR split_part(email, '@', 1) = '' OR split_part(email, '@', 2) = '' THEN 'malformed'
       WHEN first_name IS NULL OR last_name IS NULL THEN 'nonstandard'
       WHEN lower(email) <> lower(trim(first_name) || '.' || trim(last_name) || '@' || split_part(email, '@', 2)) THEN 'nonstandard'
       ELSE 'ok' END AS status
FROM (SELECT DISTINCT customer_id, first_name, last_name, email FROM customers)"""
