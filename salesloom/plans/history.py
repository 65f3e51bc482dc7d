"""Reports over time: customer versions, sales as of their day, cohorts and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.keys import surrogate_key
from salesloom.operators.relational import latest_per_key
from salesloom.plans.sales import WITH_FACT

RECORD = ["first_name", "last_name", "email"]


def customer_versions(changes: DataFrame) -> DataFrame:
    """Every version of every customer's record with the time it was valid.

    Ids that differ only in case are one customer. Of several changes at one
    instant the one that arrived last counts. A change that repeats the record
    before it starts no version.
    """
    changes = changes.select("change_id", "changed_at", F.lower("customer_id").alias("customer_id"), *RECORD)
    counting = latest_per_key(changes, ["customer_id", "changed_at"], ["change_id"])
    in_order = Window.partitionBy("customer_id").orderBy("changed_at")
    record = F.struct(*RECORD)
    before = F.lag(record).over(in_order)
    versions = counting.withColumn("_new", before.isNull() | ~record.eqNullSafe(before)).where("_new")
    following = F.lead("changed_at").over(in_order)
    return versions.select(
        surrogate_key(F.lit(0), F.col("customer_id")).alias("customer_key"),
        "customer_id",
        *RECORD,
        F.col("changed_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def sales_customer_as_of(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Every sale with the customer's record as it was at the end of the day of the sale.

    A customer's versions don't overlap, so a sale meets at most one. The join
    is on the customer id, which lets adaptive execution split the sales of a
    customer with very many.
    """
    day_end = F.date_add("transaction_date", 1).cast("timestamp")
    valid = (F.col("valid_from") < day_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day_end))
    versions = versions.select(F.col("customer_id").alias("_id"), *RECORD, "valid_from", "valid_to")
    return fact.join(versions, (F.col("customer_id") == F.col("_id")) & valid, "left").select(
        "channel", "reseller_id", "transaction_id", "customer_id", "amount", "transaction_date", *RECORD, "valid_from"
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """How many customers of each first-sale month buy again in each later month.

    One shuffle brings each customer's distinct months together; all that
    follows works on one row per pair of months.
    """
    month = F.trunc("transaction_date", "month")
    buyers = fact.where(F.col("customer_id").isNotNull() & month.isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    pairs = buyers.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    active = pairs.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("customers"),
        F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"),
        F.max("month").alias("_last"),
    )
    last = F.max("_last").over(Window.partitionBy(F.lit(0)))  # one row per month reaches this window
    months = cohorts.withColumn("_last", last).withColumn("month", F.explode(F.sequence("cohort_month", "_last", F.expr("interval 1 month"))))
    count = F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast("bigint")
    return months.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "customers",
        count.alias("active"),
        (count / F.col("customers")).alias("retention"),
    )


def revenue_restatements(feed_rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Monthly revenue of each reseller as known at the end of every month of arrivals.

    ``feed_rows`` are all delivered rows, ``arrivals`` the ``received_at`` of
    all files. Each sale's latest delivery per month adds its amount in that
    month and takes it back in the month of its next delivery. Running sums of
    these steps give every month's state without merging the feeds again.
    """
    key = ["reseller_id", "transaction_id", "as_of_month"]
    rows = feed_rows.withColumn("as_of_month", F.trunc("received_at", "month"))
    order = ["received_at", "file_path", "line_number"]
    known = latest_per_key(rows.select(*key, *order, "transaction_date", "total_amount"), key, order)
    replaced = F.lead("as_of_month").over(Window.partitionBy(*key[:2]).orderBy("as_of_month"))
    amount = F.coalesce("total_amount", F.lit(0)).cast("decimal(12,2)")
    steps = F.array(
        F.struct(F.col("as_of_month"), F.lit(1).alias("n"), amount.alias("amount")),
        F.struct(replaced.alias("as_of_month"), F.lit(-1).alias("n"), (-amount).alias("amount")),
    )
    steps = known.select("reseller_id", F.trunc("transaction_date", "month").alias("sales_month"), steps.alias("steps"))
    steps = steps.where(F.col("sales_month").isNotNull()).select("reseller_id", "sales_month", F.inline("steps"))
    group = ["reseller_id", "sales_month"]
    changes = steps.where(F.col("as_of_month").isNotNull()).groupBy(*group, "as_of_month").agg(F.sum("n").alias("n"), F.sum("amount").alias("change"))
    last = arrivals.agg(F.trunc(F.max("received_at"), "month").alias("last"))
    months = changes.groupBy(*group).agg(F.min("as_of_month").alias("first")).crossJoin(F.broadcast(last))  # last is one row
    months = months.select(*group, F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("as_of_month"))
    so_far = Window.partitionBy(*group).orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}")) for c in [*group, "as_of_month"]]
    states = months.alias("m").join(changes.alias("c"), same, "left").select("m.*", "n", "change")
    states = states.select(
        *group,
        "as_of_month",
        F.sum(F.coalesce("n", F.lit(0))).over(so_far).alias("sale_count"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("decimal(22,2)").alias("revenue"),
        F.coalesce("change", F.lit(0)).cast("decimal(22,2)").alias("change"),
    )
    return states.where("sale_count > 0")


# Reference SQL (DuckDB) for these reports, over the input tables.
_VERSIONS = """counting AS (
  SELECT lower(customer_id) AS customer_id, changed_at, first_name, last_name, email,
    row_number() OVER (PARTITION BY lower(customer_id), changed_at ORDER BY change_id DESC) AS place
  FROM customer_changes
),
compared AS (
  SELECT *, row_number() OVER w AS n, lag(first_name) OVER w AS f, lag(last_name) OVER w AS l, lag(email) OVER w AS e
  FROM counting WHERE place = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at)
),
versions AS (
  SELECT customer_id, first_name, last_name, email, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
  FROM compared
  WHERE n = 1 OR first_name IS DISTINCT FROM f OR last_name IS DISTINCT FROM l OR email IS DISTINCT FROM e
)"""

CUSTOMER_VERSIONS_SQL = f"""WITH {_VERSIONS}
SELECT md5('0-' || customer_id) AS customer_key, customer_id, first_name, last_name, email, valid_from, valid_to,
  valid_to IS NULL AS is_current FROM versions"""

SALES_CUSTOMER_AS_OF_SQL = f"""{WITH_FACT}, {_VERSIONS}
SELECT f.channel, f.reseller_id, f.transaction_id, f.customer_id, f.amount, f.transaction_date,
  v.first_name, v.last_name, v.email, v.valid_from
FROM (SELECT *, CAST(transaction_date + INTERVAL 1 DAY AS TIMESTAMPTZ) - INTERVAL 1 MICROSECOND AS day_end FROM fact) f
ASOF LEFT JOIN versions v ON f.customer_id = v.customer_id AND f.day_end >= v.valid_from"""

CUSTOMER_RETENTION_SQL = f"""{WITH_FACT},
buys AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month FROM fact
         WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM buys GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY cohort_month),
grid AS (SELECT cohort_month, customers, unnest(generate_series(cohort_month, (SELECT max(month) FROM buys), INTERVAL 1 MONTH))::DATE AS month
         FROM sizes),
active AS (SELECT cohort_month, month, count(*) AS active FROM buys JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT g.cohort_month, CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since,
  CAST(g.customers AS BIGINT) AS customers, CAST(coalesce(a.active, 0) AS BIGINT) AS active,
  coalesce(a.active, 0) / CAST(g.customers AS DOUBLE) AS retention
FROM grid g LEFT JOIN active a USING (cohort_month, month)"""

REVENUE_RESTATEMENTS_SQL = f"""{WITH_FACT},
arrivals AS (SELECT received_at FROM feed_csv_files UNION ALL SELECT received_at FROM feed_xml_files),
months AS (SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS m
           FROM arrivals),
merged AS (
  SELECT m, reseller_id, transaction_id, unnest(arg_max({{'d': transaction_date, 'a': total_amount}},
    {{'r': received_at, 'f': file_path, 'l': line_number}}))
  FROM months JOIN feed_all ON received_at < m + INTERVAL 1 MONTH GROUP BY m, reseller_id, transaction_id
),
sums AS (SELECT reseller_id, date_trunc('month', d)::DATE AS sales_month, m::DATE AS as_of_month, count(*) AS sale_count,
           CAST(coalesce(sum(a), 0) AS DECIMAL(22,2)) AS revenue
         FROM merged WHERE d IS NOT NULL GROUP BY ALL)
SELECT s.reseller_id, s.sales_month, s.as_of_month, CAST(s.sale_count AS BIGINT) AS sale_count, s.revenue,
  CAST(s.revenue - coalesce(p.revenue, 0) AS DECIMAL(22,2)) AS change
FROM sums s LEFT JOIN sums p ON s.reseller_id = p.reseller_id AND s.sales_month = p.sales_month
  AND p.as_of_month + INTERVAL 1 MONTH = s.as_of_month"""
