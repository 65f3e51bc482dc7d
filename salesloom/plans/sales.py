"""Feed merge, the cross-channel sales fact and the reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import CALENDAR_START, calendar_days
from salesloom.functions.files import file_day, reseller_from_filename
from salesloom.functions.keys import surrogate_key
from salesloom.operators.relational import broadcast_if_small, latest_per_key, top_n_per_group
from salesloom.session import materialize
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML

# Catalogue-sized inputs (products, order methods) are broadcast up to this many rows.
SMALL_TABLE_ROWS = 2_000_000

FEED_SALE_COLUMNS = [
    "reseller_id",
    "transaction_id",
    "channel",
    "customer_id",
    "product_name",
    "quantity",
    "total_amount",
    "order_method_id",
    "city",
    "transaction_date",
    "imported_file",
    "received_at",
]


def _strict_int(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def feed_sales(csv_rows: DataFrame, xml_rows: DataFrame) -> DataFrame:
    """CSV and XML feed rows in one layout, before deduplication.

    ``csv_rows`` come from loaded CSV files and ``xml_rows`` from well-formed
    XML files, both with ``file_path``, ``received_at`` and ``line_number``. ``reseller_id`` is
    the sender (file name for CSV, attribute for XML).
    """
    csv = csv_rows.select(
        reseller_from_filename(F.col("imported_file")).alias("reseller_id"),
        "transaction_id",
        F.lit("csv").alias("channel"),
        "customer_id",
        "product_name",
        "quantity",
        "total_amount",
        _strict_int(F.col("order_method")).alias("order_method_id"),
        "city",
        "transaction_date",
        "imported_file",
        "received_at",
        "file_path",
        "line_number",
    )
    xml = xml_rows.select(
        "reseller_id",
        "transaction_id",
        F.lit("xml").alias("channel"),
        "customer_id",
        "product_name",
        "quantity",
        "total_amount",
        "order_method_id",
        "city",
        "transaction_date",
        "imported_file",
        "received_at",
        "file_path",
        "line_number",
    )
    return csv.unionByName(xml)


def current_feed_sales(csv_rows: DataFrame, xml_rows: DataFrame) -> DataFrame:
    """One row per (sender, transaction): the latest delivery wins.

    Latest means greatest ``received_at``, then greatest ``file_path``; within
    one file the last row with the key wins, so a recomputed task always
    picks the same row.
    """
    merged = latest_per_key(
        feed_sales(csv_rows, xml_rows),
        ["reseller_id", "transaction_id"],
        ["received_at", "file_path", "line_number"],
    )
    return merged.select(*FEED_SALE_COLUMNS)


def channel_sales_fact(transactions: DataFrame, products: DataFrame, current_feed: DataFrame) -> DataFrame:
    """All sales of all channels in one layout.

    Direct sales are deduplicated (exact repeats once), take reseller 0 and
    their product's name; feed sales are the current feed rows. Customer ids
    are lower case and keyed as the staging customer keys are.
    """
    names = broadcast_if_small(products.select("product_id", "product_name"), SMALL_TABLE_ROWS)
    direct = transactions.distinct().join(names, "product_id", "left")
    direct = direct.select(
        F.lit("direct").alias("channel"),
        F.lit(0).cast("bigint").alias("reseller_id"),
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.lower("customer_id").alias("customer_id"),
        "product_name",
        "quantity",
        F.col("amount").alias("amount"),
        "order_method_id",
        "transaction_date",
    )
    feed = current_feed.select(
        "channel",
        F.col("reseller_id").cast("bigint").alias("reseller_id"),
        F.col("transaction_id").cast("bigint").alias("transaction_id"),
        F.lower("customer_id").alias("customer_id"),
        "product_name",
        "quantity",
        F.col("total_amount").alias("amount"),
        "order_method_id",
        "transaction_date",
    )
    both = direct.unionByName(feed)
    return both.select(
        "channel",
        "reseller_id",
        "transaction_id",
        "customer_id",
        surrogate_key(F.col("reseller_id"), F.col("customer_id")).alias("customer_key"),
        "product_name",
        "quantity",
        "amount",
        "order_method_id",
        "transaction_date",
    )


def _sum_or_zero(c: str, dtype: str = "decimal(22,2)") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def daily_reseller_revenue(fact: DataFrame) -> DataFrame:
    """Sales count, revenue and distinct customers per reseller and day."""
    dated = fact.where(F.col("transaction_date").isNotNull())
    return dated.groupBy("reseller_id", F.col("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("sale_count"),
        _sum_or_zero("amount").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def product_sales_ranking(fact: DataFrame, top: int = 10) -> DataFrame:
    """Top products by revenue in each month; ties by name."""
    sales = fact.where(F.col("product_name").isNotNull() & F.col("transaction_date").isNotNull())
    monthly = sales.groupBy(F.trunc("transaction_date", "month").alias("month"), "product_name").agg(
        _sum_or_zero("amount").alias("revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
    )
    ranked = top_n_per_group(monthly, ["month"], [F.col("revenue").desc(), F.col("product_name").asc()], top)
    return ranked.select("month", F.col("rank").cast("int"), "product_name", "revenue", "units")


def approx_distinct_customers(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per channel and month."""
    sales = fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    return sales.groupBy("channel", F.trunc("transaction_date", "month").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 95th percentile of amounts per channel.

    ``percentile_approx`` keeps a mergeable sketch per task, so no channel's
    amounts are gathered in one place; its rank error is at most n/accuracy.
    """
    sales = fact.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.95], accuracy)
    return sales.groupBy("channel").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "channel",
        F.col("n").cast("bigint"),
        F.col("q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("q")[1].cast("decimal(12,2)").alias("p95"),
    )


def reseller_commission_statement(current_feed: DataFrame, resellers: DataFrame) -> DataFrame:
    """Monthly feed revenue per reseller with the commission owed."""
    sales = current_feed.where(F.col("transaction_date").isNotNull())
    monthly = sales.groupBy(
        F.col("reseller_id").cast("bigint").alias("reseller_id"),
        F.trunc("transaction_date", "month").alias("month"),
    ).agg(_sum_or_zero("total_amount").alias("revenue"))
    rates = resellers.groupBy("reseller_id").agg(
        F.max("commission_pct").alias("commission_pct"),
        F.min(F.trim("reseller_name")).alias("reseller_name"),
    )
    joined = monthly.join(rates, "reseller_id", "left")
    return joined.select(
        "reseller_id",
        "month",
        "reseller_name",
        "revenue",
        F.col("commission_pct").cast("decimal(5,4)").alias("commission_pct"),
        F.round(F.col("revenue") * F.col("commission_pct"), 2).cast("decimal(22,2)").alias("commission"),
    )


def order_method_mix(fact: DataFrame, order_methods: DataFrame) -> DataFrame:
    """Share of each order method within each channel."""
    counts = fact.groupBy("channel", "order_method_id").agg(F.count(F.lit(1)).alias("sale_count"))
    names = broadcast_if_small(
        order_methods.groupBy("order_method_id").agg(F.min("order_method_name").alias("order_method_name")),
        SMALL_TABLE_ROWS,
    )
    joined = counts.join(names, "order_method_id", "left")
    channel_total = F.sum("sale_count").over(Window.partitionBy("channel"))
    return joined.select(
        "channel",
        "order_method_id",
        "order_method_name",
        F.col("sale_count").cast("bigint"),
        (F.col("sale_count") / channel_total).cast("double").alias("share"),
    )


def known_customer_ids(customers: DataFrame) -> DataFrame:
    """Distinct lower-case customer ids of the customer table (``customer_id``, ``is_known``)."""
    return (
        customers.where(F.col("customer_id").isNotNull())
        .select(F.lower("customer_id").alias("customer_id"))
        .distinct()
        .withColumn("is_known", F.lit(True))
    )


def customer_channel_profile(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: sales, spend, channels used, first and last sale, known or not."""
    sales = fact.where(F.col("customer_id").isNotNull())
    profile = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        _sum_or_zero("amount").alias("total_amount"),
        F.size(F.collect_set("channel")).alias("channels"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )
    joined = profile.join(known_customer_ids(customers), "customer_id", "left")
    return joined.select(
        "customer_id",
        F.col("sale_count").cast("bigint"),
        "total_amount",
        F.col("channels").cast("int"),
        "first_sale",
        "last_sale",
        F.coalesce("is_known", F.lit(False)).alias("is_known"),
    )


def unknown_customer_sales(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per channel: sales, sales without a customer, and sales naming an unknown one.

    Sales are first counted per (channel, customer), so the lookup of known
    customers joins one row per customer -- a customer holding a large share
    of all sales adds no weight to any join task.
    """
    per_customer = fact.groupBy("channel", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    flagged = per_customer.join(known_customer_ids(customers), "customer_id", "left")
    return flagged.groupBy("channel").agg(
        F.sum("_n").cast("bigint").alias("sales"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_customer"),
        F.coalesce(
            F.sum(F.when(F.col("customer_id").isNotNull() & F.col("is_known").isNull(), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("unknown_customer"),
    )


def product_lookup(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Direct sales with their product's name and price (unknown products dropped)."""
    catalogue = broadcast_if_small(products.select("product_id", "product_name", "price"), SMALL_TABLE_ROWS)
    return transactions.select("transaction_id", "product_id", "quantity").join(catalogue, "product_id", "inner").select(
        "transaction_id", "product_id", "quantity", "product_name", "price"
    )


def line_amounts(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Price times quantity per direct sale with a known product."""
    looked = product_lookup(transactions, products)
    return looked.select(
        "transaction_id",
        "price",
        "quantity",
        (F.col("price") * F.col("quantity")).cast("decimal(12,2)").alias("line_amount"),
    )


def amount_consistency_check(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct direct sales whose amount differs from price times quantity."""
    prices = broadcast_if_small(products.select("product_id", "price"), SMALL_TABLE_ROWS)
    joined = transactions.distinct().join(prices, "product_id", "inner")
    expected = (F.col("price") * F.col("quantity")).cast("decimal(12,2)")
    checked = joined.select("transaction_id", "product_id", "quantity", "amount", expected.alias("expected_amount"))
    return checked.where(
        F.col("amount").isNotNull() & F.col("expected_amount").isNotNull() & (F.col("amount") != F.col("expected_amount"))
    ).withColumn("difference", (F.col("amount") - F.col("expected_amount")).cast("decimal(13,2)"))


def direct_sales_quarantine(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Classify distinct direct sales as clean or quarantined, with the reason.

    In order: ``key_collision`` (the id is held by two or more distinct rows),
    ``unknown_product``, ``no_date``, else ``clean``.
    """
    rows = materialize(transactions.distinct(), "distinct-sales")
    holders = rows.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_holders"))
    ids = broadcast_if_small(products.select("product_id").distinct().withColumn("_known", F.lit(True)), SMALL_TABLE_ROWS)
    tagged = rows.join(holders, "transaction_id", "left").join(ids, "product_id", "left")
    status = (
        F.when(F.col("_holders") >= 2, F.lit("key_collision"))
        .when(F.col("product_id").isNull() | F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("transaction_date").isNull(), F.lit("no_date"))
        .otherwise(F.lit("clean"))
    )
    return tagged.select(*transactions.columns, status.alias("status"))


def late_feed_rows(csv_rows: DataFrame, xml_rows: DataFrame) -> DataFrame:
    """Feed rows dated before the day their file reports, with the lag in days."""

    def lagged(rows: DataFrame, channel: str) -> DataFrame:
        day = file_day(F.col("imported_file"))
        return rows.select(
            F.lit(channel).alias("channel"),
            "imported_file",
            F.col("transaction_id").cast("int").alias("transaction_id"),
            "transaction_date",
            day.alias("file_day"),
        )

    both = lagged(csv_rows, "csv").unionByName(lagged(xml_rows, "xml"))
    late = both.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") < F.col("file_day")))
    return late.withColumn("lag_days", F.datediff("file_day", "transaction_date").cast("int"))


def duplicate_deliveries(csv_files: DataFrame, xml_files: DataFrame) -> DataFrame:
    """File names delivered more than once, and how many versions differ.

    Content is compared through its SHA-256 digest and length, so the shuffle
    carries 40 bytes per file instead of the file text.
    """
    from salesloom.functions.files import base_name

    files = csv_files.unionByName(xml_files).select(
        base_name(F.col("file_path")).alias("imported_file"),
        "received_at",
        F.sha2("content", 256).alias("_digest"),
        F.octet_length("content").alias("_bytes"),
    )
    grouped = files.groupBy("imported_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("_digest", "_bytes").alias("distinct_contents"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return grouped.where(F.col("deliveries") > 1).select(
        "imported_file",
        F.col("deliveries").cast("bigint"),
        F.col("distinct_contents").cast("bigint"),
        "first_received_at",
        "last_received_at",
    )


def csv_resellers(resellers: DataFrame) -> DataFrame:
    """Distinct resellers that send CSV files (even ids)."""
    return resellers.where(F.col("reseller_id") % 2 == 0).select("reseller_id").distinct()


def _reseller_days(reseller_ids: DataFrame, last_day: Column) -> DataFrame:
    """Every (reseller_id, sales_date) from the calendar start to ``last_day``.

    ``last_day`` is a scalar subquery; each reseller row expands its own day
    range, so no two data-sized inputs are paired.
    """
    return reseller_ids.select("reseller_id", F.explode(calendar_days(last_day)).alias("sales_date"))


def dense_daily_buckets(csv_rows: DataFrame, resellers: DataFrame) -> DataFrame:
    """Sales and amount for every CSV reseller and calendar day, empty days included."""
    sales = csv_rows.select(
        reseller_from_filename(F.col("imported_file")).cast("bigint").alias("reseller_id"),
        F.col("transaction_date").alias("sales_date"),
        "total_amount",
    )
    per_day = sales.groupBy("reseller_id", "sales_date").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").alias("amount_total")
    )
    # The small per-day table is written once; the calendar's end and the
    # join both read that copy, so the feed is parsed a single time.
    per_day = materialize(per_day, "daily-buckets")
    last = per_day.select(F.max("sales_date")).scalar()
    spine = _reseller_days(csv_resellers(resellers), last)
    joined = spine.join(per_day, ["reseller_id", "sales_date"], "left")
    return joined.select(
        "reseller_id",
        "sales_date",
        F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
        F.coalesce("amount_total", F.lit(0)).cast("decimal(22,2)").alias("amount_total"),
    )


def feed_completeness(feed_files: DataFrame, resellers: DataFrame) -> DataFrame:
    """For every CSV reseller and calendar day: deliveries, first arrival, latest outcome."""
    named = feed_files.select(
        "file_path",
        "received_at",
        "outcome",
        "imported_file",
        F.regexp_extract("imported_file", r"^DailySales_([0-9]{8})_([0-9]+)\.csv$", 2).alias("_rid"),
        file_day(F.col("imported_file")).alias("sales_date"),
    )
    # one row per file: written once so the calendar end and the counts share one parse
    named = materialize(named, "completeness-files")
    exact = named.where(
        (F.col("_rid") != "")
        & F.col("sales_date").isNotNull()
        & (
            F.col("imported_file")
            == F.concat(F.lit("DailySales_"), F.date_format("sales_date", "yyyyddMM"), F.lit("_"), F.col("_rid").try_cast("bigint").cast("string"), F.lit(".csv"))
        )
    ).withColumn("reseller_id", F.col("_rid").try_cast("bigint"))
    stats = exact.groupBy("reseller_id", "sales_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max_by("outcome", F.struct("received_at", "file_path")).alias("latest_outcome"),
    )
    last = named.select(F.max("sales_date")).scalar()
    spine = _reseller_days(csv_resellers(resellers), last)
    joined = spine.join(stats, ["reseller_id", "sales_date"], "left")
    return joined.select(
        "reseller_id",
        "sales_date",
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        "first_received_at",
        "latest_outcome",
    )


def calendar_semi_join(xml_rows: DataFrame) -> DataFrame:
    """XML sales dated on a calendar day (calendar start through their latest date)."""
    # the calendar ends at the latest of these dates, so only its start can exclude one
    kept = xml_rows.where(F.col("transaction_date") >= F.lit(CALENDAR_START))
    return kept.select("imported_file", "reseller_id", "transaction_id", "transaction_date")


def daily_demand_forecast(fact: DataFrame, horizon: int = 28, window_days: int = 28, profile_days: int = 56) -> DataFrame:
    """Daily units per product and channel for the ``horizon`` days after the history.

    Level: mean daily units of the product in the channel over the last
    ``window_days`` days (days without sales count as zero). Weekly shape: the
    channel's units on each weekday over the last ``profile_days`` days,
    relative to its daily mean. Forecast = level x weekday factor. All steps
    are grouped aggregations; nothing is fitted on the driver.
    """
    sales = fact.where(F.col("product_name").isNotNull() & F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull())
    daily = sales.groupBy("product_name", "channel", "transaction_date").agg(F.sum("quantity").alias("quantity"))
    # the per-day table is small and read by every branch below: write it once
    daily = materialize(daily, "forecast-daily")
    recent = daily.withColumn("_end", daily.select(F.max("transaction_date")).scalar())
    level = (
        recent.groupBy("product_name", "channel", "_end")
        .agg(F.sum(F.when(F.col("transaction_date") > F.date_sub("_end", window_days), F.col("quantity")).otherwise(0)).alias("_sum"))
        .select("product_name", "channel", "_end", (F.col("_sum") / F.lit(window_days)).alias("level"))
    )
    profile_rows = recent.where(F.col("transaction_date") > F.date_sub("_end", profile_days))
    by_weekday = profile_rows.groupBy("channel", F.dayofweek("transaction_date").alias("weekday")).agg(
        F.sum("quantity").alias("_units")
    )
    channel_mean = profile_rows.groupBy("channel").agg((F.sum("quantity") / F.lit(7)).alias("_mean"))
    factors = by_weekday.join(channel_mean, "channel").select(
        "channel", "weekday", (F.col("_units") / F.col("_mean")).alias("factor")
    )
    days = F.sequence(F.date_add("_end", 1), F.date_add("_end", horizon), F.expr("interval 1 day"))
    future = level.select("product_name", "channel", "level", F.explode(days).alias("forecast_date"))
    future = future.withColumn("weekday", F.dayofweek("forecast_date"))
    out = future.join(F.broadcast(factors), ["channel", "weekday"], "left")
    return out.select(
        "product_name",
        "channel",
        "forecast_date",
        F.round(F.col("level") * F.coalesce("factor", F.lit(0.0)), 4).cast("double").alias("forecast_units"),
    )


# Reference SQL (DuckDB) for the sales jobs, over the input tables.
FEED_CURRENT_CTE = """feed_all AS (
  SELECT sender AS reseller_id, transaction_id, 'csv' AS channel, customer_id, t_product_name AS product_name,
    quantity, total_amount,
    CASE WHEN regexp_full_match(t_order_method, '[+-]?[0-9]+') THEN TRY_CAST(t_order_method AS INTEGER) END AS order_method_id,
    t_city AS city, transaction_date, imported_file, received_at, file_path, line_number
  FROM csv_loaded
  UNION ALL
  SELECT reseller_id, transaction_id, 'xml', customer_id, product_name, quantity, total_amount, order_method_id,
    city, transaction_date, imported_file, received_at, file_path, line_number
  FROM xml_rows
),
feed_current AS (
  SELECT reseller_id, transaction_id, unnest(arg_max(
    {'channel': channel, 'customer_id': customer_id, 'product_name': product_name, 'quantity': quantity,
     'total_amount': total_amount, 'order_method_id': order_method_id, 'city': city,
     'transaction_date': transaction_date, 'imported_file': imported_file, 'received_at': received_at},
    {'r': received_at, 'f': file_path, 'l': line_number}))
  FROM feed_all GROUP BY reseller_id, transaction_id
),
fact AS (
  SELECT 'direct' AS channel, CAST(0 AS BIGINT) AS reseller_id, CAST(d.transaction_id AS BIGINT) AS transaction_id,
    lower(d.customer_id) AS customer_id, p.product_name, d.quantity, d.amount, d.order_method_id, d.transaction_date
  FROM (SELECT DISTINCT * FROM direct_transactions) d LEFT JOIN products p USING (product_id)
  UNION ALL
  SELECT channel, CAST(reseller_id AS BIGINT), CAST(transaction_id AS BIGINT), lower(customer_id), product_name,
    quantity, total_amount, order_method_id, transaction_date
  FROM feed_current
)"""

WITH_FACT = f"WITH {_CSV}, {_XML}, {FEED_CURRENT_CTE}"

FEED_CURRENT_SQL = f"""{WITH_FACT}
SELECT reseller_id, transaction_id, channel, customer_id, product_name, quantity, total_amount, order_method_id,
  city, transaction_date, imported_file, received_at FROM feed_current"""

CHANNEL_SALES_FACT_SQL = f"""{WITH_FACT}
SELECT channel, reseller_id, transaction_id, customer_id,
  md5(CAST(reseller_id AS VARCHAR) || '-' || coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
  product_name, quantity, amount, order_method_id, transaction_date FROM fact"""

DAILY_RESELLER_REVENUE_SQL = f"""{WITH_FACT}
SELECT reseller_id, transaction_date AS sales_date, CAST(count(*) AS BIGINT) AS sale_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM fact WHERE transaction_date IS NOT NULL GROUP BY reseller_id, transaction_date"""

PRODUCT_SALES_RANKING_SQL = f"""{WITH_FACT},
monthly AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, product_name,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
  FROM fact WHERE product_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
)
SELECT month, CAST(rank AS INTEGER) AS rank, product_name, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_name ASC) AS rank FROM monthly)
WHERE rank <= 10"""

ORDER_METHOD_MIX_SQL = f"""{WITH_FACT},
counts AS (SELECT channel, order_method_id, count(*) AS sale_count FROM fact GROUP BY ALL),
names AS (SELECT order_method_id, min(order_method_name) AS order_method_name FROM order_methods GROUP BY ALL)
SELECT c.channel, c.order_method_id, n.order_method_name, CAST(c.sale_count AS BIGINT) AS sale_count,
  CAST(c.sale_count AS DOUBLE) / sum(c.sale_count) OVER (PARTITION BY c.channel) AS share
FROM counts c LEFT JOIN names n ON c.order_method_id = n.order_method_id"""

UNKNOWN_CUSTOMER_SALES_SQL = f"""{WITH_FACT},
known AS (SELECT DISTINCT lower(customer_id) AS customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT channel, CAST(count(*) AS BIGINT) AS sales,
  CAST(count(*) FILTER (WHERE f.customer_id IS NULL) AS BIGINT) AS null_customer,
  CAST(count(*) FILTER (WHERE f.customer_id IS NOT NULL AND k.customer_id IS NULL) AS BIGINT) AS unknown_customer
FROM fact f LEFT JOIN known k ON f.customer_id = k.customer_id GROUP BY channel"""

CUSTOMER_CHANNEL_PROFILE_SQL = f"""{WITH_FACT},
known AS (SELECT DISTINCT lower(customer_id) AS customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT f.customer_id, CAST(count(*) AS BIGINT) AS sale_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS total_amount,
  CAST(count(DISTINCT channel) AS INTEGER) AS channels, min(transaction_date) AS first_sale,
  max(transaction_date) AS last_sale, bool_or(k.customer_id IS NOT NULL) AS is_known
FROM fact f LEFT JOIN known k ON f.customer_id = k.customer_id
WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id"""

RESELLER_COMMISSION_SQL = f"""{WITH_FACT},
monthly AS (
  SELECT CAST(reseller_id AS BIGINT) AS reseller_id, date_trunc('month', transaction_date)::DATE AS month,
    CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM feed_current WHERE transaction_date IS NOT NULL GROUP BY ALL
),
rates AS (SELECT reseller_id, max(commission_pct) AS commission_pct, min(trim(reseller_name)) AS reseller_name
          FROM resellers GROUP BY reseller_id)
SELECT m.reseller_id, m.month, r.reseller_name, m.revenue, r.commission_pct,
  CAST(round(m.revenue * r.commission_pct, 2) AS DECIMAL(22,2)) AS commission
FROM monthly m LEFT JOIN rates r USING (reseller_id)"""

CSV_FEED_ROWS_SQL = f"""{WITH_FACT}
SELECT transaction_id, reseller_id, product_name, quantity, total_amount, CAST(order_method_id AS VARCHAR) AS order_method,
  customer_id, city, transaction_date
FROM feed_current WHERE channel = 'csv' AND transaction_date IS NOT NULL"""

RESELLER_SEQUENCE_SQL = f"""{WITH_FACT}
SELECT reseller_id, transaction_id, transaction_date,
  CAST(row_number() OVER (PARTITION BY reseller_id ORDER BY transaction_date ASC NULLS LAST, transaction_id) - 1 AS BIGINT) AS sequence_id
FROM feed_current"""

PRODUCT_LOOKUP_SQL = """SELECT d.transaction_id, d.product_id, d.quantity, p.product_name, p.price
FROM direct_transactions d JOIN products p USING (product_id)"""

LINE_AMOUNT_SQL = """SELECT d.transaction_id, p.price, d.quantity, CAST(p.price * d.quantity AS DECIMAL(12,2)) AS line_amount
FROM direct_transactions d JOIN products p USING (product_id)"""

AMOUNT_CONSISTENCY_SQL = """SELECT transaction_id, product_id, quantity, amount, expected_amount,
  CAST(amount - expected_amount AS DECIMAL(13,2)) AS difference FROM (
  SELECT d.transaction_id, d.product_id, d.quantity, d.amount, CAST(p.price * d.quantity AS DECIMAL(12,2)) AS expected_amount
  FROM (SELECT DISTINCT * FROM direct_transactions) d JOIN products p USING (product_id))
WHERE amount IS NOT NULL AND expected_amount IS NOT NULL AND amount <> expected_amount"""

DIRECT_SALES_QUARANTINE_SQL = """WITH rows AS (SELECT DISTINCT * FROM direct_transactions),
holders AS (SELECT transaction_id, count(*) AS n FROM rows GROUP BY transaction_id)
SELECT r.transaction_id, r.customer_id, r.product_id, r.amount, r.quantity, r.transaction_date,
  CASE WHEN h.n >= 2 THEN 'key_collision'
       WHEN r.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
       WHEN r.transaction_date IS NULL THEN 'no_date' ELSE 'clean' END AS status
FROM rows r LEFT JOIN holders h USING (transaction_id)
LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON r.product_id = p.product_id"""

DUPLICATE_DELIVERIES_SQL = """WITH files AS (
  SELECT regexp_extract(file_path, '[^/]*$') AS imported_file, received_at, content FROM feed_csv_files
  UNION ALL SELECT regexp_extract(file_path, '[^/]*$'), received_at, content FROM feed_xml_files)
SELECT imported_file, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT content) AS BIGINT) AS distinct_contents,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM files GROUP BY imported_file HAVING count(*) > 1"""

LATE_FEED_ROWS_SQL = f"""WITH {_CSV}, {_XML},
feed AS (
  SELECT 'csv' AS channel, imported_file, transaction_id, transaction_date FROM csv_loaded
  UNION ALL SELECT 'xml', imported_file, transaction_id, transaction_date FROM xml_rows)
SELECT channel, imported_file, transaction_id, transaction_date, file_day,
  CAST(file_day - transaction_date AS INTEGER) AS lag_days
FROM (SELECT *, TRY_CAST(try_strptime(split_part(imported_file, '_', 2), '%Y%d%m') AS DATE) AS file_day FROM feed)
WHERE transaction_date IS NOT NULL AND transaction_date < file_day"""

CALENDAR_SEMI_JOIN_SQL = f"""WITH {_XML}
SELECT imported_file, reseller_id, transaction_id, transaction_date FROM xml_rows
WHERE transaction_date >= DATE '2024-06-01' AND transaction_date <= (SELECT max(transaction_date) FROM xml_rows)"""

DENSE_DAILY_BUCKETS_SQL = f"""WITH {_CSV},
sales AS (SELECT CAST(sender AS BIGINT) AS reseller_id, transaction_date AS sales_date, total_amount FROM csv_loaded),
spine AS (
  SELECT r.reseller_id, CAST(d.generate_series AS DATE) AS sales_date
  FROM (SELECT DISTINCT reseller_id FROM resellers WHERE reseller_id % 2 = 0) r,
       generate_series(DATE '2024-06-01', (SELECT max(sales_date) FROM sales), INTERVAL 1 DAY) d)
SELECT s.reseller_id, s.sales_date, CAST(count(x.sales_date) AS BIGINT) AS sale_count,
  CAST(coalesce(sum(x.total_amount), 0) AS DECIMAL(22,2)) AS amount_total
FROM spine s LEFT JOIN sales x ON s.reseller_id = x.reseller_id AND s.sales_date = x.sales_date
GROUP BY s.reseller_id, s.sales_date"""

FEED_COMPLETENESS_SQL = f"""WITH {_CSV},
named AS (
  SELECT file_path, received_at, outcome, imported_file,
    regexp_extract(imported_file, '^DailySales_([0-9]{{8}})_([0-9]+)\\.csv$', 2) AS rid,
    CASE WHEN regexp_full_match(split_part(imported_file, '_', 2), '[0-9]{{8}}')
         THEN TRY_CAST(try_strptime(split_part(imported_file, '_', 2), '%Y%d%m') AS DATE) END AS sales_date
  FROM csv_outcome
),
exact AS (
  SELECT *, CAST(rid AS BIGINT) AS reseller_id FROM named
  WHERE rid <> '' AND sales_date IS NOT NULL
    AND imported_file = 'DailySales_' || strftime(sales_date, '%Y%d%m') || '_' || CAST(CAST(rid AS BIGINT) AS VARCHAR) || '.csv'
),
stats AS (
  SELECT reseller_id, sales_date, count(*) AS deliveries, min(received_at) AS first_received_at,
    arg_max(outcome, {{'r': received_at, 'f': file_path}}) AS latest_outcome
  FROM exact GROUP BY ALL
),
spine AS (
  SELECT r.reseller_id, CAST(d.generate_series AS DATE) AS sales_date
  FROM (SELECT DISTINCT reseller_id FROM resellers WHERE reseller_id % 2 = 0) r,
       generate_series(DATE '2024-06-01', (SELECT max(sales_date) FROM named), INTERVAL 1 DAY) d
)
SELECT s.reseller_id, s.sales_date, CAST(coalesce(t.deliveries, 0) AS BIGINT) AS deliveries,
  t.first_received_at, t.latest_outcome
FROM spine s LEFT JOIN stats t USING (reseller_id, sales_date)"""

CSV_DAILY_EXPORT_SQL = f"""{WITH_FACT},
sales AS (SELECT * FROM feed_current WHERE channel = 'csv' AND transaction_date IS NOT NULL),
spine AS (
  SELECT r.reseller_id, CAST(d.generate_series AS DATE) AS sales_date
  FROM (SELECT DISTINCT reseller_id FROM feed_current WHERE channel = 'csv') r,
       generate_series(DATE '2024-06-01', (SELECT max(transaction_date) FROM sales), INTERVAL 1 DAY) d
),
counts AS (SELECT reseller_id, transaction_date AS sales_date, count(*) AS n FROM sales GROUP BY ALL)
SELECT 'DailySales_' || strftime(s.sales_date, '%Y%d%m') || '_' || CAST(s.reseller_id AS VARCHAR) || '.csv' AS file_name,
  CAST(s.reseller_id AS INTEGER) AS reseller_id, s.sales_date, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM spine s LEFT JOIN counts c USING (reseller_id, sales_date)"""

XML_DAILY_EXPORT_SQL = f"""{WITH_FACT}
SELECT 'DailySales_' || strftime(transaction_date, '%Y%d%m') || '_' || CAST(reseller_id AS VARCHAR) || '.xml' AS file_name,
  CAST(reseller_id AS INTEGER) AS reseller_id, transaction_date AS sales_date, CAST(count(*) AS BIGINT) AS row_count
FROM feed_current WHERE channel = 'xml' AND transaction_date >= DATE '2024-06-01' GROUP BY ALL"""

XML_FEED_RECORDS_SQL = f"""{WITH_FACT}
SELECT strftime(transaction_date, '%Y%m%d') AS _date, reseller_id AS _resellerId, transaction_id AS transactionId,
  product_name AS productName, order_method_id AS orderMethod, quantity, total_amount AS totalAmount,
  {{'customer_id': customer_id}} AS customer, strftime(transaction_date, '%Y%m%d') AS createDate, city
FROM feed_current WHERE channel = 'xml' AND transaction_date IS NOT NULL"""

DAILY_REVENUE_STREAM_SQL = f"""WITH {_CSV}, {_XML},
rows AS (
  SELECT sender AS reseller_id, transaction_date, total_amount, received_at FROM csv_loaded
  UNION ALL SELECT reseller_id, transaction_date, total_amount, received_at FROM xml_rows
)
SELECT reseller_id, transaction_date AS sales_date, CAST(count(*) AS BIGINT) AS sale_count,
  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM rows
WHERE transaction_date IS NOT NULL
  AND transaction_date >= CAST(timezone('UTC', received_at) AS DATE) - 7
GROUP BY ALL"""

DAILY_DEMAND_FORECAST_SQL = f"""{WITH_FACT},
sales AS (SELECT product_name, channel, transaction_date, quantity FROM fact
          WHERE product_name IS NOT NULL AND transaction_date IS NOT NULL AND quantity IS NOT NULL),
bounds AS (SELECT max(transaction_date) AS last_day FROM sales),
level AS (SELECT product_name, channel,
            coalesce(sum(quantity) FILTER (WHERE transaction_date > last_day - 28), 0) / 28.0 AS level
          FROM sales, bounds GROUP BY ALL),
profile AS (SELECT channel, dayofweek(transaction_date) AS weekday, sum(quantity) AS units FROM sales, bounds
            WHERE transaction_date > last_day - 56 GROUP BY ALL),
channel_mean AS (SELECT channel, sum(quantity) / 7.0 AS mean FROM sales, bounds
                 WHERE transaction_date > last_day - 56 GROUP BY ALL),
horizon AS (SELECT CAST(generate_series AS DATE) AS forecast_date FROM bounds,
            generate_series(last_day + 1, last_day + 28, INTERVAL 1 DAY))
SELECT l.product_name, l.channel, h.forecast_date,
  round(l.level * coalesce(p.units / m.mean, 0.0), 4) AS forecast_units
FROM level l CROSS JOIN horizon h
LEFT JOIN profile p ON p.channel = l.channel AND p.weekday = dayofweek(h.forecast_date)
LEFT JOIN channel_mean m ON m.channel = l.channel"""
