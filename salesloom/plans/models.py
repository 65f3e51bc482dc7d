"""Raw and staging warehouse models.

Raw models are narrow copies of the source tables with an audit instant;
staging models conform keys. Each is a DataFrame function; jobs store them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.files import reseller_from_filename
from salesloom.functions.keys import surrogate_key
from salesloom.operators.relational import distinct_union, left_join_exact
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML


def raw_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "first_name", "last_name", "email")


def raw_order_methods(order_methods: DataFrame) -> DataFrame:
    return order_methods.select("order_method_id", "order_method_name")


def raw_products(products: DataFrame, load_ts: Column) -> DataFrame:
    return products.select("product_id", "product_name", "price", "city", load_ts.alias("load_timestamp"))


def raw_resellers(resellers: DataFrame) -> DataFrame:
    """Reseller id and name; the commission column is not carried."""
    return resellers.select("reseller_id", "reseller_name")


def raw_transactions(transactions: DataFrame, load_ts: Column) -> DataFrame:
    """Direct sales with a new load instant, ordered by date, undated last."""
    return transactions.select(
        "customer_id",
        "product_id",
        "amount",
        "quantity",
        "order_method_id",
        "transaction_date",
        "transaction_id",
        load_ts.alias("loaded_timestamp"),
    ).orderBy(F.col("transaction_date").asc_nulls_last(), "transaction_id")


def staging_order_method(raw_methods: DataFrame) -> DataFrame:
    """Order-method dimension whose key is a copy of the id."""
    return raw_methods.select(
        F.col("order_method_id").alias("order_method_key"), "order_method_id", "order_method_name"
    )


def channel_union(csv_rows: DataFrame, xml_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (reseller_id, transaction_id, customer_id) over the three channels.

    CSV rows take the sender from their file name, not the row's own
    reseller value; XML rows carry it as an attribute; every direct customer
    is (0, NULL, customer_id). NULLs compare equal and text exactly.
    """
    csv = csv_rows.select(
        reseller_from_filename(F.col("imported_file")).alias("reseller_id"),
        F.col("transaction_id").cast("int").alias("transaction_id"),
        "customer_id",
    )
    xml = xml_rows.select(
        F.col("reseller_id").cast("int").alias("reseller_id"),
        F.col("transaction_id").cast("int").alias("transaction_id"),
        "customer_id",
    )
    direct = customers.select(
        F.lit(0).cast("int").alias("reseller_id"),
        F.lit(None).cast("int").alias("transaction_id"),
        "customer_id",
    )
    return distinct_union(csv, xml, direct)


def staging_customers(csv_rows: DataFrame, xml_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers known per channel under a key hashing channel and customer.

    The channel union is joined back to the customer table; a customer id
    held by several customer rows repeats its union rows, one with no match
    stays once. The join adds no columns -- it only sets multiplicity.
    """
    union = channel_union(csv_rows, xml_rows, customers)
    joined = left_join_exact(union, customers.select("customer_id"), "customer_id")
    return joined.select(
        surrogate_key(F.col("reseller_id"), F.col("customer_id")).alias("customer_key"),
        "reseller_id",
        "transaction_id",
        "customer_id",
    )


def surrogate_keys(union: DataFrame) -> DataFrame:
    """One key per distinct (reseller_id, customer_id) of the channel union."""
    pairs = union.select("reseller_id", "customer_id").distinct()
    return pairs.select(
        "reseller_id", "customer_id", surrogate_key(F.col("reseller_id"), F.col("customer_id")).alias("customer_key")
    )


def customer_left_join(csv_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """CSV feed sales with the matching direct customer's details, unmatched kept."""
    left = csv_rows.select("imported_file", "transaction_id", "customer_id")
    right = customers.select("customer_id", "first_name", "last_name", "email")
    return left_join_exact(left, right, "customer_id").select(
        "imported_file", "transaction_id", "customer_id", "first_name", "last_name", "email"
    )


def customer_key_multiplicity(staging: DataFrame) -> DataFrame:
    """Per customer key: its (reseller, customer) pair, row count and distinct sales."""
    return staging.groupBy("customer_key").agg(
        F.first("reseller_id").alias("reseller_id"),
        F.first("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("sales"),
    )


__all__ = [
    "channel_union",
    "customer_key_multiplicity",
    "customer_left_join",
    "raw_customers",
    "raw_order_methods",
    "raw_products",
    "raw_resellers",
    "raw_transactions",
    "staging_customers",
    "staging_order_method",
    "surrogate_keys",
]


# Reference SQL (DuckDB) for the models, over the input tables.

RAW_CUSTOMERS_SQL = "SELECT customer_id, first_name, last_name, email FROM customers"
RAW_ORDER_METHODS_SQL = "SELECT order_method_id, order_method_name FROM order_methods"
RAW_RESELLERS_SQL = "SELECT reseller_id, reseller_name FROM resellers"
RAW_PRODUCTS_SQL = """SELECT product_id, product_name, price, city,
  TIMESTAMPTZ '2025-06-01 00:00:00+00' AS load_timestamp FROM products"""
RAW_TRANSACTIONS_SQL = """SELECT customer_id, product_id, amount, quantity, order_method_id, transaction_date,
  transaction_id, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS loaded_timestamp
FROM direct_transactions ORDER BY transaction_date ASC NULLS LAST"""
STAGING_ORDER_METHOD_SQL = """SELECT order_method_id AS order_method_key, order_method_id, order_method_name
FROM order_methods"""

_CHANNEL_UNION_CTE = """channel_union AS (
  SELECT sender AS reseller_id, transaction_id, customer_id FROM csv_loaded
  UNION SELECT reseller_id, transaction_id, customer_id FROM xml_rows
  UNION SELECT 0, CAST(NULL AS INTEGER), customer_id FROM customers
)"""

CHANNEL_UNION_SQL = f"""WITH {_CSV}, {_XML}, {_CHANNEL_UNION_CTE}
SELECT * FROM channel_union"""

SURROGATE_KEY_SQL = f"""WITH {_CSV}, {_XML}, {_CHANNEL_UNION_CTE}
SELECT reseller_id, customer_id,
  md5(CAST(reseller_id AS VARCHAR) || '-' || coalesce(customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key
FROM (SELECT DISTINCT reseller_id, customer_id FROM channel_union)"""

STAGING_CUSTOMERS_SQL = f"""WITH {_CSV}, {_XML}, {_CHANNEL_UNION_CTE}
SELECT md5(CAST(u.reseller_id AS VARCHAR) || '-' || coalesce(u.customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
  u.reseller_id, u.transaction_id, u.customer_id
FROM channel_union u LEFT JOIN customers c ON u.customer_id = c.customer_id"""

CUSTOMER_KEY_MULTIPLICITY_SQL = f"""WITH {_CSV}, {_XML}, {_CHANNEL_UNION_CTE},
staged AS (
  SELECT md5(CAST(u.reseller_id AS VARCHAR) || '-' || coalesce(u.customer_id, '_dbt_utils_surrogate_key_null_')) AS customer_key,
    u.reseller_id, u.transaction_id, u.customer_id
  FROM channel_union u LEFT JOIN customers c ON u.customer_id = c.customer_id
)
SELECT customer_key, any_value(reseller_id) AS reseller_id, any_value(customer_id) AS customer_id,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT transaction_id) AS BIGINT) AS sales
FROM staged GROUP BY customer_key"""

CUSTOMER_LEFT_JOIN_SQL = f"""WITH {_CSV}
SELECT l.imported_file, l.transaction_id, l.customer_id, c.first_name, c.last_name, c.email
FROM csv_loaded l LEFT JOIN customers c ON l.customer_id = c.customer_id"""

XML_FEED_EXTRACT_SQL = f"""WITH {_XML}
SELECT reseller_id, transaction_id, customer_id, product_name, order_method_id, quantity, total_amount, city,
  transaction_date, create_date, imported_file FROM xml_rows"""
