"""Reports for planning: the monthly sales cube, products bought together, and feed sales that never arrived."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.plans.sales import FEED_CURRENT_SQL, WITH_FACT
from salesloom.session import materialize

DIMENSIONS = ["month", "channel", "order_method_id", "product_name"]
#: About how many rows one task sorts to mark customers.
ROWS_PER_TASK = 200_000


def _number(subset: Sequence[str]) -> int:
    """The ``grouping_id`` of rows that are grouped by ``subset``."""
    return sum(1 << i for i, d in enumerate(reversed(DIMENSIONS)) if d not in subset)


def _marked(small: DataFrame) -> DataFrame:
    """Adds ``marks``, whose bit n is set in one row of every customer and combination of values of subset n.

    All rows of a customer lie in one partition. ``small`` is counted first,
    so that a task sorts about as many rows whatever there are in all.
    """
    known = F.col("customer_id").isNotNull()
    spread = small.repartition(small.count() // ROWS_PER_TASK + 1, "customer_id")
    marked = spread.withColumn("marks", F.when(known, 1 << _number(DIMENSIONS)).otherwise(0))  # one row for each whole combination
    for size in range(len(DIMENSIONS)):
        for subset in combinations(DIMENSIONS, size):
            group = Window.partitionBy("customer_id", *subset).orderBy(*[d for d in DIMENSIONS if d not in subset])
            first = known & (F.row_number().over(group) == 1)
            marked = marked.withColumn("marks", F.col("marks").bitwiseOR(F.when(first, 1 << _number(subset)).otherwise(0)))
    return marked


def monthly_sales_cube(fact: DataFrame) -> DataFrame:
    """Sales, revenue and customers for every combination of ``DIMENSIONS`` and every subtotal.

    ``dimensions`` names the columns that a row is grouped by; the others are
    NULL. Each customer is marked once for every group they count in, so that
    marks add up like sales do. The subtotals are then made from the finest
    groups, which are far fewer than there are sales.
    """
    dated = fact.withColumn("month", F.trunc("transaction_date", "month"))
    small = dated.groupBy(*DIMENSIONS, "customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    small = materialize(small, "customer-sales")
    subsets = range(1 << len(DIMENSIONS))
    counts = [F.count_if(F.getbit("marks", F.lit(i)) == 1).alias(f"customers_{i}") for i in subsets]
    finest = _marked(small).groupBy(*DIMENSIONS).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), *counts)
    named = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS]).alias("dimensions")
    cube = finest.cube(*DIMENSIONS).agg(
        named,
        F.sum("n").alias("sale_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.get(F.array(*[F.sum(f"customers_{i}") for i in subsets]), F.grouping_id().cast("int")).alias("customers"),
    )
    return cube.where("sale_count > 0").select("dimensions", *DIMENSIONS, "sale_count", "revenue", "customers")


def product_affinity(fact: DataFrame) -> DataFrame:
    """For each ordered pair of products, how many customers bought both, and how much more often than by chance.

    A customer counts once for a product, so the pairs of one customer are
    bounded by the catalogue, whatever they buy.
    """
    bought = fact.where("customer_id is not null and product_name is not null").select("customer_id", "product_name").distinct()
    bought = materialize(bought, "bought-products")
    everyone = bought.select(F.count_distinct("customer_id")).scalar()
    each = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"))
    other = bought.withColumnRenamed("product_name", "other_product")
    both = bought.join(other, "customer_id").where("product_name <> other_product").groupBy("product_name", "other_product").agg(F.count(F.lit(1)).alias("both_customers"))
    others = each.select(F.col("product_name").alias("other_product"), F.col("customers").alias("_others"))
    confidence = F.col("both_customers") / F.col("customers")
    lift = F.col("both_customers") * everyone / (F.col("customers") * F.col("_others"))
    found = both.join(each, "product_name").join(others, "other_product")
    return found.select("product_name", "other_product", "customers", "both_customers", confidence.alias("confidence"), lift.cast("double").alias("lift"))


def missing_feed_sales(current: DataFrame, width: int = 100_000) -> DataFrame:
    """Runs of transaction numbers that a reseller must have given but that never arrived.

    Numbers start at 0 without gaps. Each is compared with the one before it
    in its slice of ``width`` numbers, and the first of a slice with the last
    of the slices before, so no task holds all sales of a reseller.
    """
    sales = current.where("transaction_id >= 0").select("reseller_id", "transaction_id", "transaction_date", F.floor(F.col("transaction_id") / width).alias("slice"))
    sales = materialize(sales, "sale-numbers")
    sale = F.struct("transaction_id", "transaction_date")
    ends = sales.groupBy("reseller_id", "slice").agg(F.max_by(sale, "transaction_id").alias("end"))
    earlier = F.lag("end").over(Window.partitionBy("reseller_id").orderBy("slice")).alias("earlier")
    before = F.lag(sale).over(Window.partitionBy("reseller_id", "slice").orderBy("transaction_id"))
    found = sales.withColumn("before", before).join(ends.select("reseller_id", "slice", earlier), ["reseller_id", "slice"])
    found = found.withColumn("before", F.coalesce("before", "earlier"))
    first = F.coalesce(F.col("before.transaction_id") + 1, F.lit(0))
    return found.where(first < F.col("transaction_id")).select(
        "reseller_id",
        first.alias("first_missing"),
        (F.col("transaction_id") - 1).alias("last_missing"),
        (F.col("transaction_id") - first).cast("bigint").alias("missing_sales"),
        F.col("before.transaction_date").alias("date_before"),
        F.col("transaction_date").alias("date_after"),
    )


MONTHLY_SALES_CUBE_SQL = f"""{WITH_FACT}, dated AS (SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM fact)
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END,
    CASE WHEN grouping(order_method_id) = 0 THEN 'order_method_id' END, CASE WHEN grouping(product_name) = 0 THEN 'product_name' END) AS dimensions,
  month, channel, order_method_id, product_name, CAST(count(*) AS BIGINT) AS sale_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM dated GROUP BY CUBE (month, channel, order_method_id, product_name) HAVING count(*) > 0"""

PRODUCT_AFFINITY_SQL = f"""{WITH_FACT},
bought AS (SELECT DISTINCT customer_id, product_name FROM fact WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
each AS (SELECT product_name, count(*) AS customers FROM bought GROUP BY ALL)
SELECT a.product_name, b.product_name AS other_product, CAST(any_value(x.customers) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS both_customers,
  count(*) / any_value(x.customers) AS confidence,
  count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (any_value(x.customers) * any_value(y.customers)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
JOIN each x ON x.product_name = a.product_name JOIN each y ON y.product_name = b.product_name
GROUP BY a.product_name, b.product_name"""

MISSING_FEED_SALES_SQL = f"""WITH sales AS ({FEED_CURRENT_SQL}),
following AS (
  SELECT *, lag(transaction_id, 1, -1) OVER w + 1 AS first_missing, lag(transaction_date) OVER w AS date_before
  FROM sales WHERE transaction_id >= 0 WINDOW w AS (PARTITION BY reseller_id ORDER BY transaction_id)
)
SELECT reseller_id, CAST(first_missing AS INTEGER) AS first_missing, CAST(transaction_id - 1 AS INTEGER) AS last_missing,
  CAST(transaction_id - first_missing AS BIGINT) AS missing_sales, date_before, transaction_date AS date_after
FROM following WHERE first_missing < transaction_id"""
