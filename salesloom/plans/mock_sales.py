"""A mock table of direct sales, drawn from the product catalogue and the order methods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.dates import CALENDAR_START
from salesloom.functions.numbers import line_amount


def mock_sales(products: DataFrame, order_methods: DataFrame, rows: int, end: dt.date, seed: int, loaded_at: Column) -> DataFrame:
    """``rows`` made-up sales from the calendar's start to ``end``.

    Every draw is a hash of the seed, the sale's id and the drawn column, so
    the same seed gives the same sales however the work is divided. Without
    products or order methods these columns are NULL.
    """
    spark = products.sparkSession
    catalogue = products.where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("price").alias("price"))
    catalogue = catalogue.select((F.row_number().over(Window.orderBy("product_id")) - 1).cast("bigint").alias("_p"), "product_id", "price")
    methods = order_methods.agg(F.array_sort(F.collect_set("order_method_id")).alias("_methods"))

    def draw(column: str, count: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "transaction_id", F.lit(column)), count.cast("bigint"))

    days = (end - CALENDAR_START).days + 1
    digits = F.md5(F.concat_ws("-", F.lit(seed), "transaction_id", F.lit("customer")))
    variant = F.substring(F.lit("89ab"), (draw("variant", F.lit(4)) + 1).cast("int"), F.lit(1))
    parts = [F.substring(digits, 1, 8), F.substring(digits, 9, 4), F.concat(F.lit("4"), F.substring(digits, 14, 3))]
    parts += [F.concat(variant, F.substring(digits, 18, 3)), F.substring(digits, 21, 12)]
    sales = spark.range(1, rows + 1).select(F.col("id").alias("transaction_id"))
    sales = sales.crossJoin(F.broadcast(methods)).select(  # one row with the few order methods
        "transaction_id",
        F.concat_ws("-", *parts).alias("customer_id"),
        draw("product", F.lit(max(1, catalogue.count()))).alias("_p"),
        (draw("quantity", F.lit(4)) + 1).cast("int").alias("quantity"),
        F.get("_methods", draw("method", F.greatest(F.size("_methods"), F.lit(1))).cast("int")).cast("int").alias("order_method_id"),
        F.date_add(F.lit(CALENDAR_START), draw("day", F.lit(days)).cast("int")).alias("transaction_date"),
    )
    return sales.join(catalogue, "_p", "left").select(
        "transaction_id",
        "customer_id",
        F.col("product_id").cast("bigint").alias("product_id"),
        line_amount(F.col("price"), F.col("quantity")).alias("amount"),
        "quantity",
        "order_method_id",
        "transaction_date",
        loaded_at.alias("load_timestamp"),
    )
