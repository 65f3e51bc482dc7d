"""The daily load: one run stores the sales that arrived on one day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import utc_date
from salesloom.session import materialize, release
from salesloom.sinks.versions import VersionedTable
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows_with_origin
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows

COLUMNS = ["channel", "reseller_id", "transaction_id", "customer_id", "product_id", "product_name", "quantity", "amount", "order_method", "city", "transaction_date", "file_path"]


def arrival_span(direct: DataFrame, csv_files: DataFrame, xml_files: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day with input; today if there is none."""
    instants = direct.select(F.col("load_timestamp").alias("t")).unionByName(csv_files.unionByName(xml_files).select(F.col("received_at").alias("t")))
    span = instants.agg(*[F.coalesce(utc_date(f("t")), F.current_date()) for f in (F.min, F.max)]).first()
    return span[0], span[1]


class DailySales:
    """Sales of all channels stored by ``load_date``, the UTC day on which they arrived.

    A run replaces the rows of its own days and touches no other, so any day
    can be run again or filled in later, in any order. A day that no longer
    has sales becomes empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path, ["load_date"])

    def run(self, first: dt.date, direct: DataFrame, csv_files: DataFrame, xml_files: DataFrame, last: dt.date | None = None) -> None:
        """Load the day ``first``, or all days from ``first`` to ``last``.

        Exact repeats of direct sales count once. Only the files of these
        days are parsed.
        """
        last = last or first
        arrived = lambda column: utc_date(F.col(column)).between(F.lit(first), F.lit(last))
        csv = typed_feed_rows_with_origin(csv_feed_files(csv_files.where(arrived("received_at")))).withColumn("channel", F.lit("csv"))
        xml = xml_feed_rows(xml_feed_files(xml_files.where(arrived("received_at"))), keep_origin=True).withColumn("channel", F.lit("xml"))
        files = csv.unionByName(xml, allowMissingColumns=True)
        files = files.withColumn("load_date", utc_date(F.col("received_at"))).withColumnRenamed("total_amount", "amount")
        sales = direct.where(arrived("load_timestamp")).distinct().withColumn("channel", F.lit("direct"))
        sales = sales.withColumn("load_date", utc_date(F.col("load_timestamp"))).withColumn("order_method", F.col("order_method_id").cast("string"))
        every = sales.withColumn("reseller_id", F.lit(0)).unionByName(files, allowMissingColumns=True).select("load_date", *COLUMNS)
        stored = materialize(every, "daily-sales")
        days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("load_date")
        self.table.switch(self.table.write(stored, self.spark.range(1).select(days)))
        release(stored)

    def totals(self) -> DataFrame:
        """``sale_count`` and ``revenue`` of every day and channel with sales."""
        revenue = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
        return self.table.read().groupBy("load_date", "channel").agg(F.count(F.lit(1)).alias("sale_count"), revenue)


DAILY_SALES_SQL = f"""WITH {_CSV}, {_XML},
every AS (
  SELECT load_timestamp AS t, 'direct' AS channel, amount FROM (SELECT DISTINCT * FROM direct_transactions)
  UNION ALL SELECT received_at, 'csv', total_amount FROM csv_loaded
  UNION ALL SELECT received_at, 'xml', total_amount FROM xml_rows
)
SELECT CAST(timezone('UTC', t) AS DATE) AS load_date, channel, CAST(count(*) AS BIGINT) AS sale_count,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM every GROUP BY ALL"""
