"""Running revenue per feed reseller and sales day as files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import utc_date
from salesloom.functions.files import reseller_from_filename
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows_with_origin
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.streaming.common import arrivals, run_available


def counted_feed_rows(files: DataFrame, lateness_days: int) -> DataFrame:
    """Feed rows that count: dated, and at most ``lateness_days`` before their file's arrival day.

    Works on a batch or a streaming frame of landed files of both kinds.
    """
    csv = typed_feed_rows_with_origin(csv_feed_files(files)).select(
        reseller_from_filename(F.col("imported_file")).alias("reseller_id"),
        "transaction_date",
        "total_amount",
        "received_at",
    )
    xml = xml_feed_rows(xml_feed_files(files), keep_origin=True).select(
        "reseller_id", "transaction_date", "total_amount", "received_at"
    )
    rows = csv.unionByName(xml)
    arrival_day = utc_date(F.col("received_at"))
    return rows.where(
        F.col("transaction_date").isNotNull()
        & (F.col("transaction_date") >= F.date_sub(arrival_day, lateness_days))
    )


class RevenueStream:
    """Streaming (reseller, day) sale counts and revenue.

    Each micro-batch stores the sums of its own rows under its batch id, and
    the result adds them up. A batch repeated after a stop overwrites its
    sums, so nothing is lost or counted twice. Rows close by their arrival: one
    that arrives more than ``lateness_days`` after its sales day is left out,
    and no day's sums are held as state, so a wrong future date closes nothing.
    """

    def __init__(self, spark: SparkSession, arrivals_dir: str, root: str, lateness_days: int = 7):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.table_path = f"{root}/daily_revenue"
        self.checkpoint = f"{root}/_checkpoint/revenue"
        self.lateness_days = lateness_days

    def _store(self, files: DataFrame, batch_id: int) -> None:
        sums = (
            counted_feed_rows(files, self.lateness_days)
            .groupBy("reseller_id", F.col("transaction_date").alias("sales_date"))
            .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").alias("revenue"))
        )
        sums.write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id}")

    def run(self, files_per_batch: int | None = None) -> None:
        stream = arrivals(self.spark, self.arrivals_dir, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self._store), self.checkpoint)

    def result(self) -> DataFrame:
        """Current totals over all batches so far."""
        sums = self.spark.read.parquet(self.table_path).groupBy("reseller_id", "sales_date")
        return sums.agg(F.sum("sale_count").alias("sale_count"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")).select(
            F.col("reseller_id").cast("int"), "sales_date", "sale_count", F.col("revenue").cast("decimal(22,2)")
        )
