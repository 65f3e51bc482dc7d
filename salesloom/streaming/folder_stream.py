"""Typed sales from the CSV and XML files that arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.files import reseller_from_filename
from salesloom.plans.landing import file_outcomes
from salesloom.session import materialize, release
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows_with_origin
from salesloom.sources.landing import empty_feed_files, shared_listing, stream_landing_folder
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.streaming.common import run_available, write_batch

#: Batch under which files without a byte are logged.
EMPTY_FILES = -1
COLUMNS = [
    "channel",
    "reseller_id",
    "transaction_id",
    "customer_id",
    "product_name",
    "quantity",
    "total_amount",
    "order_method",
    "city",
    "transaction_date",
    "file_path",
]


class FolderStream:
    """Appends the sales of every good file to a stored table, and logs the files that gave none.

    ``root`` holds the sales, the log and the checkpoint, from which a
    restarted stream goes on without losing or repeating a file.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str):
        self.spark = spark
        self.folder = folder
        self.sales_path = f"{root}/feed_sales"
        self.log_path = f"{root}/rejected_files"
        self.checkpoint = f"{root}/_checkpoint/folder"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        csv = materialize(csv_feed_files(batch), "folder-csv")
        xml = materialize(xml_feed_files(batch), "folder-xml")
        csv_sales = typed_feed_rows_with_origin(csv).withColumn("reseller_id", reseller_from_filename(F.col("imported_file")))
        csv_sales = csv_sales.withColumn("channel", F.lit("csv")).select(*COLUMNS)
        xml_sales = xml_feed_rows(xml, keep_origin=True).withColumn("channel", F.lit("xml")).select(*COLUMNS)
        write_batch(csv_sales.unionByName(xml_sales), self.sales_path, batch_id)
        write_batch(file_outcomes(csv, xml).where("outcome <> 'loaded'").select("file_path", "outcome"), self.log_path, batch_id)
        release(csv)
        release(xml)

    def run(self, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived, then stop.

        Spark's streams pass over files without a byte, so these are listed
        anew in each run and logged as failed.
        """
        with shared_listing(self.spark):
            stream = stream_landing_folder(self.spark, self.folder, files_per_batch)
            run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)
            empty = empty_feed_files(self.spark, self.folder).withColumn("outcome", F.lit("failed"))
            write_batch(empty, self.log_path, EMPTY_FILES)

    def sales(self) -> DataFrame:
        return self.spark.read.parquet(self.sales_path).drop("batch")

    def rejected(self) -> DataFrame:
        """Files that were skipped or failed."""
        return self.spark.read.parquet(self.log_path).drop("batch")
