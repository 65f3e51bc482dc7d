"""Lasting, gap-free numbers for feed sales as their files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesloom.functions.files import reseller_from_filename
from salesloom.session import materialize, release
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows_with_origin
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.streaming.common import arrivals, read_batches, run_available, write_batch

NUMBERED = "reseller_id int, transaction_id int, sale_number bigint, first_file_path string, batch int"
NEXT = "reseller_id int, next_number bigint, batch int"
SALE = ["reseller_id", "transaction_id"]


class SaleNumberStream:
    """Numbers each (reseller, transaction) from 0 within its reseller, in order of first arrival.

    Every batch stores its numbered sales and each reseller's next number
    under its own id. A batch that runs again after a stop starts from what
    the batches before it stored and overwrites its own output, so no number
    is skipped, repeated or changed.
    """

    def __init__(self, spark: SparkSession, arrivals_dir: str, root: str):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.table_path = f"{root}/numbered_sales"
        self.next_path = f"{root}/next_numbers"
        self.checkpoint = f"{root}/_checkpoint/sale_numbers"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Number the new sales of one batch of landed files."""
        csv = typed_feed_rows_with_origin(csv_feed_files(batch)).withColumn("reseller_id", reseller_from_filename(F.col("imported_file")))
        xml = xml_feed_rows(xml_feed_files(batch), keep_origin=True)
        columns = [*SALE, "received_at", "file_path"]
        told = csv.select(columns).unionByName(xml.select(columns)).where("reseller_id is not null and transaction_id is not null")
        first = materialize(told.groupBy(*SALE).agg(F.min(F.struct("received_at", "file_path")).alias("file")), "first-arrivals")
        earlier = read_batches(self.spark, self.table_path, NUMBERED).where(F.col("batch") < batch_id)
        known = earlier.join(first.select(*SALE), SALE, "left_semi").select(*SALE)
        new = materialize(first.join(known, SALE, "left_anti").select(*SALE, "file"), "new-sales")

        # sales are numbered within their file, and files by what came before them, so no task holds all sales of a reseller
        files = new.groupBy("reseller_id", "file").agg(F.count(F.lit(1)).alias("n"))
        before = F.sum("n").over(Window.partitionBy("reseller_id").orderBy("file")) - F.col("n")
        state = read_batches(self.spark, self.next_path, NEXT).where(F.col("batch") < batch_id)
        state = state.groupBy("reseller_id").agg(F.max("next_number").alias("next_number"))
        start = (before + F.coalesce("next_number", F.lit(0))).alias("start")
        starts = materialize(files.join(state, "reseller_id", "left").select("reseller_id", "file", "n", start), "file-starts")
        place = F.row_number().over(Window.partitionBy("reseller_id", "file").orderBy("transaction_id"))
        numbered = new.withColumn("place", place).join(starts, ["reseller_id", "file"])
        number = (F.col("start") + F.col("place") - 1).cast("bigint").alias("sale_number")
        write_batch(numbered.select(*SALE, number, F.col("file.file_path").alias("first_file_path")), self.table_path, batch_id)
        write_batch(starts.groupBy("reseller_id").agg(F.max(F.col("start") + F.col("n")).alias("next_number")), self.next_path, batch_id)
        for copy in (first, new, starts):
            release(copy)

    def run(self, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived, then stop."""
        stream = arrivals(self.spark, self.arrivals_dir, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self.process), self.checkpoint)

    def numbers(self) -> DataFrame:
        return read_batches(self.spark, self.table_path, NUMBERED).drop("batch")


SALE_NUMBERS_SQL = f"""WITH {_CSV}, {_XML},
told AS (
  SELECT sender AS reseller_id, transaction_id, received_at, file_path FROM csv_loaded
  UNION ALL SELECT reseller_id, transaction_id, received_at, file_path FROM xml_rows
),
first AS (
  SELECT reseller_id, transaction_id, min((received_at, file_path)) AS file FROM told
  WHERE reseller_id IS NOT NULL AND transaction_id IS NOT NULL GROUP BY ALL
)
SELECT reseller_id, transaction_id, row_number() OVER (PARTITION BY reseller_id ORDER BY file, transaction_id) - 1 AS sale_number,
  file[2] AS first_file_path
FROM first"""
