"""Landing CSV and XML feed files as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.audit import load_timestamp
from salesloom.plans import landing
from salesloom.schemas import RESELLERSCSV_COLUMNS
from salesloom.session import materialize
from salesloom.sources.csv_feed import csv_feed_files
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.streaming.common import arrivals, read_batches, run_available, write_batch

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("imported_file", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


class LandingStream:
    """CSV landing as a stream: typed rows to ``resellerscsv``, outcomes to a file log.

    ``root`` holds the two outputs and the checkpoint. One load instant stamps
    every row of the stream's run.
    """

    def __init__(self, spark: SparkSession, arrivals_dir: str, root: str, as_of: dt.datetime | None = None):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.rows_path = f"{root}/resellerscsv"
        self.log_path = f"{root}/landing_file_log"
        self.checkpoint = f"{root}/_checkpoint/landing"
        self.load_ts = load_timestamp(as_of)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(csv_feed_files(batch), "landing-batch")
        rows = landing.raw_resellerscsv(parsed, self.load_ts).select(*RESELLERSCSV_COLUMNS)
        write_batch(rows, self.rows_path, batch_id)
        write_batch(landing.landing_outcomes(parsed), self.log_path, batch_id)

    def run(self, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived, then stop."""
        stream = arrivals(self.spark, self.arrivals_dir, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def outcomes(self) -> DataFrame:
        return read_batches(self.spark, self.log_path, OUTCOME_SCHEMA).drop("batch")

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.rows_path).drop("batch")


class XmlStream:
    """XML extraction as a stream into ``resellersxmlextracted``, with a malformed-file log."""

    def __init__(self, spark: SparkSession, arrivals_dir: str, root: str):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.rows_path = f"{root}/resellersxmlextracted"
        self.bad_path = f"{root}/xml_malformed_files"
        self.checkpoint = f"{root}/_checkpoint/xml"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(xml_feed_files(batch), "xml-batch")
        write_batch(xml_feed_rows(parsed), self.rows_path, batch_id)
        write_batch(parsed.where(~F.col("well_formed")).select("file_path", "imported_file", "received_at"), self.bad_path, batch_id)

    def run(self, files_per_batch: int | None = None) -> None:
        stream = arrivals(self.spark, self.arrivals_dir, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.rows_path).drop("batch")
