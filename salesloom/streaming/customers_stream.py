"""Keeping staging_customers current as feed files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.files import reseller_from_filename
from salesloom.functions.keys import surrogate_key
from salesloom.operators.relational import broadcast_if_small
from salesloom.session import materialize
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.streaming.common import arrivals, run_available

_DIRECT_BATCH = -1
# Distinct (sender, customer) keys of one micro-batch that may be broadcast.
BATCH_KEY_LIMIT = 5_000_000


class StagingCustomersStream:
    """Incremental staging_customers.

    The stored table always equals staging_customers over everything received
    so far: each batch adds only channel triples not already stored (by any
    earlier batch), multiplied by the matching customer rows exactly as the
    full model does. Direct customers are written once before the first
    batch. A replayed batch compares against earlier batches only and
    overwrites its own output, so it neither drops nor doubles rows.
    """

    def __init__(self, spark: SparkSession, arrivals_dir: str, root: str, customers: DataFrame):
        self.spark = spark
        self.arrivals_dir = arrivals_dir
        self.table_path = f"{root}/staging_customers"
        self.checkpoint = f"{root}/_checkpoint/staging_customers"
        self.customers = customers

    def _keyed(self, triples: DataFrame) -> DataFrame:
        joined = triples.join(self.customers.select("customer_id"), "customer_id", "left")
        return joined.select(
            surrogate_key(F.col("reseller_id"), F.col("customer_id")).alias("customer_key"),
            "reseller_id",
            "transaction_id",
            "customer_id",
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id}")

    def seed_direct(self) -> None:
        direct = self.customers.select(
            F.lit(0).cast("int").alias("reseller_id"), F.lit(None).cast("int").alias("transaction_id"), "customer_id"
        ).distinct()
        self._write(self._keyed(direct), _DIRECT_BATCH)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        csv = typed_feed_rows(csv_feed_files(batch)).select(
            reseller_from_filename(F.col("imported_file")).alias("reseller_id"),
            F.col("transaction_id").cast("int"),
            "customer_id",
        )
        xml = xml_feed_rows(xml_feed_files(batch)).select("reseller_id", "transaction_id", "customer_id")
        new = materialize(csv.unionByName(xml).distinct(), "customers-batch")
        stored = self.spark.read.parquet(self.table_path).where(F.col("batch") < batch_id)
        # Only stored rows whose sender and customer occur in this batch can
        # match it; the batch's keys are bounded by the files per trigger, so
        # they are broadcast (behind a size check) and the stored table is
        # filtered where it lies instead of being shuffled every batch.
        keys = broadcast_if_small(new.select("reseller_id", "customer_id").distinct(), BATCH_KEY_LIMIT)
        candidates = (
            stored.select("reseller_id", "transaction_id", "customer_id")
            .join(keys, [stored["reseller_id"].eqNullSafe(keys["reseller_id"]), stored["customer_id"].eqNullSafe(keys["customer_id"])], "left_semi")
            .distinct()
        )
        same = [new[c].eqNullSafe(candidates[c]) for c in new.columns]
        fresh = new.join(candidates, same, "left_anti")
        self._write(self._keyed(fresh), batch_id)

    def run(self, files_per_batch: int | None = None) -> None:
        stream = arrivals(self.spark, self.arrivals_dir, files_per_batch)
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).drop("batch")
