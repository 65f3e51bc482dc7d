"""A stored customer dimension that later batches of changes keep up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.plans.history import customer_versions


class CustomerDimension:
    """Every version of every customer, in ``buckets`` parts by customer id.

    A batch is first appended to the stored changes, then the parts that hold
    its customers are built anew from them, so a late change ends up where a
    full build would put it. Applying a batch again changes nothing: a job that
    stopped between the two steps is simply run again.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(F.lower("customer_id")), F.lit(self.buckets)).cast("int"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/versions").drop("bucket")

    def update(self, changes: DataFrame) -> DataFrame:
        """Take in a batch of changes, in any order; returns the whole dimension."""
        batch = self._in_buckets(changes)
        batch.hint("rebalance", "bucket").write.mode("append").partitionBy("bucket").parquet(f"{self.path}/changes")
        touched = [r.bucket for r in batch.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        stored = self.spark.read.parquet(f"{self.path}/changes").where(F.col("bucket").isin(touched))
        versions = self._in_buckets(customer_versions(stored))
        (
            versions.hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(f"{self.path}/versions")
        )
        return self.read()
