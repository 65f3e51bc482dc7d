"""A stored ``staging_customers`` table from which delivered files can be taken back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.keys import surrogate_key
from salesloom.session import materialize, release
from salesloom.sinks.versions import VersionedTable

PARTITIONS = ["reseller_id", "id_range"]
TRIPLE = ["reseller_id", "transaction_id", "customer_id"]


class StagingCustomersTable:
    """Keeps which file told of which sale, so that a change redoes only the partitions it touches.

    A sale that several files tell of stays until the last of them is
    withdrawn. After a stop at any point, running the same step again
    completes it.
    """

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, id_width: int = 100_000):
        self.customers = customers.select("customer_id")
        self.id_width = id_width
        self.told = VersionedTable(spark, f"{root}/told", PARTITIONS)
        self.staged = VersionedTable(spark, f"{root}/staged", PARTITIONS)

    def _put(self, told: DataFrame, touched: DataFrame) -> None:
        told = materialize(told.distinct(), "told")
        rows = told.select(*TRIPLE, "id_range").distinct().join(self.customers, "customer_id", "left")
        rows = materialize(rows.withColumn("customer_key", surrogate_key(F.col("reseller_id"), F.col("customer_id"))), "staged")
        known, shown = self.told.write(told, touched), self.staged.write(rows, touched)
        self.staged.switch(shown)
        self.told.switch(known)
        release(told)
        release(rows)

    def load(self, sales: DataFrame) -> None:
        """Add the sales of files: ``file_path`` and the three columns of a sale. The first load adds direct customers too."""
        new = sales.select("file_path", *TRIPLE)
        first = self.told.current() is None
        if first:
            direct = self.customers.select(F.lit(None).cast("string").alias("file_path"), F.lit(0).alias("reseller_id"), F.lit(None).cast("int").alias("transaction_id"), "customer_id")
            new = new.unionByName(direct)
        new = materialize(new.withColumn("id_range", F.floor(F.col("transaction_id") / self.id_width).cast("bigint")), "new-sales")
        touched = new.select(*PARTITIONS).distinct()
        self._put(new if first else new.unionByName(self._within(touched)), touched)
        release(new)

    def _within(self, touched: DataFrame) -> DataFrame:
        told = self.told.read()
        return told.join(touched, [told[c].eqNullSafe(touched[c]) for c in PARTITIONS], "left_semi")

    def withdraw(self, files: DataFrame) -> None:
        """Take back the files whose ``file_path`` is listed; files that never loaded, or repeats, change nothing."""
        files = files.select("file_path").distinct()
        touched = materialize(self.told.read().join(files, "file_path", "left_semi").select(*PARTITIONS).distinct(), "touched")
        self._put(self._within(touched).join(files, "file_path", "left_anti"), touched)
        release(touched)

    def read(self) -> DataFrame:
        return self.staged.read().select("customer_key", *TRIPLE)
