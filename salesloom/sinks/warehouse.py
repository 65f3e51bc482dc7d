"""A layered warehouse in the Spark catalog.

Each layer (``source``, ``raw``, ``staging`` ...) is one catalog schema named
``<prefix><layer>``, located under one root folder. The root defaults to a
folder under the session's shared ``spark.checkpoint.dir``, so every executor
can reach it and written tables double as lineage cuts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesloom.session import shared_dir


class Warehouse:
    """Replace, append and read tables by layer and name."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "salesloom_"):
        self.spark = spark
        if root is None:
            # The session catalog lives as long as the application, so each
            # application keeps its tables in a folder of its own.
            app = spark.sparkContext.applicationId
            root = f"{shared_dir(spark)}/salesloom-warehouse/{app}/{prefix}"
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "run") -> "Warehouse":
        """A warehouse of its own for one run, under the shared folder."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, f"{shared_dir(spark)}/salesloom-{purpose}-{tag}", prefix=f"sl{tag}_")

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.schema(layer)}`.`{table}`"

    def ensure_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.schema(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def drop_layers(self, layers: list[str]) -> None:
        """Drop this warehouse's schemas (only those under its prefix)."""
        for layer in layers:
            self.spark.sql(f"DROP DATABASE IF EXISTS `{self.schema(layer)}` CASCADE")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.schema(layer)}.{table}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table.

        Rebuilding never accumulates rows. The write is not atomic, so
        callers validate their input before calling it.
        """
        self.ensure_layer(layer)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.schema(layer)}.{table}")
        return self.table(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Append ``df``, creating the table on first use; return the stored table."""
        self.ensure_layer(layer)
        df.write.mode("append").format("parquet").saveAsTable(f"{self.schema(layer)}.{table}")
        return self.table(layer, table)
