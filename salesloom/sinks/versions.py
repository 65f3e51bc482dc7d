"""A partitioned table whose partitions are replaced in one step.

New rows are written beside the old ones. They count only once a list of the
current partitions that names them has been written in full, so a job that
stops at any point leaves the table as it was, and running it again repairs
all. Replaced rows stay in storage until its own retention rules remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """Rows stored by ``partitions``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, partitions: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partitions = partitions

    def _last_list(self) -> int:
        """Number of the newest list that was written in full; 0 if there is none."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/lists/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return max((int(f.getPath().getParent().getName()) for f in found), default=0)

    def current(self) -> DataFrame | None:
        """The current partitions and the ``version`` that holds each; None before the first write."""
        last = self._last_list()
        return self.spark.read.parquet(f"{self.path}/lists/{last}") if last else None

    def read(self) -> DataFrame:
        """All current rows."""
        current = self.current()
        if current is None:
            raise ValueError(f"nothing was written to {self.path} yet")
        layout = self.spark.read.parquet(f"{self.path}/layout").schema.add("version", "string")
        rows = self.spark.read.schema(layout).parquet(f"{self.path}/rows")
        same = [rows[c].eqNullSafe(current[c]) for c in ("version", *self.partitions)]
        return rows.join(current, same, "left_semi").drop("version")

    def write(self, rows: DataFrame, replaced: DataFrame) -> str:
        """Store ``rows`` as a new version and return its name; they don't count before :meth:`switch`."""
        version = f"v{uuid.uuid4().hex}"
        rows.hint("rebalance", *self.partitions).write.partitionBy(*self.partitions).parquet(f"{self.path}/rows/version={version}")
        rows.limit(0).write.mode("ignore").parquet(f"{self.path}/layout")
        keys = rows.select(*self.partitions).distinct().withColumn("version", F.lit(version))
        current = self.current()
        if current is not None:
            same = [current[c].eqNullSafe(replaced[c]) for c in self.partitions]
            keys = current.join(replaced, same, "left_anti").unionByName(keys)
        keys.coalesce(1).write.parquet(f"{self.path}/waiting/{version}")
        return version

    def switch(self, version: str) -> None:
        """Make the rows of ``version`` count in place of those of the partitions it replaces."""
        waiting = self.spark.read.parquet(f"{self.path}/waiting/{version}")
        # a list that a stopped job left unfinished is overwritten
        waiting.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/{self._last_list() + 1}")

    def replace(self, rows: DataFrame, replaced: DataFrame) -> DataFrame:
        """Put ``rows`` in place of the ``replaced`` partitions, which hold all partitions of ``rows``; return the table.

        ``rows`` is read twice, so pass rows that are stored or cheap to make.
        """
        self.switch(self.write(rows, replaced))
        return self.read()
