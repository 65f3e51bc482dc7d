"""Incremental upsert of feed sales into a partitioned current-sales table.

The table is partitioned by ``reseller_id`` and ``id_range`` (transaction id
divided by a fixed width). Transaction ids grow with time for each reseller,
so a day's deliveries -- new sales and re-sent recent ones -- touch only the
newest ranges of each sender. A merge reads just those partitions, keeps the
latest version of each key among them and the new rows, and replaces those
partitions in one step. The rest of the table is neither read nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.relational import latest_per_key
from salesloom.session import materialize, release
from salesloom.sinks.versions import VersionedTable

PARTITIONS = ["reseller_id", "id_range"]


class CurrentSalesTable:
    """The latest version of every (reseller_id, transaction_id) delivered."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], order: list[str], id_width: int = 100_000):
        self.table = VersionedTable(spark, path, PARTITIONS)
        self.keys = keys
        self.order = order
        self.id_width = id_width

    def read(self) -> DataFrame:
        return self.table.read().drop("id_range")

    def prepare(self, new_rows: DataFrame) -> str:
        """Store the merged partitions without touching the current ones; returns their version."""
        incoming = new_rows.withColumn("id_range", F.floor(F.col("transaction_id") / F.lit(self.id_width)).cast("bigint"))
        touched = materialize(incoming.select(*PARTITIONS).distinct(), "touched")
        if self.table.current() is not None:
            stored = self.table.read()
            same = [stored[c].eqNullSafe(touched[c]) for c in PARTITIONS]
            incoming = stored.join(touched, same, "left_semi").select(*incoming.columns).unionByName(incoming)
        merged = materialize(latest_per_key(incoming, self.keys, self.order), "merge")
        version = self.table.write(merged, touched)
        release(merged)
        return version

    def merge(self, new_rows: DataFrame) -> DataFrame:
        """Upsert ``new_rows``: update a key only with a later delivery, insert new keys.

        Applying the same rows again leaves the table as it was. After a stop
        at any point the table is as before the merge; merge the rows again.
        """
        self.table.switch(self.prepare(new_rows))
        return self.read()
