"""Reading the operational inputs and stored warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Inputs an operational export folder holds, one Parquet dataset each.
INPUT_TABLES = (
    "direct_transactions",
    "customers",
    "products",
    "resellers",
    "order_methods",
    "feed_csv_files",
    "feed_xml_files",
    "postcode_areas",
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: later projections and filters are pushed
    into the reader, so a job reads only the columns and row groups it needs.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, layer: str, name: str, prefix: str = "") -> DataFrame:
    """Read a stored warehouse table by layer and name (``<prefix><layer>.<name>``)."""
    return spark.table(f"`{prefix}{layer}`.`{name}`")
