"""Daily feed exports: one file per reseller and day under the feed naming scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.dates import CALENDAR_START, COMPACT_PATTERN, calendar_days
from salesloom.functions.files import feed_filename
from salesloom.schemas import FEED_REQUIRED_COLUMNS
from salesloom.session import materialize
from salesloom.sinks.files import write_named_csv_files, write_named_xml_files


def csv_feed_rows(current_feed: DataFrame) -> DataFrame:
    """Current CSV-channel sales with a date, in the CSV feed's column layout."""
    rows = current_feed.where((F.col("channel") == "csv") & F.col("transaction_date").isNotNull())
    return rows.select(
        "transaction_id",
        "reseller_id",
        "product_name",
        "quantity",
        "total_amount",
        F.col("order_method_id").cast("string").alias("order_method"),
        "customer_id",
        "city",
        "transaction_date",
    )


def xml_feed_records(current_feed: DataFrame) -> DataFrame:
    """Current XML-channel sales with a date as nested feed records."""
    rows = current_feed.where((F.col("channel") == "xml") & F.col("transaction_date").isNotNull())
    compact = F.date_format("transaction_date", COMPACT_PATTERN)
    return rows.select(
        compact.alias("_date"),
        F.col("reseller_id").alias("_resellerId"),
        F.col("transaction_id").alias("transactionId"),
        F.col("product_name").alias("productName"),
        F.col("order_method_id").alias("orderMethod"),
        "quantity",
        F.col("total_amount").alias("totalAmount"),
        F.struct(F.col("customer_id").alias("customer_id")).alias("customer"),
        compact.alias("createDate"),
        "city",
    )


def csv_daily_files(current_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest, rows) of the CSV daily export.

    The manifest has one row per CSV sender and calendar day (calendar start
    through the senders' latest sale): ``file_name``, ``reseller_id``,
    ``sales_date`` and ``row_count`` (0 for a header-only file). ``rows`` are
    the sales to write, each with its ``file_name``.
    """
    sales = csv_feed_rows(current_feed)
    in_calendar = sales.where(F.col("transaction_date") >= F.lit(CALENDAR_START))
    counts = in_calendar.groupBy("reseller_id", F.col("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    # a sender with only undated sales still sends its header-only files
    senders = current_feed.where(F.col("channel") == "csv").groupBy("reseller_id").agg(F.max("transaction_date").alias("_last"))
    last = senders.select(F.max("_last")).scalar()
    spine = senders.select("reseller_id", F.explode(calendar_days(last)).alias("sales_date"))
    manifest = spine.join(counts, ["reseller_id", "sales_date"], "left").select(
        feed_filename(F.col("sales_date"), F.col("reseller_id"), F.lit("csv")).alias("file_name"),
        F.col("reseller_id").cast("int"),
        "sales_date",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )
    rows = in_calendar.withColumn(
        "file_name", feed_filename(F.col("transaction_date"), F.col("reseller_id"), F.lit("csv"))
    )
    return manifest, rows


def export_csv_daily(spark: SparkSession, current_feed: DataFrame, folder: str) -> DataFrame:
    """Write the CSV daily files into ``folder`` and return their manifest.

    The channel's sales are written once; the manifest and the written
    rows both read that copy instead of merging the feeds twice.
    """
    sales = materialize(current_feed.where(F.col("channel") == "csv"), "csv-export-sales")
    manifest, rows = csv_daily_files(sales)
    manifest = materialize(manifest, "csv-export-manifest")
    empty = manifest.where(F.col("row_count") == 0).select("file_name")
    write_named_csv_files(spark, rows, FEED_REQUIRED_COLUMNS, ["transaction_id"], folder, header_only=empty)
    return manifest


def xml_daily_files(current_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(manifest, records) of the XML daily export: one file per reseller and day with sales."""
    sales = current_feed.where(
        (F.col("channel") == "xml") & (F.col("transaction_date") >= F.lit(CALENDAR_START))
    )
    manifest = sales.groupBy("reseller_id", F.col("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    manifest = manifest.select(
        feed_filename(F.col("sales_date"), F.col("reseller_id"), F.lit("xml")).alias("file_name"),
        F.col("reseller_id").cast("int"),
        "sales_date",
        "row_count",
    )
    records = xml_feed_records(sales).withColumn(
        "file_name",
        F.concat(
            F.lit("DailySales_"),
            F.date_format(F.to_date("_date", COMPACT_PATTERN), "yyyyddMM"),
            F.lit("_"),
            F.col("_resellerId").cast("string"),
            F.lit(".xml"),
        ),
    )
    return manifest, records


def export_xml_daily(spark: SparkSession, current_feed: DataFrame, folder: str) -> DataFrame:
    """Write the XML daily documents into ``folder`` and return their manifest."""
    sales = materialize(current_feed.where(F.col("channel") == "xml"), "xml-export-sales")
    manifest, records = xml_daily_files(sales)
    manifest = materialize(manifest, "xml-export-manifest")
    write_named_xml_files(spark, records, ["transactionId"], folder, "transactions", "transaction")
    return manifest
