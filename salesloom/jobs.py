"""Runnable jobs: each reads the operational export in ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per input table (direct_transactions,
customers, products, resellers, order_methods, feed_csv_files, feed_xml_files,
postcode_areas). Landed feed files arrive as rows of ``(file_path,
received_at, content)``. Jobs that store tables write them to a
:class:`~salesloom.sinks.warehouse.Warehouse` under the session's shared
checkpoint folder; jobs whose output depends on a load instant pin it to
``AS_OF`` so reruns compare equal.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.audit import load_timestamp
from salesloom.functions.dates import CALENDAR_START, compact_date_text, date_spine, iso_date_text, name_date_text
from salesloom.functions.files import base_name, feed_filename, reseller_from_filename
from salesloom.operators.relational import gapless_sequence, key_violations, sort_nulls_last
from salesloom.plans import areas, catalogue, customers as customer_plans, exports, history, insights, landing, mock_sales, models, neighbours, postcodes, refresh, regions, sales
from salesloom.plans import model_tests as test_plans
from salesloom.plans.daily import DailySales, arrival_span
from salesloom.plans.sales_history import sales_history
from salesloom.schemas import RESELLERSCSV_COLUMNS
from salesloom.session import materialize, new_run_dir
from salesloom.sinks import jdbc as jdbc_sink
from salesloom.sinks.database import DatabaseWarehouse
from salesloom.sinks.dimension import CustomerDimension
from salesloom.sinks.files import write_headed_csv
from salesloom.sinks.merge import CurrentSalesTable
from salesloom.sinks.staging_customers import StagingCustomersTable
from salesloom.sinks.warehouse import Warehouse
from salesloom.sources import jdbc as jdbc_source
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows_with_origin
from salesloom.sources.tables import read_input
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows

# The audit instant jobs stamp on loads unless a caller passes another.
AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def _wh(spark: SparkSession) -> Warehouse:
    return Warehouse(spark)


def _csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_feed_files(read_input(spark, data_dir, "feed_csv_files"))


def _xml_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_feed_files(read_input(spark, data_dir, "feed_xml_files"))


def _csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of loaded CSV files (raw_resellerscsv without the timestamp)."""
    return landing.raw_resellerscsv(_csv_files(spark, data_dir), load_timestamp(AS_OF))


def _xml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return xml_feed_rows(_xml_files(spark, data_dir))


def _current_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    csv = typed_feed_rows_with_origin(_csv_files(spark, data_dir))
    xml = xml_feed_rows(_xml_files(spark, data_dir), keep_origin=True)
    return sales.current_feed_sales(csv, xml)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.channel_sales_fact(
        read_input(spark, data_dir, "direct_transactions"),
        read_input(spark, data_dir, "products"),
        _current_feed(spark, data_dir),
    )


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "transactions": read_input(spark, data_dir, "direct_transactions"),
        "customers": read_input(spark, data_dir, "customers"),
        "products": read_input(spark, data_dir, "products"),
        "resellers": read_input(spark, data_dir, "resellers"),
        "order_methods": read_input(spark, data_dir, "order_methods"),
        "feed_csv_files": read_input(spark, data_dir, "feed_csv_files"),
        "feed_xml_files": read_input(spark, data_dir, "feed_xml_files"),
        "postcode_areas": read_input(spark, data_dir, "postcode_areas"),
    }


# --- customers and keys -----------------------------------------------------


def staging_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per channel under a hashed channel-customer key, stored in staging."""
    staged = models.staging_customers(
        _csv_rows(spark, data_dir), _xml_rows(spark, data_dir), read_input(spark, data_dir, "customers")
    )
    return _wh(spark).replace(staged, "staging", "staging_customers")


def channel_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (reseller, sale, customer) triples across CSV, XML and direct customers."""
    return models.channel_union(_csv_rows(spark, data_dir), _xml_rows(spark, data_dir), read_input(spark, data_dir, "customers"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hashed key of every distinct (reseller, customer) pair."""
    union = models.channel_union(_csv_rows(spark, data_dir), _xml_rows(spark, data_dir), read_input(spark, data_dir, "customers"))
    return models.surrogate_keys(union)


def customer_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV feed sales with the direct customer's details; unmatched sales kept."""
    return models.customer_left_join(_csv_rows(spark, data_dir), read_input(spark, data_dir, "customers"))


def customer_key_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each customer key repeats, and over how many sales."""
    staged = models.staging_customers(
        _csv_rows(spark, data_dir), _xml_rows(spark, data_dir), read_input(spark, data_dir, "customers")
    )
    return models.customer_key_multiplicity(staged)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids grouped through shared email addresses, transitively."""
    return customer_plans.customer_identity_clusters(read_input(spark, data_dir, "customers"))


def customer_email_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer row with its email status."""
    return customer_plans.customer_email_audit(read_input(spark, data_dir, "customers"))


def derive_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """first.last@domain derived for every customer row."""
    return customer_plans.derived_emails(read_input(spark, data_dir, "customers"))


def reseller_from_filename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sender id of every landed feed file, read from its name."""
    files = read_input(spark, data_dir, "feed_csv_files").unionByName(read_input(spark, data_dir, "feed_xml_files"))
    named = files.select("file_path", base_name(F.col("file_path")).alias("imported_file"))
    return named.withColumn("reseller_id", reseller_from_filename(F.col("imported_file")))


# --- raw and staging models -------------------------------------------------


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw copy of the customer table."""
    return _wh(spark).replace(models.raw_customers(read_input(spark, data_dir, "customers")), "raw", "raw_customers")


def raw_order_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw copy of the order methods."""
    return _wh(spark).replace(models.raw_order_methods(read_input(spark, data_dir, "order_methods")), "raw", "raw_order_methods")


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products with one load instant."""
    df = models.raw_products(read_input(spark, data_dir, "products"), load_timestamp(AS_OF))
    return _wh(spark).replace(df, "raw", "raw_products")


def raw_resellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw resellers without the commission."""
    return _wh(spark).replace(models.raw_resellers(read_input(spark, data_dir, "resellers")), "raw", "raw_resellers")


def raw_resellerscsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every loaded CSV feed file, with file name and load instant."""
    return _wh(spark).replace(_csv_rows(spark, data_dir).select(*RESELLERSCSV_COLUMNS), "raw", "raw_resellerscsv")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw direct sales with a new load instant, stored and returned in date order."""
    df = models.raw_transactions(read_input(spark, data_dir, "direct_transactions"), load_timestamp(AS_OF))
    stored = _wh(spark).replace(df, "raw", "raw_transactions")
    return sort_nulls_last(stored, "transaction_date", "transaction_id")


def staging_order_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-method dimension keyed by a copy of the id."""
    df = models.staging_order_method(models.raw_order_methods(read_input(spark, data_dir, "order_methods")))
    return _wh(spark).replace(df, "staging", "staging_order_method")


def model_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staging_order_method twice; the table holds one run's rows."""
    wh = Warehouse.scratch(spark, "materialize")
    df = models.staging_order_method(models.raw_order_methods(read_input(spark, data_dir, "order_methods")))
    wh.replace(df, "staging", "staging_order_method")
    return wh.replace(df, "staging", "staging_order_method")


def warehouse_models_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sources unchecked and build the eight models in dependency order."""
    return refresh.warehouse_models_build(spark, _inputs(spark, data_dir), Warehouse.scratch(spark, "models"), AS_OF)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the inputs under this job's own schema prefix."""
    wh = Warehouse(spark, prefix="salesloom_refresh_")
    return refresh.full_refresh(spark, _inputs(spark, data_dir), wh, AS_OF)


def operational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the operational tables, refusing a broken primary key."""
    return refresh.operational_load(spark, _inputs(spark, data_dir), Warehouse.scratch(spark, "operational"))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that break the primary key of direct sales or products."""
    direct = key_violations(read_input(spark, data_dir, "direct_transactions"), "transaction_id")
    products = key_violations(read_input(spark, data_dir, "products"), "product_id")
    return direct.select(F.lit("direct_transactions").alias("table_name"), "*").unionByName(
        products.select(F.lit("products").alias("table_name"), "*")
    )


def direct_sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify distinct direct sales; store clean rows and quarantined rows apart."""
    classified = sales.direct_sales_quarantine(
        read_input(spark, data_dir, "direct_transactions"), read_input(spark, data_dir, "products")
    )
    classified = materialize(classified, "quarantine")
    wh = _wh(spark)
    wh.replace(classified.where(F.col("status") == "clean").drop("status"), "source", "transactions")
    wh.replace(classified.where(F.col("status") != "clean"), "source", "transactions_quarantine")
    return classified.drop("order_method_id", "load_timestamp")


# --- landing ----------------------------------------------------------------


def landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed CSV file, append good files' rows, report outcomes."""
    return refresh.landing_ingest(spark, read_input(spark, data_dir, "feed_csv_files"), _wh(spark), AS_OF)


def landing_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of delivered CSV and XML files into the two feed tables; one outcome per file."""
    return refresh.landing_folder_load(spark, folder, _wh(spark))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file and line of every CSV feed data row."""
    return landing.file_lineage(_csv_files(spark, data_dir))


def required_columns_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: required columns missing from its header, and acceptance."""
    return landing.required_columns_gate(_csv_files(spark, data_dir))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed values and a conversion flag for every row of accepted files."""
    return landing.coerce_types(_csv_files(spark, data_dir))


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-file rejection of accepted files with a failing row."""
    return landing.reject_bad_files(_csv_files(spark, data_dir))


def table_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the loaded CSV rows twice to a new table, each append with its own instant."""
    wh = Warehouse.scratch(spark, "append")
    rows = _csv_rows(spark, data_dir).drop("customer_first_name", "customer_last_name", "load_timestamp")
    first = AS_OF
    second = AS_OF + dt.timedelta(seconds=1)
    wh.append(rows.withColumn("load_timestamp", load_timestamp(first)), "source", "resellerscsv")
    return wh.append(rows.withColumn("load_timestamp", load_timestamp(second)), "source", "resellerscsv")


def xml_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat typed rows of every well-formed XML feed file, stored with a malformed-file report."""
    rows, _ = refresh.xml_extract(spark, read_input(spark, data_dir, "feed_xml_files"), _wh(spark))
    return rows


def feed_upsert_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge CSV and XML feed sales into the current sales table; latest delivery wins.

    ``target`` is the table's folder. Give it to keep one table between runs;
    without it, the job starts a new one.

    The deliveries are merged in two loads, as they would arrive: first the
    files received in the first half of the period, then every file -- so the
    second load both re-applies rows already merged (which changes nothing)
    and brings new and re-delivered sales.
    """
    csv = typed_feed_rows_with_origin(_csv_files(spark, data_dir))
    xml = xml_feed_rows(_xml_files(spark, data_dir), keep_origin=True)
    rows = materialize(sales.feed_sales(csv, xml).select(*sales.FEED_SALE_COLUMNS, "file_path", "line_number"), "feed-rows")
    table = CurrentSalesTable(
        spark,
        target or new_run_dir(spark, "feed-sales-current"),
        ["reseller_id", "transaction_id"],
        ["received_at", "file_path", "line_number"],
    )
    middle = rows.agg(F.percentile_approx(F.col("received_at").cast("long"), 0.5).alias("m"))
    first_half = rows.join(F.broadcast(middle), F.col("received_at").cast("long") <= F.col("m"), "left_semi")
    table.merge(first_half)
    return table.merge(rows).select(*sales.FEED_SALE_COLUMNS)


def missing_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed sales that never arrived, as runs of missing transaction numbers."""
    return insights.missing_feed_sales(_current_feed(spark, data_dir))


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the source tables for unique keys, missing values and broken references; failing values are stored."""
    tables = {t: df for t, df in _inputs(spark, data_dir).items() if t in test_plans.KEYS}
    tables |= {"resellerscsv": _csv_rows(spark, data_dir), "resellersxmlextracted": _xml_rows(spark, data_dir)}
    return test_plans.run_tests(tables, test_plans.TESTS, _wh(spark))


def feed_withdrawal(spark: SparkSession, data_dir: str, withdrawn: DataFrame) -> DataFrame:
    """Store the staging customers of all feed files, then take back the files whose ``file_path`` is in ``withdrawn``."""
    csv = typed_feed_rows_with_origin(_csv_files(spark, data_dir)).withColumn("reseller_id", reseller_from_filename(F.col("imported_file")))
    xml = xml_feed_rows(_xml_files(spark, data_dir), keep_origin=True)
    told = ["file_path", "reseller_id", "transaction_id", "customer_id"]
    table = StagingCustomersTable(spark, new_run_dir(spark, "staging-customers"), read_input(spark, data_dir, "customers"))
    table.load(csv.select(told).unionByName(xml.select(told)))
    table.withdraw(withdrawn)
    return table.read()


def regional_feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed sales by city, with the postcodes and states of the localities nearest to it by name."""
    return regions.regional_feed_sales(_current_feed(spark, data_dir), read_input(spark, data_dir, "postcode_areas"))


def daily_warehouse_run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the sales of all arrival days, then those of the latest day again; sales and revenue by day and channel.

    ``target`` is the folder of the stored sales; without it, the job starts a new one.
    """
    inputs = [read_input(spark, data_dir, t) for t in ("direct_transactions", "feed_csv_files", "feed_xml_files")]
    daily = DailySales(spark, target or new_run_dir(spark, "daily-sales"))
    first, last = arrival_span(*inputs)
    daily.run(first, *inputs, last=last)
    daily.run(last, *inputs)
    return daily.totals()


def database_models_build(spark: SparkSession, url: str) -> DataFrame:
    """Build the warehouse's models inside the operational database at ``url``, from its own tables.

    Each model is stored as a table and replaces its earlier one. Returns
    ``staging_customers`` as stored.
    """
    database = DatabaseWarehouse(spark, url)
    report = refresh.build_models(spark, database, AS_OF)
    failed = [name for name, outcome, _ in report if outcome == "failed"]
    if failed:
        raise ValueError(f"source tables are missing for {', '.join(failed)}")
    return database.table("staging", "staging_customers")


def sales_history_load(spark: SparkSession, csv_path: str, xml_path: str) -> DataFrame:
    """Store a shop's whole sales history from one large CSV file and one large XML document."""
    return _wh(spark).replace(sales_history(spark, csv_path, xml_path), "source", "sales_history")


def feed_reseller_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded CSV file: rows naming another reseller than its file name."""
    return landing.feed_reseller_mismatch(_csv_files(spark, data_dir))


def feed_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded random sample of up to five rows of every loaded CSV file."""
    return landing.sample_loaded_rows(_csv_files(spark, data_dir), per_file=5, seed=17)


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and latest outcome for every CSV reseller and calendar day."""
    return sales.feed_completeness(_csv_files(spark, data_dir), read_input(spark, data_dir, "resellers"))


def feed_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files processed, loaded, skipped and failed, and rows loaded, per arrival day and channel."""
    return landing.arrival_report(_csv_files(spark, data_dir), _xml_files(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows dated before their file's day."""
    return sales.late_feed_rows(_csv_rows(spark, data_dir), _xml_rows(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed file names delivered more than once."""
    return sales.duplicate_deliveries(read_input(spark, data_dir, "feed_csv_files"), read_input(spark, data_dir, "feed_xml_files"))


# --- history ------------------------------------------------------------------


def customer_dimension_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of every customer's record with the time it was valid."""
    table = CustomerDimension(spark, new_run_dir(spark, "customer-dimension"))
    return table.update(read_input(spark, data_dir, "customer_changes"))


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with the customer's name and email as they were on that day."""
    versions = history.customer_versions(read_input(spark, data_dir, "customer_changes"))
    return history.sales_customer_as_of(_fact(spark, data_dir), versions)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first sale, and how many buy again in each later month."""
    return history.customer_retention(_fact(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reseller's monthly revenue as known at the end of every month, and how it changed."""
    csv = typed_feed_rows_with_origin(_csv_files(spark, data_dir))
    xml = xml_feed_rows(_xml_files(spark, data_dir), keep_origin=True)
    files = [read_input(spark, data_dir, t).select("received_at") for t in ("feed_csv_files", "feed_xml_files")]
    return history.revenue_restatements(sales.feed_sales(csv, xml), files[0].unionByName(files[1]))


def postcode_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other postcodes of every postcode."""
    return neighbours.postcode_neighbours(read_input(spark, data_dir, "postcode_areas"))


def mock_sales_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store mock direct sales, as many as there are real ones."""
    rows = read_input(spark, data_dir, "direct_transactions").count()
    made = mock_sales.mock_sales(
        read_input(spark, data_dir, "products"),
        read_input(spark, data_dir, "order_methods"),
        rows,
        end=dt.date(2025, 5, 31),
        seed=7,
        loaded_at=load_timestamp(AS_OF),
    )
    return _wh(spark).replace(made, "source", "mock_transactions")


# --- feeds out ----------------------------------------------------------------


def csv_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current CSV sales with a date in the CSV feed layout."""
    return exports.csv_feed_rows(_current_feed(spark, data_dir))


def xml_feed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current XML sales with a date as nested feed records."""
    return exports.xml_feed_records(_current_feed(spark, data_dir))


def csv_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per CSV sender and calendar day; return the manifest."""
    folder = new_run_dir(spark, "csv-export")
    return exports.export_csv_daily(spark, _current_feed(spark, data_dir), folder)


def xml_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one XML document per XML sender and day with sales; return the manifest."""
    folder = new_run_dir(spark, "xml-export")
    return exports.export_xml_daily(spark, _current_feed(spark, data_dir), folder)


# --- sales fact and reports ---------------------------------------------------


def channel_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cross-channel sales fact, stored partitioned by sales month."""
    fact = _fact(spark, data_dir).withColumn("transaction_month", F.trunc("transaction_date", "month"))
    # Range partitioning balances the write tasks and keeps each task to one
    # or two months, so every month folder gets a few large files.
    ranged = fact.repartitionByRange("transaction_month", "reseller_id", "transaction_id")
    stored = _wh(spark).replace(ranged, "staging", "channel_sales_fact", partition_by=["transaction_month"])
    return stored.drop("transaction_month")


def daily_reseller_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and customers per reseller and day (direct as reseller 0)."""
    return sales.daily_reseller_revenue(_fact(spark, data_dir))


def product_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by revenue in each month."""
    return sales.product_sales_ranking(_fact(spark, data_dir), top=10)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per channel and month."""
    return sales.approx_distinct_customers(_fact(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of amounts per channel."""
    return sales.approx_amount_quantiles(_fact(spark, data_dir))


def monthly_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and customers by month, channel, order method and product, with every subtotal; stored."""
    return _wh(spark).replace(insights.monthly_sales_cube(_fact(spark, data_dir)), "staging", "monthly_sales_cube")


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought by the same customers, against chance."""
    return insights.product_affinity(_fact(spark, data_dir))


def reseller_commission_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feed revenue and commission per reseller."""
    return sales.reseller_commission_statement(_current_feed(spark, data_dir), read_input(spark, data_dir, "resellers"))


def order_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each order method within each channel."""
    return sales.order_method_mix(_fact(spark, data_dir), read_input(spark, data_dir, "order_methods"))


def customer_channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per customer across channels."""
    return sales.customer_channel_profile(_fact(spark, data_dir), read_input(spark, data_dir, "customers"))


def unknown_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: sales naming no customer or an unknown one."""
    return sales.unknown_customer_sales(_fact(spark, data_dir), read_input(spark, data_dir, "customers"))


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units per product and channel for the 28 days after the history."""
    return sales.daily_demand_forecast(_fact(spark, data_dir), horizon=28)


def amount_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct sales whose amount differs from price times quantity."""
    return sales.amount_consistency_check(read_input(spark, data_dir, "direct_transactions"), read_input(spark, data_dir, "products"))


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct sales with their product's name and price."""
    return sales.product_lookup(read_input(spark, data_dir, "direct_transactions"), read_input(spark, data_dir, "products"))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price times quantity of every direct sale with a known product."""
    return sales.line_amounts(read_input(spark, data_dir, "direct_transactions"), read_input(spark, data_dir, "products"))


def dense_daily_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and amount for every CSV reseller and calendar day, empty days included."""
    return sales.dense_daily_buckets(_csv_rows(spark, data_dir), read_input(spark, data_dir, "resellers"))


def calendar_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """XML feed sales dated on a calendar day."""
    return sales.calendar_semi_join(_xml_rows(spark, data_dir))


def reseller_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free numbering of current feed sales within each reseller."""
    current = _current_feed(spark, data_dir).select("reseller_id", "transaction_id", "transaction_date")
    return gapless_sequence(current, "reseller_id", "transaction_date", "transaction_id", "sequence_id", start=0)


# --- catalogue, dates and names -------------------------------------------------


def product_city_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue name entry with every city."""
    return catalogue.product_city_cross(read_input(spark, data_dir, "products"))


def product_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-city pairs numbered gap-free from 1."""
    return catalogue.product_sequence(read_input(spark, data_dir, "products"))


def load_timestamp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product stamped with the caller's load instant."""
    return read_input(spark, data_dir, "products").select("product_id", load_timestamp(AS_OF).alias("load_timestamp"))


def feed_filename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed file names for every reseller and each day of June 2024."""
    ids = read_input(spark, data_dir, "resellers").select("reseller_id").distinct()
    days = F.sequence(F.lit(CALENDAR_START), F.lit(dt.date(2024, 6, 30)), F.expr("interval 1 day"))
    grid = ids.select("reseller_id", F.explode(days).alias("sales_date"))
    ext = F.when(F.col("reseller_id") % 2 == 0, F.lit("csv")).otherwise(F.lit("xml"))
    return grid.withColumn("file_name", feed_filename(F.col("sales_date"), F.col("reseller_id"), ext))


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each direct sales date in its CSV, XML and file-name text forms."""
    days = read_input(spark, data_dir, "direct_transactions").select(F.col("transaction_date").alias("sales_date"))
    days = days.where(F.col("sales_date").isNotNull()).distinct()
    return days.select(
        "sales_date",
        iso_date_text(F.col("sales_date")).alias("iso_text"),
        compact_date_text(F.col("sales_date")).alias("compact_text"),
        name_date_text(F.col("sales_date")).alias("name_text"),
    )


def date_spine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the calendar start to the latest direct sale."""
    bounds = read_input(spark, data_dir, "direct_transactions").agg(F.max("transaction_date").alias("_end"))
    return date_spine(bounds, F.lit(CALENDAR_START), F.col("_end"))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct sales by date ascending, undated last."""
    rows = read_input(spark, data_dir, "direct_transactions").select("transaction_id", "transaction_date")
    return sort_nulls_last(rows, "transaction_date", "transaction_id")


# --- postcodes ------------------------------------------------------------------


def postcode_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode lookup, stored as australian_postcodes and ordered by postcode."""
    dim = postcodes.postcode_dimension(read_input(spark, data_dir, "postcode_areas"))
    stored = _wh(spark).replace(dim, "public", "australian_postcodes")
    return stored.orderBy(F.col("postcode").asc_nulls_last())


def spatial_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension of statistical areas and states, stored."""
    return _wh(spark).replace(areas.spatial_areas(read_input(spark, data_dir, "postcode_areas")), "public", "spatial_areas")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcode rows with both a statistical-area name and a type."""
    return postcodes.filter_not_null(read_input(spark, data_dir, "postcode_areas"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postcode, locality, state and status combinations."""
    return postcodes.distinct_areas(read_input(spark, data_dir, "postcode_areas"))


def postcode_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes placed in more than one state."""
    return postcodes.postcode_state_conflicts(read_input(spark, data_dir, "postcode_areas"))


def csv_overwrite_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the postcode lookup as headed CSV twice into one folder; read it back."""
    folder = new_run_dir(spark, "postcode-csv")
    dim = postcodes.postcode_dimension(read_input(spark, data_dir, "postcode_areas"))
    write_headed_csv(dim, folder)
    write_headed_csv(dim, folder)
    return spark.read.option("header", True).option("escape", '"').schema(
        "postcode string, suburb string, state string, status string"
    ).csv(folder)


def jdbc_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate a database table from the wide postcode table (twice) and read it back."""
    url = f"jdbc:derby:memory:salesloom_{uuid.uuid4().hex[:12]};create=true"
    wide = read_input(spark, data_dir, "postcode_areas")
    jdbc_sink.replace_table(wide, url, "POSTCODE_AREAS")
    jdbc_sink.replace_table(wide, url, "POSTCODE_AREAS")
    back = spark.read.jdbc(url, "POSTCODE_AREAS")
    return back.select(*[F.col(f.name.upper()).cast("string").alias(f.name) for f in wide.schema.fields])


def read_direct_sales_ranges(spark: SparkSession, url: str, table: str, lower: int, upper: int, partitions: int) -> DataFrame:
    """Direct sales read from a database in parallel ranges of transaction_id."""
    return jdbc_source.read_ranges(spark, url, table, "transaction_id", lower, upper, partitions)


# Reference SQL (DuckDB) for the jobs defined in this module.
SORT_ROWS_SQL = """SELECT transaction_id, transaction_date FROM direct_transactions
ORDER BY transaction_date ASC NULLS LAST"""

PRIMARY_KEY_CHECK_SQL = """WITH d AS (SELECT *, count(*) AS copies FROM direct_transactions GROUP BY ALL),
p AS (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
SELECT 'direct_transactions' AS table_name, transaction_id AS key_value, CAST(sum(copies) AS BIGINT) AS row_count,
  CAST(count(*) AS BIGINT) AS distinct_rows FROM d GROUP BY transaction_id
HAVING transaction_id IS NULL OR sum(copies) > 1
UNION ALL
SELECT 'products', product_id, CAST(sum(copies) AS BIGINT), CAST(count(*) AS BIGINT) FROM p GROUP BY product_id
HAVING product_id IS NULL OR sum(copies) > 1"""

FEED_DATES_SQL = """SELECT DISTINCT transaction_date AS sales_date, strftime(transaction_date, '%Y-%m-%d') AS iso_text,
  strftime(transaction_date, '%Y%m%d') AS compact_text, strftime(transaction_date, '%Y%d%m') AS name_text
FROM direct_transactions WHERE transaction_date IS NOT NULL"""

DATE_SPINE_SQL = """SELECT CAST(generate_series AS DATE) AS sales_date
FROM generate_series(DATE '2024-06-01', (SELECT max(transaction_date) FROM direct_transactions), INTERVAL 1 DAY)"""

FEED_FILENAME_SQL = """SELECT r.reseller_id, CAST(d.generate_series AS DATE) AS sales_date,
  'DailySales_' || strftime(d.generate_series, '%Y%d%m') || '_' || CAST(r.reseller_id AS VARCHAR) || '.'
  || CASE WHEN r.reseller_id % 2 = 0 THEN 'csv' ELSE 'xml' END AS file_name
FROM (SELECT DISTINCT reseller_id FROM resellers) r,
     generate_series(DATE '2024-06-01', DATE '2024-06-30', INTERVAL 1 DAY) d"""

LOAD_TIMESTAMP_SQL = "SELECT product_id, TIMESTAMPTZ '2025-06-01 00:00:00+00' AS load_timestamp FROM products"

RESELLER_FROM_FILENAME_SQL = """WITH f AS (SELECT file_path FROM feed_csv_files UNION ALL SELECT file_path FROM feed_xml_files)
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS imported_file,
  CAST(split_part(split_part(regexp_extract(file_path, '[^/]*$'), '_', 3), '.', 1) AS INTEGER) AS reseller_id FROM f"""

DIRECT_SALES_SQL = "SELECT * FROM direct_transactions"
CUSTOMERS_SQL = "SELECT * FROM customers"
