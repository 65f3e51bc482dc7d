"""Loading the operational tables and rebuilding the warehouse layers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.audit import load_timestamp
from salesloom.operators.relational import key_violations
from salesloom.plans import landing, models
from salesloom.plans.postcodes import postcode_dimension
from salesloom.schemas import OPERATIONAL_SCHEMAS, RESELLERSCSV_COLUMNS, XML_EXTRACT_COLUMNS
from salesloom.session import materialize
from salesloom.sinks.warehouse import Warehouse
from salesloom.sources.csv_feed import csv_feed_files
from salesloom.sources.feed_folder import csv_folder, xml_folder
from salesloom.sources.landing import landing_folder_names
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows

# Operational tables guarded by a primary key, and the key column.
PRIMARY_KEYS = {"transactions": "transaction_id", "products": "product_id"}
# Tables whose empty input leaves the stored table unchanged.
KEEP_WHEN_EMPTY = {"transactions", "products"}

SOURCE, RAW, STAGING, PUBLIC = "source", "raw", "staging", "public"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of an operational table to its stored types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in OPERATIONAL_SCHEMAS[table].fields])


def key_is_broken(df: DataFrame, key: str) -> bool:
    """True when ``key`` is NULL or shared by two rows (exact repeats included)."""
    return not key_violations(df.select(key), key).isEmpty()


def _stored_count(wh: Warehouse, layer: str, table: str) -> int:
    return wh.table(layer, table).count() if wh.exists(layer, table) else 0


def operational_load(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Replace the five operational tables, refusing a broken primary key.

    ``inputs`` maps transactions, customers, products, resellers and
    order_methods to frames. Keys are checked before anything is written; a
    table whose key is broken is left as it was (``rejected``), and an empty
    input for direct sales or products keeps the stored table (``kept``).
    """
    report = []
    for table in ["transactions", "customers", "products", "resellers", "order_methods"]:
        df = conform(inputs[table], table)
        if table in KEEP_WHEN_EMPTY and df.isEmpty():
            report.append((table, "kept", _stored_count(wh, SOURCE, table)))
            continue
        if table in PRIMARY_KEYS and key_is_broken(df, PRIMARY_KEYS[table]):
            report.append((table, "rejected", _stored_count(wh, SOURCE, table)))
            continue
        stored = wh.replace(df, SOURCE, table)
        report.append((table, "replaced", stored.count()))
    return spark.createDataFrame(report, "table_name string, outcome string, row_count bigint")


def landing_ingest(spark: SparkSession, csv_files: DataFrame, wh: Warehouse, as_of: dt.datetime | None = None) -> DataFrame:
    """Validate landed CSV files, append good files' rows to ``resellerscsv``.

    Returns one outcome per processed file. The parsed files are written
    once, so appending rows and reporting outcomes share one parse.
    """
    parsed = materialize(csv_feed_files(csv_files), "landing-parsed")
    rows = landing.raw_resellerscsv(parsed, load_timestamp(as_of)).select(*RESELLERSCSV_COLUMNS)
    wh.append(rows, SOURCE, "resellerscsv")
    return landing.landing_outcomes(parsed)


def landing_folder_load(spark: SparkSession, folder: str, wh: Warehouse, as_of: dt.datetime | None = None) -> DataFrame:
    """Append the sales of every good CSV and XML file under ``folder`` to the two feed tables.

    Returns an outcome for every file. Files of other kinds are not opened and
    are ``ignored``; feed files without a byte have ``failed``.
    """
    csv, csv_rows = csv_folder(spark, folder)
    xml, xml_rows = xml_folder(spark, folder)
    wh.append(csv_rows.withColumn("load_timestamp", load_timestamp(as_of)).select(*RESELLERSCSV_COLUMNS), SOURCE, "resellerscsv")
    wh.append(xml_rows.select(*XML_EXTRACT_COLUMNS), SOURCE, "resellersxmlextracted")
    outcomes = csv.drop("missing_columns").unionByName(xml)
    kind = F.regexp_extract("file_path", r"\.(csv|xml)$", 1)
    named = landing_folder_names(spark, folder).withColumn("format", F.nullif(kind, F.lit("")))
    return named.join(outcomes, "file_path", "left").select(
        "file_path",
        "format",
        F.coalesce("outcome", F.when(F.col("format").isNull(), "ignored").otherwise("failed")).alias("outcome"),
        F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def xml_extract(spark: SparkSession, xml_files: DataFrame, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Write ``resellersxmlextracted`` and ``xml_malformed_files``; return both tables."""
    parsed = materialize(xml_feed_files(xml_files), "xml-parsed")
    rows = wh.replace(xml_feed_rows(parsed), SOURCE, "resellersxmlextracted")
    bad = wh.replace(
        parsed.where(~F.col("well_formed")).select("file_path", "imported_file", "received_at"),
        SOURCE,
        "xml_malformed_files",
    )
    return rows, bad


def build_models(spark: SparkSession, wh: Warehouse, as_of: dt.datetime | None = None) -> list[tuple[str, str, int]]:
    """Build the six raw and two staging models from the stored source tables.

    Models are built after the models they read. A model whose source table
    is missing is reported as failed with 0 rows.
    """
    ts = load_timestamp(as_of)
    plan = [
        ("raw_customers", RAW, ["customers"], lambda s: models.raw_customers(s["customers"])),
        ("raw_order_methods", RAW, ["order_methods"], lambda s: models.raw_order_methods(s["order_methods"])),
        ("raw_products", RAW, ["products"], lambda s: models.raw_products(s["products"], ts)),
        ("raw_resellers", RAW, ["resellers"], lambda s: models.raw_resellers(s["resellers"])),
        (
            "raw_resellerscsv",
            RAW,
            ["resellerscsv"],
            lambda s: s["resellerscsv"].drop("load_timestamp").withColumn("load_timestamp", ts),
        ),
        ("raw_transactions", RAW, ["transactions"], lambda s: models.raw_transactions(s["transactions"], ts)),
    ]
    report = []
    for name, layer, needs, build in plan:
        if not all(wh.exists(SOURCE, n) for n in needs):
            report.append((name, "failed", 0))
            continue
        stored = wh.replace(build({n: wh.table(SOURCE, n) for n in needs}), layer, name)
        report.append((name, "written", stored.count()))
    if wh.exists(RAW, "raw_order_methods"):
        stored = wh.replace(models.staging_order_method(wh.table(RAW, "raw_order_methods")), STAGING, "staging_order_method")
        report.append(("staging_order_method", "written", stored.count()))
    else:
        report.append(("staging_order_method", "failed", 0))
    if wh.exists(RAW, "raw_customers") and wh.exists(RAW, "raw_resellerscsv") and wh.exists(SOURCE, "resellersxmlextracted"):
        staged = models.staging_customers(
            wh.table(RAW, "raw_resellerscsv"), wh.table(SOURCE, "resellersxmlextracted"), wh.table(RAW, "raw_customers")
        )
        stored = wh.replace(staged, STAGING, "staging_customers")
        report.append(("staging_customers", "written", stored.count()))
    else:
        report.append(("staging_customers", "failed", 0))
    return report


def store_sources(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime | None = None) -> None:
    """Store the operational inputs and ingested feeds as source tables, unchecked."""
    for table in ["transactions", "customers", "products", "resellers", "order_methods"]:
        wh.replace(conform(inputs[table], table), SOURCE, table)
    parsed = csv_feed_files(inputs["feed_csv_files"])
    wh.replace(landing.raw_resellerscsv(parsed, load_timestamp(as_of)).select(*RESELLERSCSV_COLUMNS), SOURCE, "resellerscsv")
    wh.replace(xml_feed_rows(xml_feed_files(inputs["feed_xml_files"])), SOURCE, "resellersxmlextracted")


def warehouse_models_build(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime | None = None) -> DataFrame:
    """Store the sources as they are, then build the eight models in order."""
    store_sources(spark, inputs, wh, as_of)
    report = build_models(spark, wh, as_of)
    return spark.createDataFrame([(n, c) for n, _, c in report], "model_name string, row_count bigint")


def full_refresh(spark: SparkSession, inputs: dict[str, DataFrame], wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Rebuild every layer from the inputs, replacing all earlier state.

    Drops the warehouse's own schemas (those under its prefix), then loads
    the operational tables, ingests the CSV and XML feeds, builds the raw and
    staging models and the postcode lookup. Every load timestamp is
    ``as_of``, so two runs over the same inputs give identical tables.
    """
    wh.drop_layers([SOURCE, RAW, STAGING, PUBLIC])
    report: list[tuple[str, str, int]] = []
    loaded = operational_load(spark, inputs, wh).collect()
    for r in loaded:
        ok = r.outcome != "rejected"
        report.append((r.table_name, "written" if ok else "failed", r.row_count if ok else 0))
    landing_ingest(spark, inputs["feed_csv_files"], wh, as_of)
    report.append(("resellerscsv", "written", wh.table(SOURCE, "resellerscsv").count()))
    rows, _ = xml_extract(spark, inputs["feed_xml_files"], wh)
    report.append(("resellersxmlextracted", "written", rows.count()))
    report += [(n, o, c) for n, o, c in build_models(spark, wh, as_of)]
    lookup = wh.replace(postcode_dimension(inputs["postcode_areas"]), PUBLIC, "australian_postcodes")
    report.append(("australian_postcodes", "written", lookup.count()))
    return spark.createDataFrame(report, "table_name string, outcome string, row_count bigint")
