"""Landing checks for CSV feed files and the typed CSV sales rows.

All functions take the per-file frame of
:func:`salesloom.sources.csv_feed.csv_feed_files`, in which each landed file is
one row holding its header, verdict and parsed lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import utc_date
from salesloom.functions.files import reseller_from_filename
from salesloom.sources.csv_feed import explode_rows, typed_feed_rows
from salesloom.schemas import FEED_REQUIRED_COLUMNS
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML


def landed_text_rows(feed_files: DataFrame) -> DataFrame:
    """Every data line of every ``.csv`` file, bound by header name, as text.

    Columns: the nine feed columns (string) and ``imported_file``. Zero-byte
    and header-only files give no rows.
    """
    rows = explode_rows(feed_files, "imported_file")
    return rows.select(*[F.col(f"r.text.{c}").alias(c) for c in FEED_REQUIRED_COLUMNS], "imported_file")


def file_lineage(feed_files: DataFrame) -> DataFrame:
    """``file_path``, ``imported_file`` and 1-based ``line_number`` of every data line."""
    rows = explode_rows(feed_files, "file_path", "imported_file")
    return rows.select("file_path", "imported_file", F.col("r.line_number").cast("int").alias("line_number"))


def required_columns_gate(feed_files: DataFrame) -> DataFrame:
    """Per file: the required columns its header lacks and whether it is accepted."""
    return feed_files.select("file_path", "missing_columns", "accepted")


def coerce_types(feed_files: DataFrame) -> DataFrame:
    """Typed values of the data lines of accepted files, with ``row_ok``."""
    rows = explode_rows(feed_files.where("accepted"), "file_path")
    return rows.select(
        "file_path",
        F.col("r.line_number").cast("int").alias("line_number"),
        F.col("r.transaction_id").alias("transaction_id"),
        F.col("r.reseller_id").alias("reseller_id"),
        F.col("r.quantity").alias("quantity"),
        F.col("r.total_amount").alias("total_amount"),
        F.col("r.transaction_date").alias("transaction_date"),
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.row_ok").alias("row_ok"),
    )


def reject_bad_files(feed_files: DataFrame) -> DataFrame:
    """Per accepted or empty file: good and bad row counts, and whether it is rejected."""
    return feed_files.where(F.col("accepted") | (F.col("byte_length") == 0)).select(
        "file_path",
        "good_rows",
        "bad_rows",
        ((F.col("bad_rows") > 0) | (F.col("byte_length") == 0)).alias("rejected"),
    )


def file_outcomes(csv_files: DataFrame, xml_files: DataFrame) -> DataFrame:
    """``file_path``, ``outcome`` and ``rows_loaded`` of parsed CSV and XML files."""
    loaded = F.col("well_formed")
    xml = xml_files.select(
        "file_path",
        F.when(loaded, "loaded").otherwise("failed").alias("outcome"),
        F.when(loaded, F.size("transactions")).otherwise(0).cast("bigint").alias("rows_loaded"),
    )
    return landing_outcomes(csv_files).select("file_path", "outcome", "rows_loaded").unionByName(xml)


def landing_outcomes(feed_files: DataFrame) -> DataFrame:
    """One outcome per processed file: loaded, skipped or failed.

    ``missing_columns`` is empty unless skipped; ``rows_loaded`` counts the
    data rows of loaded files and is 0 otherwise.
    """
    return feed_files.select(
        "file_path",
        "imported_file",
        "outcome",
        F.when(F.col("outcome") == "skipped", F.col("missing_columns"))
        .otherwise(F.array().cast("array<string>"))
        .alias("missing_columns"),
        F.when(F.col("outcome") == "loaded", F.col("good_rows")).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_loaded"
        ),
    )


def raw_resellerscsv(feed_files: DataFrame, load_ts: Column) -> DataFrame:
    """Typed rows of every loaded file with file name and one load timestamp."""
    return typed_feed_rows(feed_files, load_ts)


def feed_reseller_mismatch(feed_files: DataFrame) -> DataFrame:
    """Per loaded file: rows, and rows naming another reseller than the file name.

    Counted inside each file's row, so no shuffle is needed.
    """
    loaded = feed_files.where(F.col("outcome") == "loaded").withColumn(
        "sender", reseller_from_filename(F.col("imported_file"))
    )
    mismatched = F.size(F.filter("rows", lambda r: r["reseller_id"] != F.col("sender")))
    return loaded.select(
        "file_path",
        "sender",
        F.size("rows").cast("bigint").alias("data_rows"),
        mismatched.cast("bigint").alias("mismatched_rows"),
    )


def sample_loaded_rows(feed_files: DataFrame, per_file: int = 5, seed: int = 17) -> DataFrame:
    """A repeatable random sample of ``min(per_file, rows)`` lines of every loaded file.

    Each line gets a seeded 64-bit hash of (file, line); the lines with the
    smallest hashes are kept, so every subset of that size is equally likely
    and the same seed draws the same rows. The draw happens inside each
    file's row -- no window or shuffle over the data rows.
    """
    loaded = feed_files.where(F.col("outcome") == "loaded")
    keyed = F.transform(
        "rows",
        lambda r: F.struct(
            F.xxhash64(F.lit(seed), F.col("file_path"), r["line_number"]).alias("k"),
            r.alias("r"),
        ),
    )
    chosen = F.slice(F.array_sort(keyed), 1, per_file)
    picked = loaded.select("file_path", F.explode(chosen).alias("s"))
    return picked.select(
        "file_path",
        F.col("s.r.line_number").cast("int").alias("line_number"),
        F.col("s.r.transaction_id").alias("transaction_id"),
        F.col("s.r.customer_id").alias("customer_id"),
        F.col("s.r.total_amount").alias("total_amount"),
    )


# Reference SQL (DuckDB) for the landing checks, over the input tables.

LANDING_OUTCOMES_SQL = f"""WITH {_CSV}
SELECT file_path, imported_file, outcome,
  CASE WHEN outcome = 'skipped' THEN missing_columns ELSE []::VARCHAR[] END AS missing_columns,
  CAST(CASE WHEN outcome = 'loaded' THEN good_rows ELSE 0 END AS BIGINT) AS rows_loaded
FROM csv_outcome"""

REQUIRED_COLUMNS_GATE_SQL = f"""WITH {_CSV}
SELECT file_path, missing_columns, len(missing_columns) = 0 AS accepted FROM csv_outcome"""

REJECT_BAD_FILES_SQL = f"""WITH {_CSV}
SELECT file_path, CAST(good_rows AS BIGINT) AS good_rows, CAST(bad_rows AS BIGINT) AS bad_rows,
  bad_rows > 0 OR byte_length = 0 AS rejected
FROM csv_outcome WHERE len(missing_columns) = 0 OR byte_length = 0"""

COERCE_TYPES_SQL = f"""WITH {_CSV}
SELECT c.file_path, CAST(c.line_number AS INTEGER) AS line_number, transaction_id, reseller_id, quantity,
  total_amount, transaction_date, customer_id, row_ok
FROM csv_checked c JOIN csv_outcome o USING (file_path) WHERE len(o.missing_columns) = 0"""

FILE_LINEAGE_SQL = f"""WITH {_CSV}
SELECT file_path, imported_file, CAST(line_number AS INTEGER) AS line_number FROM csv_split"""

LANDED_TEXT_ROWS_SQL = f"""WITH {_CSV}
SELECT t_transaction_id AS transaction_id, t_reseller_id AS reseller_id, t_product_name AS product_name,
  t_quantity AS quantity, t_total_amount AS total_amount, t_order_method AS order_method,
  t_customer_id AS customer_id, t_city AS city, t_transaction_date AS transaction_date, imported_file
FROM csv_text"""

RAW_RESELLERSCSV_SQL = f"""WITH {_CSV}
SELECT reseller_id, transaction_id, t_product_name AS product_name, quantity, total_amount,
  t_order_method AS order_method, customer_id, t_customer_first_name AS customer_first_name,
  t_customer_last_name AS customer_last_name, t_city AS city, transaction_date, imported_file,
  TIMESTAMPTZ '2025-06-01 00:00:00+00' AS load_timestamp
FROM csv_loaded"""

FEED_RESELLER_MISMATCH_SQL = f"""WITH {_CSV}
SELECT o.file_path, CAST(split_part(split_part(o.imported_file, '_', 3), '.', 1) AS INTEGER) AS sender,
  CAST(count(c.line_number) AS BIGINT) AS data_rows,
  CAST(count(*) FILTER (WHERE c.reseller_id <> CAST(split_part(split_part(o.imported_file, '_', 3), '.', 1) AS INTEGER)) AS BIGINT) AS mismatched_rows
FROM csv_outcome o LEFT JOIN csv_checked c USING (file_path)
WHERE o.outcome = 'loaded' GROUP BY o.file_path, o.imported_file"""


def arrival_report(csv_files: DataFrame, xml_files: DataFrame) -> DataFrame:
    """Per UTC arrival day and channel: files processed, loaded, skipped, failed and rows loaded.

    ``csv_files`` is the per-file frame of the CSV parser and ``xml_files``
    that of the XML parser. An XML file counts as loaded when well-formed and
    as failed otherwise; XML files are never skipped. Counting happens per
    file row, so the report costs one small aggregation.
    """
    csv = csv_files.select(
        utc_date(F.col("received_at")).alias("received_date"),
        F.lit("csv").alias("channel"),
        "outcome",
        F.when(F.col("outcome") == "loaded", F.col("good_rows")).otherwise(F.lit(0)).alias("rows"),
    )
    xml = xml_files.select(
        utc_date(F.col("received_at")).alias("received_date"),
        F.lit("xml").alias("channel"),
        F.when(F.col("well_formed"), F.lit("loaded")).otherwise(F.lit("failed")).alias("outcome"),
        F.size("transactions").cast("bigint").alias("rows"),
    )
    both = csv.unionByName(xml)
    return both.groupBy("received_date", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.count_if(F.col("outcome") == "loaded").cast("bigint").alias("loaded"),
        F.count_if(F.col("outcome") == "skipped").cast("bigint").alias("skipped"),
        F.count_if(F.col("outcome") == "failed").cast("bigint").alias("failed"),
        F.sum("rows").cast("bigint").alias("rows_loaded"),
    )


ARRIVAL_REPORT_SQL = f"""WITH {_CSV}, {_XML},
xml_all AS (
  SELECT file_path, received_at, content FROM feed_xml_files
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.xml')
),
xml_counts AS (SELECT file_path, count(*) AS n FROM xml_rows GROUP BY file_path),
files AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_date, 'csv' AS channel, outcome,
    CASE WHEN outcome = 'loaded' THEN good_rows ELSE 0 END AS rows
  FROM csv_outcome
  UNION ALL
  SELECT CAST(timezone('UTC', a.received_at) AS DATE), 'xml',
    CASE WHEN w.file_path IS NOT NULL THEN 'loaded' ELSE 'failed' END, coalesce(c.n, 0)
  FROM xml_all a LEFT JOIN (SELECT DISTINCT file_path FROM xml_files) w USING (file_path)
  LEFT JOIN xml_counts c USING (file_path)
)
SELECT received_date, channel, CAST(count(*) AS BIGINT) AS files,
  CAST(count(*) FILTER (WHERE outcome = 'loaded') AS BIGINT) AS loaded,
  CAST(count(*) FILTER (WHERE outcome = 'skipped') AS BIGINT) AS skipped,
  CAST(count(*) FILTER (WHERE outcome = 'failed') AS BIGINT) AS failed,
  CAST(sum(rows) AS BIGINT) AS rows_loaded
FROM files GROUP BY ALL"""
