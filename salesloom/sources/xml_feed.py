"""Extracting landed XML feed files.

Each file is one ``<transactions>`` document whose ``<transaction>`` elements
carry ``date`` and ``resellerId`` attributes and a nested
``<customer><customer_id>``. A whole document is parsed by Spark's XML
expression inside the row that holds it; a document that is not well-formed
is flagged and yields no rows, so a cut-off file never loads half its sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import parse_compact_date
from salesloom.functions.files import base_name
from salesloom.sources.csv_feed import evaluated_once, spread_files
from salesloom.functions.numbers import money_from_text
from salesloom.schemas import XML_CORRUPT_COLUMN, XML_DOCUMENT_SCHEMA

XML_OPTIONS = {
    "columnNameOfCorruptRecord": XML_CORRUPT_COLUMN,
    "mode": "PERMISSIVE",
    # keep blanks inside element text exactly as delivered
    "ignoreSurroundingSpaces": "false",
}


def _text(c: Column) -> Column:
    """Empty element text reads as NULL."""
    return F.nullif(c, F.lit(""))


def _int(c: Column) -> Column:
    t = _text(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def typed_transaction(t: Column) -> Column:
    return F.struct(
        _int(t["_resellerId"]).alias("reseller_id"),
        _int(t["transactionId"]).alias("transaction_id"),
        F.lower(_text(t["customer"]["customer_id"])).alias("customer_id"),
        _text(t["productName"]).alias("product_name"),
        _int(t["orderMethod"]).alias("order_method_id"),
        _text(t["orderMethod"]).alias("order_method"),
        _int(t["quantity"]).alias("quantity"),
        money_from_text(_text(t["totalAmount"])).alias("total_amount"),
        _text(t["city"]).alias("city"),
        parse_compact_date(_text(t["_date"])).alias("transaction_date"),
        parse_compact_date(_text(t["createDate"])).alias("create_date"),
    )


def _ends_with_root(content: str) -> Column:
    """Whether only blanks, comments and instructions follow the first root element; Spark's parser stops there."""
    tags = F.regexp_replace(content, r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>|<!DOCTYPE[^>]*>", "")
    root = F.regexp_extract(tags, r"^[^<]*<(transactions?)[\s>]", 1)
    rest = F.when(root == "transaction", F.regexp_replace(tags, r"(?s)^.*?</transaction\s*>", ""))
    rest = rest.when(root == "transactions", F.regexp_replace(tags, r"(?s)^.*?</transactions\s*>", ""))
    alone = tags.rlike(r"^[^<]*<[^>]*/>\s*$")
    # Most documents start with the root and close it once, at their end. That is seen without a search for markup in the whole text.
    end = "</transactions"
    before, after = F.substring_index(content, end, 1), F.substring_index(content, end, -1)
    closed_once = F.octet_length(before) + len(end) + F.octet_length(after) == F.octet_length(content)
    plain = F.col(content).rlike(r"^\s*(<\?[^<>]*\?>\s*)?<transactions(\s[^<>/]*)?>") & closed_once & after.rlike(r"^\s*>\s*$")
    return F.when(plain, True).when(tags.rlike(r"^[^<]*<[^>]*/>"), alone).otherwise(F.coalesce(rest.rlike(r"^\s*$"), F.lit(True)))


def xml_feed_files(files: DataFrame) -> DataFrame:
    """One row per landed ``.xml`` file with its parse result.

    Columns: ``file_path``, ``imported_file``, ``received_at``,
    ``well_formed`` and ``transactions`` (array of typed sale structs; empty
    when the document is not well-formed).
    """
    named = spread_files(files).select(
        "file_path",
        "received_at",
        "content",
        base_name(F.col("file_path")).alias("imported_file"),
    ).where(F.col("imported_file").endswith(".xml"))
    # Parsed once for each document, by the task that it was dealt to: a later
    # filter on the sales would otherwise parse it where the table is read too.
    origin = ["file_path", "imported_file", "received_at"]
    doc = F.from_xml(F.col("content"), XML_DOCUMENT_SCHEMA, XML_OPTIONS)
    parsed = evaluated_once(named, origin, doc.alias("doc"), _ends_with_root("content").alias("ends_with_root"))
    well_formed = F.col(f"doc.{XML_CORRUPT_COLUMN}").isNull() & F.col("ends_with_root")
    sales = F.when(well_formed, F.transform(F.coalesce(F.col("doc.transaction"), F.array()), typed_transaction)).otherwise(F.array())
    return evaluated_once(parsed, origin, well_formed.alias("well_formed"), sales.alias("transactions"))


def xml_feed_rows(xml_files: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Flat typed sale rows, one per transaction element of well-formed files.

    Columns: reseller_id, transaction_id, customer_id, product_name,
    order_method_id, quantity, total_amount, city, transaction_date,
    create_date, imported_file (and file_path, received_at, the text
    ``order_method`` and the element's 1-based ``line_number`` in its document
    when ``keep_origin``).
    """
    if keep_origin:
        rows = xml_files.select(
            "file_path", "received_at", "imported_file", F.posexplode("transactions").alias("_pos", "t")
        ).withColumn("line_number", (F.col("_pos") + 1).cast("int"))
        origin = ["file_path", "received_at", "line_number", "t.order_method"]
    else:
        rows = xml_files.select("imported_file", F.explode("transactions").alias("t"))
        origin = []
    return rows.select(
        *origin,
        "t.reseller_id",
        "t.transaction_id",
        "t.customer_id",
        "t.product_name",
        "t.order_method_id",
        "t.quantity",
        "t.total_amount",
        "t.city",
        "t.transaction_date",
        "t.create_date",
        "imported_file",
    )


def malformed_files(xml_files: DataFrame) -> DataFrame:
    """Files that are not well-formed XML: ``file_path``, ``imported_file``, ``received_at``."""
    return xml_files.where(~F.col("well_formed")).select("file_path", "imported_file", "received_at")


# Reference SQL (DuckDB) for XML feed rows. It reads the documents the feed
# writer produces (one transaction element per block, fixed element names)
# by pattern, and treats a document as well-formed when it closes its root
# element and every opened transaction closes; other reference queries build
# on these CTEs.
XML_FEED_SQL_CTES = r"""
xml_files AS (
  SELECT file_path, received_at, content, regexp_extract(file_path, '[^/]*$') AS imported_file
  FROM feed_xml_files
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.xml')
    AND regexp_matches(content, '</transactions>\s*$')
    AND len(regexp_extract_all(content, '<transaction ')) = len(regexp_extract_all(content, '</transaction>'))
),
xml_blocks AS (
  SELECT file_path, received_at, imported_file, unnest(blocks) AS block, unnest(range(1, len(blocks) + 1)) AS line_number
  FROM (SELECT *, regexp_extract_all(content, '<transaction [^>]*>(?s:.*?)</transaction>') AS blocks FROM xml_files)
),
xml_text AS (
  SELECT file_path, received_at, imported_file, line_number,
    nullif(regexp_extract(block, 'date="([^"]*)"', 1), '') AS a_date,
    nullif(regexp_extract(block, 'resellerId="([^"]*)"', 1), '') AS a_reseller,
    nullif(regexp_extract(block, '<transactionId>([^<]*)</transactionId>', 1), '') AS e_tid,
    nullif(regexp_extract(block, '<productName>([^<]*)</productName>', 1), '') AS e_product,
    nullif(regexp_extract(block, '<orderMethod>([^<]*)</orderMethod>', 1), '') AS e_method,
    nullif(regexp_extract(block, '<quantity>([^<]*)</quantity>', 1), '') AS e_quantity,
    nullif(regexp_extract(block, '<totalAmount>([^<]*)</totalAmount>', 1), '') AS e_amount,
    nullif(regexp_extract(block, '<customer_id>([^<]*)</customer_id>', 1), '') AS e_customer,
    nullif(regexp_extract(block, '<createDate>([^<]*)</createDate>', 1), '') AS e_create,
    nullif(regexp_extract(block, '<city>([^<]*)</city>', 1), '') AS e_city
  FROM xml_blocks
),
xml_rows AS (
  SELECT file_path, received_at, imported_file, line_number,
    TRY_CAST(a_reseller AS INTEGER) AS reseller_id,
    TRY_CAST(e_tid AS INTEGER) AS transaction_id,
    lower(e_customer) AS customer_id,
    replace(replace(replace(replace(replace(e_product, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS product_name,
    TRY_CAST(e_method AS INTEGER) AS order_method_id,
    TRY_CAST(e_quantity AS INTEGER) AS quantity,
    TRY_CAST(round(TRY_CAST(e_amount AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) AS total_amount,
    replace(replace(replace(replace(replace(e_city, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS city,
    TRY_CAST(strptime(a_date, '%Y%m%d') AS DATE) AS transaction_date,
    TRY_CAST(strptime(e_create, '%Y%m%d') AS DATE) AS create_date
  FROM xml_text
)
"""
