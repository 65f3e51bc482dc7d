"""Parsing landed CSV feed files.

A landed file is one row ``(file_path, received_at, content)``. Every
decision about a file -- its header, the columns it lacks, which of its rows
convert and whether the whole file is rejected -- is taken inside that row
with array functions. A file is therefore validated by the one task that
holds it, without a shuffle, and a single huge file cannot skew a stage.
Rows leave the file only when a caller explodes them.

Dialect: comma separated, first line is the header, fields may be quoted with
``"`` and a doubled ``""`` inside quotes is one quote, LF or CRLF line ends.
Quoted fields may hold line breaks.
Fields bind to columns by header name (exact, case-sensitive); unknown
columns are ignored. An empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.dates import parse_iso_date
from salesloom.functions.files import base_name
from salesloom.functions.numbers import money_from_text, truncated_int_from_text
from salesloom.schemas import (
    FEED_OPTIONAL_COLUMNS,
    FEED_REQUIRED_COLUMNS,
    FEED_TEXT_COLUMNS,
    MAX_TEXT_LENGTH,
)

# One CSV field after its separating comma: a quoted field (doubled quotes
# inside) or a run of non-commas. Lines get a leading comma so that every
# field, including an empty first one, is a non-empty match. The repeats never
# give back what they took, so a quoted value of any length needs no stack.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
# One line with its fields, up to a line break outside quotes. A quote that
# never ends takes in the rest of the file.
_LINE_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+|\z)|[^",\n][^,\n]*+|)'
_LINE_PATTERN = rf"({_LINE_FIELD}(?:,{_LINE_FIELD})*+)(?:\n|\z)"
_UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

BOUND_COLUMNS = FEED_REQUIRED_COLUMNS + FEED_OPTIONAL_COLUMNS


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its unquoted field texts (array<string>).

    A line without any quote character is split on commas directly; only
    lines with quotes go through the field pattern and unquoting.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = f.substr(F.lit(2), F.length(f) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.when(F.instr(line, '"') > 0, F.transform(raw, unquote)).otherwise(F.split(line, ",", -1))


def _lines(content: Column) -> Column:
    """Lines of a file without their LF / CRLF ends; a line break in a quoted value doesn't end its line.

    There is no entry for the final end, or an empty one if the file has quotes.
    """
    end = F.when(content.endswith("\r\n"), 2).when(content.endswith("\n") | content.endswith("\r"), 1).otherwise(0)
    body = F.left(content, F.length(content) - end)
    quoted = F.transform(F.regexp_extract_all(body, F.lit(_LINE_PATTERN), 1), lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.when(F.instr(content, '"') > 0, quoted).otherwise(F.split(body, r"\r?\n"))


def header_places(header: Column, names: list[str]) -> Column:
    """Where each of ``names`` stands in the header, counted from 0; -1 when absent. Looked up once per file, not per row."""
    return F.array(*[(F.array_position(header, F.lit(name)) - 1).cast("int") for name in names])


def bind_fields(fields: Column, places: Column, names: list[str]) -> Column:
    """A struct with the field of each of ``names`` at its place; NULL when absent, short or empty."""
    return F.struct(*[F.nullif(F.get(fields, places[i]), F.lit("")).alias(name) for i, name in enumerate(names)])


def checked_row(r: Column) -> Column:
    """Adds ``row_ok``: every rule of the feed's types holds for the row."""
    t = r["text"]
    rules = [
        r["transaction_id"].isNotNull(),
        r["reseller_id"].isNotNull(),
        r["quantity"].isNotNull(),
        t["total_amount"].isNull() | r["total_amount"].isNotNull(),
        t["transaction_date"].isNull() | r["transaction_date"].isNotNull(),
        t["customer_id"].isNull() | r["customer_id"].isNotNull(),
    ]
    rules += [F.coalesce(F.length(t[c]) <= MAX_TEXT_LENGTH, F.lit(True)) for c in FEED_TEXT_COLUMNS]
    ok = rules[0]
    for rule in rules[1:]:
        ok = ok & rule
    return r.withField("row_ok", ok)


def csv_feed_files(files: DataFrame) -> DataFrame:
    """One row per landed ``.csv`` file, with its verdict and parsed rows.

    Input columns: ``file_path``, ``received_at``, ``content``. Files whose
    base name does not end in ``.csv`` (case-sensitive) are left out.

    Output columns:

    * ``file_path``, ``imported_file`` (base name), ``received_at``,
      ``byte_length``;
    * ``header`` -- the first line's field names;
    * ``missing_columns`` -- required names the header lacks, in contract
      order; ``accepted`` when none is missing;
    * ``rows`` -- one struct per non-blank data line: ``line_number`` (from 1
      after the header), ``text`` (bound field texts), typed
      ``transaction_id``, ``reseller_id``, ``quantity``, ``total_amount``,
      ``transaction_date``, ``customer_id`` and ``row_ok``;
    * ``good_rows``, ``bad_rows`` and ``outcome``: ``failed`` when the file is empty,
      ``skipped`` when a required column is missing, ``failed`` when any row
      fails to convert, ``loaded`` otherwise.
    """
    named = spread_files(files).select(
        "file_path",
        "received_at",
        "content",
        base_name(F.col("file_path")).alias("imported_file"),
    ).where(F.col("imported_file").endswith(".csv"))

    # Each stage ends in ``evaluated_once``: the optimizer would otherwise inline the
    # per-file arrays into the per-line lambdas and re-split the whole file
    # for every line.
    with_lines = evaluated_once(
        named,
        ["file_path", "imported_file", "received_at", F.octet_length("content").alias("byte_length")],
        _lines(F.col("content")).alias("lines"),
    )
    split_header = evaluated_once(
        with_lines,
        ["file_path", "imported_file", "received_at", "byte_length", "lines"],
        split_csv_line(F.element_at("lines", 1)).alias("header"),
    )
    with_header = evaluated_once(
        split_header,
        ["file_path", "imported_file", "received_at", "byte_length", "header"],
        header_places(F.col("header"), BOUND_COLUMNS).alias("places"),
        F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))).alias("data_lines"),
    )
    required = F.array(*[F.lit(c) for c in FEED_REQUIRED_COLUMNS])
    header = F.col("header")
    numbered = F.filter(
        F.transform("data_lines", lambda line, i: F.struct((i + 1).alias("line_number"), line.alias("line"))),
        lambda r: r["line"] != "",
    )
    parsed = F.transform(
        numbered,
        lambda r: F.struct(r["line_number"].alias("line_number"), split_csv_line(r["line"]).alias("fields")),
    )
    bound = F.transform(
        parsed,
        lambda r: F.struct(
            r["line_number"].alias("line_number"),
            bind_fields(r["fields"], F.col("places"), BOUND_COLUMNS).alias("text"),
        ),
    )
    typed = F.transform(F.transform(bound, typed_row), checked_row)
    per_file = evaluated_once(
        with_header,
        [
            "file_path",
            "imported_file",
            "received_at",
            "byte_length",
            "header",
            F.filter(required, lambda c: ~F.array_contains(header, c)).alias("missing_columns"),
        ],
        typed.alias("rows"),
    )
    bad = F.size(F.filter("rows", lambda r: ~r["row_ok"]))
    return (
        per_file.withColumn("accepted", F.size("missing_columns") == 0)
        .withColumn("bad_rows", bad.cast("bigint"))
        .withColumn("good_rows", (F.size("rows") - F.col("bad_rows")).cast("bigint"))
        .withColumn(
            "outcome",
            F.when(F.col("byte_length") == 0, F.lit("failed"))
            .when(~F.col("accepted"), F.lit("skipped"))
            .when(F.col("bad_rows") > 0, F.lit("failed"))
            .otherwise(F.lit("loaded")),
        )
    )


def spread_files(files: DataFrame) -> DataFrame:
    """Spread landed files over the cluster's cores before parsing them.

    Parsing costs far more than reading or a shuffle. How many partitions a
    table has doesn't tell how its files lie in them: Spark may cut a stored
    file into many, of which one gets all rows. So files are always hash
    partitioned by path, across as many tasks as the table has partitions or
    the cluster runs at once. Streaming frames are left alone.
    """
    if files.isStreaming:
        return files
    try:
        target = files.sparkSession.sparkContext.defaultParallelism
        current = files.rdd.getNumPartitions()
    except Exception:
        # sessions without access to partition counts keep the input as read
        return files
    return files.repartition(max(current, target), "file_path")


def evaluated_once(df: DataFrame, keep: list, *computed: Column) -> DataFrame:
    """Select ``keep`` plus ``computed``, evaluating ``computed`` once per row.

    The computed columns come out of a generator over a one-element array.
    The optimizer cannot merge a projection into a generator's input, so
    later expressions read the stored values instead of recomputing them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))


def typed_row(r: Column) -> Column:
    t = r["text"]
    return F.struct(
        r["line_number"].alias("line_number"),
        t.alias("text"),
        truncated_int_from_text(t["transaction_id"]).alias("transaction_id"),
        truncated_int_from_text(t["reseller_id"]).alias("reseller_id"),
        truncated_int_from_text(t["quantity"]).alias("quantity"),
        money_from_text(t["total_amount"]).alias("total_amount"),
        parse_iso_date(t["transaction_date"]).alias("transaction_date"),
        F.when(t["customer_id"].rlike(_UUID_PATTERN), F.lower(t["customer_id"])).alias("customer_id"),
    )


def explode_rows(feed_files: DataFrame, *file_columns: str) -> DataFrame:
    """One row per parsed data line, with the given per-file columns kept."""
    keep = list(file_columns) or ["file_path", "imported_file", "received_at"]
    return feed_files.select(*keep, F.explode("rows").alias("r"))


def typed_feed_rows(feed_files: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Rows of loaded files in the CSV sales table's layout.

    Values bind by header name; ``reseller_id`` is the row's own value.
    Columns: reseller_id, transaction_id, product_name, quantity,
    total_amount, order_method, customer_id, customer_first_name,
    customer_last_name, city, transaction_date, imported_file and, when
    ``load_ts`` is given, load_timestamp.
    """
    rows = explode_rows(feed_files.where(F.col("outcome") == "loaded"), "file_path", "imported_file", "received_at")
    cols = [
        F.col("r.reseller_id").alias("reseller_id"),
        F.col("r.transaction_id").alias("transaction_id"),
        F.col("r.text.product_name").alias("product_name"),
        F.col("r.quantity").alias("quantity"),
        F.col("r.total_amount").alias("total_amount"),
        F.col("r.text.order_method").alias("order_method"),
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.text.customer_first_name").alias("customer_first_name"),
        F.col("r.text.customer_last_name").alias("customer_last_name"),
        F.col("r.text.city").alias("city"),
        F.col("r.transaction_date").alias("transaction_date"),
        F.col("imported_file"),
    ]
    if load_ts is not None:
        cols.append(load_ts.alias("load_timestamp"))
    return rows.select(*cols)


def typed_feed_rows_with_origin(feed_files: DataFrame) -> DataFrame:
    """Typed rows of loaded files plus ``file_path``, ``received_at`` and ``line_number``."""
    rows = explode_rows(feed_files.where(F.col("outcome") == "loaded"), "file_path", "imported_file", "received_at")
    return rows.select(
        "file_path",
        "received_at",
        F.col("r.line_number").alias("line_number"),
        F.col("r.reseller_id").alias("reseller_id"),
        F.col("r.transaction_id").alias("transaction_id"),
        F.col("r.text.product_name").alias("product_name"),
        F.col("r.quantity").alias("quantity"),
        F.col("r.total_amount").alias("total_amount"),
        F.col("r.text.order_method").alias("order_method"),
        F.col("r.customer_id").alias("customer_id"),
        F.col("r.text.customer_first_name").alias("customer_first_name"),
        F.col("r.text.customer_last_name").alias("customer_last_name"),
        F.col("r.text.city").alias("city"),
        F.col("r.transaction_date").alias("transaction_date"),
        "imported_file",
    )


# Reference SQL (DuckDB) for the parsed CSV feed: one row per data line of
# every .csv file with its bound text, typed values and row_ok, and one row
# per file with its verdict. Other reference queries build on these CTEs.
CSV_FEED_SQL_CTES = r"""
csv_files AS (
  SELECT file_path, received_at, content, regexp_extract(file_path, '[^/]*$') AS imported_file
  FROM feed_csv_files
  WHERE ends_with(regexp_extract(file_path, '[^/]*$'), '.csv')
),
csv_lines AS (
  SELECT file_path, received_at, imported_file, strlen(content) AS byte_length,
         string_split_regex(regexp_replace(content, '(\r?\n|\r)$', ''), '\r?\n') AS lines
  FROM csv_files
),
csv_header AS (
  SELECT *,
    CASE WHEN lines[1] = '' THEN []::VARCHAR[] ELSE
    list_transform(regexp_extract_all(',' || lines[1], ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) END AS header
  FROM csv_lines
),
csv_split AS (
  SELECT file_path, received_at, imported_file, header, i AS line_number, lines[i + 1] AS line
  FROM (SELECT *, unnest(range(1, len(lines))) AS i FROM csv_header)
  WHERE lines[i + 1] <> ''
),
csv_fields AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM csv_split
),
csv_text AS (
  SELECT file_path, received_at, imported_file, line_number,
    nullif(fields[list_position(header, 'transaction_id')], '') AS t_transaction_id,
    nullif(fields[list_position(header, 'reseller_id')], '') AS t_reseller_id,
    nullif(fields[list_position(header, 'product_name')], '') AS t_product_name,
    nullif(fields[list_position(header, 'quantity')], '') AS t_quantity,
    nullif(fields[list_position(header, 'total_amount')], '') AS t_total_amount,
    nullif(fields[list_position(header, 'order_method')], '') AS t_order_method,
    nullif(fields[list_position(header, 'customer_id')], '') AS t_customer_id,
    nullif(fields[list_position(header, 'city')], '') AS t_city,
    nullif(fields[list_position(header, 'transaction_date')], '') AS t_transaction_date,
    nullif(fields[list_position(header, 'customer_first_name')], '') AS t_customer_first_name,
    nullif(fields[list_position(header, 'customer_last_name')], '') AS t_customer_last_name
  FROM csv_fields
),
csv_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_transaction_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(t_transaction_id AS DECIMAL(38,18))) AS INTEGER) END AS transaction_id,
    CASE WHEN regexp_full_match(t_reseller_id, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(t_reseller_id AS DECIMAL(38,18))) AS INTEGER) END AS reseller_id,
    CASE WHEN regexp_full_match(t_quantity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(t_quantity AS DECIMAL(38,18))) AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(t_total_amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(round(TRY_CAST(t_total_amount AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END AS total_amount,
    CASE WHEN regexp_full_match(t_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(t_transaction_date AS DATE) END AS transaction_date,
    CASE WHEN regexp_full_match(t_customer_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
         THEN lower(t_customer_id) END AS customer_id
  FROM csv_text
),
csv_checked AS (
  SELECT *,
    transaction_id IS NOT NULL AND reseller_id IS NOT NULL AND quantity IS NOT NULL
    AND (t_total_amount IS NULL OR total_amount IS NOT NULL)
    AND (t_transaction_date IS NULL OR transaction_date IS NOT NULL)
    AND (t_customer_id IS NULL OR customer_id IS NOT NULL)
    AND coalesce(length(t_product_name) <= 255, true) AND coalesce(length(t_order_method) <= 255, true)
    AND coalesce(length(t_city) <= 255, true) AND coalesce(length(t_customer_first_name) <= 255, true)
    AND coalesce(length(t_customer_last_name) <= 255, true) AS row_ok
  FROM csv_typed
),
csv_verdict AS (
  SELECT h.file_path, h.imported_file, h.received_at, h.byte_length,
    list_filter(['transaction_id', 'reseller_id', 'product_name', 'quantity', 'total_amount',
                 'order_method', 'customer_id', 'city', 'transaction_date'],
                lambda c: NOT list_contains(h.header, c)) AS missing_columns,
    coalesce(s.good_rows, 0) AS good_rows, coalesce(s.bad_rows, 0) AS bad_rows
  FROM csv_header h LEFT JOIN (
    SELECT file_path, count(*) FILTER (WHERE row_ok) AS good_rows, count(*) FILTER (WHERE NOT row_ok) AS bad_rows
    FROM csv_checked GROUP BY file_path) s USING (file_path)
),
csv_outcome AS (
  SELECT *, CASE WHEN byte_length = 0 THEN 'failed' WHEN len(missing_columns) > 0 THEN 'skipped'
                 WHEN bad_rows > 0 THEN 'failed' ELSE 'loaded' END AS outcome
  FROM csv_verdict
),
csv_loaded AS (
  SELECT c.*, CAST(split_part(split_part(c.imported_file, '_', 3), '.', 1) AS INTEGER) AS sender
  FROM csv_checked c JOIN csv_outcome o USING (file_path) WHERE o.outcome = 'loaded'
)
"""
