"""Tests of stored tables: unique keys, missing values and references to rows that exist."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize
from salesloom.sinks.warehouse import Warehouse
from salesloom.sources.csv_feed import CSV_FEED_SQL_CTES as _CSV
from salesloom.sources.xml_feed import XML_FEED_SQL_CTES as _XML


class TableTest(NamedTuple):
    """``unique``, ``not_null`` or ``relationships`` (every value is also in ``column`` of ``parent``)."""

    kind: str
    table: str
    column: str
    parent: str = ""


KEYS = {"transactions": "transaction_id", "products": "product_id", "customers": "customer_id", "resellers": "reseller_id", "order_methods": "order_method_id"}
TESTS = [TableTest(kind, table, key) for kind in ("unique", "not_null") for table, key in KEYS.items()]
TESTS += [TableTest("relationships", "transactions", KEYS[p], p) for p in ("products", "customers", "order_methods")]
TESTS += [TableTest("relationships", t, "reseller_id", "resellers") for t in ("resellerscsv", "resellersxmlextracted")]


def _failing(tables: dict[str, DataFrame], test: TableTest) -> DataFrame:
    """The failing values of one test as text, with the number of rows that hold each."""
    value = F.col(test.column).cast("string").alias("value")
    values = tables[test.table].groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    if test.kind == "not_null":
        return values.where("value is null")
    if test.kind == "unique":
        return values.where("value is not null and rows > 1")
    return values.where("value is not null").join(tables[test.parent].select(value), "value", "left_anti")


def run_tests(tables: dict[str, DataFrame], tests: list[TableTest], wh: Warehouse) -> DataFrame:
    """One row per test with its number of failures; a failing test stops no other.

    ``unique`` counts values, the others rows. The failing values are stored
    in ``model_test_failures``. Text is compared exactly.
    """
    spark = next(iter(tables.values())).sparkSession
    found = None
    for i, test in enumerate(tests):
        failing = _failing(tables, test).select(F.lit(i).alias("test"), "value", "rows")
        found = failing if found is None else found.unionByName(failing)
    listed = spark.createDataFrame([(i, t.table, t.column, t.kind) for i, t in enumerate(tests)], "test int, table_name string, column_name string, test_name string")
    stored = wh.replace(materialize(found, "test-failures").join(F.broadcast(listed), "test"), "tests", "model_test_failures")
    sums = stored.groupBy("test").agg(F.count(F.lit(1)).alias("_values"), F.sum("rows").alias("_rows"))
    failures = F.coalesce(F.when(F.col("test_name") == "unique", F.col("_values")).otherwise(F.col("_rows")), F.lit(0)).cast("bigint")
    return listed.join(sums, "test", "left").select("table_name", "column_name", "test_name", failures.alias("failures"), (failures == 0).alias("passed"))


def _tests_sql() -> str:
    source = {"transactions": "direct_transactions", "resellerscsv": "csv_loaded", "resellersxmlextracted": "xml_rows"}
    parts = []
    for t in TESTS:
        table, c = source.get(t.table, t.table), t.column
        count = {
            "unique": f"SELECT count(*) FROM (SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)",
            "not_null": f"SELECT count(*) FROM {table} WHERE {c} IS NULL",
            "relationships": f"SELECT count(*) FROM {table} t WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {t.parent} p WHERE p.{c} = t.{c})",
        }[t.kind]
        parts.append(f"SELECT '{t.table}' AS table_name, '{c}' AS column_name, '{t.kind}' AS test_name, CAST(({count}) AS BIGINT) AS failures")
    return f"WITH {_CSV}, {_XML} SELECT *, failures = 0 AS passed FROM (" + " UNION ALL ".join(parts) + ")"


TESTS_SQL = _tests_sql()
