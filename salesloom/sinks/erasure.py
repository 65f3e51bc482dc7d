"""Erase customers on request from the warehouse's tables and landed files.

A customer's records go. Their sales stay, under an id that stands for nobody,
so that sums and reports don't change.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.sinks.warehouse import Warehouse

#: The id that an erased customer's sales get.
NOBODY = "00000000-0000-0000-0000-000000000000"
RECORDS = ("customers", "customer_changes")
SALES = ("direct_transactions",)
FILES = ("feed_csv_files", "feed_xml_files")
NAMES = {"customer_first_name", "customer_last_name"}

_ID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_FIELD = re.compile('("[^"]*(?:""[^"]*)*"[^,\r\n]*|[^,\r\n]*)(,|\r\n|\r|\n|$)')


def erase_in_text(content: str, ids: set[str]) -> str:
    """Replace ``ids`` (lower case) in a file's text; in rows of a CSV file that hold one, first and last names become empty."""
    replace = lambda text: re.sub(_ID, lambda m: NOBODY if m[0].lower() in ids else m[0], text)
    header = [name.strip('" \ufeff').lower() for name in content.split("\n", 1)[0].rstrip("\r").split(",")]
    places = [i for i, name in enumerate(header) if name in NAMES]
    if not places:
        return replace(content)
    out, record = [], []
    for field in _FIELD.finditer(content):
        record.append([field[1], field[2]])
        if field[2] != ",":
            erased = [replace(value) for value, _ in record]
            if erased != [value for value, _ in record]:
                erased = ["" if i in places else value for i, value in enumerate(erased)]
            out += [value + end for value, (_, end) in zip(erased, record)]
            record = []
    return "".join(out)


def _without_records(records: DataFrame, wanted: DataFrame) -> DataFrame:
    return records.join(wanted, F.lower("customer_id") == F.col("_id"), "left_anti").withColumn("_changed", F.lit(False))


def _with_nobody(sales: DataFrame, wanted: DataFrame) -> DataFrame:
    changed = F.col("_id").isNotNull()
    found = sales.join(wanted, F.lower("customer_id") == F.col("_id"), "left").withColumn("_changed", changed)
    return found.withColumn("customer_id", F.when(changed, NOBODY).otherwise(F.col("customer_id"))).drop("_id")


def _cleaned_files(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Only ids are shuffled to find the files to change; equal rows share a key and change alike."""
    keyed = files.withColumn("_row", F.sha2(F.to_json(F.struct("file_path", "content")), 256))
    ids = F.array_distinct(F.regexp_extract_all(F.lower("content"), F.lit(f"({_ID})")))
    hits = keyed.select("_row", F.explode(ids).alias("_id")).join(wanted, "_id").groupBy("_row").agg(F.collect_set("_id").alias("_ids"))

    @F.pandas_udf("string")
    def erase(content: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if ids is None else erase_in_text(t, set(ids)) for t, ids in zip(content, found)], dtype=object)

    return keyed.join(hits, "_row", "left").select(
        *[erase("content", "_ids").alias(c) if c == "content" else c for c in files.columns], F.col("_ids").isNotNull().alias("_changed")
    )


_ERASE = dict.fromkeys(RECORDS, _without_records) | dict.fromkeys(SALES, _with_nobody) | dict.fromkeys(FILES, _cleaned_files)


def erase_customers(warehouse: Warehouse, layer: str, requests: DataFrame) -> DataFrame:
    """Erase the ``customer_id`` values of ``requests``, whatever their case, from the customer tables of ``layer``.

    Returns ``table_name``, ``rows_before``, ``rows_removed`` and
    ``rows_changed``. Each table is first written in full without the ids,
    then overwritten from that copy, which is dropped. After a stop, the same
    call goes on: a finished copy is stored, the other tables are erased from
    anew. NULL ids ask for nothing. A second call with the same requests
    removes and changes nothing. Only the warehouse's own tables are changed;
    files that they were loaded from are the caller's.
    """
    spark = warehouse.spark
    wanted = requests.select(F.lower("customer_id").alias("_id")).where(F.col("_id") != NOBODY).distinct()
    report = []
    for table, erase in _ERASE.items():
        copy = f"{table}_erased"
        name = warehouse.name(layer, copy)
        state = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()} if warehouse.exists(layer, copy) else {}
        own = state.get("erasure.state") != "written"
        if own:
            stored = warehouse.table(layer, table)
            state = {"erasure.rows": stored.count()}
            warehouse.replace(erase(stored, wanted), layer, copy)
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('erasure.state' = 'written', 'erasure.rows' = '{state['erasure.rows']}')")
        erased = warehouse.table(layer, copy)
        before = int(state["erasure.rows"])
        after, changed = erased.agg(F.count(F.lit(1)), F.count_if("_changed")).first()
        warehouse.replace(erased.drop("_changed"), layer, table)
        if own:
            spark.sql(f"DROP TABLE {name}")
        else:  # the copy of an earlier run stays, without the ids, until the next erasure overwrites it
            spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('erasure.state' = 'stored')")
        report.append((table, before, before - after, changed))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_changed bigint")
