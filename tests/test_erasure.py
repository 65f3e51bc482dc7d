"""Erasing customers; all ids and names are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from salesloom.sinks import erasure
from salesloom.sinks.erasure import NOBODY, erase_customers, erase_in_text
from salesloom.sinks.warehouse import Warehouse
from tests.bags import bag

GONE, STAYS = "0a0a0a0a-0000-4000-8000-00000000abc7", "0b0b0b0b-0000-4000-8000-00000000abc1"
CSV = f'transaction_id,customer_first_name,customer_id,customer_last_name\r\n1,"An, ""A""",{GONE.upper()},Lee\r\n2,Bo,{STAYS},"Ray\nB"\r\n'


def test_names_go_only_from_rows_of_erased_customers():
    want = CSV.replace(GONE.upper(), NOBODY).replace('"An, ""A"""', "").replace("Lee", "")
    assert erase_in_text(CSV, {GONE}) == want
    assert erase_in_text(CSV, {STAYS}) == CSV.replace(STAYS, NOBODY).replace("Bo", "").replace('"Ray\nB"', "")
    assert erase_in_text(f"<customer_id>{GONE}</customer_id>", {GONE}) == f"<customer_id>{NOBODY}</customer_id>"
    assert erase_in_text("", {GONE}) == ""


@pytest.fixture
def stored(spark):
    warehouse = Warehouse.scratch(spark, "erasure-test")
    records = [(GONE, "An"), (GONE.upper(), "An"), (STAYS, "Bo"), (None, "Cy")]
    files = [("a.csv", CSV), ("a.csv", CSV), ("b.csv", "x"), (None, None), ("c.txt", f"see {GONE}")]
    for table in erasure.RECORDS + erasure.SALES:
        warehouse.replace(spark.createDataFrame(records, "customer_id string, first_name string"), "source", table)
    for table in erasure.FILES:
        warehouse.replace(spark.createDataFrame(files, "file_path string, content string"), "source", table)
    yield warehouse
    warehouse.drop_layers(["source"])


WANT = {"customers": (4, 2, 0), "customer_changes": (4, 2, 0), "direct_transactions": (4, 0, 2), "feed_csv_files": (5, 0, 3), "feed_xml_files": (5, 0, 3)}


def _report(rows):
    return {r.table_name: tuple(r)[1:] for r in rows.collect()}


def _holds_id(warehouse):
    return [t for t in WANT if warehouse.table("source", t).where(F.lower(F.to_json(F.struct("*"))).contains(GONE)).count()]


def test_erasure_leaves_no_id_and_a_second_run_changes_nothing(spark, stored):
    requests = spark.createDataFrame([(GONE,), (GONE.upper(),), (None,)], "customer_id string")
    assert _report(erase_customers(stored, "source", requests)) == WANT
    assert _holds_id(stored) == []
    assert sorted(t.name for t in spark.catalog.listTables(stored.schema("source"))) == sorted(WANT)
    before = {t: bag(stored.table("source", t).collect()) for t in WANT}
    assert all(r[1:] == (0, 0) for r in _report(erase_customers(stored, "source", requests)).values())
    assert {t: bag(stored.table("source", t).collect()) for t in WANT} == before


def test_a_stop_while_a_table_is_overwritten_loses_no_row(spark, stored, monkeypatch):
    requests = spark.createDataFrame([(GONE,)], "customer_id string")
    replace = Warehouse.replace

    def stop(self, df, layer, table):
        if table == "direct_transactions":
            replace(self, df.limit(0), layer, table)
            raise RuntimeError("stopped")
        return replace(self, df, layer, table)

    monkeypatch.setattr(Warehouse, "replace", stop)
    with pytest.raises(RuntimeError):
        erase_customers(stored, "source", requests)
    monkeypatch.undo()
    report = _report(erase_customers(stored, "source", requests))
    assert report["direct_transactions"] == WANT["direct_transactions"] and report["customers"] == (2, 0, 0)
    assert _holds_id(stored) == []
    assert stored.table("source", "direct_transactions").count() == 4
    assert all(r[1:] == (0, 0) for r in _report(erase_customers(stored, "source", requests)).values())
