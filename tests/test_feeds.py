"""Hand-made landed files through the CSV and XML parsers.

All file contents below are made up for the tests.
"""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesloom.plans import landing
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows

HEADER = "transaction_id,reseller_id,product_name,quantity,total_amount,order_method,customer_id,city,transaction_date"
A = "00000000-0000-4000-8000-00000000000a"
RECEIVED = dt.datetime(2024, 6, 16, 3, 0, tzinfo=dt.timezone.utc)


def files(spark, entries):
    rows = [(f"landing/csv/2024-06-16/{name}", RECEIVED, text) for name, text in entries]
    return spark.createDataFrame(rows, "file_path string, received_at timestamp, content string")


def outcomes(spark, entries):
    parsed = csv_feed_files(files(spark, entries))
    return {r.imported_file: r for r in landing.landing_outcomes(parsed).collect()}


def test_landing_outcomes_cover_each_edge(spark):
    good = f"0,1003,ring,3,18.3,2,{A},Perth,2024-06-15"
    entries = [
        ("DailySales_20241506_1003.csv", f"{HEADER}\n{good}\n"),
        ("DailySales_20241506_1005.csv", f"{HEADER}\r\n{good}\r\n"),
        ("DailySales_20241606_1003.csv", f"{HEADER}\n"),
        ("DailySales_20241706_1003.csv", f"city,{HEADER.replace(',city', '')},store_ref\nPerth,0,1003,ring,3,18.3,2,{A},2024-06-15,S1\n"),
        ("DailySales_20241806_1003.csv", HEADER.replace(",city", ",City") + "\n"),
        ("DailySales_20241906_1003.csv", f"{HEADER}\n0,1003,ring,abc,18.3,2,{A},Perth,2024-06-15\n"),
        ("DailySales_20242006_1003.csv", f"{HEADER}\n0,1003,ring,3.7,18.3,2,{A},Perth,2024-06-15\n"),
        ("DailySales_20242106_1003.csv", f"{HEADER}\n0,1003,ring,3,18.3,2,{A},Perth,2024-02-30\n"),
        ("DailySales_20242206_1003.csv", f"{HEADER}\n0,1003,ring,3,10000000000.00,2,{A},Perth,2024-06-15\n"),
        ("DailySales_20242306_1003.csv", f"{HEADER}\n0,1003,ring,3,18.3,2,00000000-0000-4000-8000,Perth,2024-06-15\n"),
        ("DailySales_20242406_1003.csv", f"{HEADER}\n0,1003,{'x' * 256},3,18.3,2,{A},Perth,2024-06-15\n"),
        ("DailySales_20242506_1003.csv", f"{HEADER}\n0,1003,ring,3,,2,{A.upper()},Perth,\n"),
        ("DailySales_20242606_1003.csv", f'{HEADER}\n0,1003,"balm, ""night"" strength",3,18.3,2,{A},Perth,2024-06-15\n'),
        ("DailySales_20242706_1003.csv", ""),
        ("DailySales_20242806_1003.xml", "<transactions/>"),
        ("DailySales_20242906_1003.txt", "delivery note"),
        ("DailySales_20243006_1003.CSV", f"{HEADER}\n"),
    ]
    got = outcomes(spark, entries)
    assert set(got) == {n for n, _ in entries if n.endswith(".csv")}
    expect = {
        "DailySales_20241506_1003.csv": ("loaded", 1),
        "DailySales_20241506_1005.csv": ("loaded", 1),
        "DailySales_20241606_1003.csv": ("loaded", 0),
        "DailySales_20241706_1003.csv": ("loaded", 1),
        "DailySales_20241806_1003.csv": ("skipped", 0),
        "DailySales_20241906_1003.csv": ("failed", 0),
        "DailySales_20242006_1003.csv": ("loaded", 1),
        "DailySales_20242106_1003.csv": ("failed", 0),
        "DailySales_20242206_1003.csv": ("failed", 0),
        "DailySales_20242306_1003.csv": ("failed", 0),
        "DailySales_20242406_1003.csv": ("failed", 0),
        "DailySales_20242506_1003.csv": ("loaded", 1),
        "DailySales_20242606_1003.csv": ("loaded", 1),
        "DailySales_20242706_1003.csv": ("failed", 0),
    }
    assert {n: (r.outcome, r.rows_loaded) for n, r in got.items()} == expect
    assert got["DailySales_20241806_1003.csv"].missing_columns == ["city"]
    assert got["DailySales_20242706_1003.csv"].missing_columns == []


def test_typed_rows_bind_by_name_and_convert(spark):
    entries = [
        ("DailySales_20241706_1003.csv", f"city,{HEADER.replace(',city', '')}\nPerth,0,1002,ring,3.7,18.299999999999997,2,{A.upper()},2024-06-15\n"),
        ("DailySales_20242606_1003.csv", f'{HEADER}\n1,1003,"balm, ""night"" strength",3,,2,,Perth,\n'),
    ]
    rows = {r.imported_file: r for r in typed_feed_rows(csv_feed_files(files(spark, entries))).collect()}
    first = rows["DailySales_20241706_1003.csv"]
    assert (first.reseller_id, first.quantity, first.total_amount, first.customer_id, first.city) == (
        1002, 3, Decimal("18.30"), A, "Perth")
    second = rows["DailySales_20242606_1003.csv"]
    assert second.product_name == 'balm, "night" strength'
    assert second.total_amount is None and second.customer_id is None and second.transaction_date is None


def test_a_failed_file_adds_no_rows_while_others_load(spark):
    entries = [
        ("DailySales_20241506_1003.csv", f"{HEADER}\n0,1003,ring,3,1,2,{A},P,2024-06-15\n1,1003,ring,x,1,2,{A},P,2024-06-15\n"),
        ("DailySales_20241606_1003.csv", f"{HEADER}\n2,1003,ring,3,1,2,{A},P,2024-06-16\n"),
    ]
    rows = typed_feed_rows(csv_feed_files(files(spark, entries))).collect()
    assert [r.transaction_id for r in rows] == [2]


def test_sample_takes_min_five_distinct_lines_repeatably(spark):
    body = "\n".join(f"{i},1003,ring,1,1,2,{A},P,2024-06-15" for i in range(9))
    entries = [("DailySales_20241506_1003.csv", f"{HEADER}\n{body}\n"),
               ("DailySales_20241606_1003.csv", f"{HEADER}\n0,1003,ring,1,1,2,{A},P,2024-06-16\n")]
    parsed = csv_feed_files(files(spark, entries))
    first = landing.sample_loaded_rows(parsed, 5, seed=3).collect()
    again = landing.sample_loaded_rows(parsed, 5, seed=3).collect()
    counts = {}
    for r in first:
        counts[r.file_path] = counts.get(r.file_path, 0) + 1
    assert sorted(counts.values()) == [1, 5]
    assert len({(r.file_path, r.line_number) for r in first}) == 6
    assert sorted(first) == sorted(again)


XML_DOC = """<?xml version="1.0" encoding="utf-8"?>
<transactions>
<transaction date="20240615" resellerId="1001">
  <transactionId>0</transactionId>
  <productName>A &amp; B</productName>
  <orderMethod>2</orderMethod>
  <quantity>3</quantity>
  <totalAmount>18.299999999999997</totalAmount>
  <customer>
    <customer_id>00000000-0000-4000-8000-00000000000A</customer_id>
  </customer>
  <createDate>20240615</createDate>
  <city>Perth</city>
</transaction>
<transaction date="20240614" resellerId="1001">
  <transactionId>1</transactionId>
  <productName>C</productName>
  <orderMethod>2</orderMethod>
  <quantity>1</quantity>
  <totalAmount></totalAmount>
  <customer/>
  <createDate>20240614</createDate>
  <city>Perth</city>
</transaction>
</transactions>
"""


def test_xml_rows_and_malformed_files(spark):
    rows = [
        ("landing/xml/2024-06-16/DailySales_20241506_1001.xml", RECEIVED, XML_DOC),
        ("landing/xml/2024-06-16/DailySales_20241606_1001.xml", RECEIVED, XML_DOC[:400]),
    ]
    df = spark.createDataFrame(rows, "file_path string, received_at timestamp, content string")
    parsed = xml_feed_files(df)
    flags = {r.imported_file: r.well_formed for r in parsed.collect()}
    assert flags == {"DailySales_20241506_1001.xml": True, "DailySales_20241606_1001.xml": False}
    out = sorted(xml_feed_rows(parsed).collect(), key=lambda r: r.transaction_id)
    assert [r.transaction_id for r in out] == [0, 1]
    assert out[0].product_name == "A & B" and out[0].total_amount == Decimal("18.30")
    assert out[0].customer_id == "00000000-0000-4000-8000-00000000000a"
    assert out[1].customer_id is None and out[1].total_amount is None
    assert out[1].transaction_date == dt.date(2024, 6, 14)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, small_dir, partitions):
    from salesloom.sources.tables import read_input

    base = read_input(spark, small_dir, "feed_csv_files")
    one = sorted(typed_feed_rows(csv_feed_files(base.coalesce(1))).collect())
    many = sorted(typed_feed_rows(csv_feed_files(base.repartition(partitions))).collect())
    assert one == many


def test_xml_text_keeps_blanks_and_unescapes_entities(spark):
    # made-up document: a product name with blanks, quotes and angle brackets
    doc = XML_DOC.replace("<productName>A &amp; B</productName>", "<productName>  Balm &lt;night&gt; &quot;x&quot; </productName>")
    df = spark.createDataFrame(
        [("landing/xml/2024-06-16/DailySales_20241506_1001.xml", RECEIVED, doc)],
        "file_path string, received_at timestamp, content string",
    )
    names = {r.transaction_id: r.product_name for r in xml_feed_rows(xml_feed_files(df)).collect()}
    assert names[0] == '  Balm <night> "x" '


def test_a_very_long_quoted_value_fails_only_its_own_file(spark):
    row = f'0,2,"{{}}",1,1.00,1,{A},Perth,2024-06-15'
    got = outcomes(spark, [("DailySales_20241506_2.csv", f"{HEADER}\n{row.format('x""' * 100_000)}\n"), ("DailySales_20241506_4.csv", f"{HEADER}\n{row.format('a ""b"", c')}\n")])
    assert [got[f"DailySales_20241506_{i}.csv"].outcome for i in (2, 4)] == ["failed", "loaded"]


def test_xml_with_content_after_its_root_is_not_well_formed(spark):
    one = '<transactions><transaction date="20240615" resellerId="1"><transactionId>0</transactionId></transaction></transactions>'
    texts = {"a": one, "b": one + one, "c": one + "tail", "d": one + "\n<!-- end -->\n", "e": "<transactions></transactions >"}
    got = xml_feed_files(files(spark, [(f"{k}.xml", v) for k, v in texts.items()])).collect()
    assert {r.imported_file[0]: r.well_formed for r in got} == {"a": True, "b": False, "c": False, "d": True, "e": True}


def test_files_stored_in_one_block_are_parsed_by_many_tasks(spark, tmp_path):
    entries = [(f"DailySales_20241506_{n}.csv", f"{HEADER}\n{n},1003,ring,3,18.3,2,{A},Perth,2024-06-15\n") for n in range(1000, 1100)]
    files(spark, entries).coalesce(1).write.parquet(str(tmp_path / "files"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)  # Spark plans many tasks for the file, of which one gets all rows
    try:
        parsed = csv_feed_files(spark.read.parquet(str(tmp_path / "files")))
        assert parsed.select(F.spark_partition_id()).distinct().count() > 2
        assert parsed.count() == 100
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_filter_on_sales_parses_no_document_a_second_time(spark, capsys):
    """Such a filter moves to where the table is read, before the documents are dealt out to many tasks."""
    xml_feed_rows(xml_feed_files(files(spark, [("DailySales_20241506_1001.xml", "<transactions></transactions>")]))).explain()
    assert capsys.readouterr().out.count("from_xml(") == 1


def test_a_header_is_searched_once_per_file_and_not_for_each_row(spark, capsys):
    csv_feed_files(files(spark, [("DailySales_20241506_1003.csv", f"{HEADER}\n")])).explain()
    searches = [found for found in re.findall(r"lambdafunction\(.*", capsys.readouterr().out) if "array_position(" in found]
    assert not searches


def test_line_ends_and_whole_numbers_of_any_form(spark):
    row = f"{{}},1003,ring,3,18.3,2,{A},Perth,2024-06-15"
    numbers = ["7", "+7", "7.9", "7e0", "000000000007", "2147483647"]
    texts = [end.join([HEADER, *map(row.format, numbers)]) + last for end in ("\n", "\r\n") for last in ("", "\n", "\r\n", "\r")]
    rows = typed_feed_rows(csv_feed_files(files(spark, [(f"DailySales_20241506_{n}.csv", text) for n, text in enumerate(texts)]))).collect()
    assert sorted(r.transaction_id for r in rows) == [7] * 5 * len(texts) + [2147483647] * len(texts)
    assert {r.transaction_date for r in rows} == {dt.date(2024, 6, 15)}
    broken = [(f"DailySales_20241506_{n}.csv", f"{HEADER}\n{row.format(text)}\n") for n, text in enumerate(["2147483648", " 7", "7a", ""])]
    assert {r.outcome for r in outcomes(spark, broken).values()} == {"failed"}


def test_xml_endings_in_documents_with_a_plain_start(spark):
    sale = '<transaction date="20240615" resellerId="1"><transactionId>0</transactionId></transaction>'
    start = '<?xml version="1.0"?>\n<transactions>'
    good = [f"{start}{sale}</transactions>\n", f"{start}{sale}</transactions\n>", f"{start}<!-- </transactions> -->{sale}</transactions>", f"{start}{sale}</transactions><?end?>"]
    bad = [f"{start}{sale}</transactions>{sale}", f"{start}</transactions>{start[22:]}{sale}</transactions>", f"<transactions/>{start[22:]}{sale}</transactions>", f"{start}{sale}"]
    got = xml_feed_files(files(spark, [(f"{n}.xml", text) for n, text in enumerate(good + bad)])).collect()
    assert [r.well_formed for r in sorted(got, key=lambda r: r.imported_file)] == [True] * 4 + [False] * 4
