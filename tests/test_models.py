"""Customer unification on hand-made inputs (all ids, names and files are made up)."""

import datetime as dt

from salesloom.plans import models
from salesloom.sources.csv_feed import csv_feed_files, typed_feed_rows
from salesloom.sources.xml_feed import xml_feed_files, xml_feed_rows
from salesloom.functions.audit import load_timestamp

A = "00000000-0000-4000-8000-00000000000a"
B = "00000000-0000-4000-8000-00000000000b"
C = "00000000-0000-4000-8000-00000000000c"
HEADER = "transaction_id,reseller_id,product_name,quantity,total_amount,order_method,customer_id,city,transaction_date"
AT = dt.datetime(2024, 6, 16, tzinfo=dt.timezone.utc)

XML = f"""<?xml version="1.0" encoding="utf-8"?>
<transactions>
<transaction date="20240615" resellerId="1001">
  <transactionId>0</transactionId>
  <productName>ring</productName>
  <orderMethod>2</orderMethod>
  <quantity>1</quantity>
  <totalAmount>6.1</totalAmount>
  <customer>
    <customer_id>{A}</customer_id>
  </customer>
  <createDate>20240615</createDate>
  <city>Perth</city>
</transaction>
</transactions>
"""


def test_staging_customers_keys_each_channel_and_customer(spark):
    customers = spark.createDataFrame(
        [(A, "Ann", "Lee", "ann.lee@mail.example"), (B, "Bo", "Ng", "bo.ng@mail.example")],
        "customer_id string, first_name string, last_name string, email string",
    )
    # every row names reseller 1002, but the file name says 1003, which wins
    lines = [f"0,1002,ring,1,6.1,2,{A},Perth,2024-06-15"] * 2 + [
        f"1,1002,ring,1,6.1,2,{A},Perth,2024-06-15",
        f"2,1002,ring,1,6.1,2,{C},Perth,2024-06-15",
    ]
    csv_files = spark.createDataFrame(
        [("landing/csv/2024-06-16/DailySales_20241506_1003.csv", AT, HEADER + "\n" + "\n".join(lines) + "\n")],
        "file_path string, received_at timestamp, content string",
    )
    xml_files = spark.createDataFrame(
        [("landing/xml/2024-06-16/DailySales_20241506_1001.xml", AT, XML)],
        "file_path string, received_at timestamp, content string",
    )
    csv_rows = typed_feed_rows(csv_feed_files(csv_files), load_timestamp(AT))
    xml_rows = xml_feed_rows(xml_feed_files(xml_files))
    got = sorted(
        (tuple(r) for r in models.staging_customers(csv_rows, xml_rows, customers).collect()),
        key=lambda r: (r[1], -1 if r[2] is None else r[2], r[3]),
    )
    assert got == [
        ("b7f2117ef263eaec2f7a65f25b43107b", 0, None, A),
        ("261fa55d676ae1f561b6279dcf76299a", 0, None, B),
        ("188ed748a00728856fd7df08a2134291", 1001, 0, A),
        ("6c6d82bbeafada35da3833d3a2d784cc", 1003, 0, A),
        ("6c6d82bbeafada35da3833d3a2d784cc", 1003, 1, A),
        ("bde03986b9c3ed47110e64f600554e79", 1003, 2, C),
    ]


def test_repeated_customer_rows_multiply_union_rows(spark):
    customers = spark.createDataFrame(
        [(A, "Ann", "Lee", "a@x"), (A, "Ann", "Lee", "b@x")],
        "customer_id string, first_name string, last_name string, email string",
    )
    empty = spark.createDataFrame([], "file_path string, received_at timestamp, content string")
    staged = models.staging_customers(
        typed_feed_rows(csv_feed_files(empty)), xml_feed_rows(xml_feed_files(empty)), customers
    ).collect()
    assert len(staged) == 2 and {r.customer_id for r in staged} == {A}
