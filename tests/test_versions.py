"""Stored tables whose partitions are replaced in one step, the merge and the daily load on top of them. Rows are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from salesloom.plans.daily import DailySales
from salesloom.session import new_run_dir
from salesloom.sinks.merge import CurrentSalesTable
from salesloom.sinks.versions import VersionedTable

COLUMNS = "day date, n int"
D = [dt.date(2024, 6, d) for d in (1, 2, 3)]


def rows_of(table):
    return sorted(map(tuple, table.read().select("day", "n").collect()), key=repr)


def test_a_write_counts_only_after_the_switch(spark):
    table = VersionedTable(spark, new_run_dir(spark, "versions"), ["day"])
    with pytest.raises(ValueError):
        table.read()
    first = spark.createDataFrame([(D[0], 1), (D[1], 2), (None, 3)], COLUMNS)
    table.replace(first, first.select("day").distinct())
    table.write(spark.createDataFrame([(D[1], 9)], COLUMNS), spark.createDataFrame([(D[1],)], "day date"))
    assert rows_of(table) == [(None, 3), (D[0], 1), (D[1], 2)]
    gone = spark.createDataFrame([(None,), (D[0],)], "day date")
    table.replace(first.limit(0), gone)
    assert rows_of(table) == [(D[1], 2)]
    table.replace(first.limit(0), spark.createDataFrame([(D[1],)], "day date"))
    assert rows_of(table) == []


def delivery(spark, at, *sales):
    rows = [(r, t, amount, dt.datetime(2024, 6, at), f"f{at}", 1) for r, t, amount in sales]
    return spark.createDataFrame(rows, "reseller_id int, transaction_id int, amount int, received_at timestamp, file_path string, line_number int")


def test_a_merge_that_stops_before_its_switch_loses_nothing(spark):
    path = new_run_dir(spark, "merge")
    make = lambda: CurrentSalesTable(spark, path, ["reseller_id", "transaction_id"], ["received_at", "file_path", "line_number"], id_width=10)
    amounts = lambda table: sorted((r.reseller_id, r.transaction_id, r.amount) for r in table.read().collect())
    make().merge(delivery(spark, 1, (2, 1, 10), (2, 25, 11), (4, 1, 12)))
    later = delivery(spark, 2, (2, 1, 20), (2, 2, 21), (6, 1, 22))
    make().prepare(later)
    assert amounts(make()) == [(2, 1, 10), (2, 25, 11), (4, 1, 12)]
    expected = [(2, 1, 20), (2, 2, 21), (2, 25, 11), (4, 1, 12), (6, 1, 22)]
    for again in (later, later, delivery(spark, 1, (2, 1, 10))):
        make().merge(again)
        assert amounts(make()) == expected


def test_a_day_run_again_replaces_only_its_own_rows(spark):
    direct = "transaction_id bigint, customer_id string, product_id bigint, amount decimal(12,2), quantity int, order_method_id int, transaction_date date, load_timestamp timestamp"
    at = lambda day, hour=12: dt.datetime(2024, 6, day, hour, tzinfo=dt.timezone.utc)
    sale = lambda i, amount, t: (i, None, 1, amount and Decimal(amount), 1, 1, D[0], t)
    files = "file_path string, received_at timestamp, content string"
    header = "transaction_id,reseller_id,product_name,quantity,total_amount,order_method,customer_id,city,transaction_date\n"
    csv = spark.createDataFrame([("a/DailySales_20240106_2.csv", at(1, 23), header + '5,2,"Balm\nmild",2,9.50,1,,Perth,2024-06-01\n')], files)
    xml = spark.createDataFrame([], files)
    inputs = lambda *sales: (spark.createDataFrame(sales, direct), csv, xml)
    daily = DailySales(spark, new_run_dir(spark, "daily"))
    totals = lambda: sorted((r.load_date, r.channel, r.sale_count, str(r.revenue)) for r in daily.totals().collect())
    first = inputs(sale(1, "3.00", at(1)), sale(1, "3.00", at(1)), sale(2, None, at(3)))
    daily.run(D[2], *first)
    daily.run(D[0], *first)
    day_one = [(D[0], "csv", 1, "9.50"), (D[0], "direct", 1, "3.00")]
    assert totals() == [*day_one, (D[2], "direct", 1, "0.00")]
    changed = inputs(sale(7, "1.00", at(1)), sale(2, "5.00", at(3)))
    daily.run(D[2], *changed)
    assert totals() == [*day_one, (D[2], "direct", 1, "5.00")]
    daily.run(D[2], *inputs())
    assert totals() == day_one
