"""The stored customer dimension, nearest postcodes and mock sales."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.plans import history, mock_sales, neighbours
from salesloom.session import new_run_dir
from salesloom.sinks.dimension import CustomerDimension
from tests.bags import bag, duck

UTC = dt.timezone.utc
CHANGES = "change_id bigint, changed_at timestamp, customer_id string, first_name string, last_name string, email string"


def test_late_changes_update_the_dimension_as_a_full_build_would(spark):
    # Customers made up for the test.
    def at(day):
        return dt.datetime(2024, 1, day, tzinfo=UTC)

    first = [(1, at(1), "A", "Ann", "Lee", None), (2, at(9), "a", "Ann", "Lee", None), (3, at(20), "a", "Ann", "Ray", None), (4, at(2), "b", "Bo", None, "x")]
    late = [(5, at(5), "a", "Ann", "Kim", None), (6, at(20), "A", "Ann", "Fox", None)]
    table = CustomerDimension(spark, new_run_dir(spark, "dimension"), buckets=4)
    table.update(spark.createDataFrame(first, CHANGES))
    table.update(spark.createDataFrame(late, CHANGES))
    again = table.update(spark.createDataFrame(late, CHANGES))
    rows = sorted((r.customer_id, r.valid_from.day, r.last_name, r.valid_to and r.valid_to.day, r.is_current) for r in again.collect())
    assert rows == [("a", 1, "Lee", 5, False), ("a", 5, "Kim", 9, False), ("a", 9, "Lee", 20, False), ("a", 20, "Fox", None, True), ("b", 2, None, None, True)]
    assert bag(again.collect()) == bag(history.customer_versions(spark.createDataFrame(first + late, CHANGES)).collect())


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_nearest_postcodes_equal_a_comparison_of_all_pairs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = {(r.postcode, r.rank): (r.neighbour, r.distance_km) for r in jobs.postcode_neighbours(spark, folder).collect()}
    want = {r[:2]: r[2:] for r in duck(folder).execute(neighbours.POSTCODE_NEIGHBOURS_SQL).fetchall()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=1e-6) for k in want)


def test_few_or_distant_points_find_all_others(spark):
    points = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0), ("c", 0.0, 0.0)], "name string, lat double, lon double")
    got = {(r["_from"], r["rank"]): r["name"] for r in neighbours.nearest(points, "name").collect()}
    assert got == {("a", 1): "c", ("a", 2): "b", ("b", 1): "a", ("b", 2): "c", ("c", 1): "a", ("c", 2): "b"}
    assert neighbours.nearest(points.limit(0), "name").count() == 0


def test_mock_sales_follow_the_seed_and_are_even(spark):
    products = spark.createDataFrame([(1, "2.50"), (2, None), (7, "1.00")], "product_id bigint, price string").withColumn("price", F.col("price").cast("decimal(12,2)"))
    methods = spark.createDataFrame([(1,), (2,), (2,), (None,)], "order_method_id int")

    def make(seed):
        return mock_sales.mock_sales(products, methods, 8000, dt.date(2025, 5, 31), seed, F.current_timestamp()).drop("load_timestamp")

    rows = make(1).collect()
    assert bag(rows) == bag(make(1).repartition(3).collect()) != bag(make(2).collect())
    assert sorted(r.transaction_id for r in rows) == list(range(1, 8001))
    assert len({r.customer_id for r in rows}) == 8000
    for column, count in (("quantity", 4), ("order_method_id", 2), ("product_id", 3)):
        shares = Counter(r[column] for r in rows)
        assert len(shares) == count
        assert all(abs(n / 8000 - 1 / count) < 5 * (1 / count * (1 - 1 / count) / 8000) ** 0.5 for n in shares.values())
    assert all(r.amount == {1: r.quantity * 5 / 2, 2: None, 7: r.quantity}[r.product_id] for r in rows)
    assert make(1).where(~F.col("customer_id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).isEmpty()
