"""Gaps in transaction numbers and subtotals of the sales cube, on sales made up for the test."""

import datetime as dt
import itertools

import pytest

from salesloom.plans.insights import DIMENSIONS, missing_feed_sales, monthly_sales_cube

DAY = dt.date(2024, 6, 1)


@pytest.mark.parametrize("width", [3, 1000])
def test_gaps_are_found_across_slices(spark, width):
    numbers = {2: [0, 1, 2, 5, 6, 30], 4: [4], 6: [0, 1], 8: [-1, 1]}
    rows = [(r, n, DAY + dt.timedelta(n)) for r, ns in numbers.items() for n in ns]
    current = spark.createDataFrame(rows, "reseller_id int, transaction_id int, transaction_date date")
    found = sorted(tuple(r) for r in missing_feed_sales(current, width).collect())
    after = lambda n: DAY + dt.timedelta(n)
    assert [f[:4] for f in found] == [(2, 3, 4, 2), (2, 7, 29, 23), (4, 0, 3, 4), (8, 0, 0, 1)]
    assert [f[4:] for f in found] == [(after(2), after(5)), (after(6), after(30)), (None, after(4)), (None, after(1))]


def test_every_subset_of_the_cube_adds_up(spark):
    rows = [(DAY, c, m, p, a, u) for c, m, p, a, u in [("csv", 1, "Balm", 2, "x"), ("csv", None, "Balm", None, "x"), ("xml", 1, None, 3, None), ("xml", 2, "Soap", 4, "x")]]
    schema = "transaction_date date, channel string, order_method_id int, product_name string, amount int, customer_id string"
    fact = spark.createDataFrame(rows, schema)
    cube = monthly_sales_cube(fact).collect()
    subsets = {r.dimensions for r in cube}
    assert len(subsets) == 16
    for subset in subsets:
        part = [r for r in cube if r.dimensions == subset]
        assert sum(r.sale_count for r in part) == 4 and sum(r.revenue for r in part) == 9
    total = next(r for r in cube if not r.dimensions)
    assert total.customers == 1
    assert monthly_sales_cube(fact.limit(0)).count() == 0


def test_customers_count_once_in_every_subtotal_and_are_not_copied_for_each(spark):
    sales = [(month, channel, n % 3 or None, "xyz"[n % 2 : n % 2 + 1 + n % 2], f"c{n % 7}" if n % 5 else None) for n in range(60) for month in (6, 7) for channel in ("csv", "xml")[: 1 + n % 2]]
    schema = "transaction_date date, channel string, order_method_id int, product_name string, amount int, customer_id string"
    cube = monthly_sales_cube(spark.createDataFrame([(DAY.replace(month=m), c, o, p, 1, u) for m, c, o, p, u in sales], schema))
    expected = {}
    for kept in itertools.product([True, False], repeat=4):
        names = ",".join(d for d, k in zip(DIMENSIONS, kept) if k)
        for month, *others, customer in sales:
            group = (names, *[v if k else None for v, k in zip((DAY.replace(month=month), *others), kept)])
            expected.setdefault(group, set()).update({customer} - {None})
    assert {tuple(r[:5]): r.customers for r in cube.collect()} == {g: len(c) for g, c in expected.items()}
    copied = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)
