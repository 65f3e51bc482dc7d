"""Matching of names and people, and comparing tables. Names, emails and rows are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F
from salesloom.plans.reconcile import table_differences
from salesloom.plans.regions import near_names, regional_feed_sales


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_all_pairs_within_two_edits(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abé ") for _ in range(rnd.randrange(0, 9)))
    left, right = ({word() for _ in range(150)} for _ in range(2))
    frame = lambda names: spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    found = sorted(map(tuple, near_names(frame(left), frame(right)).collect()))
    assert found == sorted((a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2)


def test_cities_get_all_nearest_localities(spark):
    current = spark.createDataFrame([(c, a) for c, a in [("Pert", 2), (" PERT ", 3), ("", 1), (None, None), ("Nowhere", 4), ("Hill", None)]], "city string, total_amount int")
    areas = [("Perth", "6000", "WA"), ("PERTH ", "6001", "WA"), ("Pers", None, "SA"), ("Peer", "1", None), ("Hills", "2", "VIC"), ("Mill", "3", "NSW"), (None, "4", "QLD")]
    found = regional_feed_sales(current, spark.createDataFrame(areas, "locality string, postcode string, state string")).collect()
    assert {r.city: tuple(r)[1:6] for r in found} == {
        "pert": (1, ["PERTH ", "Pers", "Perth"], ["6000", "6001"], ["SA", "WA"], 2),
        "hill": (1, ["Hills", "Mill"], ["2", "3"], ["NSW", "VIC"], 1),
        "nowhere": (None, [], [], [], 1),
        None: (None, [], [], [], 2),
    }
    assert sum(r.revenue for r in found) == 10


COLUMNS = "customer_id string, first_name string, last_name string, email string"


@pytest.mark.parametrize("swapped", [False, True])
def test_every_difference_between_tables_is_named(spark, swapped):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"), F.lit(None).cast("int").alias("n"))
    other = rows.where("id <> 7").withColumn("text", F.when(F.col("id") == 9, "").otherwise(F.col("text"))).unionByName(rows.where("id = 11"))
    found = table_differences(*((other, rows) if swapped else (rows, other))).collect()
    expected = [(7, "7", None, 1, 0), (9, None, None, 1, 0), (9, "", None, 0, 1), (11, "11", None, 1, 2)]
    expected = [(*r[:3], r[4], r[3]) for r in expected] if swapped else expected
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert table_differences(rows, rows.repartition(7)).count() == 0
