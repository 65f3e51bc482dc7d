import random

import pytest
from pyspark.sql import functions as F

from salesloom.llm import hard_negatives
from tests.llm import brute

COLUMNS = "vec_id bigint, embedding array<float>, label int, score int, anchor string"


def rows(n, seed=1):
    """Vectors made up for the test, with ties, repeated vectors and unusable rows."""
    rnd = random.Random(seed)
    made = [(i, [rnd.choice([0.0, 0.25, 0.5, -0.25, 1.0]) for _ in range(3)], rnd.randrange(3)) for i in range(n)]
    odd = [(n, None, 1), (n + 1, [1.0, None, 0.5], 1), (n + 2, [1.0, float("nan"), 0.5], 1), (n + 3, [float("inf")] * 3, 1), (n + 4, [1.0] * 3, None)]
    return made + odd + [(n + 5, [], 1), (n + 6, [1.0], 2), (n + 7, made[0][1], made[0][2])]


@pytest.mark.parametrize("scan_bytes", [16 << 20, 200])
def test_equals_sorting_all_scores(spark, monkeypatch, scan_bytes):
    monkeypatch.setattr(hard_negatives, "SCAN_BYTES", scan_bytes)
    made = rows(300)
    vectors = spark.createDataFrame([(*r, 1, "x") for r in made], COLUMNS).repartition(3)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(brute.hard_negatives(made, lambda i: i % 10 == 0))


def test_no_anchors_and_empty_table(spark):
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows(5)], COLUMNS)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") < 0)
    assert found.count() == 0 and found.columns[0] == "anchor_id"
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
