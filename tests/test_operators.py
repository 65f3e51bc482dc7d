"""Operators without reference SQL, checked against brute force on small inputs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.operators.graph import connected_components
from salesloom.operators.relational import gapless_sequence, latest_per_key
from salesloom.sources.tables import read_input


import pytest


@pytest.mark.parametrize("width", [1_000_000, 7])
def test_gapless_sequence_equals_a_single_window(spark, width):
    rnd = random.Random(5)
    rows = []
    for rid in (1, 2, 3):
        for tid in range(60):
            day = None if rnd.random() < 0.1 else dt.date(2024, 6, 1) + dt.timedelta(days=rnd.randrange(9))
            rows.append((rid, tid, day))
    df = spark.createDataFrame(rows, "reseller_id int, transaction_id int, transaction_date date")
    got = {(r.reseller_id, r.transaction_id): r.sequence_id for r in gapless_sequence(df, "reseller_id", "transaction_date", "transaction_id", bucket_width=width).collect()}
    want = {}
    for rid in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == rid), key=lambda r: (r[2] is None, r[2] or dt.date.min, r[1]))
        want.update({(r[0], r[1]): i for i, r in enumerate(mine)})
    assert got == want


def test_latest_per_key_keeps_latest_delivery(spark):
    rows = [(1, 1, "a", 1, "p1"), (1, 1, "b", 2, "p0"), (1, 1, "c", 2, "p2"), (2, 1, "d", 1, "p1")]
    df = spark.createDataFrame(rows, "r int, t int, v string, received int, path string")
    got = {(x.r, x.t): x.v for x in latest_per_key(df, ["r", "t"], ["received", "path"]).collect()}
    assert got == {(1, 1): "c", (2, 1): "d"}


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    edges = [("a", "e1"), ("b", "e1"), ("b", "e2"), ("c", "e2"), ("d", "e3"), ("f", "e4"), ("c", "e4")]
    nodes = ["a", "b", "c", "d", "f", "g"]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "node string, hub string"),
    )
    by_hub = {}
    for n, h in edges:
        by_hub.setdefault(h, []).append(n)
    pairs = [(ns[0], x) for ns in by_hub.values() for x in ns[1:]]
    assert {r.node: r.component for r in got.collect()} == _union_find(pairs, nodes)


def test_identity_clusters_match_union_find(spark, odd_dir):
    customers = read_input(spark, odd_dir, "customers").collect()
    nodes = sorted({c.customer_id.lower() for c in customers if c.customer_id is not None})
    by_email = {}
    for c in customers:
        if c.customer_id is not None and c.email is not None:
            by_email.setdefault(c.email.strip().lower(), []).append(c.customer_id.lower())
    pairs = [(ids[0], x) for ids in by_email.values() for x in ids[1:]]
    want = _union_find(pairs, nodes)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(v[1] == sizes[v[0]] for v in got.values())


def test_approximate_reports_meet_their_bounds(spark, small_dir):
    fact = jobs._fact(spark, small_dir).cache()
    exact = {
        (r.channel, r.month): r.n
        for r in fact.where("customer_id is not null and transaction_date is not null")
        .groupBy("channel", F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {(r.channel, r.month): r.approx_customers for r in jobs.approx_distinct_customers(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] for k in exact)
    quantiles = jobs.approx_amount_quantiles(spark, small_dir).collect()
    for q in quantiles:
        amounts = sorted(r.amount for r in fact.where((F.col("channel") == q.channel) & F.col("amount").isNotNull()).collect())
        assert q.n == len(amounts)
        for p, value in ((0.5, q.p50), (0.95, q.p95)):
            low = sum(1 for a in amounts if a < value)
            high = sum(1 for a in amounts if a <= value)
            assert low - 0.01 * q.n <= p * q.n <= high + 0.01 * q.n + 1


def test_forecast_covers_the_horizon_with_non_negative_units(spark, small_dir):
    out = jobs.daily_demand_forecast(spark, small_dir)
    per_pair = out.groupBy("product_name", "channel").agg(F.countDistinct("forecast_date").alias("days")).collect()
    assert per_pair and all(r.days == 28 for r in per_pair)
    assert out.where(F.col("forecast_units") < 0).count() == 0


def test_a_long_chain_is_one_component(spark):
    edges = [(f"n{i:04d}", f"h{j}") for i in range(300) for j in (i, i + 1)]
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(300)], "node string")
    got = connected_components(nodes, spark.createDataFrame(edges, "node string, hub string"))
    assert {r.component for r in got.collect()} == {"n0000"}


def test_null_ids_are_numbered_last_or_first_but_never_dropped(spark):
    rows = [(1, None, dt.date(2024, 6, 1)), (1, 5, dt.date(2024, 6, 1)), (None, 1, dt.date(2024, 6, 2))]
    df = spark.createDataFrame(rows, "reseller_id int, transaction_id int, transaction_date date")
    got = gapless_sequence(df, "reseller_id", "transaction_date", "transaction_id").collect()
    assert sorted((r.reseller_id or 0, r.sequence_id) for r in got) == [(0, 0), (1, 0), (1, 1)]
