"""Writers read back by the library's own readers."""

import os
import tempfile

import pytest

from salesloom import jobs
from salesloom.plans import refresh
from salesloom.sinks.warehouse import Warehouse
from tests.bags import bag


def test_full_refresh_is_repeatable(spark, small_dir):
    wh = Warehouse.scratch(spark, "refresh-test")
    first = sorted(refresh.full_refresh(spark, jobs._inputs(spark, small_dir), wh, jobs.AS_OF).collect())
    snapshot = bag(wh.table("staging", "staging_customers").collect())
    second = sorted(refresh.full_refresh(spark, jobs._inputs(spark, small_dir), wh, jobs.AS_OF).collect())
    assert first == second
    assert bag(wh.table("staging", "staging_customers").collect()) == snapshot
    outcomes = {r.table_name: r.outcome for r in first}
    assert outcomes["transactions"] == "failed" and outcomes["raw_transactions"] == "failed"


def test_append_and_replace_semantics(spark, small_dir):
    once = jobs.model_materialize(spark, small_dir).count()
    assert once == jobs.staging_order_method(spark, small_dir).count()
    appended = jobs.table_append_load(spark, small_dir)
    batch = jobs._csv_rows(spark, small_dir).count()
    assert appended.count() == 2 * batch
    assert appended.select("load_timestamp").distinct().count() == 2


def test_operational_load_refuses_a_broken_key(spark, small_dir):
    out = {r.table_name: r.outcome for r in jobs.operational_load(spark, small_dir).collect()}
    assert out["transactions"] == "rejected" and out["products"] == "replaced"


def test_operational_load_keeps_the_old_table_on_empty_or_broken_input(spark, small_dir):
    wh = Warehouse.scratch(spark, "operational-test")
    inputs = jobs._inputs(spark, small_dir)
    good = inputs["transactions"].dropDuplicates(["transaction_id"])
    first = {r.table_name: (r.outcome, r.row_count) for r in refresh.operational_load(spark, dict(inputs, transactions=good), wh).collect()}
    assert first["transactions"] == ("replaced", good.count())
    stored = bag(wh.table("source", "transactions").collect())

    empty = good.limit(0)
    kept = {r.table_name: (r.outcome, r.row_count) for r in refresh.operational_load(spark, dict(inputs, transactions=empty), wh).collect()}
    assert kept["transactions"] == ("kept", good.count())
    assert bag(wh.table("source", "transactions").collect()) == stored

    broken = good.unionByName(good.limit(1))
    rejected = {r.table_name: (r.outcome, r.row_count) for r in refresh.operational_load(spark, dict(inputs, transactions=broken), wh).collect()}
    assert rejected["transactions"] == ("rejected", good.count())
    assert bag(wh.table("source", "transactions").collect()) == stored
