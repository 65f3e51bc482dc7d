"""Streams over arrival files equal the batch jobs, across a stop and restart."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from salesloom import jobs
from salesloom.sources.tables import read_input
from salesloom.streaming.customers_stream import StagingCustomersStream
from salesloom.streaming.landing_stream import LandingStream, XmlStream
from salesloom.streaming.revenue_stream import RevenueStream, counted_feed_rows
from tests.bags import bag


def _arrivals(spark, files, root, batches=4):
    days = sorted({r.d for r in files.select(F.to_date("received_at").alias("d")).distinct().collect()})
    cut = [days[i * len(days) // batches] for i in range(batches)] + [None]
    parts = []
    for i in range(batches):
        part = files.where(F.to_date("received_at") >= cut[i])
        if cut[i + 1] is not None:
            part = part.where(F.to_date("received_at") < cut[i + 1])
        out = os.path.join(root, f"staged-{i}")
        part.coalesce(1).write.parquet(out)
        parts.append(out)
    return parts


def _deliver(part, arrivals, index):
    os.makedirs(arrivals, exist_ok=True)
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(part, name), os.path.join(arrivals, f"arrival-{index}-{name}"))


def _run_twice(spark, files, make):
    root = tempfile.mkdtemp(prefix="stream-")
    arrivals = os.path.join(root, "arrivals")
    parts = _arrivals(spark, files, root)
    for i in range(2):
        _deliver(parts[i], arrivals, i)
    make(arrivals, root).run(files_per_batch=1)
    for i in range(2, len(parts)):
        _deliver(parts[i], arrivals, i)
    job = make(arrivals, root)
    job.run(files_per_batch=1)
    return job


def test_landing_stream_equals_batch_landing(spark, small_dir):
    files = read_input(spark, small_dir, "feed_csv_files")
    job = _run_twice(spark, files, lambda a, r: LandingStream(spark, a, r, as_of=jobs.AS_OF))
    assert bag(job.outcomes().collect()) == bag(jobs.landing_ingest(spark, small_dir).collect())
    assert job.rows().count() == jobs._csv_rows(spark, small_dir).count()


def test_xml_stream_equals_batch_extraction(spark, small_dir):
    files = read_input(spark, small_dir, "feed_xml_files")
    job = _run_twice(spark, files, lambda a, r: XmlStream(spark, a, r))
    assert bag(job.rows().collect()) == bag(jobs._xml_rows(spark, small_dir).collect())


def test_revenue_stream_equals_batch_totals(spark, small_dir):
    files = read_input(spark, small_dir, "feed_csv_files").unionByName(read_input(spark, small_dir, "feed_xml_files"))
    job = _run_twice(spark, files, lambda a, r: RevenueStream(spark, a, r))
    rows = counted_feed_rows(files, 7)
    want = rows.groupBy(F.col("reseller_id").cast("int").alias("reseller_id"), F.col("transaction_date").alias("sales_date")).agg(
        F.count(F.lit(1)).alias("sale_count"), F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(22,2)").alias("revenue")
    )
    assert bag(job.result().collect()) == bag(want.collect())


def test_incremental_staging_customers_equals_full_build(spark, small_dir):
    files = read_input(spark, small_dir, "feed_csv_files").unionByName(read_input(spark, small_dir, "feed_xml_files"))
    customers = read_input(spark, small_dir, "customers")
    seeded = {}

    def make(a, r):
        job = StagingCustomersStream(spark, a, r, customers)
        if not seeded:
            job.seed_direct()
            seeded["done"] = True
        return job

    job = _run_twice(spark, files, make)
    assert bag(job.table().collect()) == bag(jobs.staging_customers(spark, small_dir).collect())
