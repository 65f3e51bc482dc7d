"""Taking files back out of a stored table, and numbers that survive a stop. Sales are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from salesloom.plans.models import staging_customers
from salesloom.session import new_run_dir
from salesloom.sinks.staging_customers import StagingCustomersTable
from salesloom.streaming.number_stream import SaleNumberStream
from tests.bags import bag

TOLD = "file_path string, reseller_id int, transaction_id int, customer_id string"


def test_withdrawn_files_leave_what_other_files_tell(spark):
    customers = spark.createDataFrame([("c1",), ("c1",), ("c2",), (None,)], "customer_id string")
    files = {
        "a": [(2, 1, "c1"), (2, 2, None), (2, 2, None)],
        "b": [(2, 1, "c1"), (2, 15, "c9")],
        "c": [(4, 1, "c2"), (0, None, "c2"), (None, None, None)],
        "d": [(2, 16, "c2")],
    }
    told = lambda names: spark.createDataFrame([(n, *r) for n in names for r in files[n]], TOLD)

    def rebuilt(names):
        rows = told(names).withColumn("imported_file", F.concat(F.lit("x_y_"), F.coalesce(F.col("reseller_id").cast("string"), F.lit("")), F.lit(".csv")))
        return bag(staging_customers(rows.limit(0), rows, customers).collect())

    table = StagingCustomersTable(spark, new_run_dir(spark, "withdrawal"), customers, id_width=10)
    table.load(told("abc"))
    assert bag(table.read().collect()) == rebuilt("abc")
    for gone, left in ((["a", "never loaded"], "bc"), (["a"], "bc"), (["c", "c"], "b")):
        table.withdraw(spark.createDataFrame([(g,) for g in gone], "file_path string"))
        assert bag(table.read().collect()) == rebuilt(left)
    table.load(told("d"))
    assert bag(table.read().collect()) == rebuilt("bd")


HEADER = "transaction_id,reseller_id,product_name,quantity,total_amount,order_method,customer_id,city,transaction_date\n"


def landed(spark, day, *sales, reseller=2):
    text = HEADER + "".join(f"{t},{reseller},Balm,1,1,1,,Perth,2024-06-01\n" for t in sales)
    return spark.createDataFrame([(f"{day}/DailySales_20240106_{reseller}.csv", dt.datetime(2024, 6, day), text)], "file_path string, received_at timestamp, content string")


def test_a_batch_that_runs_again_leaves_no_gap_and_changes_no_number(spark):
    stream = SaleNumberStream(spark, "unused", new_run_dir(spark, "numbers"))
    stream.process(landed(spark, 1, 5, 3), 0)
    stream.process(landed(spark, 2, 3, 9, 1).unionByName(landed(spark, 2, 7, reseller=4)), 1)
    before = bag(stream.numbers().collect())
    stream.process(landed(spark, 2, 3, 9, 1).unionByName(landed(spark, 2, 7, reseller=4)), 1)
    assert bag(stream.numbers().collect()) == before
    stream.process(landed(spark, 3, 5), 2)
    stream.process(landed(spark, 4, 8), 3)
    numbers = {(r.reseller_id, r.transaction_id): r.sale_number for r in stream.numbers().collect()}
    assert numbers == {(2, 3): 0, (2, 5): 1, (2, 1): 2, (2, 9): 3, (2, 8): 4, (4, 7): 0}
