"""Comparing two large tables row by row without shuffling the rows that agree.

Rows are dealt into buckets by their hash. Buckets whose checksums agree hold
the same rows and are left closed. Those that differ are opened into finer
buckets, and only rows of the finest differing ones are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize

#: Bits of a row's hash that name its bucket on each level of the tree.
BITS = (12, 24)


def _hashed(table: DataFrame) -> DataFrame:
    """The rows with two independent hashes; NULL fields are told from missing ones by their place."""
    fields = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in table.columns]
    return table.withColumn("_bucket", F.xxhash64(*fields)).withColumn("_sum", F.xxhash64(F.lit(7), *fields))


def table_differences(source: DataFrame, copy: DataFrame) -> DataFrame:
    """Every distinct row that the tables don't hold equally often, with ``source_count`` and ``copy_count``.

    Both tables have the same columns. NULLs count as equal and text is
    compared exactly.
    """
    columns = source.columns
    sides = [_hashed(source), _hashed(copy.select(*columns))]
    for bits in BITS:
        bucket = F.shiftrightunsigned("_bucket", 64 - bits).alias("bucket")
        sums = [s.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("_sum").cast("decimal(38,0)")).alias("sum")) for s in sides]
        signed = sums[0].unionByName(sums[1].select("bucket", (-F.col("n")).alias("n"), (-F.col("sum")).alias("sum")))
        differing = materialize(signed.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).where("n <> 0 or sum <> 0").select("bucket"), "differing-buckets")
        sides = [s.withColumn("bucket", bucket).join(differing, "bucket", "left_semi").drop("bucket") for s in sides]
    counted = [s.select(*columns, F.lit(int(i == 0)).alias("_a"), F.lit(int(i == 1)).alias("_b")) for i, s in enumerate(sides)]
    both = counted[0].unionByName(counted[1]).groupBy(*columns)
    return both.agg(F.sum("_a").alias("source_count"), F.sum("_b").alias("copy_count")).where("source_count <> copy_count")
