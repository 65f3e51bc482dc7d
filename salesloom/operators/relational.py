"""Joins, set operations, aggregations, windows and sorts.

Every operator is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst prunes columns, pushes filters into scans and picks
join strategies; adaptive execution then sizes shuffles and splits skewed
partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is at most ``max_rows``.

    The count is an action over the (usually tiny, metadata-served) input; a
    larger input is left to the planner, which shuffles instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def left_join_exact(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key``, matching text exactly.

    Unmatched and NULL keys survive once; a key repeated on the right
    multiplies its left rows. The right side is not deduplicated because the
    repetition is part of the result.
    """
    return left.join(right, on=key, how="left")


def distinct_union(*frames: DataFrame) -> DataFrame:
    """Union by column name with repeats removed, NULLs counting as equal."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the one with the greatest ``order`` tuple.

    Implemented as a ``max_by`` aggregate, which combines partially on the
    map side, so each key ships at most one row per task through the shuffle
    -- unlike a window, which sorts and buffers every row of a key.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*payload), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def gapless_sequence(
    df: DataFrame,
    group: str,
    day: str,
    tiebreak: str,
    name: str = "sequence_id",
    start: int = 0,
    bucket_width: int = 1_000_000,
) -> DataFrame:
    """Number rows gap-free from ``start`` within ``group``, by ``day`` then ``tiebreak``.

    NULL days come last; ``tiebreak`` is numeric and unique within a group.
    One group may hold most rows (a few resellers), so a single window over
    the group would run in one task. Rows are split into slices -- (group,
    day, tiebreak // bucket_width) -- whose order agrees with the wanted
    order, numbered within their slice, and shifted by the running count of
    the group's earlier slices. That running count is a window over the small
    per-slice count table, so no task sorts more than one slice.
    """
    day_key = F.coalesce(F.col(day), F.lit("9999-12-31").cast("date"))
    base = (
        df.withColumn("_null_last", F.col(day).isNull().cast("int"))
        .withColumn("_day_key", day_key)
        .withColumn("_slice", F.floor(F.col(tiebreak) / F.lit(bucket_width)))
    )
    slice_keys = [group, "_null_last", "_day_key", "_slice"]
    within = Window.partitionBy(*slice_keys).orderBy(tiebreak)
    numbered = base.withColumn("_pos", F.row_number().over(within))
    counts = base.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(group).orderBy("_null_last", "_day_key", "_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    offsets = offsets.select("_offset", *[F.col(k).alias(f"_of_{k}") for k in slice_keys])
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in slice_keys]  # NULL groups and ids are numbered too
    joined = numbered.join(offsets, same).drop(*[f"_of_{k}" for k in slice_keys])
    return joined.withColumn(name, (F.col("_offset") + F.col("_pos") - 1 + start).cast("bigint")).drop(
        "_day_key", "_null_last", "_slice", "_pos", "_offset"
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a top-k report)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Ascending by ``columns`` with NULLs after all values; a last, unique column lets equal values share the work."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, or NULL: ``key_value``, ``row_count``, ``distinct_rows``.

    Exact repeats count in ``row_count``; ``distinct_rows`` counts distinct
    whole rows. Both steps are partial aggregations, so a hot key never
    gathers its rows in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select("key_value", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )
