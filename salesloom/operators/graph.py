"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.session import materialize, release


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over (``high``, ``low``) links."""
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).unionByName(
        edges.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.where(F.col("v") > F.col("u")).join(nearest, "u").select(F.col("v").alias("high"), F.col("m").alias("low"))
    large = large.distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("m"))
    joined = large.join(lowest, "high")
    small = joined.where(F.col("low") > F.col("m")).select(F.col("low").alias("high"), F.col("m").alias("low"))
    return lowest.select("high", F.col("m").alias("low")).unionByName(small).distinct()


def pair_components(pairs: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: ``node``, ``component``.

    ``pairs`` has two columns of comparable nodes; self-links, repeats and
    NULLs are ignored. Nodes that are their own smallest appear too. Each
    round hooks every node's neighbours to its smallest neighbour, first
    upwards and then downwards, so the depth of a component shrinks
    geometrically: a chain of n links takes about log n rounds, and rounds
    run until no link changes. Every round is written once to the shared
    checkpoint folder, which cuts lineage, and its predecessor is removed.
    """
    a, b = pairs.columns
    links = pairs.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    current = materialize(links, "components")
    before = print_of(current)
    while before[0]:
        following = materialize(_star_round(current), "components")
        release(current)
        current, after = following, print_of(following)
        if after == before:
            break
        before = after
    roots = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` links nodes to shared hubs
    (``node``, ``hub``), e.g. customers to email addresses. A hub's nodes are
    linked to its smallest node, found by a grouped minimum that combines
    before the shuffle, so a hub shared by a third of all nodes neither
    gathers them in one task nor pairs them with each other.
    """
    smallest = edges.groupBy("hub").agg(F.min("node").alias("_first"))
    pairs = edges.join(smallest, "hub").select("node", "_first")
    found = pair_components(pairs)
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
