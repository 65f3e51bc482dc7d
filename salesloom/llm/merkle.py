"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves. Each group of rows has a tree of its own, and the groups'
roots are the leaves of one last tree. Pairs of nodes are hashed together; a
node without a partner is hashed alone.

Proofs are made in bulk. A run of neighbouring leaves lacks at most two nodes
on each level to reach the root. These are looked up once for the whole run;
all other nodes follow from the run's own leaves, and each leaf's proof is put
together from both.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.text import arrow_schema
from salesloom.session import materialize

#: Levels of the tree that one run of leaves spans: a run has 2 ** LEVELS leaves.
LEVELS = 12


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and its ``proof``.

    A step of a proof is ``<`` or ``>`` with the hash of the node to the left
    or right, or empty where the node has no partner.
    """

    def step(node: Column, other: Column) -> Column:
        partner = F.substring(other, 2, 64)
        joined = F.when(other.startswith("<"), F.concat(partner, node)).otherwise(F.concat(node, partner))
        return F.sha2(joined.cast("binary"), 256)

    return F.aggregate(proof, leaf, step)


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one text, from the leaf's level upwards."""
    return F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "")


def missing_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """Level and place of the nodes that leaves ``first`` to ``last`` of ``size`` lack to reach the root."""
    found, level = [], 0
    while size > 1:
        if first & 1:
            found.append((level, first - 1))
        if not last & 1 and last + 1 < size:
            found.append((level, last + 1))
        first, last, size, level = first >> 1, last >> 1, (size + 1) >> 1, level + 1
    return found


def _climb(nodes: list[str], levels: int) -> list[list[str]]:
    """The given nodes, which start at an even place, and the levels above them."""
    tree = [nodes]
    for _ in range(levels):
        below = tree[-1]
        tree.append([sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return tree


def _height(size: int) -> int:
    return (size - 1).bit_length()


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, from 0 within ``tree`` by ``order``, and ``size``, the tree's number of leaves.

    Leaves are sorted over all tasks at once, so a tree may be of any size;
    only one row a tree and task is needed to number them.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = materialize(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_row", 33)
    runs = ordered.groupBy("tree", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n") - F.col("_first")
    runs = runs.select(F.col("tree").alias("_tree"), "_part", before.alias("_shift"), F.sum("_n").over(tree).alias("size"))
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return ordered.join(runs, same).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_tree", "_part", "_shift")


def _nodes(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The highest node above each run of leaves, and all nodes from there up to the roots of trees.

    Columns: ``tree``, ``size``, ``level``, ``place``, ``hash`` and ``top``,
    true for roots. ``placed`` has ``tree``, ``size``, ``place`` and ``hash``.
    """
    schema = f"tree {placed.schema['tree'].dataType.simpleString()}, size bigint, level int, place bigint, hash string, top boolean"
    arrow = arrow_schema(schema)

    def grow(base: int):
        def run(nodes: pa.Table) -> pa.Table:
            nodes = nodes.sort_by("place")
            size, start = nodes["size"][0].as_py(), nodes["place"][0].as_py()
            tree = _climb(nodes["hash"].to_pylist(), min(LEVELS, _height(size) - base))
            made = [(base + i, (start >> i) + j, h, base + i == _height(size)) for i, level in enumerate(tree) for j, h in enumerate(level)]
            made = made[len(tree[0]) :] if base else made[-1:]
            own = [pa.array([nodes[c][0].as_py()] * len(made), nodes[c].type) for c in ("tree", "size")]
            return pa.table([*own, *map(pa.array, zip(*made))], arrow.names).cast(arrow)

        return run

    base, levels = 0, []
    below = placed.select("tree", "size", "place", "hash")
    while True:
        run = F.shiftright("place", LEVELS).alias("_run")
        levels.append(materialize(below.groupBy("tree", run).applyInArrow(grow(base), schema), "tree-nodes"))
        base += LEVELS
        below = levels[-1].where((F.col("level") == base) & ~F.col("top")).select("tree", "size", "place", "hash")
        if below.isEmpty():
            break
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    return levels[0], every


def _proved(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (``tree``, ``hash`` and more) with ``root`` and ``proof`` within their tree; and the root of each ``tree``."""
    placed = _placed(leaves, order)
    runs, nodes = _nodes(placed)
    asked_schema = f"_tree {placed.schema['tree'].dataType.simpleString()}, run bigint, _level int, _place bigint"
    asked_arrow = arrow_schema(asked_schema)

    def ask(batches):
        for batch in batches:
            rows = []
            for tree, size, run in zip(*(batch.column(i).to_pylist() for i in range(3))):
                last = min((run + 1) << LEVELS, size) - 1
                rows += [(tree, run, *node) for node in [*missing_nodes(run << LEVELS, last, size), (_height(size), 0)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), asked_arrow)], schema=asked_arrow)

    asked = runs.select("tree", "size", "place").mapInArrow(ask, asked_schema)
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") == F.col("_level")) & (F.col("place") == F.col("_place"))
    fetched = asked.join(nodes, same).select("tree", "run", "level", "place", "hash")

    kept = placed.drop("size", "place").schema
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", root string, proof array<string>"
    arrow = arrow_schema(columns)

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        size, start = own["size"][0].as_py(), own["place"][0].as_py()
        height = _height(size)
        known = {(level, place): h for level, place, h in zip(*(others[c].to_pylist() for c in ("level", "place", "hash")))}
        for i, level in enumerate(_climb(own["hash"].to_pylist(), min(LEVELS, height))):
            known.update(((i, (start >> i) + j), h) for j, h in enumerate(level))
        above: dict[tuple[int, int], list[str]] = {(height, 0): []}

        def steps(level: int, place: int) -> list[str]:
            if (level, place) not in above:
                other = known.get((level, place ^ 1))
                side = "" if other is None else ("<" if place & 1 else ">") + other
                above[level, place] = [side, *steps(level + 1, place >> 1)]
            return above[level, place]

        proofs = pa.array([steps(0, start + i) for i in range(len(own))], pa.list_(pa.string()))
        return pa.table([*(own[f.name] for f in kept), pa.array([known[height, 0]] * len(own)), proofs], arrow.names).cast(arrow)

    own = placed.withColumn("run", F.shiftright("place", LEVELS))
    proved = own.groupBy("tree", "run").cogroup(fetched.groupBy("tree", "run")).applyInArrow(expand, columns)
    return proved, nodes.where("top").select("tree", "hash")


def manifest(rows: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "lang", carried: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row, with the ``carried`` columns.

    The leaf is the hash of ``columns``. Within a group, leaves ascend by id,
    NULL first, and then by hash; groups ascend by text, NULL first.
    ``proof`` leads from the leaf through ``subroot``, the root of its group,
    to ``root``; check it with :func:`fold`. Repeated rows are leaves of their
    own. An empty table has no root and gives no rows.
    """
    leaf = leaf_hash(*[F.col(c) for c in columns]).alias("hash")
    kept = [F.col(c).alias(f"_kept{i}") for i, c in enumerate(carried)]
    leaves = rows.select(F.col(group_col).alias("tree"), F.col(id_col).alias("_id"), leaf, *kept)
    proved, roots = _proved(leaves, ["_id", "hash"])
    top, _ = _proved(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("_group"), "hash"), ["_group"])
    top = top.select("_group", F.col("root").alias("_top"), F.col("proof").alias("_rest"))
    return proved.join(top, F.col("tree").eqNullSafe(F.col("_group"))).select(
        F.col("_id").alias(id_col),
        *[F.col(f"_kept{i}").alias(c) for i, c in enumerate(carried)],
        F.col("hash").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("_top").alias("root"),
        F.concat("proof", "_rest").alias("proof"),
    )
