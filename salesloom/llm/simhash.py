"""Near-duplicate detection by SimHash fingerprints and a generalised pigeonhole index.

Two fingerprints that differ in few bits must agree closely on at least one
of several bit groups. Bits that tend to agree with each other share a group,
so the groups stay selective, and each group gets its own threshold by how
many candidates it would let through.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.text import map_texts, texts_of
from salesloom.operators.graph import pair_components
from salesloom.session import materialize

BITS = 64


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(tokens) - size + 1]
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())], np.uint64
    )
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """``id_col`` and ``fingerprint`` (signed long) of every row; a NULL text counts as empty."""

    def rows(batch: pa.RecordBatch) -> dict:
        return {id_col: batch.column(id_col), "fingerprint": [fingerprint(t, words) for t in texts_of(batch, text_col)]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text_col), text_col, rows, f"`{id_col}` {kind}, fingerprint bigint")


def bit_agreement(values: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many have both set.

    Summed over all fingerprints; 64 x 64 numbers reach the driver at any size.
    """

    def count(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            bits = np.unpackbits(raw.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    cells = values.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for r in cells.collect():
        both[r.cell] = r.n
    return values.count(), both.reshape(BITS, BITS)


def plan_groups(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and their thresholds, [(bits, threshold)], with the least expected work.

    A pair within ``distance`` differs in at most ``threshold`` bits of some
    group whenever the thresholds plus one add up to ``distance + 1``. For
    each number of groups, correlated bits are put together and a dynamic
    programme deals out the thresholds by probes made plus candidates let
    through; a group may get none and is then left out.
    """
    n = max(n, 1)
    share = np.diag(both) / n
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    linked = np.abs(both / n - np.outer(share, share)) / spread
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (float("inf"), [])
    for count in range(1, distance + 2):
        free, groups = set(range(BITS)), []
        for g in range(count):
            size = (BITS - sum(map(len, groups))) // (count - g)
            group = [max(free, key=lambda b: linked[b].sum())]
            free -= {group[0]}
            while len(group) < size:
                group.append(max(free, key=lambda b: (linked[b, group].mean(), -b)))
                free -= {group[-1]}
            groups.append(sorted(group))
        ways: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            within = np.array([1.0])
            for b in group:
                within = np.convolve(within, [1 - differ[b], differ[b]])
            nexts = dict(ways)
            for given, (cost, chosen) in ways.items():
                probes = passed = 0.0
                for threshold in range(distance + 1 - given):
                    probes += comb(len(group), threshold)
                    passed += within[threshold]
                    total = cost + n * (probes + 1) + n * n / 2 * passed * 0.1
                    key = given + threshold + 1
                    if key not in nexts or total < nexts[key][0]:
                        nexts[key] = (total, [*chosen, (group, threshold)])
            ways = nexts
        if ways[distance + 1][0] < best[0]:
            best = ways[distance + 1]
    return best[1]


def links(values: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints that differ in at most ``distance`` bits.

    Every fingerprint is stored once under each group's bits and looked up
    under all values within the group's threshold, then checked in full. The
    check is part of the join, so only real links leave it; a crowded value
    is a skewed join partition, which adaptive execution splits.
    """
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    keyed = lambda g, key: F.struct(F.lit(g).alias("g"), key.alias("key"))
    stored, probes = [], []
    for g, (bits, threshold) in enumerate(plan_groups(*bit_agreement(values), distance)):
        part = F.col("fingerprint").bitwiseAND(F.lit(signed(sum(1 << b for b in bits))))
        stored.append(keyed(g, part))
        for count in range(threshold + 1):
            probes += [keyed(g, part.bitwiseXOR(F.lit(signed(sum(1 << b for b in flipped))))) for flipped in combinations(bits, count)]
    left = values.select(F.col("fingerprint").alias("a"), F.inline(F.array(*stored)))
    right = values.select(F.col("fingerprint").alias("b"), F.inline(F.array(*probes)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, (left.g == right.g) & (left.key == right.key) & (F.col("a") < F.col("b")) & near).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows with equal fingerprints, and rows whose fingerprints differ in at
    most ``distance`` bits, are linked; ``component_id`` is the smallest id
    reachable over links. Texts without words share fingerprint zero and are
    linked like any other. Only distinct fingerprints are compared, so exact
    copies cost one row each. Repeated ids appear once per row; a NULL id is
    kept and never names a component unless all its members are NULL.
    """
    found = materialize(fingerprints(docs, id_col, text_col, words), "fingerprints")
    values = found.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    groups = materialize(pair_components(links(values.select("fingerprint"), distance)), "fingerprint-groups")
    named = (
        values.join(groups, values.fingerprint == groups.node, "left")
        .select(values.fingerprint, "_first", F.coalesce("component", values.fingerprint).alias("_group"))
    )
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    labelled = named.join(smallest, "_group").select("fingerprint", "component_id")
    return found.join(labelled, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
