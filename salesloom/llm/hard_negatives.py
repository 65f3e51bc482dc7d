"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores of an anchor with all rows are sorted by (anchor, descending score, id)
in the shuffle, and one pass over the sorted rows writes the result: each
positive it meets opens a window of scores below its own, and each negative it
meets goes to the windows that are open and not full. Nothing of an anchor but
its open windows is held in memory.

Only scores that can matter are shuffled. A first scan finds each anchor's
positives; a second one keeps, of every block of rows, the first negatives in
each of their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.llm.text import arrow_schema
from salesloom.session import materialize

#: Bytes of anchors compared with all rows in one scan; more anchors take more scans.
SCAN_BYTES = 16 << 20
#: Rows scored at a time, as a power of two, and scores held at a time.
ROW_BITS, CELLS = 13, 4 << 20
#: Largest component after scaling, so that packed scores fit 64 bits.
LARGEST = 1 << 20

_LEAST = np.iinfo(np.int64).min


def _sorted_keys(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Each anchor's allowed scores packed with their places, ascending; of equal scores the earliest place is last."""
    places = (1 << ROW_BITS) - 1 - np.arange(scores.shape[1])
    keys = np.where(allowed, (scores << ROW_BITS) | places, _LEAST)
    keys.sort(axis=1)
    return keys


def _unpacked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> ROW_BITS, (1 << ROW_BITS) - 1 - (keys & ((1 << ROW_BITS) - 1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of up to 2 ** ROW_BITS rows at a time, by id."""

    def joined(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held).combine_chunks()
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        return table["id"].to_numpy()[order], table["label"].to_numpy()[order], _matrix(table["vector"])[order]

    held, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, (1 << ROW_BITS) - n)
            held.append(part)
            n, batch = n + len(part), batch.slice(len(part))
            if n == 1 << ROW_BITS:
                yield joined(held)
                held, n = [], 0
    if n:
        yield joined(held)


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(int(sizes.max(initial=0)), 1)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    width = min(anchors.shape[1], rows.shape[1])
    return (anchors[:, :width] @ rows[:, :width].T).astype(np.int64)


def _scan(rows: DataFrame, anchors: pa.Table, pick: Callable) -> DataFrame:
    """``anchor``, ``score`` and ``id`` of the pairs that ``pick`` chooses from each block of rows and slice of anchors."""
    ids, labels, vectors = anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"])
    schema = "anchor bigint, score bigint, id bigint"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, row_labels, row_vectors in _blocks(batches):
            step = max(1, CELLS // len(row_ids))
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                scores = _products(vectors[part], row_vectors)
                alike = labels[part, None] == row_labels
                which, score, place = pick(part, scores, alike, ids[part, None] != row_ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[part][which]), pa.array(score), pa.array(row_ids[place])], schema=arrow)

    return rows.mapInArrow(run, schema)


def _positives(rows: DataFrame, anchors: pa.Table, count: int) -> DataFrame:
    """The first ``count`` other rows of each anchor's label."""

    def pick(part, scores, alike, others):
        keys = _sorted_keys(scores, alike & others)[:, -count:]
        which, at = np.nonzero(keys != _LEAST)
        return which, *_unpacked(keys[which, at])

    found = _scan(rows, anchors, pick)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= count).drop("place")


def _negatives(rows: DataFrame, anchors: pa.Table, positives: pa.Table, count: int, low: int, high: int) -> DataFrame:
    """Of each block of rows, the first ``count`` rows of other labels in each window of each anchor."""
    order = np.argsort(anchors["id"].to_numpy())
    owners = order[np.searchsorted(anchors["id"].to_numpy(), positives["anchor"].to_numpy(), sorter=order)]
    sort = np.argsort(owners, kind="stable")
    owners, tops = owners[sort], positives["score"].to_numpy()[sort]
    lows, highs = -(-low * tops // 100), high * tops // 100

    def pick(part, scores, alike, others):
        keys = _sorted_keys(scores, ~alike)
        chosen = set()
        first, last = np.searchsorted(owners, [part.start, part.start + len(scores)])
        for window in range(first, last):
            own = owners[window] - part.start
            start, end = np.searchsorted(keys[own], [lows[window] << ROW_BITS, (highs[window] + 1) << ROW_BITS])
            start = max(start, end - count)
            chosen.update((own, i) for i in range(start, end))
        which, at = np.array(sorted(chosen), np.int64).reshape(-1, 2).T
        return which, *_unpacked(keys[which, at])

    return _scan(rows, anchors, pick)


def _windows(pairs: DataFrame, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """Write each positive's first negatives in one pass over pairs sorted by anchor, falling score and id."""
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened, windows = None, 0, []
        for batch in batches:
            out = []
            for owner, score, negative, found in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))):
                if owner != anchor:
                    anchor, opened, windows = owner, 0, []
                if not negative:
                    if opened < positives:
                        opened += 1
                        windows.append([found, score, 0])
                    continue
                for window in windows:
                    if low * window[1] <= 100 * score <= high * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], found, window[1], score))
                windows = [w for w in windows if w[2] < negatives and 100 * score >= low * w[1]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    by_anchor = pairs.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    return by_anchor.mapInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of up to ``positives`` positives of every anchor.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Components are multiplied by
    ``scale`` and rounded down; a score is the inner product. An anchor's
    positives are the other rows of its label with the highest scores, and a
    negative scores between ``low`` and ``high`` percent of its positive.
    Smaller ids win ties.

    Rows without an id, label or vector, or with a NULL or non-finite
    component, take no part. Shorter vectors count as filled up with zeros,
    and scaled components beyond 2 ** 20 as that number. Of several anchors
    with one id, the smallest by label and vector counts; other repeated rows
    count once each.
    """
    whole = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole
    rows = vectors.where(usable).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), scaled.alias("vector"), is_anchor.alias("anchor")
    )
    rows = materialize(rows, "scaled-vectors")
    chosen = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")
    count, widest = chosen.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    scans = -(-count * (widest or 1) * 8 // SCAN_BYTES)
    chosen = materialize(chosen.withColumn("scan", F.pmod(F.xxhash64("id"), F.lit(max(scans, 1)))), "anchors")
    found = []
    for scan in range(scans):
        anchors = chosen.where(F.col("scan") == scan).drop("scan").toArrow()
        if not len(anchors):
            continue
        others = rows.drop("anchor")
        best = materialize(_positives(others, anchors, positives), "positives")
        near = _negatives(others, anchors, best.toArrow(), negatives, low, high)
        pairs = best.withColumn("negative", F.lit(False)).unionByName(near.withColumn("negative", F.lit(True)))
        found.append(materialize(_windows(pairs, positives, negatives, low, high), "hard-negatives"))
    if not found:
        return _windows(chosen.select(F.col("id").alias("anchor"), F.lit(0).cast("bigint").alias("score"), "id", F.lit(False).alias("negative")).limit(0), 1, 1, low, high)
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    return every
