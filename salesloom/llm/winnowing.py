"""Benchmark decontamination by winnowed fingerprints.

Of every window of consecutive k-gram hashes the smallest is kept. Two texts
that share a long enough run of words then keep the same hash inside it, so
looking up kept hashes finds every such run; hits are extended to whole
windows and compared as text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.llm.hashing import SliceHashes, run_hashes, words_of
from salesloom.llm.text import map_texts, texts_of
from salesloom.session import materialize

#: Consecutive words whose repetition counts as contamination, and words in a fingerprint.
WINDOW, GRAM = 10, 5
#: Bits of the table of benchmark fingerprints that tasks get: 2 MB, however large the benchmark.
TABLE_BITS = 24

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


class Words:
    """The words of several texts in one buffer, none of their runs crossing texts."""

    def __init__(self, texts: list[bytes]):
        self.text = b" ".join(t.translate(_FOLD) for t in texts)
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.ends = words_of(data)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.first = np.searchsorted(self.starts, begins)  # of each text, then the end
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hashes = SliceHashes(data)(self.starts, self.ends)

    def runs(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``count`` consecutive words, and whether they lie in one text."""
        hashes = run_hashes(self.hashes, count)
        return hashes, self.owner[: len(hashes)] == self.owner[count - 1 :] if len(hashes) else np.zeros(0, bool)

    def selected(self) -> tuple[np.ndarray, np.ndarray]:
        """Winnowed k-grams: position of the first word, and hash."""
        grams, _ = self.runs(GRAM)
        _, whole = self.runs(WINDOW)
        width = WINDOW - GRAM + 1
        if not len(whole):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        least = grams[: len(whole)].copy()
        for i in range(1, width):
            np.minimum(least, grams[i : len(whole) + i], out=least)
        kept = np.zeros(len(grams), bool)
        for i in range(width):
            kept[i : len(whole) + i] |= whole & (grams[i : len(whole) + i] == least)
        at = np.flatnonzero(kept)
        return at, grams[at]

    def window(self, start: int, count: int) -> str:
        """``count`` words from ``start`` on, joined by single blanks."""
        return b" ".join(self.text[self.starts[start] : self.ends[start + count - 1]].split()).decode()


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def benchmark_windows(items: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the items: ``window`` text, its number of ``words``, its ``cells`` of the table, item id.

    An item with fewer words than a window is one window; one without words has none.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        out = {item_col: [], "window": [], "words": [], "cells": []}
        ids = batch.column(item_col).to_pylist()
        for item, text in zip(ids, texts_of(batch, text_col)):
            words = Words([text])
            n = len(words.starts)
            if not n:
                continue
            size = min(n, WINDOW)
            at, hashes = words.selected() if size == WINDOW else (np.zeros(1, np.int64), words.runs(size)[0])
            for start in range(n - size + 1):
                near = hashes[(at >= start) & (at <= start + WINDOW - GRAM)]
                out[item_col].append(item)
                out["window"].append(words.window(start, size))
                out["words"].append(size)
                out["cells"].append(_cells(near))
        return out

    kind = items.schema[item_col].dataType.simpleString()
    schema = f"`{item_col}` {kind}, window string, words int, cells array<bigint>"
    return map_texts(items.select(item_col, text_col), text_col, rows, schema).distinct()


def fingerprint_table(windows: DataFrame) -> np.ndarray:
    """A bit for each table cell that a fingerprint uses, as 64-bit numbers; combined in Spark, of fixed size."""
    cells = windows.select(F.explode("cells").alias("cell"))
    bits = F.bit_or(F.expr("shiftleft(1L, int(cell % 64))"))
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    for r in cells.groupBy(F.expr("cell div 64").alias("at")).agg(bits.alias("bits")).collect():
        table[r["at"]] = r["bits"]
    return table


def suspect_windows(docs: DataFrame, table: np.ndarray, short: list[int], id_col: str, text_col: str) -> DataFrame:
    """Every row's ``n_words`` and those ``windows`` (start, words, text) near a fingerprint in the table.

    ``short`` lists the lengths of items shorter than a window; runs of these
    lengths are looked up without winnowing.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(table)

    def known(hashes: np.ndarray) -> np.ndarray:
        cells = _cells(hashes)
        return (shipped.value[cells >> 6] >> (cells & 63)) & 1 == 1

    def rows(batch: pa.RecordBatch) -> dict:
        words = Words(texts_of(batch, text_col))
        near: list[list] = [[] for _ in range(batch.num_rows)]
        found = []
        at, hashes = words.selected()
        _, whole = words.runs(WINDOW)
        starts = np.unique(at[known(hashes)][:, None] - np.arange(WINDOW - GRAM + 1))
        starts = starts[(starts >= 0) & (starts < len(whole))]
        found.append((WINDOW, starts[whole[starts]]))
        for size in short:
            hashes, inside = words.runs(size)
            found.append((size, np.flatnonzero(inside & known(hashes))))
        for size, starts in found:
            for start in starts.tolist():
                doc = words.owner[start]
                near[doc].append({"start": start - int(words.first[doc]), "words": size, "text": words.window(start, size)})
        return {id_col: batch.column(id_col), "n_words": np.diff(words.first), "windows": near}

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_words bigint, windows array<struct<start: int, words: int, text: string>>"
    return map_texts(docs.select(id_col, text_col), text_col, rows, schema)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """How much of every row's text repeats benchmark items.

    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside a repeated
    window) and ``items`` (ids with a repeated window, sorted as text). Words
    are runs of letters and digits, compared in lower case. NULL and empty
    texts have no words; an item repeated in the benchmark counts once; rows
    with equal ids are reported together under each of them.
    """
    windows = materialize(benchmark_windows(benchmark, item_col, item_text), "benchmark-windows")
    short = [r.words for r in windows.where(F.col("words") < WINDOW).select("words").distinct().collect()]
    scanned = materialize(suspect_windows(docs, fingerprint_table(windows), short, id_col, text_col), "suspect-windows")
    items = windows.groupBy("window").agg(F.collect_set(F.col(item_col).cast("string")).alias("items"))
    near = scanned.where(F.size("windows") > 0).select(id_col, F.inline("windows"))
    hits = (
        near.join(items, near.text == items.window)
        .groupBy(F.col(id_col).alias("_id"))
        .agg(
            F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("_runs"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return scanned.join(hits, F.col(id_col).eqNullSafe(F.col("_id")), "left").select(
        id_col,
        "n_words",
        F.coalesce(_covered("_runs"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _covered(runs: str) -> Column:
    """Positions in the union of (start, end) runs sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(seen: Column, run: Column) -> Column:
        end = F.greatest(seen["end"], run["end"])
        return F.struct(end.alias("end"), (seen["total"] + end - F.greatest(seen["end"], run["start"])).alias("total"))

    return F.aggregate(runs, start, add, lambda seen: seen["total"])
