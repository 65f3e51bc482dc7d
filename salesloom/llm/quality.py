"""Document quality: fixed rules, then gradient-boosted trees over text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.text import map_texts, texts_of

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "log_words",
    "chars_per_word",
    "symbol_share",
    "dup_line_share",
    "repeat_share",
    "capital_share",
    "digit_share",
    "mark_share",
    "distinct_share",
    "words_per_line",
]
#: Features that may only lower the verdict as they grow.
FALLING = ("symbol_share", "dup_line_share", "repeat_share", "capital_share")


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The five counts and the model's features of one text."""
    words = text.split()
    n = len(words)
    if not n:
        return [0, 0, len(text) - len(text.translate(None, b"#*$%&|<>")), 0, 0], [0.0] * len(FEATURES)
    joined = b"".join(words)
    chars = len(joined.decode())
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    duplicates = len(lines) - len(set(lines))
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    repeated = 0
    if n > 3:
        windows = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            again = np.isin(windows, twice)
            inside = np.zeros(n, bool)
            for shift in range(3):
                inside[shift : n - 2 + shift] |= again
            repeated = int(inside.sum())
    capitals = len(joined) - len(joined.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(joined) - len(joined.translate(None, b"0123456789"))
    marks = len(joined) - len(joined.translate(None, b"!?|=~^_@"))
    features = [
        float(np.log1p(n)),
        chars / n,
        symbols / n,
        duplicates / len(lines),
        repeated / n,
        capitals / chars,
        digits / chars,
        marks / n,
        len(set(words)) / n,
        n / len(lines),
    ]
    return [n, chars, symbols, duplicates, repeated], features


@dataclass
class Trees:
    """Boosted trees of equal depth as node arrays: node i has children 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance that each row of ``x`` is good."""
        rows, score = np.arange(len(x)), np.full(len(x), self.start)
        depth = int(np.log2(self.leaf.shape[1]))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += leaf[node - (2**depth - 1)]
        return 1 / (1 + np.exp(-score))


def fit_trees(
    x: np.ndarray, y: np.ndarray, falling: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, smooth: float = 5.0
) -> Trees:
    """Boost regression trees on the logistic loss.

    Splits are searched over quantile bins. A split on a feature in
    ``falling`` must give its upper side the lower value, and both sides stay
    within the bounds that splits above them set, so the whole model never
    rises in such a feature.
    """
    cuts = [np.unique(np.quantile(c, np.linspace(0.02, 0.98, 49))) for c in x.T]
    binned = np.stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T)], 1)
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    score = np.full(len(y), start)
    inner, leaves = 2**depth - 1, 2**depth
    all_f, all_t, all_v = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for i in range(inner):
            mine = np.flatnonzero(node == i)
            low, high = bounds[i]
            best = (1e-6, None)
            g_all, h_all = slope[mine].sum(), bend[mine].sum()
            whole = g_all**2 / (h_all + smooth)
            for f, q in enumerate(cuts):
                g = np.cumsum(np.bincount(binned[mine, f], slope[mine], len(q) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[mine, f], bend[mine], len(q) + 1))[:-1]
                left = np.clip(g / (h + smooth), low, high)
                right = np.clip((g_all - g) / (h_all - h + smooth), low, high)
                gain = g**2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - whole
                gain[(h < 1) | (h_all - h < 1)] = 0
                if f in falling:
                    gain[right > left] = 0
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (gain[k], (f, k, left[k], right[k]))
            left_bounds = right_bounds = (low, high)
            if best[1]:
                f, k, a, b = best[1]
                all_f[t, i], all_t[t, i] = f, cuts[f][k]
                if f in falling:
                    middle = (a + b) / 2
                    left_bounds, right_bounds = (max(low, middle), high), (low, min(high, middle))
            bounds[2 * i + 1], bounds[2 * i + 2] = left_bounds, right_bounds
            node[mine] = 2 * i + 1 + (x[mine, all_f[t, i]] > all_t[t, i])
        for i in range(leaves):
            mine = node == inner + i
            value = slope[mine].sum() / (bend[mine].sum() + smooth)
            all_v[t, i] = rate * np.clip(value, *bounds[inner + i])
        score += all_v[t][node - inner]
    return Trees(all_f, all_t, all_v, start)


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality", rows: int = 20_000
) -> Trees | None:
    """Fit the trees on at most ``rows`` labelled documents, picked by a hash of their id.

    Their statistics, not their texts, reach the driver. None if the labels
    don't hold both classes.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min(label).alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(rows)
    )
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def measure(batch: pa.RecordBatch) -> dict:
        return {"y": batch.column("_label"), "x": [statistics(t)[1] for t in texts_of(batch, text_col)]}

    found = map_texts(sample.select(text_col, F.col("_label").cast("double")), text_col, measure, "y double, x array<double>").toPandas()
    if found["y"].nunique() < 2:
        return None
    return fit_trees(np.stack(found["x"]), (found["y"].to_numpy() > 0).astype(float), [FEATURES.index(f) for f in FALLING])


def quality_verdicts(docs: DataFrame, model: Trees | None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row.

    A text fails the fixed rules with fewer than 50 words, or when over half
    of its words lie in three-word windows that it repeats; otherwise it is
    kept if the model gives it at least ``least``, or if there is no model.
    NULL and empty texts have no words and fail.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        measured = [statistics(t) for t in texts_of(batch, text_col)]
        counts = np.array([m[0] for m in measured], np.int64)
        failed = (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])
        good = np.ones(len(counts), bool) if model is None else model.probability(np.array([m[1] for m in measured])) >= least
        return {id_col: batch.column(id_col), "base_failed": failed, "kept": ~failed & good} | dict(zip(COUNTS, counts.T))

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, kept boolean"
    return map_texts(docs.select(id_col, text_col), text_col, rows, schema)
