"""Language identification of whole texts and of the spans inside mixed ones.

The script of a word leaves only some languages in question. Letter trigrams
score the word under each of them, and the cheapest labelling of all words,
where each change of language costs a penalty, gives the spans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.llm.text import STEP_BYTES, map_texts, steps

#: Cells that trigrams are hashed into, and the cost of a change of language in natural-log units.
CELLS, SWITCH = 1 << 15, 12.0
#: A language is a candidate for words of a script that holds this share of its training letters.
SCRIPT_SHARE = 0.01
#: First and last code point of each script's main blocks.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}


@cache
def _alphabet() -> np.ndarray:
    """Script number of every code point: 0 for no letter, 1 for letters outside SCRIPTS."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for number, blocks in enumerate(SCRIPTS.values(), 2):
        for first, last in blocks:
            table[first : last + 1] *= number
    return table


class Letters:
    """Trigram cells, scripts and word bounds of several texts."""

    def __init__(self, texts: list[str | None]):
        joined = [" ".join((t or "").lower().split()) for t in texts]
        points = np.frombuffer((" " + " \n ".join(joined) + " ").encode("utf-32-le", "replace"), np.uint32)
        begins = np.cumsum([0, *(len(t) + 3 for t in joined)])
        mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
        script = _alphabet()[points[1:-1]]
        self.at = np.flatnonzero(script)  # positions of letters
        mixed = mixed[self.at]
        self.cells = ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)).astype(np.int32)
        self.scripts = script[self.at]
        blank = np.cumsum(points[1:-1] == 32)[self.at]
        self.word = np.flatnonzero(np.diff(blank, prepend=-1))  # first letter of each word with letters
        self.text = np.searchsorted(begins, self.at, side="right") - 1  # text of each letter
        self.count = len(texts)


@dataclass
class Languages:
    """Log chance of each trigram cell by language, and which scripts each is written in."""

    names: list[str]
    cells: np.ndarray
    scripts: np.ndarray


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Languages:
    """Count trigrams and scripts of every row with a language; NULL texts and languages teach nothing."""
    width = CELLS + len(SCRIPTS) + 2

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in steps(batches, text_col):
            letters = Letters(batch.column(text_col).to_pylist())
            names, of = np.unique(np.array(batch.column(lang_col).to_pylist(), str), return_inverse=True)
            owner = of[letters.text]
            for i, name in enumerate(names):
                mine = owner == i
                total = totals.setdefault(str(name), np.zeros(width, np.int64))
                total[:CELLS] += np.bincount(letters.cells[mine], minlength=CELLS)
                total[CELLS:] += np.bincount(letters.scripts[mine], minlength=width - CELLS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "cell": used, "n": total[used]})

    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, F.col(lang_col).cast("string"))
    counts = rows.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    names = sorted(found["lang"].unique())
    table = np.zeros((len(names), width))
    if names:
        table[np.searchsorted(names, found["lang"]), found["cell"]] = found["n"]
    letters, scripts = table[:, :CELLS], table[:, CELLS:]
    chance = np.log((letters + 0.5) / (letters.sum(1, keepdims=True) + 0.5 * CELLS)).astype(np.float32)
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)
    return Languages(names, chance, written | ~written.any(0))


def best_labels(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores`` has a row per word and a column per label; text i owns the
    words from ``first[i]`` up to ``first[i + 1]``. All texts advance
    together, one word a step, longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, ordered = first[:-1][order], -lengths[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(ordered, -np.arange(longest), side="left")  # texts with more than t words
    back = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    own = np.arange(scores.shape[1])
    value = np.zeros((len(order), scores.shape[1]), np.float64)
    for t in range(longest):
        n = active[t]
        v, at = value[:n], begin[:n] + t
        if t:
            top = v.argmax(1)
            moved = v[np.arange(n), top][:, None] - switch
            stay = v >= moved
            back[at] = np.where(stay, own, top[:, None])
            v = np.maximum(v, moved)
        value[:n] = v + scores[at]
    labels = np.zeros(len(scores), np.int64)
    current = value.argmax(1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = begin[:n] + t
        labels[at] = current[:n]
        current[:n] = back[at, current[:n]]
    return labels


def label_languages(docs: DataFrame, model: Languages, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``spans`` (lang, first, last) of every row.

    Spans count the words that hold letters, from 0. ``lang_pred`` is the
    language with most letters, of equals the first by name, and ``score``
    its share of the letters. A text without letters, a NULL one, or any text
    when the model knows no language, is ``und`` with score 0 and no spans.
    """
    names = model.names
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict:
        known, letters = shipped.value, Letters(batch.column(text_col).to_pylist())
        words = len(letters.word)
        spans: list[list] = [[] for _ in range(letters.count)]
        shares = np.zeros((letters.count, max(1, len(names))))
        if words and names:
            scores = np.empty((words, len(names)), np.float32)
            for i in range(len(names)):
                scores[:, i] = np.add.reduceat(known.cells[i][letters.cells], letters.word)
            scores[~known.scripts[:, letters.scripts[letters.word]].T] -= 1e4
            owner = letters.text[letters.word]
            first = np.searchsorted(owner, np.arange(letters.count + 1))
            labels = best_labels(scores, first, SWITCH)
            sizes = np.diff(letters.word, append=len(letters.cells))
            np.add.at(shares, (owner, labels), sizes)
            begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), words]):
                doc = owner[a]
                spans[doc].append({"lang": names[labels[a]], "first": a - int(first[doc]), "last": b - 1 - int(first[doc])})
        total = shares.sum(1)
        best = shares.argmax(1)
        return {
            id_col: batch.column(id_col),
            "lang_pred": [names[b] if n else "und" for b, n in zip(best, total)],
            "score": shares.max(1) / np.maximum(total, 1),
            "spans": spans,
        }

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, lang_pred string, score double, spans array<struct<lang: string, first: int, last: int>>"
    return map_texts(docs.select(id_col, text_col), text_col, rows, schema, STEP_BYTES // (1 + len(names) // 16))
