"""Vectorised hashes of many slices of one byte buffer."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class SliceHashes:
    """Hashes of arbitrary slices of ``data``: equal slices hash alike, wherever they lie."""

    def __init__(self, data: np.ndarray):
        if len(_powers[0]) <= len(data):
            n = max(len(data) + 1, 1 << 20)
            for i, base in enumerate((_BASE, _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.cumprod(steps)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * _powers[0][: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _powers[1][start])


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-blank bytes; blanks are 0x20."""
    edges = np.flatnonzero(np.diff((data != 32).view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[0::2], edges[1::2]


def run_hashes(words: np.ndarray, count: int) -> np.ndarray:
    """Hash of every run of ``count`` consecutive word hashes."""
    total = np.zeros(max(0, len(words) - count + 1), np.uint64)
    for i in range(count):
        total = total * _BASE + words[i : len(words) - count + 1 + i]
    return mixed(total)
