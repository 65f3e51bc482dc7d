"""Operators that learn from or compare the whole corpus, against plain restatements."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import repeats, suffix_tree
from tests.llm import brute
from tests.llm.conftest import prose


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_repeats_are_removed_exactly(spark, odd_texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "PART", 2)
    a, b = prose(1, 120), prose(2, 90)
    texts = [*odd_texts[:13], a[100:400] + "!" + b, "é" * 150, b[:199], b[-200:], "ab" * 150 + a[7:300] + "ab" * 150, "y" * 200, "y" * 201]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 doc", "2 start")
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.runs), bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()}
    assert got == dict(enumerate(brute.repeated(texts, 200)))


def test_window_minima():
    values = np.random.default_rng(1).integers(0, 99, 57)
    for width in (1, 4, 57, 58):
        want = [values[i : i + width].min() for i in range(len(values) - width + 1)]
        assert repeats.smallest_in_windows(values, width).tolist() == want


def _scores(docs, **options):
    return {r.doc_id: r for r in suffix_tree.score_texts(docs, "train", **options).collect()}


def test_base_scores_and_gain_on_texts_held_out(spark, odd_texts):
    shared = prose(50, 40)
    texts = [*odd_texts, *[f"{prose(i, 30)} {shared} {prose(i + 500, 30)}" for i in range(60)]]
    docs = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "doc_id int, text string, train boolean").withColumn("chunk", F.lit(1))
    tokens = [(brute.lower(t).encode().split() if t else []) + [b"\n"] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    n, kinds = sum(seen.values()), len(seen)
    got = _scores(docs)
    for i, words in enumerate(tokens):
        base = sum(math.log10((seen[w] + 1) / (n + kinds + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), n)
        assert got[i].base_score == pytest.approx(base)
    assert all(got[i].score > got[i].base_score for i in range(20, len(texts), 5))


def test_a_context_lowers_the_chance_of_words_that_rarely_follow_it(spark):
    names = [f"name{i}" for i in range(30)]
    train = ["dear john"] * 200 + [f"dear {n}" for n in names] + [f"{prose(i, 40)} rare{i}" for i in range(40)]
    asked = ["dear name3", "dear rare5", "dear stranger", "dear john"]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(1000 + i, t, False) for i, t in enumerate(asked)]
    got = _scores(spark.createDataFrame(rows, "doc_id int, text string, train boolean"))
    n, kinds, root = 230, 31, 1 / (got[0].train_tokens + len({w for t in train for w in t.split()}) + 2)
    assert got[1002].score - got[1002].base_score == pytest.approx(math.log10(kinds / (n + kinds)), abs=1e-3)
    assert got[1001].score - got[1001].base_score == pytest.approx(math.log10(kinds / (n + kinds)), abs=1e-3)
    assert got[1000].score - got[1000].base_score == pytest.approx(math.log10((1 / (2 * root) + kinds) / (n + kinds)), abs=1e-3)
    assert got[1003].score > got[1003].base_score


def test_reading_a_chunk_takes_little_memory_per_word():
    rng = np.random.default_rng(5)
    words, tokens = np.unique(rng.zipf(1.3, 400_000).astype(np.uint64), return_inverse=True)
    packed = {"lengths": np.full(1000, 400, np.int32), "tokens": tokens.astype(np.int32), "train": np.ones(1000, np.uint8)}
    chunk = suffix_tree.Chunk({"chunk": "a", "words": suffix_tree.pack(words, True)} | {k: suffix_tree.pack(v) for k, v in packed.items()})
    tracemalloc.start()
    reading = suffix_tree.Reading(chunk, np.bincount(tokens), 6.0, 1e9)
    for _ in range(2):
        reading.deepen(3)
        n = int(reading.new.sum())
        reading.learn(np.full(n, -1, np.float32), np.full(n, suffix_tree.OPEN | suffix_tree.TWICE, np.uint8), np.zeros(0, suffix_tree.CROWDS))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 80 * len(tokens)


@pytest.mark.parametrize("crowded", [0, 0.01, 1])
def test_scores_equal_those_of_a_plain_suffix_tree(spark, odd_texts, crowded):
    animals = ["fox", "dog", "cat", "owl"]
    tales = [f"{'red' if i % 2 else 'old'} {animals[i % 4]} {'runs' if i % 2 else 'sleeps'} {animals[i * 7 % 4]} {prose(i % 9, 6)}" for i in range(400)]
    texts = [*odd_texts, *tales, "red fox runs", "red fox sleeps", "old dog", "unseen fox"]
    train = [i % 5 != 0 and i < len(texts) - 4 for i in range(len(texts))]
    got = _scores(spark.createDataFrame(list(zip(range(len(texts)), texts, train)), "doc_id int, text string, train boolean"), crowded=crowded)
    want = brute.suffix_tree_scores(texts, train, 3)
    assert [got[i].score for i in range(len(texts))] == pytest.approx(want, rel=2e-3, abs=2e-2)


@pytest.mark.parametrize("crowded", [1e-4, 1])
def test_longer_contexts_tell_what_shorter_ones_cannot(spark, crowded):
    texts = ["red fox runs"] * 100 + ["old fox sleeps"] * 100 + [prose(i, 30) for i in range(50)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(1000, "red fox runs", False), (1001, "red fox sleeps", False)]
    got = _scores(spark.createDataFrame(rows, "doc_id int, text string, train boolean"), crowded=crowded)
    assert got[1000].score > got[1001].score + 1


def test_scores_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, None)], "doc_id int, text string, train boolean")
    assert {i: (r.n_tokens, r.n_known, r.score) for i, r in _scores(docs).items()} == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}
    assert _scores(docs.where("false")) == {}
