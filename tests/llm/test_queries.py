"""What the ready-made jobs return, against plain restatements. All rows are made up for the tests."""

import hashlib
import math
import zlib

import pytest

from salesloom.llm import queries
from tests.llm import brute
from tests.llm.conftest import prose

ITEMS = [(1, prose(50, 30)), (2, "short item"), (3, None), (10, prose(51, 12))]


@pytest.fixture(scope="module")
def tables(spark, odd_texts, tmp_path_factory):
    """A folder with the odd texts, some of which repeat benchmark items and hold personal data; and the texts by id."""
    folder = tmp_path_factory.mktemp("tables")
    added = [f"{prose(60, 40)} {ITEMS[0][1]} {ITEMS[3][1]}", "a Short, ITEM here", "call +61 2 5550 1234 or jo@mail.example.com from 10.0.0.1, card 4111 1111 1111 1111"]
    texts = dict(enumerate([t for t in odd_texts if len(t or "") < 20_000] + added))
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_benchmark_overlap(spark, tables):
    folder, texts = tables
    found = by_id(queries.benchmark_overlap(spark, folder))
    for i, text in texts.items():
        words, hit, items = brute.overlap(text, ITEMS)
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (words, hit, len(items), sha(",".join(items)), hit > 0)


def test_personal_data(spark, tables):
    folder, texts = tables
    found = by_id(queries.personal_data(spark, folder))
    for i, text in texts.items():
        spans = brute.plain_spans(text)
        r = found[i]
        assert r.base_sha256 == sha(spans) and set(filter(None, spans.split(","))) <= set(r.spans.split(","))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(spans.count(k) for k in ("email", "ip", "card", "phone"))


def test_repeated_text(spark, tables):
    folder, texts = tables
    found = by_id(queries.repeated_text(spark, folder))
    for i, (n, removed, spans, kept) in zip(texts, brute.repeated(list(texts.values()), 200)):
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (n, removed, spans, sha(kept))


def test_base_scores_and_folds(spark, tables):
    folder, texts = tables
    found = by_id(queries.document_scores(spark, folder))
    tokens = {i: [*brute.WORD.findall(brute.lower(t)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = {}
    for i in texts:
        for t in tokens[i] if not held_out[i] else ():
            counts[t] = counts.get(t, 0) + 1
    n = sum(counts.values())
    for i in texts:
        base = sum(math.log10((counts.get(t, 0) + 1) / (n + len(counts) + 1)) for t in tokens[i])
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(tokens[i]), sum(t in counts for t in tokens[i]), n)
        assert r.base_score == pytest.approx(base, rel=1e-9)


def test_dataset_manifest_verifies_all_but_altered_rows(spark, tables):
    folder, texts = tables
    for r in queries.dataset_manifest(spark, folder).collect():
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 7 != 0) == (r.folded_root == r.root)


def test_mined_negatives_move_a_seventh_of_the_labels(spark, tables):
    vectors = [(i, [math.sin(i * k + k) for k in range(1, 6)], i % 10) for i in range(400)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.mode("overwrite").parquet(f"{tables[0]}/embeddings.parquet")
    stored = spark.read.parquet(f"{tables[0]}/embeddings.parquet").collect()
    moved = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in stored]
    found = queries.mined_negatives(spark, tables[0]).collect()
    assert found and sorted(map(tuple, found)) == sorted(brute.hard_negatives(moved, lambda i: i % 100 == 0))
