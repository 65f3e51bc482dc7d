"""Document operators against plain restatements, on odd rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesloom.llm import language, mixing, pii, quality, simhash, winnowing
from tests.llm import brute
from tests.llm.conftest import prose


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_near_duplicate_groups(odd_docs, odd_texts):
    prints = [brute.fingerprint(t) for t in odd_texts]
    want = brute.components(dict(enumerate(prints)), lambda a, b: (a ^ b).bit_count() <= 4)
    got = by_id(simhash.near_duplicate_groups(odd_docs))
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}


@pytest.mark.parametrize("n", [100, 10**7, 10**9])
def test_links_are_complete_for_every_plan(spark, monkeypatch, n):
    rnd = np.random.default_rng(3)
    base = rnd.integers(-(2**63), 2**63, 40)
    near = [int(b) ^ sum(1 << int(i) for i in rnd.choice(62, k, replace=False)) for b in base for k in (1, 3, 4, 5)]
    values = sorted({*map(int, base), *near})
    counted = simhash.bit_agreement
    monkeypatch.setattr(simhash, "bit_agreement", lambda v: (n, counted(v)[1] * (n / len(values))))
    got = {(r.a, r.b) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}


def test_quality_counts_and_rules(odd_docs, odd_texts):
    got = by_id(quality.quality_verdicts(odd_docs, None))
    for i, text in enumerate(odd_texts):
        want = brute.counts(text)
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert tuple(got[i][c] for c in quality.COUNTS) == want
        assert (got[i].base_failed, got[i].kept) == (failed, not failed)


def test_trees_separate_classes_and_never_rise_in_falling_features():
    rnd = np.random.default_rng(1)
    x = rnd.random((3000, 4))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.2) ^ (rnd.random(3000) < 0.05)).astype(float)
    trees = quality.fit_trees(x, y, [0])
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.9
    steps = np.repeat(rnd.random((1, 200, 4)), 20, 0)
    steps[:, :, 0] = np.linspace(0, 1, 20)[:, None]
    chances = trees.probability(steps.reshape(-1, 4)).reshape(20, 200)
    assert (np.diff(chances, axis=0) <= 1e-12).all()


def test_quality_model_learns_from_labels(spark):
    docs = [(i, prose(i, 80) if i % 2 else " ".join(w + "$$" for w in prose(i, 80).split())) for i in range(300)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    got = by_id(quality.quality_verdicts(frame, quality.train_quality(frame, labels)))
    assert all(got[i].kept == bool(i % 2) for i in range(200, 300))
    assert quality.train_quality(frame, labels.where("quality = 1")) is None


# Personal data made up for these tests.
PRIVATE = [
    "mail a.b@c.de, x@y, @z.com b@c.d.e@f.gh now",
    "1.2.3.4 999.1.1.1 1.2.3.4.5.6.7.8 0010.2.3.255 1..2.3.4.5",
    "4539 1488 0343 6467 and 4539148803436468 and 0000-0000-0000-00",
    "+49 (30) 1234567 ++1 2 +123 +1-202-555-0143-",
    "7" * 9000 + " a" * 50 + "@" * 40 + "a@b.c" * 30,
]


def test_plain_spans(spark, odd_texts):
    for text in [*odd_texts, *PRIVATE]:
        mine = [s for s in pii.spans(text) if s[0] in brute.PLAIN]
        assert ",".join(f"{k}:{a}:{b}" for k, a, b, _ in mine) == brute.plain_spans(text)


def test_checks_and_context_decide_on_further_kinds():
    kinds = lambda text: [s[0] for s in pii.spans(text)]
    assert kinds("to GB82 WEST 1234 5698 7654 32 NOW") == ["iban"]
    assert "iban" not in kinds("to GB83 WEST 1234 5698 7654 32 NOW")
    assert kinds("part 123-45-6789") == [] and kinds("her social security number 123-45-6789") == ["national_id"]
    assert kinds("item 202 555 0143") == [] and kinds("call 202 555 0143") == ["local_phone"]
    assert kinds("Telefon 030 555 0143") == kinds("teléfono: 030 555 0143") == kinds("Appelez le téléphone 030 555 0143") == ["local_phone"]


def test_masking_keeps_everything_else(odd_docs, spark):
    docs = spark.createDataFrame([(1, "write to a@b.co today"), (2, None), (3, "")], "doc_id int, text string")
    assert [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").collect()] == ["write to [EMAIL] today", None, ""]
    assert pii.mask_personal_data(odd_docs).columns == odd_docs.columns


def test_contamination(spark, odd_docs, odd_texts):
    passage = prose(1, 120).split()
    items = [(1, " ".join(passage[30:60])), (2, "Two, WORDS!"), (10, None), (11, "..."), (12, prose(77, 40)), (13, "naïve œuvre"), (1, " ".join(passage[30:60]))]
    got = by_id(winnowing.contamination(odd_docs, spark.createDataFrame(items, "item_id bigint, text string")))
    assert {i: (r.n_words, r.n_hit, r["items"]) for i, r in got.items()} == {i: brute.overlap(t, items) for i, t in enumerate(odd_texts)}


def test_every_shared_run_of_ten_words_is_found(spark):
    item = prose(5, 60).split()
    docs = [(i, " ".join([*prose(100 + i, i % 7).split(), *item[i : i + 10], *prose(200 + i, 12).split()])) for i in range(50)]
    got = winnowing.contamination(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert got.where("n_hit >= 10").count() == 50


def test_languages_of_whole_and_mixed_texts(spark):
    # Tiny corpora made up for this test.
    english, german = "the house and the garden with the three old trees ", "das haus und der garten mit den drei alten bäumen "
    russian = "дом и сад с тремя старыми деревьями "
    train = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (russian * 3, "ru"), (None, "en"), ("the", None)], "text string, lang string")
    model = language.learn_languages(train)
    texts = [english, german.upper(), russian, english * 3 + german * 3 + russian * 3, None, "", "123 !", "ελληνικά", "the " * 30_000]
    got = by_id(language.label_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), model))
    assert [got[i].lang_pred for i in range(3)] == ["en", "de", "ru"]
    assert [s.lang for s in got[3].spans] == ["en", "de", "ru"] and got[3].spans[1]["first"] == 30
    assert [(got[i].lang_pred, got[i].score) for i in (4, 5, 6)] == [("und", 0.0)] * 3
    assert got[7].lang_pred in model.names and got[8].lang_pred == "en" and got[8].score == 1
    nothing = language.learn_languages(train.where("false"))
    assert by_id(language.label_languages(train.selectExpr("1 doc_id", "text"), nothing))[1].lang_pred == "und"


def test_best_labels_equal_a_plain_search():
    rnd = np.random.default_rng(2)
    first = np.array([0, 0, 5, 6, 14])
    scores = rnd.normal(size=(14, 3))
    got = language.best_labels(scores, first, 0.7)
    for a, b in zip(first, first[1:]):
        paths = np.stack(np.meshgrid(*[range(3)] * (b - a), indexing="ij"), -1).reshape(-1, b - a) if b > a else []
        value = lambda p: scores[np.arange(a, b), p].sum() - 0.7 * (np.diff(p) != 0).sum()
        assert b == a or value(got[a:b]) == pytest.approx(max(map(value, paths)))


def test_raked_weights_meet_their_targets(spark):
    cells = spark.createDataFrame([(s, l, 10 + 90 * (s == "a") + i) for i, s in enumerate("abc") for l in ("en", "fr")], "source string, lang string, tokens bigint")
    share = lambda column, shares: spark.createDataFrame(list(shares.items()), f"{column} string, share double")
    targets = {"source": share("source", {"a": 0.2, "b": 0.5, "c": 0.3}), "lang": share("lang", {"en": 0.6, "fr": 0.4})}
    got = mixing.rake(cells, targets).toPandas()
    assert got.groupby("source").weight.sum().to_dict() == pytest.approx({"a": 0.2, "b": 0.5, "c": 0.3}, rel=2e-3)
    assert got.groupby("lang").weight.sum().to_dict() == pytest.approx({"en": 0.6, "fr": 0.4}, rel=2e-3)


def test_mixture_gives_every_row_a_chance(odd_docs):
    got = by_id(mixing.mix(odd_docs))
    assert len(got) == odd_docs.count()
    assert all(0 <= r.probability <= 1 and r.sampled in (True, False) for r in got.values())
    assert got[0].n_tokens == 0 and sum(r.n_tokens * r.probability for r in got.values()) >= 0.49 * sum(r.n_tokens for r in got.values())


@pytest.mark.parametrize("run", [
    simhash.near_duplicate_groups, pii.find_personal_data, mixing.mix, lambda d: quality.quality_verdicts(d, None),
    lambda d: winnowing.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
])
def test_empty_tables_give_empty_results(odd_docs, run):
    assert run(odd_docs.where("false")).count() == 0
