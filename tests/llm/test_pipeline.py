"""The corpus pipeline on rows whose ids are NULL or repeated, and the topics of its mixture."""

import corpus_pipeline
from salesloom import session
from salesloom.llm import mixing
from tests.llm.conftest import prose


def stored(docs, path):
    """The rows written as Parquet and read again, as stages get them."""
    docs.write.parquet(str(path))
    return docs.sparkSession.read.parquet(str(path))


def test_all_stages_take_effect_and_leave_no_earlier_texts_behind(spark, tmp_path):
    item = prose(700, 40)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    good = {i: prose(i, 120) for i in range(200)}
    junk = {1000 + i: " ".join(["buy now", f"deal{i}"] * 40) for i in range(100)}
    planted = {2000: good[0], 2001: f"{good[1]} {item}", 2002: good[2] + " write to jo.doe@mail.example.com", 2003: "", 2004: None}
    texts = good | junk | planted
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in (*good, *junk) if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    before = set(session._copies)
    kept, docs = {}, spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), tmp_path / name)
        kept[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert not kept["quality rules"].keys() & {*junk, 2003, 2004} and len(kept["quality rules"].keys() & good.keys()) > 190
    assert 2000 not in kept["near duplicates"] and 0 in kept["near duplicates"]
    assert 2001 not in kept["benchmark decontamination"] and 3 in kept["benchmark decontamination"]
    assert not any("jo.doe" in t for t in kept["personal data"].values())
    assert 0 < len(kept["source mixture"]) < len(kept["personal data"])

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id: r.text for r in mixed.collect()} == kept["source mixture"]
    folders = [p.rsplit("/", 1)[1] for p in set(session._copies) - before]
    names = [name.replace(" ", "-") for name, _ in corpus_pipeline.STAGES]
    assert sum(f.rsplit("-", 1)[0] in names for f in folders) == 1


def test_rows_with_equal_or_no_ids_are_decided_on_by_themselves(spark, tmp_path):
    item = prose(900, 60)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean, other = prose(901, 80), prose(902, 80)
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(None, clean), (None, f"{other} {item}"), (5, other), (5, item)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], columns)
    kept = corpus_pipeline.drop_contaminated(spark, stored(docs, tmp_path / "a"), str(tmp_path))
    assert kept.columns == docs.columns and {(r.doc_id, r.text) for r in kept.collect()} == {(None, clean), (5, other)}

    copies = [(None, clean), (None, clean), (3, other), (3, other), (4, other), (None, other)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in copies], columns)
    kept = corpus_pipeline.keep_one_of_each_group(spark, stored(docs, tmp_path / "b"), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, clean), (3, other)]

    docs = spark.createDataFrame([(None, prose(i, 50), "en", "web", 1) for i in range(60)], columns)
    kept = corpus_pipeline.sample_mixture(spark, stored(docs, tmp_path / "c"), str(tmp_path)).collect()
    assert 10 < len(kept) < 50 and len({r.text for r in kept}) == len(kept)


def test_a_topic_of_one_long_text_among_thousands_is_found(spark):
    long = " ".join(f"quasar{i % 50}" for i in range(20_000))
    docs = spark.createDataFrame([(i, prose(i, 12)) for i in range(12_000)] + [(-1, long)], "doc_id bigint, text string")
    topics = mixing.count_tokens(docs, mixing.fit_topics(docs)).groupBy("topic").agg({"n_tokens": "sum", "doc_id": "min"}).collect()
    assert [r["sum(n_tokens)"] for r in topics if r["min(doc_id)"] == -1] == [20_000]
