"""Ready-made jobs over a folder of Parquet tables: ``documents``, ``pages``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import hard_negatives, host_trust, language, merkle, mixing, pii, quality, repeats, simhash, style_tree, suffix_tree, warc, winnowing


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id's digits, modulo ``divisor``: splits rows into fixed folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return style_tree.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with a model learnt from the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return quality.quality_verdicts(docs, quality.train_quality(docs, _table(spark, data_dir, "labels")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the four plain kinds."""
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    plain = ["email", "ip", "card", "phone"]
    kinds = F.col("spans.kind")
    counts = [F.size(F.array_remove(kinds, k)) for k in plain]
    counts = [(F.size(kinds) - n).cast("bigint").alias(f"n_{k}") for k, n in zip(plain, counts)]
    base = F.filter("spans", lambda s: s["kind"].isin(plain))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark items, and which items."""
    found = winnowing.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in seekable bundles and list the records read back from them."""
    read = warc.archive_and_read(_table(spark, data_dir, "pages"))
    return read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the documents."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", id_remainder("doc_id", 3) == 1)
    model = language.learn_languages(docs.where(~F.col("held_out")))
    labelled = language.label_languages(docs, model)
    return labelled.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling chance of every document for shares tempered by source, language and topic."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them teaches the model nothing."""
    docs = _table(spark, data_dir, "documents").withColumn("_train", id_remainder("doc_id", 7) != 2)
    scored = suffix_tree.score_texts(docs, "_train")
    return scored.select("doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats text found elsewhere, and a digest of what remains."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


#: Urls to keep and to drop whatever their host links to: a host with all its subdomains, and the start of a path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, by rules on its url and by what its host links to."""
    return host_trust.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document that it belongs to the dataset; a seventh are altered first and must fail."""
    docs = _table(spark, data_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.when(id_remainder("doc_id", 7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    seen = merkle.leaf_hash(*[altered if c == "n_chars" else F.col(c) for c in columns])
    proved = merkle.manifest(docs.withColumn("_seen", seen), columns, carried=("_seen",))
    folded = merkle.fold(F.col("_seen"), F.col("proof"))
    proof = F.sha2(merkle.siblings(F.col("proof")).cast("binary"), 256)
    found = proved.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels are moved on by one first."""
    vectors = _table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)
