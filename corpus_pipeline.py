"""From raw documents to a training mixture, stage by stage.

Each stage takes all that its predecessor kept; its result is written as
Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.llm import mixing, pii, quality, simhash, winnowing
from salesloom.session import materialize, release


#: Column with the key of each row: ids may be NULL or repeated, and each row is decided on by itself.
ROW = "_row"


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a unique key for every row: its file and its place in it."""
    return docs.withColumn(ROW, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules or the model learnt from labels reject."""
    keyed = with_keys(docs)
    model = quality.train_quality(keyed, spark.read.parquet(f"{data_dir}/labels.parquet"))
    kept = quality.quality_verdicts(keyed, model, ROW).where("kept").select(ROW)
    return keyed.join(kept, ROW, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the first by id, NULL last, and of equal ids the first by key."""
    keyed = with_keys(docs)
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", ROW)
    groups = simhash.near_duplicate_groups(keyed.select(place.alias("_place"), "text"), "_place")
    first = groups.where(F.col(f"_place.{ROW}") == F.col(f"component_id.{ROW}")).select(f"_place.{ROW}")
    return keyed.join(first, ROW, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    keyed = with_keys(docs)
    found = winnowing.contamination(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), ROW)
    return keyed.join(found.where("n_hit > 0").select(ROW), ROW, "left_anti").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics have their target shares; adds ``weight``.

    Chances are drawn by id and text, so they don't depend on the rows' keys.
    """
    keyed = with_keys(docs)
    chosen = mixing.mix(keyed.withColumn("_draw", F.xxhash64("doc_id", "text")), ROW, draw_col="_draw").where("sampled")
    return keyed.join(chosen.select(ROW, "weight"), ROW).select(*docs.columns, "weight")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_private),
    ("source mixture", sample_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
        release(docs)
        docs = kept
    return docs
