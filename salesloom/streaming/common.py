"""Shared plumbing for the landing streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesloom.schemas import FEED_FILE_SCHEMA


def arrivals(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of landed files from Parquet arrival files, oldest first."""
    reader = spark.readStream.schema(FEED_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's output under ``batch=<id>``, replacing a replay's output."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """All batches written so far (empty when none has been written)."""
    try:
        return spark.read.schema(schema).parquet(table_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def run_available(query_builder, checkpoint: str, trigger_available_now: bool = True):
    """Start a stream that processes what has arrived, and wait for it."""
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
