"""Reading a landing folder of delivered files, at once or as they arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_FILES = "*.{csv,xml}"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark looks up files by a few tasks per core that share them, not by a task for each file."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def _path_length(spark: SparkSession, folder: str) -> int:
    """Characters of the folder's absolute path and the slash after it, without scheme and host."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    whole = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path)
    return len(whole.toUri().getPath().rstrip("/")) + 1


def relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    """A file's absolute ``path``, with or without scheme and host, as seen from ``folder``."""
    path = F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")
    return path.substr(F.lit(_path_length(spark, folder) + 1), F.length(path))


def _as_feed_files(read: DataFrame, folder: str) -> DataFrame:
    return read.select(
        relative_path(read.sparkSession, folder, F.col("path")).alias("file_path"),
        F.col("modificationTime").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def read_landing_folder(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Every file under ``folder`` (recursively) as ``file_path``, ``received_at``, ``content``.

    ``file_path`` is relative to ``folder``, ``received_at`` the file's
    modification time and ``content`` its text in UTF-8, with bytes that are no
    UTF-8 replaced. Each file becomes one row, so later per-file checks run in
    the task that read it. Spark passes over zero-byte files, and over names
    that start with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return _as_feed_files(reader.load(folder), folder)


def landing_folder_names(spark: SparkSession, folder: str) -> DataFrame:
    """The ``file_path`` of every file under ``folder``, zero-byte files included; no file is opened."""
    skip = _path_length(spark, folder)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).inputFiles()
    return spark.createDataFrame([(unquote(urlsplit(name).path)[skip:],) for name in listed], "file_path string")


def empty_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``file_path`` of every CSV and XML file under ``folder`` without a byte."""
    feeds = landing_folder_names(spark, folder).where(F.col("file_path").rlike(r"\.(csv|xml)$"))
    return feeds.join(read_landing_folder(spark, folder, FEED_FILES).select("file_path"), "file_path", "left_anti")


def stream_landing_folder(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the CSV and XML files that appear under ``folder``, oldest first, as ``read_landing_folder`` gives them.

    Files are taken however late they arrive.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", FEED_FILES).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_feed_files(reader.load(folder), folder)
