"""Session helpers: the shared work folder and a ready-made session.

Everything the library writes (warehouse tables, exported feeds, stream
checkpoints) lives under one shared folder. On a cluster that folder is the
one named by ``spark.checkpoint.dir``; the library only invents a local
temporary folder when that setting is absent *and* Spark runs in local mode
(tests, notebooks).
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for lineage cuts and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    master is local, a fresh temporary folder is created and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder is invisible to other executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running salesloom jobs"
        )
    local = tempfile.mkdtemp(prefix="salesloom-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/salesloom/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used by Python I/O."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def build_session(app_name: str = "salesloom", master: str | None = None) -> SparkSession:
    """A session with the settings the library's plans assume.

    * UTC session time zone, so dates derived from instants are stable;
    * adaptive execution with partition coalescing and skew-join splitting,
      so shuffle sizes follow the data and hot keys get split at run time;
    * the web UI off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    cpus = os.environ.get("SALESLOOM_SHUFFLE_PARTITIONS")
    if cpus:
        builder = builder.config("spark.sql.shuffle.partitions", cpus)
    return builder.getOrCreate()


#: Folders written by ``materialize`` in this process and not yet removed.
_copies: dict[str, SparkSession] = {}


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan only
    once (a checkpoint recomputes it to write the copy) and the copy is
    columnar, so later reads prune columns and push filters. The copy stays
    until ``release`` is called on the result or the process ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    copy._materialized_at = path
    _copies[path] = spark
    return copy


def _remove(path: str) -> None:
    spark = _copies.pop(path, None)
    if spark is not None:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def release(copy: DataFrame) -> None:
    """Remove a copy that ``materialize`` made in this process; nothing else is ever removed."""
    _remove(getattr(copy, "_materialized_at", ""))


@atexit.register
def _release_all() -> None:
    for path in list(_copies):
        try:
            _remove(path)
        except Exception:  # the session has already ended; its storage keeps the copy
            return
