"""Session helpers: sensible defaults for catalogue jobs and a shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every catalogue job benefits from.  Adaptive execution re-plans joins
# from runtime sizes (broadcasting a side only once its measured size is below
# the threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Changes with the form of what streams store, so that a new form starts anew.
STREAM_LAYOUT = "2"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "reelhouse", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for catalogue jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, most_bytes: int = 16 << 20) -> None:
    """Hand rows to Python functions in batches of about 16 MB at most, unless the session has a limit of its own.

    Each running task holds its batch several times, in the executor and in its Python worker, and workers keep much of
    the memory that they once took. Spark's own limits of 10,000 rows and 64 MB are too high for long texts.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(most_bytes))


def shared_dir(spark: SparkSession) -> str:
    """Folder on shared storage for checkpoints, landed files and stream progress.

    The cluster names it in ``spark.checkpoint.dir``.  When that is unset the
    session's warehouse folder is used instead, since tables already live there,
    and it is registered as the checkpoint folder so ``checkpoint()`` works.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_reelhouse_work"
        spark.sparkContext.setCheckpointDir(configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stream_folder(spark: SparkSession, purpose: str, *sources: str) -> str:
    """The folder where a stream over ``sources`` keeps its progress and results, the same on every run.

    Folders are followed as they grow. A source that is a single file and was replaced is a new feed and starts a new folder.
    """
    identity = [STREAM_LAYOUT]
    for source in sources:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
        status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
        identity.append(status.getPath().toString())
        if status.isFile():
            identity += [str(status.getLen()), str(status.getModificationTime())]
    return f"{shared_dir(spark)}/{purpose}/{hashlib.sha256('|'.join(identity).encode()).hexdigest()[:32]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with os functions."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
