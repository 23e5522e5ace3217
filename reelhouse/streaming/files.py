"""Watching the landing area: validate and load each catalogue file as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.ingest import file_verdicts, last_accepted, typed_records
from reelhouse.sources.partitions import read_steps, store_step
from reelhouse.sources.sinks import publish_table
from reelhouse.streaming.changes import kept_in_memory

FILE_LOG = "file_id bigint, file_name string, landed_at timestamp, accepted boolean, n_records bigint"


def with_names(bodies: DataFrame, metadata: DataFrame) -> DataFrame:
    """``bodies`` with the metadata of their deliveries. Only ids and metadata are broadcast, and only those of ``bodies``."""
    own = metadata.join(F.broadcast(bodies.select("file_id")), "file_id", "left_semi")
    return bodies.join(F.broadcast(own), "file_id")


def _judge_batch(log: str, batch: DataFrame, batch_id: int, metadata: DataFrame, database: str, table: str) -> None:
    """Log the verdicts of a batch, then load its newest accepted delivery if none is newer."""
    with kept_in_memory(batch) as bodies:
        files = with_names(bodies, metadata)
        judged = store_step(file_verdicts(files), log, batch_id)
        newest = last_accepted(read_steps(batch.sparkSession, log, FILE_LOG))
        if newest is not None and newest == last_accepted(judged):
            publish_table(typed_records(files, newest), table, database)


def file_ingest_stream(spark: SparkSession, landing: str, metadata: DataFrame, log_path: str, checkpoint: str,
                       database: str = "raw_stream", table: str = "titles", max_files_per_trigger: int = 100) -> DataFrame:
    """Judge every landed file as it arrives; keep the raw table at the newest accepted delivery.

    ``landing`` holds one file per delivery under ``file_id=<id>/``;
    ``metadata`` gives ``file_id, file_name, landed_at`` of every delivery.
    Each delivery is validated before it can touch ``database.table``, which is
    replaced only by an accepted delivery newer (by ``landed_at``, then
    ``file_id``) than the one it holds, so arrival order and restarts do not
    change the outcome.  Returns the per-delivery log.
    """
    stream = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(landing, wholetext=True)
        .select(F.regexp_extract(F.col("_metadata.file_path"), r"file_id=(\d+)", 1).cast("bigint").alias("file_id"),
                F.col("value").alias("body"))
    )
    meta = metadata.select("file_id", "file_name", "landed_at")
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: _judge_batch(log_path, batch, batch_id, meta, database, table))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_steps(spark, log_path, FILE_LOG).select("file_id", "file_name", "accepted", "n_records")
