"""Intermediate results on storage that all executors share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import run_folder, shared_dir


def cut_lineage(table: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder and go on from there, so that a lost executor costs no recomputation."""
    shared_dir(table.sparkSession)
    stored = table.checkpoint()
    _free_shuffles(table.sparkSession)
    return stored


def write_rows(table: DataFrame) -> DataFrame:
    """The rows written as a Parquet table in the shared folder and read back: smaller, and later steps may read it in part."""
    spark, folder = table.sparkSession, run_folder(table.sparkSession, "corpus_steps")
    table.write.parquet(folder)
    _free_shuffles(spark)
    return spark.read.parquet(folder)


def _free_shuffles(spark: SparkSession) -> None:
    """Spark deletes shuffle files once the driver's garbage collection finds that no plan needs them.

    That is rare on a quiet driver. Collecting after each stored step frees the executors' disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
