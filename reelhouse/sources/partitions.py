"""Partitioned Parquet tables that are updated in numbered steps.

What a step adds is stored once, in a partition of its own, and a repeated step finds it there. A step that
changes earlier rows overwrites the partitions it touches and no others. Spark replaces partitions one by one,
so the new rows are stored as a step first: after a stop half-way the step is finished from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import COMPRESSION

STEP = "step"


def _storage(spark: SparkSession, folder: str) -> tuple:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, none if it does not exist."""
    storage, path = _storage(spark, folder)
    return sorted(s.getPath().getName() for s in storage.listStatus(path)) if storage.exists(path) else []


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether Spark has finished writing ``folder``."""
    storage, marker = _storage(spark, f"{folder}/_SUCCESS")
    return storage.exists(marker)


def store_step(rows: DataFrame, folder: str, number: int) -> DataFrame:
    """The rows of step ``number`` as stored in ``folder``; ``rows`` are computed only if the step is not complete."""
    spark, target = rows.sparkSession, f"{folder}/{STEP}={number}"
    if not is_complete(spark, target):
        rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def last_step(spark: SparkSession, folder: str) -> int | None:
    """The greatest number of a complete step."""
    names = [n for n in child_names(spark, folder) if n.startswith(f"{STEP}=") and is_complete(spark, f"{folder}/{n}")]
    return max((int(n.split("=")[1]) for n in names), default=None)


def read_steps(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of all steps with their number in the column ``step``."""
    schema = f"{schema}, {STEP} long"
    return spark.read.schema(schema).parquet(folder) if child_names(spark, folder) else spark.createDataFrame([], schema)


def overwrite_partitions(rows: DataFrame, folder: str, column: str) -> None:
    """``rows`` become the whole content of the partitions by ``column`` that they belong to."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy(column).parquet(folder))
