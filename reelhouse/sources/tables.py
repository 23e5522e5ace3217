"""Reading landed Parquet tables by name, and keeping intermediate results as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import run_folder

# Stored text and hashed keys take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store_rows(rows: DataFrame) -> DataFrame:
    """The rows computed once, written to the shared folder and read back.

    Unlike a checkpoint they are compressed, and a later step reads only the columns it needs.
    """
    folder = run_folder(rows.sparkSession, "steps")
    rows.write.option("compression", COMPRESSION).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table of the session catalog, such as ``raw.titles``, by name."""
    return spark.table(name)
