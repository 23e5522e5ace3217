"""Column profile of landed rows, to watch the feed's quality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import unicode_trim


def column_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, nulls, blanks, distinct values, length range and padded values.

    The table is unpivoted to ``(column, value)`` pairs and grouped by pair
    first (combined map-side), so every statistic, exact distinct counts
    included, comes from one shuffle of distinct values instead of one
    distinct aggregate per column.
    """
    columns = columns or df.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    distinct_values = (
        df.select(F.explode(pairs).alias("p")).select("p.column", "p.value")
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    )
    value = F.col("value")
    trimmed = unicode_trim(value)
    stats = distinct_values.groupBy("column").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(value.isNotNull() & (trimmed == ""), F.col("n"))), F.lit(0)).cast("bigint").alias("n_blank"),
        F.count(value).cast("bigint").alias("n_distinct"),
        F.min(F.char_length(value)).cast("int").alias("min_length"),
        F.max(F.char_length(value)).cast("int").alias("max_length"),
        F.coalesce(F.sum(F.when(value.isNotNull() & (trimmed != value), F.col("n"))), F.lit(0)).cast("bigint").alias("n_padded"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return stats.orderBy(order)
