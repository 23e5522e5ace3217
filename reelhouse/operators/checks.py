"""Warehouse data tests.  Each returns the offending rows; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (an empty string is not null)."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-null value held by more than one row: ``(value, n_records)``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-null value outside ``values``: ``(value, n_records)``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                         inclusive: bool = True, where: Column | None = None) -> DataFrame:
    """Rows whose non-null ``column`` lies outside the bounds, after an optional filter."""
    c = F.col(column)
    bad = F.lit(False)
    if min_value is not None:
        bad = bad | ((c < min_value) if inclusive else (c <= min_value))
    if max_value is not None:
        bad = bad | ((c > max_value) if inclusive else (c >= max_value))
    rows = df if where is None else df.where(where)
    return rows.where(c.isNotNull() & bad)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no equal key in the parent (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    )


def check_not_in_future(df: DataFrame, column: str, as_of=None) -> DataFrame:
    """Rows whose date is later than ``as_of`` (default: today).  Nulls and today pass."""
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return df.where(F.col(column).isNotNull() & (F.col(column) > limit))
