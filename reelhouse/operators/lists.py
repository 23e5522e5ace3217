"""Unpacking comma-packed multi-valued columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import split_list


def explode_list(df: DataFrame, key: str | Sequence[str], column: str, alias: str | None = None,
                 drop_blank: bool = True, distinct: bool = True, sep: str = ",") -> DataFrame:
    """One row per element of a packed list column: ``(key, alias)``, where ``key`` may be several columns.

    Elements are split at every literal ``sep`` and trimmed of Unicode space
    separators.  ``drop_blank`` removes empty elements; ``distinct`` returns
    each ``(key, element)`` pair once across all rows.  Repeats inside one row
    are removed with ``array_distinct`` before exploding, so the final
    ``distinct`` only has to merge rows that share a key.
    """
    alias = alias or column
    pieces = split_list(F.col(column), sep)
    if drop_blank:
        pieces = F.filter(pieces, lambda p: p != F.lit(""))
    if distinct:
        pieces = F.array_distinct(pieces)
    out = (
        df.where(F.col(column).isNotNull())
        .select(*([key] if isinstance(key, str) else key), F.explode(pieces).alias(alias))
    )
    return out.distinct() if distinct else out
