"""Keeping one row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.matches import key_bitmap, key_hash, with_bit

# Separator and null marker used to write a row as one text for its tie-break digest.
ROW_SEPARATOR = "\u0001"
ROW_NULL = "\u0002"


def row_digest(columns: Sequence[str]) -> Column:
    """MD5 of a row's values written as text: a compact, deterministic tie-break key."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(ROW_NULL)) for c in columns]
    return F.md5(F.concat_ws(ROW_SEPARATOR, *parts))


def keep_first_per_group(df: DataFrame, keys: Sequence[Column], order_by: str) -> DataFrame:
    """One row per group of ``keys``: the row whose ``order_by`` value is smallest.

    Strings compare in code-point order (``s10`` before ``s9``) and a null
    ``order_by`` loses to any value.  Rows tied on the smallest value are
    broken by the digest of the whole row, so the result is deterministic and
    exact repeats collapse into one row.

    Rows that are alone in their group stay where they are: hashes of the keys
    are counted first, and only rows whose hash occurs repeatedly are shuffled.
    These are ranked with ``row_number() == 1``.  Spark then keeps only the
    first row of each group inside every map task before the shuffle (a partial
    group limit), so a group holding a large share of all rows never lands
    whole in one task.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]
    keyed = df.select("*", *[k.alias(n) for k, n in zip(keys, key_names)])
    number = key_hash(*key_names)
    repeated = keyed.select(number.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bitmap = key_bitmap(repeated.select("_hash"))
    w = Window.partitionBy(*key_names).orderBy(F.col(order_by).asc_nulls_last(), F.col("_digest"))
    first = (
        with_bit(keyed, number, bitmap).withColumn("_digest", row_digest(df.columns))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
    )
    return first.select(*df.columns).unionByName(with_bit(keyed, number, bitmap, is_set=False).select(*df.columns))
