"""Telling rows that may have a match from those that surely have none, so that only the former are shuffled.

A bitmap holds a bit for the hash of every wanted key. It is broadcast and stays small however many keys there are. Rows
whose bit is not set have no match. The others usually have one, and an exact join or grouping decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 bits each.
WORDS = 1 << 19


def key_hash(*keys: Column | str) -> Column:
    """A hash by which equal keys are found in a bitmap; nulls count as equal."""
    return F.xxhash64(*keys)


def key_bitmap(hashes: DataFrame) -> DataFrame:
    """The bitmap of the hashes in the only column of ``hashes``, a row for each word with a bit set."""
    number = F.col(hashes.columns[0])
    return (hashes.select(_word(number).alias("_word"), _bit(number).alias("_bit"))
            .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))


def with_bit(rows: DataFrame, number: Column, bitmap: DataFrame, is_set: bool = True) -> DataFrame:
    """The rows whose hash ``number`` has its bit set, or those whose has not."""
    found = (_word(number) == F.col("_word")) & (F.getbit("_bits", _bit(number)) == 1)
    return rows.join(F.broadcast(bitmap), found, "left_semi" if is_set else "left_anti")


def _word(number: Column) -> Column:
    return F.pmod(F.shiftright(number, 6), F.lit(WORDS))


def _bit(number: Column) -> Column:
    return number.bitwiseAND(F.lit(63)).cast("int")


def split_by_match(rows: DataFrame, others: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may equal one of ``others`` in the columns ``on``, and those that surely equal none."""
    bitmap = key_bitmap(others.select(key_hash(*on)))
    return with_bit(rows, key_hash(*on), bitmap), with_bit(rows, key_hash(*on), bitmap, is_set=False)


def rows_matching(rows: DataFrame, others: DataFrame, on: Sequence[str], keep: bool = True) -> DataFrame:
    """The rows that equal one of ``others`` in the columns ``on``, nulls included, or those that equal none."""
    likely, apart = split_by_match(rows, others, on)
    wanted = others.select(*[F.col(c).alias(f"_other_{i}") for i, c in enumerate(on)])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_other_{i}")) for i, c in enumerate(on)])
    if keep:
        return likely.join(wanted, same, "left_semi")
    return likely.join(wanted, same, "left_anti").unionByName(apart)
