"""Connected components of links, by contracting neighbourhoods to their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component_id``, the smallest node reachable, for all nodes with a link.

    ``links`` has columns ``a`` and ``b`` in any order and number. Two steps alternate: every
    node's larger neighbours are linked to its smallest neighbour, then its smaller ones are.
    A chain shrinks by a constant factor each time, and no node ever gathers its component in
    one task. The steps go on until the links no longer change.
    """
    links = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        outer = _to_smallest(both).where("a > via").select("a", "b")
        inner = outer.where("a != b").distinct()
        own = inner.groupBy("a").agg(F.min("b").alias("smallest"))
        links = _stored(inner.join(own, "a")
                            .select(F.explode(F.array(F.struct("a", F.col("smallest").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("smallest").alias("b")))).alias("l"))
                            .select("l.*").where("a != b").distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    return members.union(links.select("b", "b").distinct())


def _to_smallest(both: DataFrame) -> DataFrame:
    """For each node ``via``, its neighbours ``a`` and the smallest of them and itself ``b``."""
    smallest = both.groupBy(F.col("a").alias("via")).agg(F.min("b").alias("low"))
    return (both.select(F.col("a").alias("via"), F.col("b").alias("a")).join(smallest, "via")
            .select("via", "a", F.least("via", "low").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _stored(table: DataFrame) -> DataFrame:
    shared_dir(table.sparkSession)
    return table.checkpoint()
