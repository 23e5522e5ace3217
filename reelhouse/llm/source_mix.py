"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. What the budget holds of complete passes over the source
(epochs) is taken first. The rest goes to documents in the order of their sampling keys: with
u uniform in (0, 1) and w a document's quality, the smallest values of ``1 - u ** (1 / w)``
are a weighted sample (Efraimidis and Spirakis). A running sum of sizes in that order finds
the last key that still fits.

The running sum is taken over ranges of keys first and over single documents only in the
one range where the budget ends, so no task sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import cut_lineage

# Threshold tables up to this many sources are sent to every task; larger ones are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Stretches of text without ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.1 to 1 that falls with the share of symbols foreign to prose."""
    length = F.greatest(F.length(text), F.lit(1))
    foreign = length - F.length(F.translate(text, "#$%&*|{}<>=_~^\\", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4 * foreign / length), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size`` and ``target``.

    Sources in code-point order, null last, have the weights in turn and share ``share`` times
    all words by them. A target stops at ``max_epochs`` times its source's size, and the
    sources below their limits share the excess by weight. This holds one row per source in one task.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("budget"))
    # In the order of limit per weight, sources are cut off until the fair share of the next stays below its limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier_limits = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_from_here = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    limited = (F.col("budget") - earlier_limits) * F.col("weight") >= F.col("limit") * weights_from_here
    left = F.col("budget") - F.sum(F.when(F.col("limited"), F.col("limit")).otherwise(0.0)).over(everything)
    left_weight = F.sum(F.when(F.col("limited"), 0.0).otherwise(F.col("weight"))).over(everything)
    return sources.withColumn("limited", limited).select(
        "source", "source_size",
        F.when(F.col("limited"), F.col("limit")).otherwise(left * F.col("weight") / left_weight).alias("target"))


def mix_sources(documents: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    Reads columns ``doc_id`` and ``source``; a null source is a source of its own. The same rows
    and seed give the same mix. Repeated rows have the same key and are taken together. Input
    columns with the names of the results are replaced. An empty table gives an empty table.
    """
    names = [c for c in documents.columns if c not in ("size", "source_size", "target", "copies")]
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = (documents.select(*names, size.cast("long").alias("size"), quality.cast("double").alias("mix_weight"))
             .withColumn("mix_key", 1 - F.pow(uniform, 1 / F.col("mix_weight"))))
    keys = cut_lineage(drawn.select("source", "size", "mix_key"))
    ranges = max(1, math.isqrt(keys.count()))  # as many ranges as documents in a range
    keys = keys.withColumn("range", F.floor(F.col("mix_key") * ranges))

    range_sizes = cut_lineage(keys.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(range_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    targets = cut_lineage(targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                          .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last_range = (_join_sources(range_sizes.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0))),
                                targets.select("source", "rest"))
                  .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
                  .select("source", F.col("range").alias("last_range"), "before", "rest"))
    within = Window.partitionBy("source").orderBy("mix_key")  # rows of equal keys count together
    last_key = (_join_sources(keys, last_range).where(F.col("range") == F.col("last_range"))
                .withColumn("reached", F.col("before") + F.sum("size").over(within))
                .where(F.col("reached") - F.col("size") / 2 <= F.col("rest"))
                .groupBy("source").agg(F.max("mix_key").alias("last_key")))
    ends = _join_sources(_join_sources(targets, last_range.select("source", "last_range"), "left"), last_key, "left")

    count = targets.count()
    ends = cut_lineage(ends.select("source", "source_size", "target", "epochs", "rest", "last_range", "last_key"))
    chosen = (F.col("rest") > 0) & ((F.floor(F.col("mix_key") * ranges) < F.coalesce("last_range", F.lit(0)))
                                    | (F.col("mix_key") <= F.coalesce("last_key", F.lit(-1.0))))
    return (_join_sources(drawn, F.broadcast(ends) if count <= BROADCAST_SOURCES else ends)
            .select(*names, "size", "source_size", "target", (F.col("epochs") + chosen.cast("long")).alias("copies")))


def _join_sources(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, null matching null."""
    right = right.withColumnRenamed("source", "joined_source")
    return left.join(right, left["source"].eqNullSafe(right["joined_source"]), how).drop("joined_source")
