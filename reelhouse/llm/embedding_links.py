"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree halves the space again and again along random directions. Vectors near a cut go
to both sides, so near pairs rarely part, and several trees make a miss rarer still. Vectors
are compared only within leaves, and large leaves block against block in separate tasks. A pair
that meets in several leaves counts in the first of them, so each comparison gives sums and local
components, never lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.operators.components import connected_components
from reelhouse.llm.storage import cut_lineage


# Rows of a leaf that one task compares with as many others.
BLOCK_ROWS = 2000
# Sampled vectors for each leaf, from which the cuts are fitted.
LEAF_SAMPLE = 8


@dataclass
class Tree:
    """Inner node i has a direction and a cut and leads to 2i+1 (at or below the cut) and 2i+2; leaves follow."""

    directions: np.ndarray
    cuts: np.ndarray
    depth: int


def grow_forest(sample: np.ndarray, trees: int, depth: int, overlap: float, seed: int) -> list[Tree]:
    """Trees whose cuts are the medians of the sample's projections.

    A cut through a dense cluster would send most vectors both ways and part nothing. Such a node has an
    infinite cut instead, which all vectors are below.
    """
    rng, forest = np.random.default_rng(seed), []
    for _ in range(trees):
        nodes = 2 ** depth - 1
        directions = rng.standard_normal((nodes, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        cuts, groups = np.zeros(nodes), {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = groups.pop(node)
            along = sample[rows] @ directions[node]
            cuts[node] = np.median(along) if len(rows) else 0.0
            if 2 * np.count_nonzero(np.abs(along - cuts[node]) <= overlap) > len(rows):
                cuts[node] = np.inf
            groups[2 * node + 1], groups[2 * node + 2] = rows[along <= cuts[node]], rows[along > cuts[node]]
        forest.append(Tree(directions, cuts, depth))
    return forest


def leaves_of(vectors: np.ndarray, forest: list[Tree], overlap: float) -> list[np.ndarray]:
    """The sorted leaf numbers of each vector; within ``overlap`` of a cut a vector goes both ways."""
    rows_of, leaves_of_rows = [], []
    for number, tree in enumerate(forest):
        at = {0: np.arange(len(vectors))}
        for node in range(len(tree.cuts)):
            rows = at.pop(node)
            gap = vectors[rows] @ tree.directions[node] - tree.cuts[node]
            at[2 * node + 1], at[2 * node + 2] = rows[gap <= overlap], rows[gap > -overlap]
        for node, rows in at.items():
            rows_of.append(rows)
            leaves_of_rows.append(np.full(len(rows), number * 2 ** (tree.depth + 1) + node))
    rows, leaves = np.concatenate(rows_of), np.concatenate(leaves_of_rows)
    order = np.lexsort((leaves, rows))
    return np.split(leaves[order], np.cumsum(np.bincount(rows, minlength=len(vectors)))[:-1])


def link_blocks(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, leaves: list[np.ndarray], leaf: int,
                left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector its links counted here, and the smallest id that these links reach.

    The rows ``left`` of a leaf are compared with the rows ``right``, which are either the same or all others.
    """
    links = np.zeros(len(ids), dtype=np.int64)
    earlier = np.unique(np.concatenate([x[x < leaf] for x in leaves]))
    met = np.zeros((len(ids), len(earlier)), dtype=np.float32)
    for i, own in enumerate(leaves):
        met[i, np.searchsorted(earlier, own[own < leaf])] = 1
    near = (vectors[left] @ vectors[right].T >= threshold) & (met[left] @ met[right].T == 0)
    within = np.array_equal(left, right)
    if within:
        np.fill_diagonal(near, False)
    links[left] += near @ copies[right]
    if not within:
        links[right] += near.T @ copies[left]
    one, other = np.nonzero(near)
    one, other = left[one], right[other]
    reached = ids.copy()
    while True:
        lower = reached.copy()
        np.minimum.at(lower, one, reached[other])
        np.minimum.at(lower, other, reached[one])
        if (lower == reached).all():
            return links, reached
        reached = lower


def link_embeddings(table: DataFrame, threshold: float = 0.95, trees: int = 5, leaf_rows: int = 400,
                    overlap: float = 0.03, sample_rows: int = 20_000, seed: int = 11) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for all rows of ``vec_id`` and ``embedding``.

    Vectors with a cosine of ``threshold`` or more are linked. Null, empty, zero and non-finite vectors link with
    nothing, and vectors link only with those of their own length; each length, of which a table has few, has its own forest. Exact copies go
    through the forest once. The cuts are fitted on ``sample_rows`` distinct vectors, more if the table needs
    more leaves than these can part; all rows are indexed. Rows that repeat an id should
    repeat its vector too, as links belong to ids.
    """
    @pandas_udf("array<double>")
    def unit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            yield pd.Series([_unit(v) for v in vectors], dtype=object)

    rows = table.select("vec_id", unit(F.col("embedding").cast("array<double>")).alias("vector"))
    rows = cut_lineage(rows.withColumn("copy", F.sha2(F.to_json("vector"), 256)))
    distinct = cut_lineage(rows.where("vector is not null").groupBy("copy").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    sizes = {r["n"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("n")).count().collect()}
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if sizes:
        found = reduce(DataFrame.union, [
            _link_distinct(distinct.where(F.size("vector") == size), total, threshold, trees, leaf_rows, overlap, sample_rows, seed)
            for size, total in sorted(sizes.items())])
        joined = rows.join(found, "copy", "left")
        alone = joined.select("vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                              F.coalesce("component_id", "vec_id").alias("component_id"))
    return alone.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _unit(vector) -> np.ndarray | None:
    if vector is None or not len(vector):
        return None
    vector = np.asarray(vector, dtype=np.float64)
    largest = np.abs(vector).max() if np.isfinite(vector).all() else 0.0
    if not largest > 0:
        return None
    vector = vector / largest  # squares of very large and very small components stay within the range of numbers
    return vector / np.sqrt(vector @ vector)


def _link_distinct(distinct: DataFrame, total: int, threshold: float, trees: int, leaf_rows: int, overlap: float,
                   sample_rows: int, seed: int) -> DataFrame:
    """Links and component of every distinct vector, by ``copy``."""
    spark = distinct.sparkSession
    depth = max(0, int(np.ceil(np.log2(max(1, total) / leaf_rows))))
    sample_rows = max(sample_rows, LEAF_SAMPLE * 2 ** depth)
    part = distinct if total <= sample_rows else distinct.sample(min(1.0, sample_rows / total), seed)

    @pandas_udf("binary")
    def packed(vectors: pd.Series) -> pd.Series:
        return vectors.map(lambda v: v.astype(np.float32).tobytes())

    sample = np.stack([np.frombuffer(r[0], dtype=np.float32) for r in part.select(packed("vector")).limit(sample_rows).collect()])
    depth = min(depth, int(np.log2(len(sample) / LEAF_SAMPLE + 1)))
    shared = spark.sparkContext.broadcast(grow_forest(sample, trees, depth, overlap, seed))

    @pandas_udf("array<long>")
    def leaves(vectors: pd.Series) -> pd.Series:
        return pd.Series(leaves_of(np.stack(vectors.to_numpy()), shared.value, overlap), dtype=object)

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        leaf, first, second = key
        left, right = (np.flatnonzero(group["block"] == block) for block in (first, second))
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        links, smallest = link_blocks(group["id"].to_numpy(), group["copies"].to_numpy(), np.stack(group["vector"]),
                                      group["leaves"].tolist(), leaf, left, right, threshold)
        return pd.DataFrame({"a": group["id"], "b": smallest, "links": links})

    indexed = cut_lineage(distinct.withColumn("leaves", leaves("vector")))
    sizes = (indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf")
             .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))
    placed = (indexed.withColumn("leaf", F.explode("leaves")).join(F.broadcast(sizes), "leaf")
              .withColumn("block", F.pmod(F.xxhash64("copy"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("leaf", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                      "block", "id", "copies", "vector", "leaves"))
    pairs = cut_lineage(placed.groupBy("leaf", "first", "second")
                        .applyInPandas(compare, "a long, b long, links long").where("links > 0"))
    linked = pairs.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(pairs.select("a", "b")).withColumnRenamed("node", "id")
    return (distinct.join(linked, "id", "left").join(components, "id", "left")
            .select("copy", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                    F.coalesce("component_id", "id").alias("component_id")))
