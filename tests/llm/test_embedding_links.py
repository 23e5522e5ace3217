"""Embedding links and components against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.llm import embedding_links
from reelhouse.llm.embedding_links import grow_forest, leaves_of, link_embeddings


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((150, 16))
    vectors = [(centres[i % 150] + 0.12 * rng.standard_normal(16)).tolist() for i in range(900)]
    vectors += [vectors[0]] * 40 + [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, links string")
    found = {r.vec_id: r for r in link_embeddings(rows, leaf_rows=60, trees=8, overlap=0.08).collect()}

    matrix = np.array(vectors[:940])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.95
    np.fill_diagonal(near, False)
    expected = near.sum(axis=1)
    counted = np.array([found[i].n_links for i in range(940)])
    assert (counted <= expected).all() and counted.sum() >= 0.98 * expected.sum()
    component = np.arange(940)
    while True:
        lowest = np.where(near, component, 10_000).min(axis=1)
        following = np.minimum(component, lowest)
        if (following == component).all():
            break
        component = following
    assert np.mean([found[i].component_id == component[i] for i in range(940)]) >= 0.98
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(940, 945))


def test_dense_cluster_is_compared_in_blocks(spark, monkeypatch):
    """Close but unequal vectors all link with each other, and no task holds more than two blocks of them."""
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 100)
    whole = embedding_links.link_blocks

    def bounded(ids, *rest):
        assert len(ids) < 300
        return whole(ids, *rest)

    monkeypatch.setattr(embedding_links, "link_blocks", bounded)
    rng = np.random.default_rng(4)
    cluster = rng.standard_normal(16) + 0.001 * rng.standard_normal((900, 16))
    others = rng.standard_normal((100, 16)) * np.array([-1.0] + [1.0] * 15)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate([*cluster, *others])], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(rows, leaf_rows=60).collect()}
    assert all(found[i] == (899, 0) for i in range(900))


def test_cuts_leave_a_dense_cluster_in_one_leaf_of_each_tree():
    rng = np.random.default_rng(5)
    cluster = rng.standard_normal(16) / 4 + 0.0001 * rng.standard_normal((500, 16))
    leaves = leaves_of(cluster, grow_forest(cluster, 3, 5, 0.03, 1), 0.03)
    assert {len(own) for own in leaves} == {3}


def test_lengths_and_magnitudes(spark):
    """Vectors link within their length, and very large or small components change no cosine."""
    vectors = [[1.0, 0.0, 0.0], [2.0, 0.0, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.01], [1e200, 0.0, 0.0], [1e-200, 0.0, 1e-202], [3.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(rows).collect()}
    assert found == {0: (3, 0), 1: (3, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (3, 0), 6: (3, 0), 7: (0, 7)}


def test_empty_table(spark):
    assert link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    pair = spark.createDataFrame([(900, 901), (901, 900)], "a long, b long")
    found = {r.node: r.component_id for r in connected_components(chain.union(pair)).collect()}
    assert found == {i: 0 for i in range(401)} | {900: 900, 901: 900}
