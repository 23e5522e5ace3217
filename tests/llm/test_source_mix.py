"""Mixes against targets worked out by resharing step by step."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.source_mix import mix_sources, text_quality, word_count

WEIGHTS = (5, 2, 1)


def reshared_targets(sizes: dict, share: float = 1.5, limit: float = 2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    budget, targets, open_sources = share * sum(sizes.values()), {}, set(names)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if budget * weights[s] / total >= limit * sizes[s]}
        if not over:
            return targets | {s: budget * weights[s] / total for s in open_sources}
        for s in over:
            targets[s] = limit * sizes[s]
        budget -= sum(targets[s] for s in over)
        open_sources -= over
    return targets


@pytest.fixture(scope="module")
def documents(spark):
    rows = []
    for i in range(3000):
        source = "hot" if i % 3 == 0 else None if i % 31 == 0 else f"s{i % 7}"
        rows.append((i, None if i % 97 == 0 else "" if i % 89 == 0 else "word " * (i % 50 + 1), source, "clash"))
    rows += rows[:5]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def test_targets_and_taken_words(documents):
    def mix():
        return mix_sources(documents, word_count(F.col("text")), text_quality(F.col("text"))).collect()

    rows, sizes, taken, targets = mix(), defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(rows) == documents.count()
    assert targets == pytest.approx(reshared_targets(sizes))
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sorted(map(str, rows)) == sorted(map(str, mix()))


def test_complete_epochs_come_first(documents):
    rows = mix_sources(documents, word_count(F.col("text")), F.lit(1.0)).collect()
    copies = defaultdict(set)
    for r in rows:
        copies[r.source].add(r.copies)
    assert all(max(c) - min(c) <= 1 for c in copies.values())


def test_better_documents_are_taken_more_often(spark):
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.2).alias("q"))
    mixed = mix_sources(rows, F.lit(10), F.col("q"), share=0.3)
    good, bad = (mixed.where(F.col("q") == q).agg(F.sum("copies")).first()[0] for q in (1.0, 0.2))
    assert good > 3 * bad


def test_words_and_empty_table(spark):
    texts = spark.createDataFrame([("a  b c\n\td",), ("",), (None,), (" \r\n",)], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [3, 0, 0, 0]
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty, word_count(F.col("text")), F.lit(1.0)).count() == 0
