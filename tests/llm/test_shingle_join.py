"""Shingle components against comparing all pairs, and signatures against their promise."""

import random

import numpy as np
import pytest

from reelhouse.llm import shingle_join
from reelhouse.llm.shingle_join import link_documents
from reelhouse.llm.shingle_sets import SetIndex, WordHashes, jaccard_links, shingle_set, signatures


def expected_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in texts}
    changed = True
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(component[a], component[b])
            changed |= component[a] != low or component[b] != low
            component[a] = component[b] = low
    return {i: (len(sets[i]), component[i]) for i in texts}


def made_up_texts() -> dict[int, str | None]:
    """Made up for the test: edited copies in groups, a passage in many texts, and odd rows."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage = rng.choices(vocabulary, k=30)
    texts: list[str | None] = [None, "", " \t", "one", "ONE", "one two three", "One two\nthree", "é É x y z", "É É x y z"]
    for group in range(45):
        base = rng.choices(vocabulary, k=rng.choice([5, 8, 20, 40, 90, 200, 400]))
        if group % 3 == 0:
            base[3:3] = passage
        for _ in range(rng.choice([1, 2, 5, 12])):
            words = list(base)
            for _ in range(rng.randint(0, max(1, len(words) // 18))):
                at = rng.randrange(len(words))
                words[at:at + rng.randint(0, 1)] = [rng.choice(vocabulary)]
            texts.append(" ".join(words))
    texts += texts[20:25]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return dict(zip(order, texts))


@pytest.mark.parametrize("wide, block", [(30, 2000), (2, 3)])
def test_components_equal_all_pairs(spark, monkeypatch, wide, block):
    monkeypatch.setattr(shingle_join, "WIDE_KEY", wide)
    monkeypatch.setattr(shingle_join, "BLOCK_CLASSES", block)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, id string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(rows).collect()}
    assert found == expected_components(texts)


def test_large_family_of_unlike_classes_meets_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_CLASSES", 50)
    marked = spark.createDataFrame([(1, i, i % 4 > 0) for i in range(800)] + [(2, i, i == 0) for i in range(9)] + [(3, 1, False)],
                                   "family long, id long, unlike boolean")
    groups, met = {}, set()
    for row in shingle_join._block_pairs(marked).collect():
        groups.setdefault((row.family, row.group), []).append(row)
    for (family, _), rows in groups.items():
        assert len(rows) < 4 * 50
        met |= {(family, *sorted((q.id, m.id))) for q in rows if q.query for m in rows if m.member}
    assert {(1, a, b) for a in range(800) for b in range(a, 800) if a % 4 or b % 4} - met == set()
    assert {(2, 0, b) for b in range(9)} <= met and not any(family == 3 for family, _ in groups)


def test_index_finds_the_same_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 60), dtype=np.uint64)) for _ in range(80)]
    index = SetIndex(sets)
    assert all((index.links(s, 75) == jaccard_links(s, sets, 75)).all() for s in sets)


def test_similar_sets_share_more_keys_than_the_reserve():
    rng = np.random.default_rng(7)
    for _ in range(6000):
        size = int(rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 15, 16, 31, 33, 63, 64, 65, 100, 127, 128, 250, 511, 600, 1500]))
        base = rng.integers(1, 1 << 63, size, dtype=np.uint64)
        kept = base[:size - rng.integers(0, size // 5 + 1)]
        other = np.unique(np.concatenate([kept, rng.integers(1, 1 << 63, rng.integers(0, size // 4 + 1), dtype=np.uint64)]))
        base = np.unique(base)
        if jaccard_links(base, [other], 75)[0]:
            (one, spare), (two, spare_two) = signatures(base, 0.75), signatures(other, 0.75)
            assert len(np.intersect1d(one, two)) > max(spare, spare_two)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert link_documents(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (1, "c")], "doc_id long, text string")
    assert sorted(map(tuple, link_documents(rows).collect()), key=str) == [(1, 1, 1), (2, 1, 2), (2, 1, 2), (None, 1, 2)]


def test_shingles():
    words = WordHashes()
    assert len(shingle_set("a b c d e a b c d e", words)) == 5
    assert shingle_set("A b", words).tolist() == shingle_set("a  B", words).tolist()
    assert len(shingle_set(None, words)) == 0


def test_few_texts_beyond_the_wanted_ones_are_looked_up(spark):
    wanted = spark.range(0, 300_000, 100)
    passed = {r.id for r in spark.range(300_000).where(shingle_join.may_be_in(wanted)("id")).collect()}
    assert passed >= set(range(0, 300_000, 100)) and len(passed) < 3200
