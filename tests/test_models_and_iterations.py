"""Learned models meet their held-out bar; iterative jobs equal a brute-force computation."""

from collections import defaultdict

from reelhouse.plans import imputation, runners
from tests.conftest import data_dir


def _components_brute_force(pairs):
    by_title = defaultdict(set)
    for show_id, director in pairs:
        if show_id is not None:  # a missing id links nothing
            by_title[show_id].add(director)
    parent = {d: d for _, d in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for directors in by_title.values():
        ds = sorted(directors)
        for d in ds[1:]:
            a, b = find(ds[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for d in parent:
        groups[find(d)].append(d)
    return sorted((d, min(g), len(g)) for g in groups.values() for d in g)


def test_director_components_match_union_find(spark):
    star = runners.star_from_folder(spark, data_dir("odd"))
    pairs = [tuple(r) for r in star.title_directors.collect()]
    got = sorted(tuple(r) for r in imputation.director_components(star).collect())
    assert got == _components_brute_force(pairs)


def _closure_brute_force(known, directors, missing):
    k = {(s, c) for s, c in known if c != ""}
    out = {}
    round_no = 0
    while True:
        round_no += 1
        best = {}
        for s, c in k:
            for d in directors.get(s, ()):
                best[d] = min(best.get(d, c), c)
        added = set()
        for s in missing:
            for d in directors.get(s, ()):
                if d in best and (s, best[d]) not in k:
                    added.add((s, best[d]))
        if not added:
            return sorted((s, c, r) for (s, c), r in out.items())
        for pair in added:
            out[pair] = round_no
        k |= added


def test_backfill_closure_matches_brute_force(spark):
    star = runners.star_from_folder(spark, data_dir("odd"))
    known = [tuple(r) for r in star.known_countries.collect() if r.show_id is not None]
    directors = defaultdict(set)
    for s, d in star.title_directors.collect():
        if s is not None:  # a missing id joins nothing
            directors[s].add(d)
    missing = {r.show_id for r in star.stg_titles.where("country is null").select("show_id").collect()}
    got = sorted(tuple(r) for r in imputation.country_backfill_closure(star).collect())
    assert got == _closure_brute_force(known, directors, missing)
