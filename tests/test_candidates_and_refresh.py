"""Duplicate-title candidates against a plain Python computation; refresh with nothing acceptable."""

import unicodedata
from collections import defaultdict

from reelhouse.plans import analyses, runners, warehouse
from reelhouse.plans.catalog import TITLE_COLUMNS
from tests.conftest import data_dir


def _key(title):
    folded = unicodedata.normalize("NFKC", title).casefold()
    return " ".join("".join(ch if ch.isalnum() else " " for ch in folded).split())


def test_duplicate_title_candidates_match_python(spark):
    star = runners.star_from_folder(spark, data_dir("odd"))
    groups = defaultdict(list)
    for r in star.stg_titles.select("show_id", "type", "title").collect():
        if r.title is None:
            continue
        k = _key(r.title)
        if k:
            groups[(k, r.type)].append(r)
    expected = sorted(
        (k, t, len(rs), sorted(x.show_id for x in rs if x.show_id is not None), sorted({x.title for x in rs}))
        for (k, t), rs in groups.items() if len(rs) >= 2)
    got = sorted((r.match_key, r.type, r.n_titles, list(r.show_ids), list(r.titles))
                 for r in analyses.duplicate_title_candidates(star.stg_titles).collect())
    assert got == expected


def test_refresh_with_no_acceptable_file_replaces_nothing(spark):
    # made-up deliveries for the test: every file breaks the contract
    header = ",".join(TITLE_COLUMNS)
    bodies = [header + "\ns1,Film,A,,,,,2020,PG,90 min,Dramas,x\n",
              header.replace("title", "name") + "\ns2,Movie,B,,,,,2020,PG,90 min,Dramas,x\n"]
    rows = [(i, f"f{i}.csv", f"2021-01-0{i} 00:00:00", b) for i, b in enumerate(bodies, 1)]
    files = spark.createDataFrame(rows, "file_id long, file_name string, landed_at string, body string") \
        .selectExpr("file_id", "file_name", "cast(landed_at as timestamp) landed_at", "body")
    out = warehouse.refresh_catalog(spark, files, "refresh_none_test")
    assert out.count() == 0
    assert not spark.catalog.tableExists("refresh_none_test.raw_titles")
