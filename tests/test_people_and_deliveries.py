"""Related titles, partnerships, field changes, consolidation and the delete audit against plain Python over small tables."""

import csv
import io
from collections import Counter, defaultdict
from itertools import product

import duckdb
import pytest

from reelhouse.functions.text import NULL_TOKENS
from reelhouse.plans import runners
from reelhouse.plans.catalog import TITLE_COLUMNS
from tests.compare import normalise
from tests.conftest import data_dir

FIELDS = [c for c in TITLE_COLUMNS if c != "show_id"]


def table(folder, name, columns="*"):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    return con.sql(f"SELECT {columns} FROM '{data_dir(folder)}/{name}.parquet'").fetchall()


def distinct_changes(folder):
    """Per title its changes in order: time, id, op and the other title columns."""
    found = defaultdict(set)
    for show_id, *change in table(folder, "title_changes", "show_id, changed_at, change_id, op, " + ", ".join(f'"{c}"' for c in FIELDS)):
        found[show_id].add(tuple(change))
    return {show_id: sorted(of, key=lambda c: c[:2]) for show_id, of in found.items()}


def delivered(body):
    rows = [r for r in csv.reader(io.StringIO(body.lstrip("﻿"), newline="")) if r]
    for record in rows[1:]:
        values = {name: None if value in NULL_TOKENS else value for name, value in zip(rows[0], record)}
        yield tuple(values.get(c) for c in TITLE_COLUMNS)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def verdicts(spark, request):
    from reelhouse.plans.ingest import file_verdicts
    files = spark.read.parquet(f"{data_dir(request.param)}/followup_files.parquet")
    return request.param, {r["file_id"]: r["accepted"] for r in file_verdicts(files).collect()}


def test_delete_readd_audit(spark, verdicts):
    folder, accepted = verdicts
    changes, expected = distinct_changes(folder), []
    for file_id, landed_at, body in table(folder, "followup_files", "file_id, landed_at, body"):
        for show_id, n in Counter(r[0] for r in delivered(body) if r[0] is not None).items():
            before = [c for c in changes.get(show_id, []) if c[0] < landed_at]
            if before and before[-1][2] == "delete":
                expected.append((file_id, show_id, landed_at, before[-1][1], before[-1][0], n, accepted[file_id]))
    found = runners.run_delete_readd_audit(spark, data_dir(folder))
    assert normalise([tuple(r) for r in found.collect()]) == normalise(expected) and expected


def test_consolidated_catalogue(spark, verdicts):
    folder, accepted = verdicts
    versions = defaultdict(list)
    for show_id, of in distinct_changes(folder).items():
        versions[show_id] += [(c[0], 1, c[1], c[2], "change", c[3:]) for c in of]
    for file_id, landed_at, body in table(folder, "followup_files", "file_id, landed_at, body"):
        for record in delivered(body) if accepted[file_id] else ():
            versions[record[0]].append((landed_at, 0, file_id, "upsert", "delivery", record[1:]))
    columns = ", ".join(f'"{c}"' for c in TITLE_COLUMNS)
    expected = [(*r, "snapshot", None) for r in table(folder, "title_rows", columns) if r[0] not in versions]
    for show_id, of in versions.items():
        at, _, _, op, source, values = max(of, key=lambda v: v[:3])
        if op == "upsert":
            expected.append((show_id, *values, source, at))
    found = runners.run_consolidate_catalog(spark, data_dir(folder))
    assert normalise([tuple(r) for r in found.collect()]) == normalise(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_field_changes(spark, folder):
    landed = defaultdict(set)
    for show_id, *values in table(folder, "title_rows", ", ".join(f'"{c}"' for c in TITLE_COLUMNS)):
        landed[show_id].add(tuple(values))
    expected = []
    for show_id, of in distinct_changes(folder).items():
        for i, (at, number, op, *new) in enumerate(of):
            if i:
                old = of[i - 1][3:] if of[i - 1][2] == "upsert" else None
            else:
                old = next(iter(landed[show_id])) if len(landed.get(show_id, ())) == 1 else None
            if op == "upsert" and old:
                expected += [(number, show_id, at, c, a, b) for c, a, b in zip(FIELDS, old, new) if a != b]
    found = runners.run_title_field_changes(spark, data_dir(folder))
    assert normalise([tuple(r) for r in found.collect()]) == normalise(expected) and expected


def names(value):
    return {n for n in (part.strip("  ") for part in (value or "").split(",")) if n}


def test_partnerships(spark):
    path = data_dir("odd")
    staged = runners.CatalogStar(spark.read.parquet(f"{path}/regional_rows.parquet")).stg_titles
    years = defaultdict(list)
    for row in staged.collect():
        for pair in product(names(row["director"]), names(row["cast_members"])):
            years[pair].append(row["release_year"])
    expected = [(*pair, len(of), *(f([y for y in of if y is not None], default=None) for f in (min, max)))
                for pair, of in years.items() if len(of) > 1]
    found = runners.run_director_cast_partnerships(spark, path)
    assert normalise([tuple(r) for r in found.collect()]) == normalise(expected) and expected
