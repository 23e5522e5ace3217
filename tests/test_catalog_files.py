"""Landed CSV parsing checked against Python's csv module, plus delivery verdicts."""

import csv
import io

import duckdb
import pytest

from reelhouse.functions.text import NULL_TOKENS
from reelhouse.plans import ingest
from reelhouse.plans.catalog import TITLE_COLUMNS
from reelhouse.sources import catalog_files
from tests.conftest import data_dir


def brute_force_cells(files):
    out = []
    for file_id, body in files:
        body = body.lstrip("﻿")
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header, records = rows[0], rows[1:]
        for no, rec in enumerate(records, start=1):
            width = max(len(header), len(rec))
            for i in range(width):
                name = header[i] if i < len(header) else f"_extra_{i - len(header) + 1}"
                value = rec[i] if i < len(rec) else None
                if value in NULL_TOKENS:
                    value = None
                out.append((file_id, no, name, value))
    return sorted(out, key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or ""))


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0], r[1], r[2], r[3] is None, r[3] or ""))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_scan_matches_python_csv(spark, folder):
    path = data_dir(folder)
    files = duckdb.sql(f"SELECT file_id, body FROM '{path}/catalog_files.parquet'").fetchall()
    got = ingest.csv_scan(spark, spark.read.parquet(f"{path}/catalog_files.parquet"))
    assert sorted_rows(got.collect()) == brute_force_cells(files)


def test_ragged_quoted_and_null_token_records(spark):
    # made-up CSV bodies for the test: BOM, CRLF, quoted commas and newlines,
    # doubled quotes, null tokens, a short and a long record, no final line end
    bodies = [
        (1, '﻿a,b,c\r\n1,"x, ""y""",NA\r\n2,"",\r\n\r\n3,"multi\nline",z,extra,\r\n'),
        (2, 'b,a\n"q",None\nlast,row,more'),
        (3, 'a,b\n'),
    ]
    files = spark.createDataFrame(bodies, "file_id long, body string")
    got = sorted_rows(catalog_files.long_records(catalog_files.parse_files(files)).collect())
    assert got == brute_force_cells(bodies)
    headers = {r.file_id: (list(r.header), r.n_records) for r in catalog_files.file_headers(files).collect()}
    assert headers == {1: (["a", "b", "c"], 3), 2: (["b", "a"], 2), 3: (["a", "b"], 0)}


def test_delivery_verdicts(spark):
    header = ",".join(TITLE_COLUMNS)
    good = header + "\ns1,Movie,A,,,,,2020,PG,90 min,Dramas,x\n"
    dup = header + "\ns1,Movie,A,,,,,2020,PG,90 min,Dramas,x\ns1,Movie,B,,,,,2020,PG,90 min,Dramas,x\n"
    long_row = header + "\ns2,Movie,A,,,,,2020,PG,90 min,Dramas,x,extra\n"
    drift = header.replace("cast", "Cast") + "\ns3,Movie,A,,,,,2020,PG,90 min,Dramas,x\n"
    bad_year = header + "\ns4,Movie,A,,,,,2019.5,PG,90 min,Dramas,x\n"
    rows = [(i, f"f{i}.csv", f"2021-01-0{i} 00:00:00", b) for i, b in enumerate([good, dup, long_row, drift, bad_year], 1)]
    files = spark.createDataFrame(rows, "file_id long, file_name string, landed_at string, body string") \
        .selectExpr("file_id", "file_name", "cast(landed_at as timestamp) landed_at", "body")
    verdicts = ingest.file_verdicts(files)
    got = {r.file_id: (r.accepted, r.n_records) for r in verdicts.collect()}
    assert got == {1: (True, 1), 2: (False, 2), 3: (False, 1), 4: (False, 1), 5: (False, 1)}
    drift_rows = sorted(tuple(r) for r in ingest.contract_columns(files).collect())
    assert drift_rows == [(4, "Cast", "unexpected"), (4, "cast", "missing")]


def _whole_year(text):
    import re
    import unicodedata
    from decimal import Decimal, InvalidOperation
    if text is None:
        return None
    t = text
    while t and unicodedata.category(t[0]) == "Zs":
        t = t[1:]
    while t and unicodedata.category(t[-1]) == "Zs":
        t = t[:-1]
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return int(d) if d == d.to_integral_value() else None


def brute_force_verdicts(files):
    out = {}
    for file_id, body in files:
        rows = [r for r in csv.reader(io.StringIO(body.lstrip("﻿"), newline="")) if r]
        header, records = rows[0], rows[1:]
        ok = set(header) == set(TITLE_COLUMNS) and len(header) == len(set(header))
        ids = []
        for rec in records:
            if len(rec) > len(header):
                ok = False
                continue
            vals = {h: (rec[i] if i < len(rec) and rec[i] not in NULL_TOKENS else None) for i, h in enumerate(header)}
            year = _whole_year(vals.get("release_year"))
            if any(vals.get(c) is None for c in ("show_id", "type", "title", "listed_in")) or year is None:
                ok = False
            if vals.get("type") is not None and vals["type"] not in ("Movie", "TV Show"):
                ok = False
            if year is not None and not 1900 <= year <= 2100:
                ok = False
            if vals.get("show_id") is not None:
                ids.append(vals["show_id"])
        if len(ids) != len(set(ids)):
            ok = False
        out[file_id] = (ok, len(records))
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_delivery_verdicts_match_python(spark, folder):
    path = data_dir(folder)
    files = duckdb.sql(f"SELECT file_id, body FROM '{path}/catalog_files.parquet'").fetchall()
    verdicts = ingest.file_verdicts(spark.read.parquet(f"{path}/catalog_files.parquet"))
    got = {r.file_id: (r.accepted, r.n_records) for r in verdicts.collect()}
    assert got == brute_force_verdicts(files)


def test_quotes_and_carriage_returns_within_a_field(spark):
    from pyspark.sql import functions as F

    from reelhouse.sources.catalog_files import field_values, split_records
    # Made up for the test: an inch mark, a bare carriage return, and a quoted line end.
    body = 'a,b\r\n5" pipe,x\ry\n"one\ntwo, ""three""",z'
    records = spark.createDataFrame([(body,)], "body string").select(F.explode(split_records(F.col("body"))).alias("r"))
    assert [r[0] for r in records.select(field_values(F.col("r"))).collect()] == [
        ["a", "b"], ['5" pipe', "x\ry"], ['one\ntwo, "three"', "z"]]
