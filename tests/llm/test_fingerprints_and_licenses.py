"""Lexicon fingerprints and licence statements on texts made up for the test."""

import hashlib
import random
import textwrap

import pytest

from reelhouse.llm.lexicon_fingerprints import Lexicon, edited, fingerprint_documents, likeness
from reelhouse.llm.license_scan import TEXTS, LicenseMatcher, scan_licenses


def test_fingerprints_follow_edits_but_not_neighbours(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    texts = {i * 3: " ".join(rng.choices(vocabulary, k=rng.choice([30, 100, 400]))) for i in range(400)}
    texts |= {5: None, 7: "", 8: "x", 10: texts[9]}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, term string")
    found = {r.doc_id: r for r in fingerprint_documents(rows).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for i, following in zip(order, order[1:] + order[:1]):
        text = texts[i] or ""
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited(text, texts[following] or "").encode()).hexdigest()
    assert found[9].fingerprint == found[10].fingerprint and found[9].near_next == 1
    assert found[5].near_edited == found[7].near_edited == 1
    usual = [r for i, r in found.items() if i not in (5, 7, 8, 9)]
    assert sum(r.near_edited for r in usual) / len(usual) > 0.4
    assert sum(r.near_next for r in usual) / len(usual) < 0.05


def test_one_row_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
    assert [r.doc_id for r in fingerprint_documents(spark.createDataFrame([(1, "only one")], schema)).collect()] == [1]
    rows = fingerprint_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, "d")], schema)).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "2", "None"]


def test_likeness_bounds():
    lexicon = Lexicon.of(["aa", "bb", "cc"])
    assert lexicon.fingerprint("AA, bb! zz") == lexicon.fingerprint("bb aa")
    assert likeness(lexicon.fingerprint("aa"), lexicon.fingerprint("zz")) == 0


@pytest.mark.parametrize("sentence, expected", [
    ("This work is licensed under the GNU General Public License, version 2.", ("GPL", "2")),
    ("Released under the MIT License.", ("MIT", None)),
    ("licensed under the  APACHE License,\tVersion 2.0.", ("Apache-2.0", "2.0")),
    ("Licensed under CC BY-NC 4.0.", ("CC-BY-NC", "4.0")),
    ("Licensed under CC BY-NC-SA 4.0.", ("CC-BY-NC-SA", "4.0")),
    ("Her driving license expired in the general store.", None),
    ("A license to thrill", None),
    ("Released by Acme under the MIT License.", ("MIT", None)),
    ("This file is available under GPLv3.", ("GPL", "3")),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ("CC-BY-SA", "4.0")),
])
def test_licence_of_a_sentence(sentence, expected):
    found = LicenseMatcher().match(sentence)
    assert (found and (found[0], found[2])) == expected


def test_scan(spark):
    rows = spark.createDataFrame([(1, "Some text.\nReleased under the MIT License. More.", "x"), (2, None, "x"), (3, "", "x"),
                                  (3, "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.", "x")], "doc_id long, text string, license string")
    found = sorted((r.doc_id, r.license, r.statement) for r in scan_licenses(rows).collect())
    assert found == [(1, "MIT", "Released under the MIT License.")] + [(3, "CC-BY-NC", "Licensed under CC BY-NC 4.0.")] * 2
    assert scan_licenses(rows.limit(0)).count() == 0


@pytest.mark.parametrize("name, version", [("AGPL", "3"), ("Apache-2.0", "2.0"), ("BSD", None), ("CC0", None), ("GPL", "3"),
                                           ("ISC", None), ("LGPL", "3"), ("MIT", None), ("MPL-2.0", "2.0")])
def test_wrapped_licence_text_is_one_statement(name, version):
    matcher, text = LicenseMatcher(), textwrap.fill(TEXTS[name], 72)
    found = [(s, m[0], m[2]) for s in matcher.statements(f"Copyright 2020 Acme\n\n{text}\n\nint main() {{}}") for m in matcher.matches(s)]
    assert found == [(text, name, version)]


def test_statement_of_two_licences():
    found = LicenseMatcher().matches("You may use it under the MIT license or the Apache License 2.0.")
    assert [(name, version) for name, _, version in found] == [("MIT", None), ("Apache-2.0", "2.0")]


@pytest.mark.parametrize("sentence", [
    "This software is not licensed under the MIT License.",
    "The committee compared the MIT License with the GPL and rejected both.",
    "the Apache license plate fell off",
])
def test_a_name_without_a_grant_is_no_statement(sentence):
    assert LicenseMatcher().matches(sentence) == []


def test_changed_wording_is_reported():
    matcher, altered = LicenseMatcher(), TEXTS["MIT"].replace("free of charge", "for a fee")
    assert [name for name, *_ in matcher.matches(altered)] == ["MIT"]
    assert matcher.differences(" ".join(altered.lower().split()), "MIT") == ("free of charge > for a fee",)
    assert matcher.differences(" ".join(TEXTS["MIT"].lower().split()), "MIT") == ()
