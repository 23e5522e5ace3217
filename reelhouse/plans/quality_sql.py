"""Plain SQL restatements (DuckDB dialect) of the contract rules, data checks and profiles.

Queries run over a view ``title_rows``; those over the warehouse reuse the
star relations defined in :mod:`reelhouse.plans.catalog_sql`.
"""

from __future__ import annotations

from reelhouse.plans.catalog import TITLE_COLUMNS
from reelhouse.plans.catalog_sql import _date, _q, _rounded, _trim, _whole

_YEAR = _whole("release_year")
_DUR = "coalesce(duration, rating)"


def _union(parts):
    return "\nUNION ALL\n".join(parts)


PARSE_DATE_ADDED_SQL = f"SELECT show_id, date_added AS date_added_text, {_date('date_added')} AS date_added FROM title_rows"
REPAIR_DURATION_SQL = f"SELECT show_id, duration, rating, {_DUR} AS duration_raw FROM title_rows"
DURATION_MINUTES_SQL = f"""
SELECT show_id, {_DUR} AS duration_raw,
       CASE WHEN {_DUR} LIKE '%min%' THEN {_rounded("replace(" + _DUR + ", ' min', '')")} END AS duration_minutes
FROM title_rows"""
NUM_SEASONS_SQL = f"""
SELECT show_id, {_DUR} AS duration_raw,
       CASE WHEN {_DUR} LIKE '%Season%' THEN {_rounded("split_part(" + _DUR + ", ' ', 1)")} END AS num_seasons
FROM title_rows"""

_REQUIRED = {"show_id": "show_id IS NULL", "type": "type IS NULL", "title": "title IS NULL",
             "release_year": f"({_YEAR}) IS NULL", "listed_in": "listed_in IS NULL"}

CONTRACT_NOT_NULL_SQL = _union([
    f"""SELECT show_id AS row_key, '{c}' AS "column", 'not_null' AS "check", CAST(NULL AS VARCHAR) AS value
FROM title_rows WHERE {cond}""" for c, cond in _REQUIRED.items()])

_DUP_IDS = "SELECT show_id FROM title_rows WHERE show_id IS NOT NULL GROUP BY show_id HAVING count(*) > 1"

CONTRACT_UNIQUE_SQL = f"""
SELECT show_id AS row_key, 'show_id' AS "column", 'unique' AS "check", show_id AS value
FROM title_rows WHERE show_id IN ({_DUP_IDS})"""

_BAD_TYPE = "type IS NOT NULL AND type NOT IN ('Movie', 'TV Show')"
_BAD_RANGE = f"({_YEAR}) IS NOT NULL AND (({_YEAR}) < 1900 OR ({_YEAR}) > 2100)"
_BAD_COERCE = f"release_year IS NOT NULL AND ({_YEAR}) IS NULL"

CONTRACT_DOMAIN_SQL = f"""
SELECT show_id AS row_key, 'type' AS "column", 'isin' AS "check", type AS value FROM title_rows WHERE {_BAD_TYPE}"""

CONTRACT_RANGE_SQL = f"""
SELECT show_id AS row_key, 'release_year' AS "column", 'in_range' AS "check", CAST({_YEAR} AS VARCHAR) AS value
FROM title_rows WHERE {_BAD_RANGE}"""

CONTRACT_REPORT_SQL = _union(
    [f"""SELECT '{c}' AS "column", 'not_null' AS "check", CAST(count(*) AS BIGINT) AS n_failures FROM title_rows WHERE {cond}"""
     for c, cond in _REQUIRED.items()]
    + [f"""SELECT 'show_id', 'unique', CAST(count(*) AS BIGINT) FROM title_rows WHERE show_id IN ({_DUP_IDS})""",
       f"""SELECT 'type', 'isin', CAST(count(*) AS BIGINT) FROM title_rows WHERE {_BAD_TYPE}""",
       f"""SELECT 'release_year', 'in_range', CAST(count(*) AS BIGINT) FROM title_rows WHERE {_BAD_RANGE}""",
       f"""SELECT 'release_year', 'coerce', CAST(count(*) AS BIGINT) FROM title_rows WHERE {_BAD_COERCE}"""])


def _profile(c: str) -> str:
    q = f'"{c}"'
    return f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count({q}) AS BIGINT) AS n_null,
       CAST(count(CASE WHEN {_trim(q)} = '' THEN 1 END) AS BIGINT) AS n_blank,
       CAST(count(DISTINCT {q}) AS BIGINT) AS n_distinct,
       CAST(min(length({q})) AS INTEGER) AS min_length, CAST(max(length({q})) AS INTEGER) AS max_length,
       CAST(count(CASE WHEN {_trim(q)} <> {q} THEN 1 END) AS BIGINT) AS n_padded
FROM title_rows"""


RAW_COLUMN_PROFILE_SQL = _union([_profile(c) for c in TITLE_COLUMNS])

# The checks of relations without countries.
_NOT_NULL = [
    ("raw_titles", "show_id"), ("stg_titles", "show_id"), ("stg_titles", "type"), ("stg_titles", "title"),
    ("dim_title", "title_key"), ("dim_title", "show_id"), ("dim_genre", "genre_key"), ("dim_genre", "genre"),
    ("dim_director", "director_key"), ("dim_director", "director"),
    ("bridge_title_genre", "title_key"), ("bridge_title_genre", "genre_key"),
    ("bridge_title_director", "title_key"), ("bridge_title_director", "director_key"),
]
_UNIQUE = [
    ("stg_titles", "show_id"), ("dim_title", "title_key"), ("dim_title", "show_id"), ("dim_genre", "genre_key"),
    ("dim_genre", "genre"), ("dim_director", "director_key"), ("dim_director", "director"),
]
_RELATIONSHIPS = [
    ("bridge_title_genre", "title_key", "dim_title"), ("bridge_title_genre", "genre_key", "dim_genre"),
    ("bridge_title_director", "title_key", "dim_title"), ("bridge_title_director", "director_key", "dim_director"),
]


def _rel(r: str) -> str:
    return "title_rows" if r == "raw_titles" else r


def _nn(r, c):
    return f"""SELECT '{r}' AS relation, '{c}' AS "column", CAST(count(*) - count({c}) AS BIGINT) AS n_failures FROM {_rel(r)}"""


def _uq(r, c):
    return f"""SELECT '{r}' AS relation, '{c}' AS "column", CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_records
FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""


def _av(r):
    return f"""SELECT '{r}' AS relation, 'type' AS "column", type AS value, CAST(count(*) AS BIGINT) AS n_records
FROM {r} WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show') GROUP BY type"""


def _rl(r, c, p):
    return f"""SELECT '{r}' AS relation, '{c}' AS "column", {c} AS value FROM {r} b
WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} d WHERE d.{c} = b.{c})"""


CHECK_NOT_NULL_SQL = _q(_union([_nn(r, c) for r, c in _NOT_NULL]))
CHECK_UNIQUE_SQL = _q(_union([_uq(r, c) for r, c in _UNIQUE]))
CHECK_ACCEPTED_VALUES_SQL = _q(_union([_av("stg_titles"), _av("dim_title")]))
CHECK_RELATIONSHIPS_SQL = _q(_union([_rl(r, c, p) for r, c, p in _RELATIONSHIPS]))
CHECK_BRIDGE_PAIRS_UNIQUE_SQL = _q(_union([
    f"""SELECT '{b}' AS relation, title_key, {k} AS value_key, CAST(count(*) AS BIGINT) AS n_records
FROM {b} GROUP BY title_key, {k} HAVING count(*) > 1"""
    for b, k in [("bridge_title_genre", "genre_key"), ("bridge_title_director", "director_key")]]))

QUALITY_REPORT_SQL = _q(_union(
    [f"""SELECT '{r}' AS relation, '{c}' AS "column", 'not_null' AS "check", CAST(count(*) - count({c}) AS BIGINT) AS n_failures FROM {_rel(r)}"""
     for r, c in _NOT_NULL]
    + [f"""SELECT '{r}', '{c}', 'unique', CAST(count(*) AS BIGINT) FROM (SELECT {c} FROM {r} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"""
       for r, c in _UNIQUE]
    + [f"""SELECT '{r}', 'type', 'accepted_values', CAST(count(DISTINCT type) AS BIGINT) FROM {r} WHERE type IS NOT NULL AND type NOT IN ('Movie', 'TV Show')"""
       for r in ("stg_titles", "dim_title")]
    + ["""SELECT 'dim_title', 'duration_minutes', 'accepted_range', CAST(count(*) AS BIGINT) FROM dim_title WHERE duration_minutes < 1"""]
    + [f"""SELECT '{r}', '{c}', 'relationships', CAST(count(*) AS BIGINT) FROM {r} b WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} d WHERE d.{c} = b.{c})"""
       for r, c, p in _RELATIONSHIPS]
    + ["""SELECT 'stg_titles', 'date_added', 'not_in_future', CAST(count(*) AS BIGINT) FROM stg_titles WHERE date_added > current_date"""]))

CONTRACT_COLUMNS_SQL = """
WITH headers AS (
    SELECT file_id, string_split(regexp_extract(body, '^\uFEFF?([^\r\n]*)', 1), ',') AS header FROM catalog_files
),
expected AS (SELECT unnest(['""" + "', '".join(TITLE_COLUMNS) + """']) AS name)
SELECT DISTINCT file_id, name AS "column", 'unexpected' AS problem
FROM (SELECT file_id, unnest(header) AS name FROM headers)
WHERE name NOT IN (SELECT name FROM expected)
UNION ALL
SELECT h.file_id, e.name, 'missing' FROM headers h, expected e WHERE NOT list_contains(h.header, e.name)"""
