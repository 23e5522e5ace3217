"""Plain SQL restatements (DuckDB dialect) for the change-feed jobs, over views ``title_rows`` and ``title_changes``.

The late-change query compares every pair of changes of a title; it is a
brute-force statement of the rule used to check the bucketed Spark job.
"""

from __future__ import annotations

_TITLE = 'show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description'

_DEDUP_CTE = """
deduped AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM title_changes
    ) WHERE rn = 1
)"""

_WINNERS_CTE = _DEDUP_CTE + """,
winners AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM deduped
    ) WHERE rn = 1
)"""

CHANGE_FEED_DEDUP_SQL = "WITH " + _DEDUP_CTE + "\nSELECT * FROM deduped"

_UPSERT_BODY = f"""
SELECT {_TITLE} FROM title_rows r WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.show_id = r.show_id)
UNION ALL
SELECT {_TITLE} FROM winners WHERE op = 'upsert'"""

INCREMENTAL_TITLE_UPSERT_SQL = "WITH " + _WINNERS_CTE + "\n" + _UPSERT_BODY

TITLE_VERSION_HISTORY_SQL = "WITH " + _DEDUP_CTE + """
SELECT change_id, show_id, changed_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current,
       coalesce(next_op = 'delete', false) AS ended_by_delete,
       type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description
FROM (
    SELECT *, lead(changed_at) OVER w AS next_at, lead(op) OVER w AS next_op
    FROM deduped WINDOW w AS (PARTITION BY show_id ORDER BY changed_at, change_id)
) WHERE op = 'upsert'"""

LATE_CHANGE_REPORT_SQL = "WITH " + _DEDUP_CTE + """
SELECT c.change_id, c.show_id, c.changed_at, c.extracted_at, CAST(count(*) AS BIGINT) AS n_overtaking,
       CAST(floor(max(epoch(c.extracted_at) - epoch(d.extracted_at))) AS BIGINT) AS max_delay_seconds
FROM deduped c JOIN deduped d ON c.show_id = d.show_id
WHERE (d.changed_at > c.changed_at OR (d.changed_at = c.changed_at AND d.change_id > c.change_id))
  AND d.extracted_at < c.extracted_at
GROUP BY 1, 2, 3, 4"""

MOST_CHANGED_TITLES_SQL = "WITH " + _DEDUP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_changes DESC, show_id) AS INTEGER) AS rank, * FROM (
    SELECT show_id, CAST(count(*) AS BIGINT) AS n_changes,
           CAST(count(CASE WHEN op = 'delete' THEN 1 END) AS BIGINT) AS n_deletes,
           min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
    FROM deduped GROUP BY show_id
) ORDER BY n_changes DESC, show_id LIMIT 100"""

CATALOG_SNAPSHOT_DIFF_SQL = "WITH " + _WINNERS_CTE + f""",
new_rows AS ({_UPSERT_BODY}),
o AS (SELECT show_id, md5(CAST(ROW({_TITLE}) AS VARCHAR)) AS sig, count(*) AS n FROM title_rows GROUP BY ALL),
n AS (SELECT show_id, md5(CAST(ROW({_TITLE}) AS VARCHAR)) AS sig, count(*) AS n FROM new_rows GROUP BY ALL),
j AS (
    SELECT coalesce(o.show_id, n.show_id) AS show_id, coalesce(o.n, 0) AS n_old, coalesce(n.n, 0) AS n_new
    FROM o FULL OUTER JOIN n ON o.sig = n.sig AND o.show_id IS NOT DISTINCT FROM n.show_id
)
SELECT show_id,
       CASE WHEN sum(n_old) = 0 THEN 'added' WHEN sum(n_new) = 0 THEN 'removed' ELSE 'changed' END AS status,
       CAST(sum(n_old) AS BIGINT) AS old_rows, CAST(sum(n_new) AS BIGINT) AS new_rows
FROM j GROUP BY show_id HAVING bool_or(n_old <> n_new)"""

STREAMING_CHANGE_COUNTS_BY_HOUR_SQL = "WITH " + _DEDUP_CTE + """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start,
       CAST(count(*) AS BIGINT) AS n_changes,
       CAST(count(CASE WHEN op = 'upsert' THEN 1 END) AS BIGINT) AS n_upserts,
       CAST(count(CASE WHEN op = 'delete' THEN 1 END) AS BIGINT) AS n_deletes,
       CAST(count(DISTINCT show_id) AS BIGINT) AS n_titles
FROM deduped GROUP BY 1"""


def _streaming_contract_monitor_sql() -> str:
    from reelhouse.plans.catalog_sql import _whole

    year = _whole("release_year")
    rules = [
        ("show_id", "not_null", "show_id IS NULL"), ("type", "not_null", "type IS NULL"),
        ("title", "not_null", "title IS NULL"), ("release_year", "not_null", f"({year}) IS NULL"),
        ("listed_in", "not_null", "listed_in IS NULL"),
        ("type", "isin", "type IS NOT NULL AND type NOT IN ('Movie', 'TV Show')"),
        ("release_year", "in_range", f"({year}) IS NOT NULL AND (({year}) < 1900 OR ({year}) > 2100)"),
        ("release_year", "coerce", f"release_year IS NOT NULL AND ({year}) IS NULL"),
    ]
    parts = [f"""SELECT '{c}' AS "column", '{k}' AS "check", CAST(count(*) AS BIGINT) AS n_failures
FROM upserts WHERE {cond}""" for c, k, cond in rules]
    return "WITH " + _DEDUP_CTE + ", upserts AS (SELECT * FROM deduped WHERE op = 'upsert')\n" + "\nUNION ALL\n".join(parts)


STREAMING_CONTRACT_MONITOR_SQL = _streaming_contract_monitor_sql()
