"""Change-feed jobs against their SQL restatements, plus order- and repeat-independence of upserts."""

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import changes, changes_sql, quality_sql, runners
from tests.compare import assert_same_rows, normalise
from tests.conftest import data_dir

CASES = {
    "change_feed_dedup": (runners.run_change_feed_dedup, changes_sql.CHANGE_FEED_DEDUP_SQL),
    "incremental_title_upsert": (runners.run_incremental_title_upsert, changes_sql.INCREMENTAL_TITLE_UPSERT_SQL),
    "title_version_history": (runners.run_title_version_history, changes_sql.TITLE_VERSION_HISTORY_SQL),
    "late_change_report": (runners.run_late_change_report, changes_sql.LATE_CHANGE_REPORT_SQL),
    "most_changed_titles": (runners.run_most_changed_titles, changes_sql.MOST_CHANGED_TITLES_SQL),
    "catalog_snapshot_diff": (runners.run_catalog_snapshot_diff, changes_sql.CATALOG_SNAPSHOT_DIFF_SQL),
    "streaming_change_counts_by_hour": (runners.run_streaming_change_counts_by_hour,
                                        changes_sql.STREAMING_CHANGE_COUNTS_BY_HOUR_SQL),
    "streaming_contract_monitor": (runners.run_streaming_contract_monitor, changes_sql.STREAMING_CONTRACT_MONITOR_SQL),
    "contract_columns": (runners.run_contract_columns, quality_sql.CONTRACT_COLUMNS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_change_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, path), path, sql)


def test_upsert_is_idempotent_and_order_free(spark):
    path = data_dir("sf0.01")
    rows = runners.title_rows(spark, path)
    feed = runners.title_changes(spark, path)
    once = changes.apply_changes(rows, feed)
    twice = changes.apply_changes(once, feed)
    shuffled = changes.apply_changes(rows, feed.orderBy(F.rand(7)).repartition(5))
    expected = normalise([tuple(r) for r in once.collect()])
    assert normalise([tuple(r) for r in twice.collect()]) == expected
    assert normalise([tuple(r) for r in shuffled.collect()]) == expected


def test_late_change_buckets_do_not_matter(spark):
    path = data_dir("odd")
    feed = runners.title_changes(spark, path)
    hourly = normalise([tuple(r) for r in changes.late_changes(feed, 3600).collect()])
    minutely = normalise([tuple(r) for r in changes.late_changes(feed, 60).collect()])
    daily = normalise([tuple(r) for r in changes.late_changes(feed, 86400).collect()])
    assert hourly == minutely == daily


def test_version_history_buckets_do_not_matter(spark):
    feed = runners.title_changes(spark, data_dir("odd"))
    results = [normalise([tuple(r) for r in changes.title_version_history(feed, b).collect()])
               for b in (60, 3600, 86400 * 400)]
    assert results[0] == results[1] == results[2]
