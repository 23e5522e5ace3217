"""Streaming jobs over several micro-batches, with a stop and restart, equal their batch versions."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelhouse.plans import analyses, changes, runners, stored_titles
from reelhouse.plans.catalog import dim_title, stage_titles
from reelhouse.streaming import changes as streaming
from tests.compare import normalise
from tests.conftest import data_dir


def _feed_in_parts(folder, parts=4):
    """Split the landed change feed, in row order and with redelivered rows, into several files."""
    table = pq.read_table(os.path.join(folder, "title_changes.parquet"))
    n = table.num_rows
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = []
    for p in range(parts):
        lo, hi = n * p // parts, n * (p + 1) // parts
        path = os.path.join(root, f"part{p}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_streams_survive_restart_and_match_batch(spark):
    folder = data_dir("odd")
    base = runners.title_rows(spark, folder)
    feed = runners.title_changes(spark, folder)
    parts = _feed_in_parts(folder)
    watch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(watch, "src")
    os.makedirs(src)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run_all():
        d = streaming.dedup_stream(spark, src, f"{work}/dedup", f"{work}/ck_dedup", 1)
        h = streaming.hourly_counts_stream(spark, src, f"{work}/hourly", f"{work}/ck_hourly", 1)
        u = streaming.title_upsert_stream(spark, base, src, f"{work}/upsert", f"{work}/ck_upsert", 1)
        return d, h, u

    # first run sees two files, the restart sees the rest
    for i, p in enumerate(parts):
        shutil.copy(p, os.path.join(src, f"part{i}.parquet"))
        if i == 1:
            run_all()
    dedup, hourly, upsert = run_all()

    assert _rows(dedup.select(*changes.CHANGE_COLUMNS)) == _rows(changes.dedup_changes(feed))
    assert _rows(upsert) == _rows(changes.apply_changes(base, feed))
    expected_hourly = (
        changes.dedup_changes(feed)
        .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("op") == "upsert").alias("n_upserts"),
             F.count_if(F.col("op") == "delete").alias("n_deletes"), F.countDistinct("show_id").alias("n_titles"))
    )
    assert _rows(hourly.select(*expected_hourly.columns)) == _rows(expected_hourly)


def test_content_mix_stream_matches_batch(spark):
    folder = data_dir("sf0.001")
    base = runners.title_rows(spark, folder)
    feed = runners.title_changes(spark, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streaming.content_mix_stream(spark, base, f"{folder}/title_changes.parquet", f"{work}/cat", f"{work}/ck")
    expected = analyses.content_mix_by_year(dim_title(stage_titles(changes.apply_changes(base, feed))))
    assert _rows(got) == _rows(expected)


def test_file_ingest_stream_matches_batch_ingest(spark):
    from reelhouse.plans import ingest
    from reelhouse.sources import catalog_files as csv_files
    from reelhouse.streaming import files as streaming_files

    folder = data_dir("odd")
    files = runners.catalog_files(spark, folder)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = csv_files.land_files(files.select("file_id", "body"), f"{work}/landing")
    log = streaming_files.file_ingest_stream(spark, landing, files, f"{work}/log", f"{work}/ck", "stream_test", "titles", 7)
    landed = csv_files.read_landed_files(spark, landing).join(files.select("file_id", "file_name", "landed_at"), "file_id")
    verdicts = ingest.file_verdicts(landed)
    assert _rows(log) == _rows(verdicts.select("file_id", "file_name", "accepted", "n_records"))
    newest = ingest.last_accepted(verdicts)
    if newest is not None:
        assert _rows(spark.table("stream_test.titles")) == _rows(ingest.typed_records(landed, newest))
    # a restart with nothing new leaves the log unchanged
    again = streaming_files.file_ingest_stream(spark, landing, files, f"{work}/log", f"{work}/ck", "stream_test", "titles", 7)
    assert _rows(again) == _rows(log)


def test_hourly_windows_are_utc_whatever_the_session_zone(spark):
    folder = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = streaming.hourly_counts_stream(spark, f"{folder}/title_changes.parquet", f"{work}/h", f"{work}/ck")
        minutes = {r[0] for r in got.select(F.minute("window_start")).distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert minutes == {30}  # UTC hour starts fall on half hours in a +05:30 zone


def test_delete_that_empties_a_bucket_is_applied(spark, monkeypatch):
    import datetime as dt

    from reelhouse.plans.catalog import TITLE_COLUMNS

    monkeypatch.setattr(stored_titles, "TITLES_PER_BUCKET", 1)
    # made-up catalogue and changes for the test
    schema = ", ".join(f"`{c}` string" for c in TITLE_COLUMNS)
    base = spark.createDataFrame([("a1", "Movie", "A"), ("b2", "Movie", "B")], "show_id string, type string, title string") \
        .selectExpr(*[c if c in ("show_id", "type", "title") else f"cast(null as string) as `{c}`" for c in TITLE_COLUMNS])
    feed_schema = "change_id bigint, changed_at timestamp, extracted_at timestamp, op string, " + schema
    t0 = dt.datetime(2022, 1, 1)
    upsert = (1, t0, t0, "upsert", "c3", "Movie", "C") + (None,) * 9
    delete = (2, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1), "delete", "b2") + (None,) * 11
    watch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([upsert], feed_schema).coalesce(1).write.parquet(os.path.join(watch, "p0"))
    src = os.path.join(watch, "src")
    os.makedirs(src)
    for name in ("p0",):
        part = [f for f in os.listdir(os.path.join(watch, name)) if f.endswith(".parquet")][0]
        shutil.copy(os.path.join(watch, name, part), os.path.join(src, f"{name}.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streaming.title_upsert_stream(spark, base, src, f"{work}/cat", f"{work}/ck", 1)
    spark.createDataFrame([delete], feed_schema).coalesce(1).write.parquet(os.path.join(watch, "p1"))
    part = [f for f in os.listdir(os.path.join(watch, "p1")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(watch, "p1", part), os.path.join(src, "p1.parquet"))
    got = streaming.title_upsert_stream(spark, base, src, f"{work}/cat", f"{work}/ck", 1)
    assert sorted(r.show_id for r in got.collect()) == ["a1", "c3"]


@pytest.mark.parametrize("replaced", [True, False])
def test_a_stop_half_way_loses_and_repeats_nothing(spark, monkeypatch, replaced):
    """The third update stops after it replaced the partitions, or after it lost one that it was about to replace."""
    monkeypatch.setattr(stored_titles, "TITLES_PER_BUCKET", 100)
    folder = data_dir("odd")
    base, feed = runners.title_rows(spark, folder), runners.title_changes(spark, folder)
    src = os.path.dirname(_feed_in_parts(folder)[0])
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    overwrite, updates = stored_titles.overwrite_partitions, []

    def stop_at_third(rows, table, column):
        updates.append(table)
        if len(updates) != 3:
            return overwrite(rows, table, column)
        if replaced:
            overwrite(rows, table, column)
        else:
            shutil.move(f"{table}/bucket=0", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        raise RuntimeError("made-up stop before the batch is done")

    monkeypatch.setattr(stored_titles, "overwrite_partitions", stop_at_third)
    with pytest.raises(StreamingQueryException):
        streaming.content_mix_stream(spark, base, src, f"{work}/cat", f"{work}/ck", 1)
    mix = streaming.content_mix_stream(spark, base, src, f"{work}/cat", f"{work}/ck", 1)
    assert len(updates) == 5
    expected = changes.apply_changes(base, feed)
    assert _rows(stored_titles.StoredTitles(spark, f"{work}/cat/titles", base).titles()) == _rows(expected)
    assert _rows(mix) == _rows(analyses.content_mix_by_year(dim_title(stage_titles(expected))))


@pytest.mark.parametrize("job", [runners.run_streaming_change_counts_by_hour, runners.run_streaming_contract_monitor,
                                 runners.run_streaming_content_mix, runners.run_streaming_file_ingest])
def test_a_second_run_goes_on_from_the_first(spark, job):
    folder = data_dir("sf0.001")
    assert _rows(job(spark, folder)) == _rows(job(spark, folder))
