"""Rows that a job does not need to compare or change stay where they are. The titles are made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from reelhouse.operators import matches
from reelhouse.plans import changes
from reelhouse.plans.catalog import TITLE_COLUMNS, CatalogStar, dedup_titles
from reelhouse.plans.stored_titles import StoredTitles
from reelhouse.sources.partitions import last_step
from reelhouse.streaming.files import with_names

TITLES = ", ".join(f"`{c}` string" for c in TITLE_COLUMNS)
CHANGES = f"change_id long, changed_at timestamp, extracted_at timestamp, op string, {TITLES}"


def catalogue(spark, n=400):
    """``n`` titles in four partitions, the number of which is their rating."""
    values = {"type": F.lit("Movie"), "title": F.concat(F.lit("Title "), "id"), "show_id": F.concat(F.lit("s"), "id"),
              "rating": F.spark_partition_id().cast("string")}
    return spark.range(0, n, 1, 4).select(*[values.get(c, F.lit(None).cast("string")).alias(c) for c in TITLE_COLUMNS])


def change(spark, show_id):
    at = datetime(2022, 1, 1)
    row = {"show_id": show_id, "type": "Movie", "title": "New", "rating": "new"}
    return spark.createDataFrame([(1, at, at, "upsert", *map(row.get, TITLE_COLUMNS))], CHANGES)


def places(titles):
    """For each rating the number of partitions that its titles lie in."""
    return {r[0]: r[1] for r in titles.select("rating", F.spark_partition_id().alias("at")).groupBy("rating")
            .agg(F.count_distinct("at")).collect()}


def test_titles_alone_in_their_group_are_not_shuffled(spark):
    kept = dedup_titles(catalogue(spark))
    assert kept.count() == 400 and set(places(kept).values()) == {1}


def test_given_staged_titles_are_not_stored_again(spark):
    staged = CatalogStar(catalogue(spark, 8)).stg_titles
    assert CatalogStar(None, staged=staged).with_stored_lists().stg_titles is staged


def test_unchanged_titles_are_not_shuffled(spark):
    current = changes.apply_winners(catalogue(spark), changes.winning_changes(change(spark, "s7")))
    assert current.count() == 400 and places(current) == {"0": 1, "1": 1, "2": 1, "3": 1, "new": 1}


def test_a_merge_moves_only_changed_titles(spark, work_dir):
    stored = StoredTitles(spark, f"{work_dir}/moved_titles", catalogue(spark))
    stored.merge(change(spark, "s7"))
    step = spark.read.parquet(f"{stored._steps}/step={last_step(spark, stored._steps)}").withColumn("file", F.input_file_name())
    new = step.where("show_id = 's7'").select("file")
    assert new.count() == 1 and step.join(new, "file").count() == 1 and stored.titles().count() == 400


def test_file_bodies_are_not_broadcast(spark):
    bodies = spark.createDataFrame([(1, "show_id\ns1"), (2, "show_id\ns2")], "file_id long, body string")
    metadata = spark.range(5_000_000).select(F.col("id").alias("file_id"), F.lit("name").alias("file_name"))
    files = with_names(bodies, metadata)
    assert sorted(r["file_id"] for r in files.collect()) == [1, 2]
    hashed = [line for line in files._jdf.queryExecution().sparkPlan().toString().splitlines() if "HashJoin" in line]
    assert len(hashed) == 2 and all("BuildRight" in line for line in hashed)


def test_matching_is_exact_when_all_bits_collide(spark, monkeypatch):
    monkeypatch.setattr(matches, "WORDS", 1)
    rows = spark.createDataFrame([(i,) for i in range(500)] + [(None,), (None,)], "a int")
    others = spark.createDataFrame([(i,) for i in range(0, 500, 2)] + [(None,)], "a int")
    found = matches.rows_matching(rows, others, ["a"]).collect()
    missing = matches.rows_matching(rows, others, ["a"], keep=False).collect()
    assert len(found) == 252 and sorted(r["a"] for r in missing) == list(range(1, 500, 2))
