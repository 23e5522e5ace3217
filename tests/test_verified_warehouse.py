"""Deliveries replayed to readers: only tested warehouses, all relations together, also after a stop."""

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import verified
from reelhouse.plans.catalog import TITLE_COLUMNS, CatalogStar
from reelhouse.plans.ingest import typed_records
from reelhouse.plans.quality import quality_report
from reelhouse.plans.warehouse import WAREHOUSE_RELATIONS
from reelhouse.sources import releases
from tests.compare import normalise
from tests.conftest import data_dir


def delivery(number, *titles, duration="90 min"):
    """Made up for the test: a catalogue file whose titles name their delivery in every list."""
    rows = [f's{i},{kind},{title} {number},D{number},,Land{number},"May {number}, 2020",2019,PG,{duration},"Comedies, Horror Movies",x'
            for i, (title, kind) in enumerate(titles)]
    return (number, f"f{number}.csv", f"2021-01-{number:02d} 00:00:00", "\n".join([",".join(TITLE_COLUMNS), *rows]) + "\n")


def files_of(spark, *rows):
    return (spark.createDataFrame(rows, "file_id long, file_name string, landed_at string, body string")
            .withColumn("landed_at", F.col("landed_at").cast("timestamp")))


TITLES = [("A", "Movie"), ("B", "TV Show")]


def seen(spark, database):
    """Which delivery each relation of ``database`` comes from, as its readers see it."""
    names = {r["director"] for r in spark.table(f"{database}.dim_director").collect()}
    titles = {"D" + r["title"].split()[-1] for r in spark.table(f"{database}.dim_title").collect()}
    splits = {r["director"] for r in spark.table(f"{database}.director_movie_tv_split").collect()}
    return names | titles | splits


def test_readers_see_the_last_delivery_that_passed(spark):
    files = files_of(spark, delivery(1, *TITLES), delivery(2, *TITLES, ("C", "Movie")), delivery(3, *TITLES, duration="0 min"),
                     delivery(4, ("A", "Film")), delivery(5))
    runs = {tuple(r) for r in verified.publish_verified_warehouse(spark, files.where("file_id < 5"), "verified_a").collect()}
    assert runs == {(1, "passed", 2, 0, 1), (2, "passed", 3, 0, 2), (3, "failed", 2, 1, 2), (4, "rejected", None, None, 2)}
    assert seen(spark, "verified_a") == {"D2"}
    assert {t.name for t in spark.catalog.listTables("verified_a") if not t.isTemporary} == set(WAREHOUSE_RELATIONS)
    everything = {tuple(r) for r in verified.publish_verified_warehouse(spark, files, "verified_a").collect()}
    assert everything == runs | {(5, "passed", 0, 0, 5)} and seen(spark, "verified_a") == set()


def test_nothing_is_published_before_a_delivery_passes(spark):
    runs = verified.publish_verified_warehouse(spark, files_of(spark, delivery(1, ("A", "Film"))), "verified_b")
    assert [tuple(r) for r in runs.collect()] == [(1, "rejected", None, None, None)]
    assert not spark.catalog.databaseExists("verified_b")


@pytest.mark.parametrize("steps", [7, 15])
def test_a_stop_between_steps_leaves_the_old_release(spark, monkeypatch, steps):
    database, first, second = f"verified_stop_{steps}", delivery(1, *TITLES), delivery(2, *TITLES)
    verified.publish_verified_warehouse(spark, files_of(spark, first), database)
    real, done = releases.store_table, []

    def stopping(*args):
        if len(done) == steps:
            raise RuntimeError("stopped")
        done.append(real(*args))

    monkeypatch.setattr(releases, "store_table", stopping)
    if steps == len(WAREHOUSE_RELATIONS):
        monkeypatch.setattr(releases, "serve_release", lambda *args: stopping())
    with pytest.raises(RuntimeError):
        verified.publish_verified_warehouse(spark, files_of(spark, first, second), database)
    assert seen(spark, database) == {"D1"}
    monkeypatch.undo()
    for _ in range(2):
        verified.publish_verified_warehouse(spark, files_of(spark, first, second), database)
        assert seen(spark, database) == {"D2"}


def test_checks_of_many_deliveries_equal_those_of_each(spark):
    files = spark.read.parquet(f"{data_dir('sf0.1')}/catalog_files.parquet")
    for row in verified.checked_deliveries(files).where("status != 'rejected'").limit(2).collect():
        star = CatalogStar(typed_records(files, row["file_id"])).with_stored_lists()
        failed = quality_report(star).where("n_failures > 0").count()
        assert normalise([(row["n_titles"], row["n_failed_checks"])]) == normalise([(star.dim_title.count(), failed)])
