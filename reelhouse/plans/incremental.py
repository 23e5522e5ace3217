"""Bringing a stored warehouse up to date with the change feed without a full rebuild.

Only what a change can affect is recomputed: the de-duplication groups
(title ignoring case, type) that hold a changed ``show_id`` before or after
the upsert are re-staged; list rows of the re-staged titles are rebuilt;
director countries are recomputed for directors of those titles, and
back-fills for titles without a country that have such a director.
Dimensions and bridges follow from the updated lists.  Every new table is
written in full before any of them replaces the stored one, and the refresh is
idempotent: the base is the stored raw table, so applying the same changes
again re-stages the same groups to the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.dimensional import build_bridge, build_dimension
from reelhouse.operators.matches import rows_matching
from reelhouse.plans import catalog, changes
from reelhouse.plans.catalog import CatalogStar, in_title_groups, title_groups
from reelhouse.sources.sinks import publish_table, serve_version, write_version
from reelhouse.sources.tables import store_rows

LIST_TABLES = ["title_genres", "title_directors", "known_countries", "director_country",
               "backfill_countries", "title_countries"]
STORED = ["raw_titles", "stg_titles", *LIST_TABLES, *catalog.STAR_RELATIONS[1:]]


def _by_id(df: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Rows whose ``show_id`` is (or is not) among ``ids``; a missing id counts as a value."""
    return rows_matching(df, ids, ["show_id"], keep)


def store_full(spark: SparkSession, raw: DataFrame, database: str) -> None:
    """Store every relation built in full from ``raw``."""
    star = CatalogStar(publish_table(raw.select(*catalog.TITLE_COLUMNS), "raw_titles", database))
    stored = CatalogStar(None, staged=publish_table(star.stg_titles, "stg_titles", database))
    for name in STORED[2:]:
        setattr(stored, name, publish_table(getattr(stored, name), name, database))


def refresh_with_changes(spark: SparkSession, feed: DataFrame, database: str) -> DataFrame:
    """Apply ``feed`` to the stored warehouse; return the updated ``dim_title``."""
    def t(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    written = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        """The new version of a table, which is served in the end."""
        written[name] = write_version(table, name, database)
        return spark.read.schema(table.schema).parquet(written[name])

    raw_old = t("raw_titles")
    winners = store_rows(changes.winning_changes(feed))
    changed = winners.select("show_id").where("show_id is not null")
    raw_new = write("raw_titles", changes.apply_winners(raw_old, winners))

    touched = _by_id(raw_old, changed, True).unionByName(_by_id(raw_new, changed, True))
    groups = store_rows(title_groups(touched).distinct())
    stg_old = t("stg_titles")
    restaged = store_rows(catalog.stage_titles(in_title_groups(raw_new, groups)))
    stg_new = write("stg_titles", in_title_groups(stg_old, groups, keep=False).unionByName(restaged))
    affected = store_rows(in_title_groups(stg_old, groups).select("show_id")
                          .unionByName(restaged.select("show_id")).distinct())

    part = CatalogStar(None, staged=_by_id(stg_new, affected, True))
    lists = {}
    for name in ["title_genres", "title_directors", "known_countries"]:
        lists[name] = write(name, _by_id(t(name), affected, False).unionByName(getattr(part, name)))

    directors_touched = (_by_id(t("title_directors"), affected, True).select("director")
                         .unionByName(_by_id(lists["title_directors"], affected, True).select("director"))
                         .distinct())
    directors_touched = store_rows(directors_touched)
    donors_new = catalog.director_country(
        lists["title_directors"].join(directors_touched, "director", "left_semi"), lists["known_countries"])
    lists["director_country"] = write("director_country", t("director_country").join(directors_touched, "director", "left_anti")
                                      .unionByName(donors_new))

    refill = (affected.unionByName(
        stg_new.where(F.col("country").isNull()).select("show_id")
        .join(lists["title_directors"].join(directors_touched, "director", "left_semi"), "show_id")
        .select("show_id")).distinct())
    refill = store_rows(refill)
    backfill_new = catalog.backfill_countries(
        _by_id(stg_new, refill, True), lists["title_directors"], lists["director_country"])
    lists["backfill_countries"] = write("backfill_countries", _by_id(t("backfill_countries"), refill, False).unionByName(backfill_new))
    recount = affected.unionByName(refill).distinct()
    write("title_countries", _by_id(t("title_countries"), recount, False)
          .unionByName(catalog.title_countries(_by_id(lists["known_countries"], recount, True),
                                               _by_id(lists["backfill_countries"], recount, True))))

    # What a change affects is told from the old tables, so each is replaced after those that follow from
    # it, and a refresh that stopped half-way can be repeated.
    for name in [*reversed(LIST_TABLES), "stg_titles"]:
        serve_version(spark, written[name], name, database)
    publish_table(catalog.dim_title(t("stg_titles")), "dim_title", database)
    for value, lst in [("genre", "title_genres"), ("director", "title_directors"), ("country", "title_countries")]:
        publish_table(build_dimension(t(lst), value), f"dim_{value}", database)
        publish_table(build_bridge(t(lst), "show_id", value), f"bridge_title_{value}", database)
    serve_version(spark, written["raw_titles"], "raw_titles", database)
    return t("dim_title")


def incremental_warehouse_refresh(spark: SparkSession, raw: DataFrame, feed: DataFrame,
                                  database: str = "catalog_incremental") -> DataFrame:
    """Store the warehouse built from ``raw``, then bring it up to date with ``feed``."""
    store_full(spark, raw, database)
    return refresh_with_changes(spark, feed, database)
