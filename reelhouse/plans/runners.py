"""Jobs over a folder of landed tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``title_rows.parquet``, ``title_changes.parquet`` and
``catalog_files.parquet``.  Jobs whose definition includes storing a table
write it to the session catalog (database ``catalog`` unless stated) and
return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import minutes_from_duration, parse_month_day_year, read_whole_number, seasons_from_duration
from reelhouse.operators import contract as contract_ops
from reelhouse.plans import analyses, changes, deliveries, imputation, incremental, ingest, models, people, profile, quality, verified, warehouse
from reelhouse.plans.catalog import TITLE_COLUMNS as TITLE_COLUMNS_, TITLE_CONTRACT, CatalogStar, dedup_titles, repaired_duration
from reelhouse.plans.stored_titles import StoredTitles
from reelhouse.session import run_folder, shared_dir, stream_folder
from reelhouse.sources import catalog_files as csv_files
from reelhouse.streaming import changes as streaming_changes
from reelhouse.streaming import files as streaming_files
from reelhouse.sources.run_log import record_report, record_run
from reelhouse.sources.sinks import publish_table, replace_load_frame
from reelhouse.sources.tables import read_landed


def title_rows(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return read_landed(spark, folder, "title_rows")


def star_from_folder(spark: SparkSession, folder: str, materialize: bool = False) -> CatalogStar:
    """The star over the landed titles of ``folder``.

    ``materialize`` stores the staged titles and their lists first, for jobs that read many relations.
    """
    star = CatalogStar(title_rows(spark, folder))
    return star.with_stored_lists() if materialize else star


def _stored(df: DataFrame, name: str, *order) -> DataFrame:
    stored = publish_table(df, name)
    return stored.orderBy(*order) if order else stored


# ---- cleaning -------------------------------------------------------------

def run_stage_titles(spark, folder):
    """Staged titles: one row per title (ignoring case) and type, typed year and date, minutes and seasons; stored as stg_titles."""
    return _stored(star_from_folder(spark, folder).stg_titles, "stg_titles")


def run_dedup_keep_first(spark, folder):
    """Landed rows de-duplicated by (upper-cased title, type), keeping the smallest id as text."""
    return dedup_titles(title_rows(spark, folder))


def run_parse_date_added(spark, folder):
    """Each landed row's added date read from text such as 'September 25, 2021'; unreadable text gives null."""
    return title_rows(spark, folder).select(
        "show_id", F.col("date_added").alias("date_added_text"),
        parse_month_day_year("date_added").alias("date_added"))


def run_repair_duration(spark, folder):
    """Duration text, taken from the rating column where the duration leaked there."""
    return title_rows(spark, folder).select("show_id", "duration", "rating", repaired_duration().alias("duration_raw"))


def run_duration_minutes(spark, folder):
    """Movie runtime in minutes read from the repaired duration text."""
    return title_rows(spark, folder).select(
        "show_id", repaired_duration().alias("duration_raw"),
        minutes_from_duration(repaired_duration()).alias("duration_minutes"))


def run_num_seasons(spark, folder):
    """Number of seasons read from the repaired duration text."""
    return title_rows(spark, folder).select(
        "show_id", repaired_duration().alias("duration_raw"),
        seasons_from_duration(repaired_duration()).alias("num_seasons"))


# ---- lists and back-fill --------------------------------------------------

def run_title_genres(spark, folder):
    """One row per staged title and genre."""
    return star_from_folder(spark, folder).title_genres


def run_title_directors(spark, folder):
    """One row per staged title and director."""
    return star_from_folder(spark, folder).title_directors


def run_known_countries(spark, folder):
    """Country list entries of titles that have one, blanks and repeats kept."""
    return star_from_folder(spark, folder).known_countries


def run_director_country(spark, folder):
    """Each director's representative country: the smallest among their titles' known countries."""
    return star_from_folder(spark, folder).director_country


def run_backfill_countries(spark, folder):
    """Countries given to titles without one through their directors (one hop)."""
    return star_from_folder(spark, folder).backfill_countries


def run_title_countries(spark, folder):
    """Final title-country pairs: known plus back-filled, without blanks or repeats."""
    return star_from_folder(spark, folder).title_countries


# ---- star schema ----------------------------------------------------------

def run_dim_title(spark, folder):
    """Title dimension with hashed keys; stored as dim_title."""
    return _stored(star_from_folder(spark, folder).dim_title, "dim_title")


def run_dim_genre(spark, folder):
    """Genre dimension with hashed keys; stored as dim_genre."""
    return _stored(star_from_folder(spark, folder).dim_genre, "dim_genre")


def run_dim_director(spark, folder):
    """Director dimension with hashed keys; stored as dim_director."""
    return _stored(star_from_folder(spark, folder).dim_director, "dim_director")


def run_dim_country(spark, folder):
    """Country dimension with hashed keys; stored as dim_country."""
    return _stored(star_from_folder(spark, folder).dim_country, "dim_country")


def run_bridge_title_genre(spark, folder):
    """Title-genre bridge of hashed keys; stored as bridge_title_genre."""
    return _stored(star_from_folder(spark, folder).bridge_title_genre, "bridge_title_genre")


def run_bridge_title_director(spark, folder):
    """Title-director bridge of hashed keys; stored as bridge_title_director."""
    return _stored(star_from_folder(spark, folder).bridge_title_director, "bridge_title_director")


def run_bridge_title_country(spark, folder):
    """Title-country bridge of hashed keys, back-filled countries included; stored."""
    return _stored(star_from_folder(spark, folder).bridge_title_country, "bridge_title_country")


# ---- analyses -------------------------------------------------------------

def run_director_movie_tv_split(spark, folder):
    """Distinct movies and TV shows of directors with more than one kind of title; stored."""
    return _stored(analyses.director_movie_tv_split(star_from_folder(spark, folder)), "director_movie_tv_split")


def run_top_comedy_country(spark, folder):
    """Countries ranked by distinct comedy movies; stored as top_comedy_country."""
    return _stored(analyses.top_comedy_country(star_from_folder(spark, folder)), "top_comedy_country",
                   F.desc("no_of_comedy_movies"), F.asc("country"))


def run_top_director_by_year(spark, folder):
    """Per year added, the director with the most movies; stored."""
    return _stored(analyses.top_director_by_year(star_from_folder(spark, folder)), "top_director_by_year",
                   "year_added")


def run_avg_duration_by_genre(spark, folder):
    """Mean movie runtime per genre and movies measured; stored."""
    return _stored(analyses.avg_duration_by_genre(star_from_folder(spark, folder)), "avg_duration_by_genre",
                   F.desc("avg_duration_minutes"), F.asc("genre"))


def run_horror_comedy_directors(spark, folder):
    """Directors of both comedy and horror movies with counts of each; stored."""
    return _stored(analyses.horror_comedy_directors(star_from_folder(spark, folder)), "horror_comedy_directors")


def run_content_mix_by_year(spark, folder):
    """Movies and TV shows added per year with the TV share; stored."""
    return _stored(analyses.content_mix_by_year(star_from_folder(spark, folder)), "content_mix_by_year",
                   "year_added")


def run_acquisition_lag(spark, folder):
    """Years from release to addition per release year: count, mean, exact median; stored."""
    return _stored(analyses.acquisition_lag(star_from_folder(spark, folder)), "acquisition_lag", "release_decade")


def run_acquisition_lag_by_decade(spark, folder):
    """Acquisition lag per true release decade."""
    return analyses.acquisition_lag_by_decade(star_from_folder(spark, folder))


def run_approx_acquisition_lag(spark, folder):
    """Approximate median and 90th percentile lag per release decade from quantile sketches."""
    return analyses.approx_acquisition_lag(star_from_folder(spark, folder))


def run_approx_top_comedy_country(spark, folder):
    """Approximate distinct comedy movies per country from HLL sketches."""
    return analyses.approx_top_comedy_country(star_from_folder(spark, folder))


def run_approx_director_reach(spark, folder):
    """Approximate distinct directors per country and year added from HLL sketches."""
    return analyses.approx_director_reach(star_from_folder(spark, folder))


def run_director_profile(spark, folder):
    """One summary row per director: titles, movies, shows, countries, genres, years added."""
    return analyses.director_profile(star_from_folder(spark, folder, materialize=True))


def run_genre_country_matrix(spark, folder):
    """Titles per genre and country pair, split by movies and TV shows."""
    return analyses.genre_country_matrix(star_from_folder(spark, folder, materialize=True))


def run_country_content_mix_by_year(spark, folder):
    """Movies and TV shows added per country and year with the TV share."""
    return analyses.country_content_mix_by_year(star_from_folder(spark, folder))


def run_genre_trend_by_year(spark, folder):
    """Titles added per genre and year with the share of that year's additions."""
    return analyses.genre_trend_by_year(star_from_folder(spark, folder))


# ---- warehouse checks -----------------------------------------------------

def run_check_not_null(spark, folder):
    """Null counts of the 18 columns the warehouse declares not null."""
    return quality.not_null_counts(star_from_folder(spark, folder, materialize=True))


def run_check_unique(spark, folder):
    """Repeated values of the 9 columns the warehouse declares unique."""
    return quality.unique_violations(star_from_folder(spark, folder, materialize=True))


def run_check_accepted_values(spark, folder):
    """Title types outside Movie and TV Show in staged titles and the title dimension."""
    return quality.accepted_values_violations(star_from_folder(spark, folder))


def run_check_accepted_range(spark, folder):
    """Title-dimension rows with a runtime below one minute."""
    return quality.accepted_range_violations(star_from_folder(spark, folder))


def run_check_relationships(spark, folder):
    """Bridge keys with no matching dimension key."""
    return quality.relationship_violations(star_from_folder(spark, folder, materialize=True))


def run_check_not_in_future(spark, folder):
    """Staged titles added after today."""
    return quality.not_in_future_violations(star_from_folder(spark, folder))


def run_check_bridge_pairs_unique(spark, folder):
    """Bridge (title, value) pairs stored more than once."""
    return quality.bridge_pair_repeats(star_from_folder(spark, folder, materialize=True))


def run_quality_report(spark, folder):
    """Failure counts of all 37 declared warehouse checks."""
    return record_report(quality.quality_report(star_from_folder(spark, folder, materialize=True)), "quality_report", "n_failures")


# ---- ingestion contract ---------------------------------------------------

def run_contract_coerce(spark, folder):
    """Landed release years coerced to whole numbers, failures marked."""
    return title_rows(spark, folder).select(
        "show_id", F.col("release_year").alias("release_year_text"),
        read_whole_number("release_year").alias("release_year"),
        (F.col("release_year").isNotNull() & read_whole_number("release_year").isNull()).alias("coerce_failed"))


def run_contract_not_null(spark, folder):
    """Landed rows missing a required field."""
    return contract_ops.not_null_failures(title_rows(spark, folder), TITLE_CONTRACT)


def run_contract_unique(spark, folder):
    """Landed rows whose id is shared with another row."""
    return contract_ops.unique_failures(title_rows(spark, folder), "show_id")


def run_contract_domain(spark, folder):
    """Landed rows whose type is neither Movie nor TV Show."""
    return contract_ops.domain_failures(title_rows(spark, folder), TITLE_CONTRACT, "type")


def run_contract_range(spark, folder):
    """Landed rows whose coerced year lies outside 1900 to 2100."""
    return contract_ops.range_failures(title_rows(spark, folder), TITLE_CONTRACT, "release_year")


def run_contract_report(spark, folder):
    """Failure counts of every title contract rule; any failure rejects the input."""
    return record_report(contract_ops.failure_report(title_rows(spark, folder), TITLE_CONTRACT), "contract_report", "n_failures")


def run_replace_load(spark, folder):
    """Replace the raw titles table with the landed rows and return its row count."""
    raw = contract_ops.coerce(title_rows(spark, folder), TITLE_CONTRACT)
    return replace_load_frame(raw, "raw", "titles")


# ---- change feed ----------------------------------------------------------

def title_changes(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return read_landed(spark, folder, "title_changes")


def run_change_feed_dedup(spark, folder):
    """The change feed with redelivered copies removed."""
    return changes.dedup_changes(title_changes(spark, folder))


def run_incremental_title_upsert(spark, folder):
    """The stored catalogue after merging the winning change of every title into it; begun with the landed titles."""
    stored = StoredTitles(spark, stream_folder(spark, "current_titles", f"{folder}/title_rows.parquet"), title_rows(spark, folder))
    stored.merge(title_changes(spark, folder))
    return stored.titles()


def run_title_version_history(spark, folder):
    """Validity interval of every upserted title version."""
    return changes.title_version_history(title_changes(spark, folder))


def run_late_change_report(spark, folder):
    """Changes delivered after a newer change of the same title."""
    return changes.late_changes(title_changes(spark, folder))


def run_most_changed_titles(spark, folder):
    """The 100 titles with the most distinct changes."""
    return changes.most_changed_titles(title_changes(spark, folder))


def run_catalog_snapshot_diff(spark, folder):
    """Titles added, removed or changed by the change feed."""
    old = title_rows(spark, folder)
    return changes.snapshot_diff(old, changes.apply_changes(old, title_changes(spark, folder)))


def run_title_field_changes(spark, folder):
    """Which fields each new version of a title changed, with the old and the new value."""
    return changes.title_field_changes(title_rows(spark, folder), title_changes(spark, folder))


def followup_files(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return read_landed(spark, folder, "followup_files")


def run_consolidate_catalog(spark, folder):
    """Snapshot, change feed and later deliveries as one current catalogue; stored as consolidated_titles."""
    return _stored(deliveries.consolidate_catalog(title_rows(spark, folder), title_changes(spark, folder), followup_files(spark, folder)),
                   "consolidated_titles")


def run_delete_readd_audit(spark, folder):
    """Titles deleted by the change feed that a later delivery lands again."""
    return deliveries.delete_readd_audit(title_changes(spark, folder), followup_files(spark, folder))


# ---- people ----------------------------------------------------------------

def run_related_titles(spark, folder):
    """For every title the ten others that share the most people with it, rare people counting more."""
    return people.related_titles(star_from_folder(spark, folder).stg_titles)


def run_director_cast_partnerships(spark, folder):
    """Directors and cast members of regional titles who worked together more than once."""
    shared_dir(spark)
    return people.director_cast_partnerships(CatalogStar(read_landed(spark, folder, "regional_rows")).stg_titles)


# ---- landed files, loading and whole-warehouse jobs -----------------------

def catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return read_landed(spark, folder, "catalog_files")


def run_csv_scan(spark, folder):
    """Every cell of every landed CSV delivery, null tokens as null."""
    return ingest.csv_scan(spark, catalog_files(spark, folder))


def run_contract_columns(spark, folder):
    """Header names of each delivery unknown to the contract, and contract columns missing."""
    return ingest.contract_columns(catalog_files(spark, folder))


def run_ingest_catalog_files(spark, folder):
    """Judge every delivery and replace the raw table with the last accepted one."""
    return ingest.ingest_catalog_files(spark, catalog_files(spark, folder))


def run_refresh_catalog(spark, folder):
    """Daily refresh: newest acceptable delivery, full rebuild, all checks."""
    return record_report(warehouse.refresh_catalog(spark, catalog_files(spark, folder)), "refresh_catalog", "n_failed_checks")


def run_build_warehouse(spark, folder):
    """Build and store every relation and analysis from the landed rows, then run all checks."""
    return record_report(warehouse.build_warehouse(spark, title_rows(spark, folder)), "build_warehouse", "n_failed_checks")


def run_build_warehouse_gated(spark, folder):
    """Build layer by layer, skipping everything above a layer whose checks fail."""
    return warehouse.build_warehouse_gated(spark, title_rows(spark, folder))


def run_publish_verified_warehouse(spark, folder):
    """Test every delivery's warehouse; readers of the database verified see the last one that passed all checks."""
    return verified.publish_verified_warehouse(spark, catalog_files(spark, folder))


def run_contract_quarantine(spark, folder):
    """Landed rows labelled with the contract rules they fail; valid rows loaded, others quarantined."""
    labelled = contract_ops.label_failures(title_rows(spark, folder), TITLE_CONTRACT).checkpoint()
    publish_table(contract_ops.coerce(labelled.where("valid").select(*TITLE_COLUMNS_), TITLE_CONTRACT),
                  "titles", "raw")
    publish_table(labelled.where(~F.col("valid")), "titles_quarantine", "raw")
    return labelled


def run_raw_column_profile(spark, folder):
    """Per landed column: nulls, blanks, distinct values, lengths, padded values."""
    return profile.column_profile(title_rows(spark, folder))


# ---- back-fill monitoring and iterative jobs ------------------------------

def run_backfill_coverage(spark, folder):
    """How many titles without a country the back-fill filled, and why the rest were not."""
    return imputation.backfill_coverage(star_from_folder(spark, folder, materialize=True))


def run_country_backfill_closure(spark, folder):
    """Country back-fill repeated until no title gains a country, with the round of each pair."""
    return imputation.country_backfill_closure(star_from_folder(spark, folder))


def run_director_collaboration_components(spark, folder):
    """Clusters of directors connected by co-directed titles."""
    return imputation.director_components(star_from_folder(spark, folder))


def run_duplicate_title_candidates(spark, folder):
    """Staged titles that differ only in spacing, punctuation, case or compatibility forms."""
    return analyses.duplicate_title_candidates(star_from_folder(spark, folder).stg_titles)


# ---- streaming ------------------------------------------------------------

def _follow_changes(spark, folder, purpose, job, with_titles=False):
    """Run a stream over the landed changes, going on where an earlier run of the same job stopped."""
    feed, titles = f"{folder}/title_changes.parquet", f"{folder}/title_rows.parquet"
    root = stream_folder(spark, purpose, feed, *[titles] * with_titles)
    base = [title_rows(spark, folder)] * with_titles
    return job(spark, *base, feed, f"{root}/output", f"{root}/checkpoint")


def run_streaming_change_dedup(spark, folder):
    """The change feed read as a stream, each change passed on once."""
    return _follow_changes(spark, folder, "stream_change_dedup", streaming_changes.dedup_stream)


def run_streaming_change_counts_by_hour(spark, folder):
    """Distinct changes per UTC hour, kept current while the feed streams."""
    return _follow_changes(spark, folder, "stream_hourly_counts", streaming_changes.hourly_counts_stream)


def run_streaming_contract_monitor(spark, folder):
    """Running failure counts of the contract's row rules over streamed upserts."""
    return _follow_changes(spark, folder, "stream_contract_monitor", streaming_changes.contract_monitor_stream)


def run_streaming_title_upsert(spark, folder):
    """The catalogue kept upserted while the change feed streams."""
    return _follow_changes(spark, folder, "stream_title_upsert", streaming_changes.title_upsert_stream, with_titles=True)


def run_streaming_content_mix(spark, folder):
    """The yearly content mix kept current while the change feed streams."""
    return _follow_changes(spark, folder, "stream_content_mix", streaming_changes.content_mix_stream, with_titles=True)


def run_streaming_file_ingest(spark, folder):
    """Landed files judged and loaded as they arrive; the newest accepted one is the table raw_stream.titles."""
    root = stream_folder(spark, "stream_file_ingest", f"{folder}/catalog_files.parquet")
    files = catalog_files(spark, folder)
    landing = csv_files.land_new_files(files.select("file_id", "body"), f"{root}/landing")
    return streaming_files.file_ingest_stream(spark, landing, files, f"{root}/log", f"{root}/checkpoint")


# ---- learned models -------------------------------------------------------

def run_genre_tagging_model(spark, folder):
    """Genre suggestions for held-out titles from a model trained on synopses."""
    predictions, accuracy = models.genre_tagging(
        star_from_folder(spark, folder), f"{run_folder(spark, 'models')}/genre_tagging")
    record_run(spark, "genre_tagging_model", accuracy >= models.LEAST_GENRE_ACCURACY, accuracy)
    return predictions


def run_country_imputation_model(spark, folder):
    """Predicted countries for titles that have none, from a trained model."""
    return models.country_imputation(
        star_from_folder(spark, folder), f"{run_folder(spark, 'models')}/country_imputation")


def run_incremental_warehouse_refresh(spark, folder):
    """The stored warehouse brought up to date with the change feed; returns dim_title."""
    return incremental.incremental_warehouse_refresh(spark, title_rows(spark, folder), title_changes(spark, folder))


def run_rating_mix_by_year(spark, folder):
    """Audience ratings of titles added per year with shares, leaked durations flagged."""
    return analyses.rating_mix_by_year(star_from_folder(spark, folder))


def run_catalog_growth_by_month(spark, folder):
    """Titles added per month and the catalogue size reached by the end of each month."""
    return analyses.catalog_growth_by_month(star_from_folder(spark, folder))
