"""The title catalogue: contract, staging, list unpacking, country back-fill, star schema.

Relations, from landed rows to the star schema::

    raw titles --stage_titles--> staged titles --> dim_title
    staged --> title_genres    --> dim_genre,    bridge_title_genre
    staged --> title_directors --> dim_director, bridge_title_director
    staged + directors --> known_countries, director_country, backfill_countries
                       --> title_countries --> dim_country, bridge_title_country

``by`` names columns whose values are catalogues of their own, such as deliveries. All of them are then
built in one go, and every relation has these columns first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import (
    minutes_from_duration,
    parse_month_day_year,
    read_whole_number,
    seasons_from_duration,
    split_list,
    surrogate_key,
    upper_one_to_one,
)
from reelhouse.operators.contract import Contract
from reelhouse.operators.dedup import keep_first_per_group
from reelhouse.operators.dimensional import build_bridge, build_dimension, impute_through_relation
from reelhouse.operators.lists import explode_list
from reelhouse.operators.matches import rows_matching
from reelhouse.sources.tables import store_rows

TITLE_COLUMNS = [
    "show_id", "type", "title", "director", "cast", "country", "date_added",
    "release_year", "rating", "duration", "listed_in", "description",
]
TITLE_TYPES = ("Movie", "TV Show")

TITLE_CONTRACT = Contract(
    columns=TITLE_COLUMNS,
    key="show_id",
    not_null=("show_id", "type", "title", "release_year", "listed_in"),
    unique=("show_id",),
    domains={"type": TITLE_TYPES},
    ranges={"release_year": (1900, 2100)},
    coercions={"release_year": read_whole_number},
)

STAGED_COLUMNS = [
    "show_id", "type", "title", "director", "country", "cast_members", "date_added",
    "release_year", "rating", "listed_in", "description", "duration_minutes", "num_seasons",
]
DIM_TITLE_COLUMNS = [
    "title_key", "show_id", "type", "title", "date_added", "release_year", "rating",
    "duration_minutes", "num_seasons", "description",
]


def repaired_duration() -> F.Column:
    """Duration text, taken from ``rating`` when ``duration`` is missing (the two leak)."""
    return F.coalesce(F.col("duration"), F.col("rating"))


def dedup_titles(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One landed row per (title ignoring case, type): the smallest ``show_id`` as text."""
    return keep_first_per_group(raw, [*map(F.col, by), upper_one_to_one("title"), F.col("type")], "show_id")


def title_groups(titles: DataFrame) -> DataFrame:
    """The groups of which ``dedup_titles`` keeps one row each, a row for each title."""
    return titles.select(upper_one_to_one("title").alias("_gk"), F.col("type").alias("_gt"))


def in_title_groups(titles: DataFrame, groups: DataFrame, keep: bool = True) -> DataFrame:
    """The titles that belong to ``groups``, or those that do not."""
    keyed = titles.withColumn("_gk", upper_one_to_one("title")).withColumn("_gt", F.col("type"))
    return rows_matching(keyed, groups, ["_gk", "_gt"], keep).drop("_gk", "_gt")


def stage_titles(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean and de-duplicate landed titles into typed staged rows."""
    kept = dedup_titles(raw.select(*by, *TITLE_COLUMNS), by)
    duration = repaired_duration()
    return kept.select(
        *by, "show_id", "type", "title", "director", "country",
        F.col("cast").alias("cast_members"),
        parse_month_day_year("date_added").alias("date_added"),
        read_whole_number(F.col("release_year").cast("string")).alias("release_year"),
        "rating", "listed_in", "description",
        minutes_from_duration(duration).alias("duration_minutes"),
        seasons_from_duration(duration).alias("num_seasons"),
    )


def title_genres(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return explode_list(staged, [*by, "show_id"], "listed_in", "genre")


def title_directors(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return explode_list(staged, [*by, "show_id"], "director", "director")


def known_countries(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Country list of titles that have one; blanks and repeats kept at this step."""
    return (
        staged.where(F.col("country").isNotNull())
        .select(*by, "show_id", F.explode(split_list(F.col("country"))).alias("country"))
    )


def director_country(directors: DataFrame, known: DataFrame, ignore_blank_donors: bool = False,
                     by: Sequence[str] = ()) -> DataFrame:
    """Each director's smallest known country in code-point order.

    By default a blank list entry counts and sorts first, so a director with a
    title listed as ``France,`` donates the empty string (and in effect
    nothing).  ``ignore_blank_donors`` skips blank entries instead.  The join
    is on ``show_id``; the grouping by director is combined map-side, so a
    director on a large share of titles does not overload one task.
    """
    if ignore_blank_donors:
        known = known.where(F.col("country") != "")
    return (
        directors.join(known, [*by, "show_id"])
        .groupBy(*by, "director").agg(F.min("country").alias("country"))
    )


def backfill_countries(staged: DataFrame, directors: DataFrame, donors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Titles with a null country borrow each of their directors' countries (one hop)."""
    missing = staged.where(F.col("country").isNull())
    return impute_through_relation(missing, directors, donors, "show_id", "director", "country", by)


def title_countries(known: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Known plus back-filled countries, without blanks or repeats."""
    return known.unionByName(backfilled).where(F.col("country") != "").distinct()


def dim_title(staged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return staged.select(*by, surrogate_key("show_id").alias("title_key"), *DIM_TITLE_COLUMNS[1:])


class CatalogStar:
    """Every relation of the warehouse, derived lazily from landed title rows.

    Attributes are plain DataFrames built on first use, so a job only plans
    what it reads.
    """

    def __init__(self, raw: DataFrame | None, staged: DataFrame | None = None, by: Sequence[str] = ()):
        self.raw, self.by = raw, tuple(by)
        if staged is not None:
            self.__dict__["stg_titles"] = staged

    def with_stored_lists(self) -> CatalogStar:
        """This star with the relations that all others start from stored in the shared folder.

        Without landed rows the staged titles were given, and are taken as they are.
        """
        for name in ["stg_titles"] * (self.raw is not None) + ["title_genres", "title_directors", "title_countries"]:
            setattr(self, name, store_rows(getattr(self, name)))
        return self

    @cached_property
    def stg_titles(self) -> DataFrame:
        return stage_titles(self.raw, self.by)

    @cached_property
    def title_genres(self) -> DataFrame:
        return title_genres(self.stg_titles, self.by)

    @cached_property
    def title_directors(self) -> DataFrame:
        return title_directors(self.stg_titles, self.by)

    @cached_property
    def known_countries(self) -> DataFrame:
        return known_countries(self.stg_titles, self.by)

    @cached_property
    def director_country(self) -> DataFrame:
        return director_country(self.title_directors, self.known_countries, by=self.by)

    @cached_property
    def backfill_countries(self) -> DataFrame:
        return backfill_countries(self.stg_titles, self.title_directors, self.director_country, self.by)

    @cached_property
    def title_countries(self) -> DataFrame:
        return title_countries(self.known_countries, self.backfill_countries)

    @cached_property
    def dim_title(self) -> DataFrame:
        return dim_title(self.stg_titles, self.by)

    @cached_property
    def dim_genre(self) -> DataFrame:
        return build_dimension(self.title_genres, "genre", by=self.by)

    @cached_property
    def dim_director(self) -> DataFrame:
        return build_dimension(self.title_directors, "director", by=self.by)

    @cached_property
    def dim_country(self) -> DataFrame:
        return build_dimension(self.title_countries, "country", by=self.by)

    @cached_property
    def bridge_title_genre(self) -> DataFrame:
        return build_bridge(self.title_genres, "show_id", "genre", by=self.by)

    @cached_property
    def bridge_title_director(self) -> DataFrame:
        return build_bridge(self.title_directors, "show_id", "director", by=self.by)

    @cached_property
    def bridge_title_country(self) -> DataFrame:
        return build_bridge(self.title_countries, "show_id", "country", by=self.by)

    def relation(self, name: str) -> DataFrame:
        return self.raw if name == "raw_titles" else getattr(self, name)

    # Links from title keys to values.  Bridge keys are hashes of the values,
    # so joining a bridge to its dimension gives back the title lists; here the
    # links are hashed straight from the lists, with no join and no distinct.
    def genre_links(self) -> DataFrame:
        return self.title_genres.select(surrogate_key("show_id").alias("title_key"), "genre")

    def director_links(self) -> DataFrame:
        return self.title_directors.select(surrogate_key("show_id").alias("title_key"), "director")

    def country_links(self) -> DataFrame:
        return self.title_countries.select(surrogate_key("show_id").alias("title_key"), "country")


STAR_RELATIONS = [
    "stg_titles", "dim_title", "dim_genre", "dim_director", "dim_country",
    "bridge_title_genre", "bridge_title_director", "bridge_title_country",
]
