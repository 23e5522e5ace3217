"""Building, storing and testing the whole warehouse.

``build_warehouse`` stages the landed titles, stores every star relation and
analysis in full, then runs every declared check on the stored tables.
``build_warehouse_gated`` checks each layer right after building it and skips
everything built on a failed layer.  ``refresh_catalog`` first loads the newest
acceptable catalogue file.  Stored tables are read back for the next layer, so
each layer is computed once and later layers start from stored data rather
than from a long lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import analyses, quality
from reelhouse.plans.catalog import STAR_RELATIONS, CatalogStar
from reelhouse.sources.sinks import publish_table

ANALYSIS_RELATIONS = list(analyses.ANALYSES)
WAREHOUSE_RELATIONS = STAR_RELATIONS + ANALYSIS_RELATIONS

# What each stored relation is built from.
DEPENDENCIES = {
    "raw_titles": [],
    "stg_titles": ["raw_titles"],
    "dim_title": ["stg_titles"],
    "dim_genre": ["stg_titles"],
    "dim_director": ["stg_titles"],
    "dim_country": ["stg_titles"],
    "bridge_title_genre": ["stg_titles"],
    "bridge_title_director": ["stg_titles"],
    "bridge_title_country": ["stg_titles"],
    "director_movie_tv_split": ["dim_title", "bridge_title_director", "dim_director"],
    "top_comedy_country": ["dim_title", "bridge_title_genre", "dim_genre", "bridge_title_country", "dim_country"],
    "top_director_by_year": ["dim_title", "bridge_title_director", "dim_director"],
    "avg_duration_by_genre": ["dim_title", "bridge_title_genre", "dim_genre"],
    "horror_comedy_directors": ["dim_title", "bridge_title_director", "dim_director", "bridge_title_genre", "dim_genre"],
    "content_mix_by_year": ["dim_title"],
    "acquisition_lag": ["dim_title"],
}


class StoredStar:
    """The star relations as stored tables of one database."""

    by = ()

    def __init__(self, spark: SparkSession, database: str, raw: DataFrame | None = None):
        self._spark, self._database, self._raw = spark, database, raw

    @cached_property
    def staged_star(self) -> CatalogStar:
        """The star derived from the stored titles, each of their lists computed once."""
        return CatalogStar(None, staged=self.relation("stg_titles")).with_stored_lists()

    def relation(self, name: str) -> DataFrame:
        if name == "raw_titles" and self._raw is not None:
            return self._raw
        return self._spark.table(f"{self._database}.{name}")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.relation(name)

    def genre_links(self) -> DataFrame:
        return self.bridge_title_genre.join(self.dim_genre, "genre_key").select("title_key", "genre")

    def director_links(self) -> DataFrame:
        return self.bridge_title_director.join(self.dim_director, "director_key").select("title_key", "director")

    def country_links(self) -> DataFrame:
        return self.bridge_title_country.join(self.dim_country, "country_key").select("title_key", "country")


def _build(name: str, raw: DataFrame, stored: StoredStar) -> DataFrame:
    """The DataFrame of one relation, computed from the layers already stored."""
    if name == "raw_titles":
        return raw
    if name == "stg_titles":
        return CatalogStar(raw).stg_titles
    if name in STAR_RELATIONS:
        return getattr(stored.staged_star, name)
    return analyses.ANALYSES[name](stored)


def _row_counts(stored: StoredStar, names: list[str]) -> DataFrame:
    frames = [stored.relation(n).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("relation"), "n_rows")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_warehouse(spark: SparkSession, raw: DataFrame, database: str = "catalog", as_of=None,
                    include_raw: bool = False) -> DataFrame:
    """Build and store every relation, then run all declared checks on the stored tables.

    Returns ``(relation, n_rows, n_failed_checks)`` per stored relation.  A
    failed check is reported (and marks the run failed, see
    :func:`run_failed`) but removes no table.  Rebuilding from the same input
    gives identical tables.
    """
    stored = StoredStar(spark, database, raw if not include_raw else None)
    names = (["raw_titles"] if include_raw else []) + WAREHOUSE_RELATIONS
    for name in names:
        publish_table(_build(name, raw, stored), name, database)
    report = quality.quality_report(stored, as_of, relations=set(names))
    failed = quality.failed_checks_per_relation(report)
    counts = _row_counts(stored, names)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("relation"))
    return (
        counts.join(failed, "relation", "left")
        .select("relation", "n_rows", F.coalesce("n_failed_checks", F.lit(0)).cast("bigint").alias("n_failed_checks"))
        .orderBy(order)
    )


def run_failed(summary: DataFrame) -> bool:
    """True when any relation of a build summary has failed checks."""
    return not summary.where(F.col("n_failed_checks") > 0).isEmpty()


def build_warehouse_gated(spark: SparkSession, raw: DataFrame, database: str = "catalog_gated",
                          as_of=None) -> DataFrame:
    """Build layer by layer, checking each relation right after it is stored.

    A relation is built only when every relation it is built from was built
    and passed its checks; otherwise it is skipped and not stored.  Returns
    ``(relation, status, n_rows, n_failed_checks)`` for all sixteen relations.
    """
    stored = StoredStar(spark, database)
    outcome: dict[str, tuple] = {}
    passed: set[str] = set()
    for name in ["raw_titles"] + WAREHOUSE_RELATIONS:
        if not all(dep in passed for dep in DEPENDENCIES[name]):
            outcome[name] = ("skipped", None, None)
            continue
        table = publish_table(_build(name, raw, stored), name, database)
        n_rows = table.count()
        has_checks = any(rel == name for rel, _, _ in quality.DECLARED_CHECKS)
        n_failed = 0
        if has_checks:
            report = quality.quality_report(stored, as_of, relations={name})
            n_failed = report.where(F.col("n_failures") > 0).count()
        outcome[name] = ("built", n_rows, n_failed)
        if n_failed == 0:
            passed.add(name)
    rows = [(name, *outcome[name]) for name in ["raw_titles"] + WAREHOUSE_RELATIONS]
    return spark.createDataFrame(rows, "relation string, status string, n_rows bigint, n_failed_checks bigint")


def refresh_catalog(spark: SparkSession, files: DataFrame, database: str = "catalog_refresh",
                    as_of=None) -> DataFrame:
    """Daily refresh from landed files: load the newest acceptable file, rebuild, check.

    With no acceptable file nothing is replaced and the result is empty.
    """
    from reelhouse.plans.ingest import accepted_raw_titles

    raw = accepted_raw_titles(spark, files)
    if raw is None:
        return spark.createDataFrame([], "relation string, n_rows bigint, n_failed_checks bigint")
    return build_warehouse(spark, raw, database, as_of, include_raw=True)
