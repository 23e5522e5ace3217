"""The warehouse's declared data tests and their combined report.

Checks read relations through a ``relation(name)`` lookup, so they run on a
lazily built :class:`~reelhouse.plans.catalog.CatalogStar` as well as on
stored tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import checks
from reelhouse.plans.catalog import TITLE_TYPES

NOT_NULL = [
    ("raw_titles", "show_id"),
    ("stg_titles", "show_id"), ("stg_titles", "type"), ("stg_titles", "title"),
    ("dim_title", "title_key"), ("dim_title", "show_id"),
    ("dim_genre", "genre_key"), ("dim_genre", "genre"),
    ("dim_director", "director_key"), ("dim_director", "director"),
    ("dim_country", "country_key"), ("dim_country", "country"),
    ("bridge_title_genre", "title_key"), ("bridge_title_genre", "genre_key"),
    ("bridge_title_director", "title_key"), ("bridge_title_director", "director_key"),
    ("bridge_title_country", "title_key"), ("bridge_title_country", "country_key"),
]
UNIQUE = [
    ("stg_titles", "show_id"),
    ("dim_title", "title_key"), ("dim_title", "show_id"),
    ("dim_genre", "genre_key"), ("dim_genre", "genre"),
    ("dim_director", "director_key"), ("dim_director", "director"),
    ("dim_country", "country_key"), ("dim_country", "country"),
]
ACCEPTED_VALUES = [("stg_titles", "type"), ("dim_title", "type")]
ACCEPTED_RANGE = [("dim_title", "duration_minutes")]
RELATIONSHIPS = [
    ("bridge_title_genre", "title_key", "dim_title", "title_key"),
    ("bridge_title_genre", "genre_key", "dim_genre", "genre_key"),
    ("bridge_title_director", "title_key", "dim_title", "title_key"),
    ("bridge_title_director", "director_key", "dim_director", "director_key"),
    ("bridge_title_country", "title_key", "dim_title", "title_key"),
    ("bridge_title_country", "country_key", "dim_country", "country_key"),
]
NOT_IN_FUTURE = [("stg_titles", "date_added")]
BRIDGES = [
    ("bridge_title_genre", "genre_key"),
    ("bridge_title_director", "director_key"),
    ("bridge_title_country", "country_key"),
]

# Relation each declared check belongs to, in declaration order.
DECLARED_CHECKS = (
    [(r, c, "not_null") for r, c in NOT_NULL]
    + [(r, c, "unique") for r, c in UNIQUE]
    + [(r, c, "accepted_values") for r, c in ACCEPTED_VALUES]
    + [(r, c, "accepted_range") for r, c in ACCEPTED_RANGE]
    + [(r, c, "relationships") for r, c, _, _ in RELATIONSHIPS]
    + [(r, c, "not_in_future") for r, c in NOT_IN_FUTURE]
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_counts(star, relations: set[str] | None = None) -> DataFrame:
    """Null count of every tested column, one aggregate per relation, zeros included."""
    frames = []
    by_relation: dict[str, list[str]] = {}
    for rel, col in NOT_NULL:
        if relations is None or rel in relations:
            by_relation.setdefault(rel, []).append(col)
    for rel, cols in by_relation.items():
        agg = star.relation(rel).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        entries = [F.struct(F.lit(rel).alias("relation"), F.lit(c).alias("column"),
                            F.col(c).cast("bigint").alias("n_failures")) for c in cols]
        frames.append(agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    return _union(frames)


def unique_violations(star) -> DataFrame:
    frames = [
        checks.check_unique(star.relation(rel), col)
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column"),
                F.col("value").cast("string").alias("value"), "n_records")
        for rel, col in UNIQUE
    ]
    return _union(frames)


def accepted_values_violations(star) -> DataFrame:
    frames = [
        checks.check_accepted_values(star.relation(rel), col, TITLE_TYPES)
        .select(F.lit(rel).alias("relation"), F.lit(col).alias("column"), "value", "n_records")
        for rel, col in ACCEPTED_VALUES
    ]
    return _union(frames)


def accepted_range_violations(star) -> DataFrame:
    return checks.check_accepted_range(star.dim_title, "duration_minutes", min_value=1).select(
        "title_key", "show_id", "duration_minutes")


def relationship_violations(star) -> DataFrame:
    frames = [
        checks.check_relationships(star.relation(child), col, star.relation(parent), field)
        .select(F.lit(child).alias("relation"), F.lit(col).alias("column"), F.col(col).alias("value"))
        for child, col, parent, field in RELATIONSHIPS
    ]
    return _union(frames)


def not_in_future_violations(star, as_of=None) -> DataFrame:
    return checks.check_not_in_future(star.stg_titles, "date_added", as_of).select("show_id", "date_added")


def bridge_pair_repeats(star) -> DataFrame:
    """Bridge rows whose (title, value) pair occurs more than once."""
    frames = [
        star.relation(rel).groupBy("title_key", F.col(key).alias("value_key"))
        .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
        .select(F.lit(rel).alias("relation"), "title_key", "value_key", "n_records")
        for rel, key in BRIDGES
    ]
    return _union(frames)


def quality_report(star, as_of=None, relations: set[str] | None = None) -> DataFrame:
    """All declared checks with their failure counts: ``(relation, column, check, n_failures)``.

    not_null, accepted_range, relationships and not_in_future count failing
    rows; unique and accepted_values count distinct offending values.  Every
    check is evaluated; none stops the others.  ``relations`` limits the report
    to checks on those relations.

    Checks are fused so that each relation is read a few times at most: one
    aggregate holds all its row rules, one unpivoted grouping finds repeated
    values of all its unique columns, and bridges are checked against each
    parent dimension with a single anti join.

    A star of several catalogues (its ``by`` columns) gives counts for each of them, with these columns first. A
    catalogue without rows in a relation has no counts for it.
    """
    wanted = [chk for chk in DECLARED_CHECKS if relations is None or chk[0] in relations]
    rels = list(dict.fromkeys(r for r, _, _ in wanted))
    frames = []
    for rel in rels:
        frames.extend(_relation_checks(star, rel, {(c, k) for r, c, k in wanted if r == rel}, as_of))
    frames.extend(_relationship_checks(star, {(r, c) for r, c, k in wanted if k == "relationships"}))
    found = _union(frames)
    order = F.array_position(
        F.array(*[F.lit(f"{r}|{c}|{k}") for r, c, k in wanted]),
        F.concat_ws("|", "relation", "column", "check"))
    return found.orderBy(order)


def _entry(rel: str, col: str, check: str, value: F.Column) -> F.Column:
    return F.struct(F.lit(rel).alias("relation"), F.lit(col).alias("column"), F.lit(check).alias("check"),
                    value.cast("bigint").alias("n_failures"))


def _counts(rows: DataFrame, by: tuple, entries: list[F.Column]) -> DataFrame:
    return rows.groupBy(*by).agg(F.array(*entries).alias("e")).select(*by, F.explode("e").alias("r")).select(*by, "r.*")


def _relation_checks(star, rel: str, checks_here: set, as_of) -> list[DataFrame]:
    df, by = star.relation(rel), star.by
    entries = []
    for r, c in NOT_NULL:
        if r == rel and (c, "not_null") in checks_here:
            entries.append(_entry(rel, c, "not_null", F.count_if(F.col(c).isNull())))
    for r, c in ACCEPTED_VALUES:
        if r == rel and (c, "accepted_values") in checks_here:
            bad = F.col(c).isNotNull() & ~F.col(c).isin(list(TITLE_TYPES))
            entries.append(_entry(rel, c, "accepted_values", F.count_distinct(F.when(bad, F.col(c)))))
    for r, c in ACCEPTED_RANGE:
        if r == rel and (c, "accepted_range") in checks_here:
            entries.append(_entry(rel, c, "accepted_range", F.count_if(F.col(c).isNotNull() & (F.col(c) < 1))))
    for r, c in NOT_IN_FUTURE:
        if r == rel and (c, "not_in_future") in checks_here:
            limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
            entries.append(_entry(rel, c, "not_in_future", F.count_if(F.col(c).isNotNull() & (F.col(c) > limit))))
    frames = []
    if entries:
        frames.append(_counts(df, by, entries))
    unique_cols = [c for r, c in UNIQUE if r == rel and (c, "unique") in checks_here]
    if unique_cols:
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                          for c in unique_cols])
        counted = (
            df.select(*by, F.explode(pairs).alias("p")).select(*by, "p.column", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy(*by, "column", "value").agg(F.count(F.lit(1)).alias("_n"))
        )
        per_column = [_entry(rel, c, "unique", F.count_if((F.col("column") == c) & (F.col("_n") > 1)))
                      for c in unique_cols]
        frames.append(_counts(counted, by, per_column))
    return frames


def _relationship_checks(star, tested: set) -> list[DataFrame]:
    """One anti join per parent dimension over the keys of every bridge that refers to it."""
    by = star.by
    by_parent: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for child, col, parent, field in RELATIONSHIPS:
        if (child, col) in tested:
            by_parent.setdefault((parent, field), []).append((child, col))
    frames = []
    for (parent, field), children in by_parent.items():
        keys = _union([
            star.relation(child).where(F.col(col).isNotNull())
            .select(*by, F.lit(child).alias("relation"), F.lit(col).alias("column"), F.col(col).alias("_key"))
            for child, col in children])
        parent_keys = star.relation(parent).select(*by, F.col(field).alias("_key")).where(F.col("_key").isNotNull())
        orphans = keys.join(parent_keys.distinct(), [*by, "_key"], "left_anti")
        per_child = [_entry(child, col, "relationships",
                            F.count_if((F.col("relation") == child) & (F.col("column") == col)))
                     for child, col in children]
        frames.append(_counts(orphans, by, per_child))
    return frames


def failed_checks_per_relation(report: DataFrame) -> DataFrame:
    """Number of checks with failures per relation."""
    return report.groupBy("relation").agg(F.count_if(F.col("n_failures") > 0).alias("n_failed_checks"))
