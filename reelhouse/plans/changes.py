"""The catalogue change feed: de-duplication, upserts, version history, delivery lateness.

A change row carries ``change_id`` (unique per change; redeliveries repeat it
with identical values), ``changed_at`` (when it happened at the source),
``extracted_at`` (when it was delivered), ``op`` (``upsert`` or ``delete``)
and the twelve title columns.  Changes are ordered by ``(changed_at,
change_id)``; delivery order plays no part in which version wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.matches import rows_matching
from reelhouse.plans.catalog import TITLE_COLUMNS

CHANGE_COLUMNS = ["change_id", "changed_at", "extracted_at", "op"] + TITLE_COLUMNS


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; redelivered copies are identical, so any copy serves."""
    return changes.select(*CHANGE_COLUMNS).dropDuplicates(["change_id"])


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per ``show_id`` the change with the greatest ``changed_at``, ties to the larger ``change_id``.

    A ``max`` over ``(changed_at, change_id, ...)`` structs: combinable map-side,
    so a title changed very often never gathers all its changes in one task,
    and order-independent, so repeated or regrouped changes give the same winner.
    """
    ranked = F.struct(
        F.col("changed_at"), F.col("change_id"), F.col("op"),
        *[F.col(c) for c in TITLE_COLUMNS if c != "show_id"],
    )
    return (
        changes.select("show_id", ranked.alias("w"))
        .groupBy("show_id").agg(F.max("w").alias("w"))
        .select("show_id", "w.*")
    )


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change feed into a catalogue of title rows.

    Every row of a changed ``show_id`` is replaced by its winning upsert, or
    removed when the winner is a delete; rows of unchanged ids stay as they
    are, repeats included.  The result depends only on the set of changes, so
    applying the same changes again changes nothing.
    """
    winners = winning_changes(changes)
    untouched = current.select(*TITLE_COLUMNS).join(winners.select("show_id"), "show_id", "left_anti")
    return untouched.select(*TITLE_COLUMNS).unionByName(winners.where(F.col("op") == "upsert").select(*TITLE_COLUMNS))


def apply_winners(current: DataFrame, winners: DataFrame) -> DataFrame:
    """:func:`apply_changes` for stored winners, read several times so that unchanged titles stay in place."""
    untouched = rows_matching(current.select(*TITLE_COLUMNS), winners.where("show_id is not null"), ["show_id"], keep=False)
    return untouched.unionByName(winners.where(F.col("op") == "upsert").select(*TITLE_COLUMNS))


def next_change(deduped: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each change with ``_next``: the following change of its title (``changed_at``, ``op``).

    Changes are ordered by ``(changed_at, change_id)``.  Instead of one window
    over a title's whole history (a title changed very often would be sorted
    in one task), the next change is looked up in two small steps: within the
    title's time bucket, and otherwise as the first change of the title's
    next non-empty bucket.  The second window runs over one row per
    ``(title, bucket)``, so its size is bounded by the time span, not by the
    number of changes.
    """
    bucket = F.floor(F.unix_seconds(F.col("changed_at")) / bucket_seconds).cast("bigint")
    rows = deduped.withColumn("_bucket", bucket)
    within = Window.partitionBy("show_id", "_bucket").orderBy("changed_at", "change_id")
    rows = rows.withColumn("_next_in", F.lead(F.struct("changed_at", "op")).over(within))
    firsts = (
        rows.groupBy("show_id", "_bucket")
        .agg(F.min(F.struct("changed_at", "change_id", "op")).alias("_first"))
    )
    across = Window.partitionBy("show_id").orderBy("_bucket")
    following = firsts.select(
        "show_id", "_bucket",
        F.lead(F.struct(F.col("_first.changed_at").alias("changed_at"), F.col("_first.op").alias("op"))).over(across)
        .alias("_next_bucket"))
    return (
        rows.join(following, ["show_id", "_bucket"], "left")
        .withColumn("_next", F.coalesce("_next_in", "_next_bucket"))
        .drop("_bucket", "_next_in", "_next_bucket")
    )


def title_version_history(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Validity interval of every upserted version: ``valid_from`` to the next change of its title."""
    with_next = next_change(dedup_changes(changes), bucket_seconds)
    return with_next.where(F.col("op") == "upsert").select(
        "change_id", "show_id",
        F.col("changed_at").alias("valid_from"),
        F.col("_next.changed_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
        F.coalesce(F.col("_next.op") == "delete", F.lit(False)).alias("ended_by_delete"),
        *[c for c in TITLE_COLUMNS if c != "show_id"],
    )


def late_changes(changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Changes delivered after a newer change of the same title.

    A change ``c`` is overtaken by ``d`` when ``d`` is newer and was delivered
    earlier.  Such a ``d`` happened inside ``[c.changed_at, c.extracted_at)``,
    so candidates are found by a bucketed range join: ``c`` is spread over the
    time buckets of that interval, ``d`` sits in the bucket of its
    ``changed_at``, and the exact conditions are applied after an equi-join on
    ``(show_id, bucket)``.  Work grows with the overlap of delivery intervals,
    not with the square of a title's change count.
    """
    deduped = dedup_changes(changes).select("change_id", "show_id", "changed_at", "extracted_at")
    secs = F.unix_seconds
    spread = F.sequence(
        F.floor(secs(F.col("changed_at")) / bucket_seconds).cast("bigint"),
        F.floor(secs(F.col("extracted_at")) / bucket_seconds).cast("bigint"),
    )
    late = deduped.where(F.col("extracted_at") > F.col("changed_at")).select(
        "change_id", "show_id", "changed_at", "extracted_at", F.explode(spread).alias("_bucket"))
    newer = deduped.select(
        F.col("show_id"), F.col("change_id").alias("d_id"), F.col("changed_at").alias("d_changed"),
        F.col("extracted_at").alias("d_extracted"),
        F.floor(secs(F.col("changed_at")) / bucket_seconds).cast("bigint").alias("_bucket"))
    pairs = late.join(newer, ["show_id", "_bucket"]).where(
        ((F.col("d_changed") > F.col("changed_at"))
         | ((F.col("d_changed") == F.col("changed_at")) & (F.col("d_id") > F.col("change_id"))))
        & (F.col("d_extracted") < F.col("extracted_at"))
    )
    return (
        pairs.groupBy("change_id", "show_id", "changed_at", "extracted_at")
        .agg(F.count(F.lit(1)).alias("n_overtaking"),
             F.min("d_extracted").alias("_first"))
        .select("change_id", "show_id", "changed_at", "extracted_at", "n_overtaking",
                F.floor((F.unix_micros(F.col("extracted_at")) - F.unix_micros(F.col("_first"))) / 1_000_000)
                .cast("bigint").alias("max_delay_seconds"))
    )


def most_changed_titles(changes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles with the most distinct changes, ties to the smaller ``show_id``."""
    per_title = (
        dedup_changes(changes).groupBy("show_id")
        .agg(F.count(F.lit(1)).alias("n_changes"),
             F.count_if(F.col("op") == "delete").alias("n_deletes"),
             F.min("changed_at").alias("first_changed_at"),
             F.max("changed_at").alias("last_changed_at"))
    )
    top = per_title.orderBy(F.desc("n_changes"), F.asc("show_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_changes"), F.asc("show_id")))
    return top.select(rank.alias("rank"), "show_id", "n_changes", "n_deletes",
                      "first_changed_at", "last_changed_at")


def _row_signature() -> F.Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in TITLE_COLUMNS])), 256)


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each ``show_id`` as added, removed or changed between two catalogues.

    Rows are compared as multisets through a signature of all twelve columns;
    identical titles give no row.
    """
    def counted(df, side):
        return (df.select(F.col("show_id").alias(f"{side}_id"), _row_signature().alias(f"{side}_sig"))
                .groupBy(f"{side}_id", f"{side}_sig").agg(F.count(F.lit(1)).alias(f"n_{side}")))

    o, n = counted(old, "old"), counted(new, "new")
    cond = (F.col("old_sig") == F.col("new_sig")) & F.col("old_id").eqNullSafe(F.col("new_id"))
    joined = o.join(n, cond, "full_outer").select(
        F.coalesce("old_id", "new_id").alias("show_id"),
        F.coalesce("n_old", F.lit(0)).alias("n_old"), F.coalesce("n_new", F.lit(0)).alias("n_new"))
    per_title = joined.groupBy("show_id").agg(
        F.sum("n_old").cast("bigint").alias("old_rows"), F.sum("n_new").cast("bigint").alias("new_rows"),
        F.bool_or(F.col("n_old") != F.col("n_new")).alias("_differs"))
    status = (F.when(F.col("old_rows") == 0, "added")
              .when(F.col("new_rows") == 0, "removed")
              .otherwise("changed"))
    return per_title.where("_differs").select("show_id", status.alias("status"), "old_rows", "new_rows")


def _previous_change(deduped: DataFrame, bucket_seconds: int) -> DataFrame:
    """Each change with ``previous``, the one before it of the same title: its ``changed_at``, ``change_id`` and ``op``.

    As in :func:`next_change`, no window runs over all changes of a title.
    """
    own = F.struct("changed_at", "change_id", "op")
    rows = deduped.withColumn("_bucket", F.floor(F.unix_seconds("changed_at") / bucket_seconds))
    within = Window.partitionBy("show_id", "_bucket").orderBy("changed_at", "change_id")
    rows = rows.withColumn("_within", F.lag(own).over(within))
    across = Window.partitionBy("show_id").orderBy("_bucket")
    before = (rows.groupBy("show_id", "_bucket").agg(F.max(own).alias("_last"))
              .select("show_id", "_bucket", F.lag("_last").over(across).alias("_before")))
    return (rows.join(before, ["show_id", "_bucket"]).withColumn("previous", F.coalesce("_within", "_before"))
            .drop("_bucket", "_within", "_before"))


def title_field_changes(current: DataFrame, changes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """What each new version of a title changed: a row per upsert and column whose value differs from the version before.

    The version before is the title's previous change, or for its first change the row of ``current`` with its id. There is
    none after a delete, for an unknown id, or if ``current`` has different rows with that id. Values are compared as text.
    """
    fields = [c for c in TITLE_COLUMNS if c != "show_id"]
    version = F.struct(*fields)
    deduped = dedup_changes(changes)
    upserts = (_previous_change(deduped.select("change_id", "show_id", "changed_at", "op"), bucket_seconds)
               .where("op = 'upsert'").select("change_id", "previous"))
    versions = deduped.where("op = 'upsert'").select("change_id", "show_id", "changed_at", version.alias("new"))
    later = (upserts.where("previous.op = 'upsert'").select("change_id", F.col("previous.change_id").alias("old_id"))
             .join(versions.select(F.col("change_id").alias("old_id"), F.col("new").alias("old")), "old_id").drop("old_id"))
    first = versions.join(upserts.where("previous is null"), "change_id", "left_semi").select("change_id", "show_id")
    landed = (current.select("show_id", version.alias("row")).join(first, "show_id", "left_semi").groupBy("show_id")
              .agg(F.min("row").alias("old"), F.max("row").alias("_other")).where("old <=> _other").drop("_other"))
    old = later.unionByName(first.join(landed, "show_id").select("change_id", "old"))
    changed = F.filter(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
                                 for c in fields]), lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (versions.join(old, "change_id").select("change_id", "show_id", "changed_at", F.explode(changed).alias("f"))
            .select("change_id", "show_id", "changed_at", "f.*"))
