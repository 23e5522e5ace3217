"""The landed catalogue as a stored table that changes are merged into.

The table is partitioned by a hash of ``show_id``, and a merge rewrites only the partitions of changed titles. It keeps
the winning change of each title, deletes included, beside the titles never changed. The winner is a ``max`` over
``(changed_at, change_id)``, so changes may come late, repeatedly and in any order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.matches import split_by_match
from reelhouse.plans import changes
from reelhouse.plans.catalog import TITLE_COLUMNS
from reelhouse.sources.partitions import child_names, is_complete, last_step, overwrite_partitions, store_step
from reelhouse.sources.tables import COMPRESSION

BUCKET = "bucket"
TITLES_PER_BUCKET = 100_000
# A title never changed has no change columns.
TITLE_STATES = "show_id string, changed_at timestamp, change_id bigint, op string, " + ", ".join(
    f"`{c}` string" for c in TITLE_COLUMNS if c != "show_id")


def _current(states: DataFrame) -> DataFrame:
    return states.where("op is null or op = 'upsert'").select(*TITLE_COLUMNS)


class StoredTitles:
    """The table under ``folder``, begun with the rows of ``base`` if it does not exist yet."""

    def __init__(self, spark: SparkSession, folder: str, base: DataFrame):
        self._spark, self._steps = spark, f"{folder}/steps"
        begun = [int(n.split("=")[1]) for n in child_names(spark, folder) if n.startswith("buckets=")]
        n_buckets = begun[0] if begun else base.count() // TITLES_PER_BUCKET + 1
        self.folder = f"{folder}/buckets={n_buckets}"
        self._bucket = F.pmod(F.xxhash64("show_id"), F.lit(n_buckets)).cast("int")
        if not is_complete(spark, self.folder):
            never = [F.lit(None).cast(t).alias(c) for c, t in (("changed_at", "timestamp"), ("change_id", "bigint"), ("op", "string"))]
            states = base.select(*TITLE_COLUMNS, *never).withColumn(BUCKET, self._bucket)
            (states.repartition(BUCKET).write.mode("overwrite").option("compression", COMPRESSION)
             .partitionBy(BUCKET).parquet(self.folder))

    def _states(self) -> DataFrame:
        return self._spark.read.schema(f"{TITLE_STATES}, {BUCKET} int").parquet(self.folder)

    def titles(self) -> DataFrame:
        """The current catalogue."""
        return _current(self._states())

    def merge(self, feed: DataFrame, number: int | None = None,
              before: Callable[[DataFrame, DataFrame, DataFrame], None] | None = None) -> None:
        """Merge changes into the partitions of the titles they change.

        A merge that may be repeated after a stop has a ``number``; without one, the last merge is finished first in case
        it stopped. ``before`` is called with the catalogue before and after the merge and the changed ids, while the
        table still holds the former.
        """
        if number is None:
            last = last_step(self._spark, self._steps)
            if last is not None:
                overwrite_partitions(self._step(last), self.folder, BUCKET)
            number = (last or 0) + 1
        fresh = changes.winning_changes(feed).withColumn(BUCKET, self._bucket).persist()
        try:
            touched = [r[0] for r in fresh.select(BUCKET).distinct().collect()]
            if not touched:
                return
            stored = self._states().where(F.col(BUCKET).isin(touched))
            winners = changes.winning_changes(stored.where("op is not null").unionByName(fresh)).withColumn(BUCKET, self._bucket)
            # Titles that surely did not change stay in the order they are read in, partition by partition.
            in_doubt, unchanged = split_by_match(stored.where("op is null"), winners, ["show_id"])
            moved = in_doubt.join(winners.select("show_id"), "show_id", "left_anti").unionByName(winners).repartition(BUCKET)
            merged = store_step(unchanged.unionByName(moved), self._steps, number)
            if before is not None:
                others = self._states().where(~F.col(BUCKET).isin(touched))
                before(self.titles(), _current(others.unionByName(merged)), fresh.select("show_id"))
        finally:
            fresh.unpersist()
        overwrite_partitions(merged, self.folder, BUCKET)

    def _step(self, number: int) -> DataFrame:
        return self._spark.read.schema(f"{TITLE_STATES}, {BUCKET} int").parquet(f"{self._steps}/step={number}")
