"""Streaming jobs over the catalogue change feed.

Every job keeps its progress in a checkpoint folder and its results in partitioned tables. A micro-batch writes under
its own number, so one that is repeated after a stop loses and counts nothing twice. An output and its checkpoint
belong together.

* De-duplication keeps the ids it has seen in the state store (no watermark, since a redelivery may
  come arbitrarily late) and appends each new change once to a file sink.
* Hourly counts and rule failures add a few counted rows for each batch, which readers sum up.
* The upserted catalogue is a stored table in which a batch rewrites only the partitions of titles it changes.
* The content mix subtracts the titles that a batch changes as they were and adds them as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.contract import Contract
from reelhouse.operators.matches import rows_matching
from reelhouse.plans import analyses, changes
from reelhouse.plans.catalog import TITLE_CONTRACT, dim_title, in_title_groups, stage_titles, title_groups
from reelhouse.plans.stored_titles import StoredTitles
from reelhouse.sources.partitions import read_steps, store_step
from reelhouse.sources.tables import store_rows

HOUR_TITLES = "hour bigint, show_id string, n_changes bigint, n_upserts bigint, n_deletes bigint"
RULE_COUNTS = "column string, check string, n_failures bigint"
ADDITIONS = "year_added bigint, movies_added bigint, tv_shows_added bigint, total_added bigint"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _watchable(spark: SparkSession, path: str) -> str:
    """File sources watch folders; a single file is watched through a one-file glob."""
    if not path.endswith("]") and _is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``source`` (a Parquet file or folder of files) as a stream."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_watchable(spark, source)).select(*changes.CHANGE_COLUMNS)


def _finish(query) -> None:
    query.awaitTermination()


@contextmanager
def kept_in_memory(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch that is read more than once, computed once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def dedup_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every distinct change once to ``output``; return the output table."""
    query = (
        change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output)
    )
    _finish(query)
    return spark.read.parquet(output)


def _count_hours(batch: DataFrame) -> DataFrame:
    """Changes per title and the UTC hour they happened in, whatever the session time zone."""
    hour = F.floor(F.unix_seconds(F.col("changed_at")) / 3600).cast("bigint")
    return batch.where("changed_at is not null").groupBy(hour.alias("hour"), "show_id").agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_if(F.col("op") == "upsert").alias("n_upserts"),
        F.count_if(F.col("op") == "delete").alias("n_deletes"))


def hourly_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct changes per UTC hour of ``changed_at``, late deliveries included.

    No watermark is set, as a change delivered days late must still count in its own hour.
    """
    query = (
        change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: store_step(_count_hours(batch), output, batch_id))
        .trigger(availableNow=True).start()
    )
    _finish(query)
    summed = [F.sum(c).alias(c) for c in ("n_changes", "n_upserts", "n_deletes")]
    titles = read_steps(spark, output, HOUR_TITLES).groupBy("hour", "show_id").agg(*summed)
    return (titles.groupBy("hour").agg(*summed, F.count("show_id").alias("n_titles"))
            .select(F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "n_changes", "n_upserts", "n_deletes", "n_titles"))


def contract_monitor_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                            contract: Contract = TITLE_CONTRACT,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running failure counts per row rule over distinct upserts (deletes are not checked)."""
    preds = contract.row_rule_failures()
    failed = F.filter(F.array(*[F.when(p, F.struct(F.lit(c).alias("column"), F.lit(chk).alias("check")))
                                for (c, chk), p in preds.items()]), lambda x: x.isNotNull())
    counts = (
        change_stream(spark, source, max_files_per_trigger).dropDuplicates(["change_id"])
        .where(F.col("op") == "upsert")
        .select(F.explode(failed).alias("r")).select("r.column", "r.check")
        .groupBy("column", "check").agg(F.count(F.lit(1)).alias("n_failures"))
    )
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: store_step(batch, output, batch_id))
        .trigger(availableNow=True).start()
    )
    _finish(query)
    rules = spark.createDataFrame([(c, chk) for (c, chk) in preds], "column string, check string")
    # Each batch stores the new totals of the rules it raised, and totals only grow.
    totals = read_steps(spark, output, RULE_COUNTS).groupBy("column", "check").agg(F.max("n_failures").alias("n_failures"))
    return rules.join(totals, ["column", "check"], "left").select(
        "column", "check", F.coalesce("n_failures", F.lit(0)).cast("bigint").alias("n_failures"))


def title_upsert_stream(spark: SparkSession, base: DataFrame, source: str, output: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        before: Callable[[DataFrame, DataFrame, DataFrame, int], None] | None = None) -> DataFrame:
    """``base`` upserted with every change read so far, stored under ``output``.

    ``base`` is read once, when the output is begun. ``before`` is called before each update with the
    catalogue before and after it, the changed ids and the number of the update.
    """
    stored = StoredTitles(spark, output, base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = batch_id + 1
        stored.merge(batch, number, before and (lambda old, new, changed: before(old, new, changed, number)))

    query = (
        change_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
        .trigger(availableNow=True).start()
    )
    _finish(query)
    return stored.titles()


def _additions(catalogue: DataFrame) -> DataFrame:
    return analyses.additions_by_year(dim_title(stage_titles(catalogue)))


def additions_changed(old: DataFrame, new: DataFrame, changed: DataFrame) -> DataFrame:
    """What an update of the catalogue adds to the yearly counts; negative where it takes away.

    Staging keeps one row for each title and type, so a change can bring up or hide another title of the same name. All
    titles that share a name and type with a changed one are staged as they were and as they are; no others.
    """
    changed = changed.where("show_id is not null")
    touched = rows_matching(old, changed, ["show_id"]).unionByName(rows_matching(new, changed, ["show_id"]))
    groups = store_rows(title_groups(touched).distinct())
    before, after = (_additions(in_title_groups(titles, groups)) for titles in (old, new))
    counts = before.columns[1:]
    taken = before.select("year_added", *[(-F.col(c)).alias(c) for c in counts])
    return after.unionByName(taken).groupBy("year_added").agg(*[F.sum(c).alias(c) for c in counts])


def content_mix_stream(spark: SparkSession, base: DataFrame, source: str, output: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly movie/TV addition mix of the upserted catalogue, kept current by what each batch adds and takes away."""
    mix = f"{output}/additions"
    store_step(_additions(base), mix, 0)

    def update_mix(old: DataFrame, new: DataFrame, changed: DataFrame, number: int) -> None:
        store_step(additions_changed(old, new, changed), mix, number)

    title_upsert_stream(spark, base, source, f"{output}/titles", checkpoint, max_files_per_trigger, update_mix)
    additions = read_steps(spark, mix, ADDITIONS)
    counts = [F.sum(c).alias(c) for c in additions.columns[1:4]]
    return analyses.with_tv_share(additions.groupBy("year_added").agg(*counts).where("total_added > 0")).orderBy("year_added")
