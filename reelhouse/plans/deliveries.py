"""Catalogue deliveries beside the snapshot and the change feed: consolidation and an audit of deletes.

``files`` are deliveries as :mod:`reelhouse.plans.ingest` takes them. A rejected one is left out whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.asof import last_before
from reelhouse.plans.catalog import TITLE_COLUMNS
from reelhouse.plans.changes import dedup_changes
from reelhouse.plans.ingest import file_verdicts
from reelhouse.sources import catalog_files as csv


def delivered_records(files: DataFrame) -> DataFrame:
    """Records of all ``files`` as text: ``file_id``, ``landed_at`` and the title columns."""
    parsed = csv.named_columns(csv.parse_files(files), TITLE_COLUMNS)
    return parsed.select("file_id", *TITLE_COLUMNS).join(files.select("file_id", "landed_at"), "file_id")


def accepted_files(files: DataFrame) -> DataFrame:
    """The deliveries that pass the title contract, judged once."""
    accepted = file_verdicts(files).where("accepted").select("file_id").checkpoint()
    return files.join(accepted, "file_id", "left_semi")


def consolidate_catalog(snapshot: DataFrame, changes: DataFrame, files: DataFrame) -> DataFrame:
    """One current catalogue from all sources: title columns, ``source`` and ``version_at``.

    The latest change or delivered record of a title replaces its rows of the snapshot, and a latest delete removes them. At
    equal times a change beats a delivery, then the larger id wins. A ``max`` over versions finds the winner, so the sources may
    come in any order and any number of times. Titles without a version keep their rows.
    """
    fields = [c for c in TITLE_COLUMNS if c != "show_id"]

    def versions(rows: DataFrame, at: str, source: str, number: str, deleted: F.Column) -> DataFrame:
        version = F.struct(F.col(at).alias("version_at"), F.lit(source == "change").alias("first"), F.col(number).alias("number"),
                           deleted.alias("deleted"), *fields)
        return rows.where("show_id is not null").select("show_id", version.alias("v"), F.lit(source).alias("source"))

    changed = versions(changes, "changed_at", "change", "change_id", F.col("op") == "delete")
    delivered = versions(delivered_records(accepted_files(files)), "landed_at", "delivery", "file_id", F.lit(False))
    winners = changed.unionByName(delivered).groupBy("show_id").agg(F.max(F.struct("v", "source")).alias("w"))
    winners = winners.select("show_id", "w.source", "w.v.*").checkpoint()
    kept = (snapshot.join(winners.select("show_id"), "show_id", "left_anti")
            .select(*TITLE_COLUMNS, F.lit("snapshot").alias("source"), F.lit(None).cast("timestamp").alias("version_at")))
    return kept.unionByName(winners.where("not deleted").select(*TITLE_COLUMNS, "source", "version_at"))


def delete_readd_audit(changes: DataFrame, files: DataFrame) -> DataFrame:
    """Titles that a delivery lands although the change feed had deleted them by then, rejected deliveries included."""
    landed = (delivered_records(files).where("show_id is not null")
              .groupBy("file_id", "show_id", "landed_at").agg(F.count("*").alias("n_records")))
    events = dedup_changes(changes).select("show_id", "changed_at", "change_id", "op")
    return (last_before(landed, events, "show_id", "landed_at", "changed_at", "change_id").where("event.op = 'delete'")
            .join(file_verdicts(files).select("file_id", "accepted"), "file_id")
            .select("file_id", "show_id", "landed_at", "event.change_id", F.col("event.changed_at").alias("deleted_at"), "n_records", "accepted"))
