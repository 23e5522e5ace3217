"""Validating and loading landed catalogue files.

Every delivery of ``catalog_files`` (``file_id``, ``file_name``,
``landed_at``, ``body``) is judged as a whole: its header must name exactly
the contract columns, no record may have more fields than the header, and
every rule of the title contract must hold on its records.  A failing file is
rejected whole; the raw table is replaced only by an accepted file and always
ends as the records of the last accepted delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.contract import column_drift, coerce
from reelhouse.plans.catalog import TITLE_COLUMNS, TITLE_CONTRACT
from reelhouse.session import run_folder
from reelhouse.sources import catalog_files as csv
from reelhouse.sources.sinks import publish_table

DELIVERY_ORDER = ("landed_at", "file_id")


def landed_bodies(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Land every body as its own file in a fresh folder and read the files back whole."""
    folder = run_folder(spark, "landing")
    csv.land_files(files, folder)
    return csv.read_landed_files(spark, folder)


def csv_scan(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every cell of every landed record: ``(file_id, record_no, column, value)``."""
    return csv.long_records(csv.parse_files(landed_bodies(spark, files)))


def contract_columns(files: DataFrame) -> DataFrame:
    """Header names unknown to the contract and contract columns missing from it, per file."""
    headers = csv.header_names(files)
    return headers.select("file_id", F.explode(column_drift(F.col("header"), TITLE_COLUMNS)).alias("d")).select(
        "file_id", "d.column", "d.problem")


def file_verdicts(files: DataFrame) -> DataFrame:
    """Judge every delivery: ``file_id, file_name, landed_at, accepted, n_records``.

    Records are first grouped by ``(file_id, show_id)``, which finds repeated ids and counts bad
    rows in one pass over the parsed records.
    """
    headers = csv.file_headers(files).select(
        "file_id", "n_records", (F.size(column_drift(F.col("header"), TITLE_COLUMNS)) == 0).alias("_columns_ok"))
    records = csv.named_columns(csv.parse_files(files), TITLE_COLUMNS)
    row_failures = F.col("_too_long")
    for p in TITLE_CONTRACT.row_rule_failures().values():
        row_failures = row_failures | F.coalesce(p, F.lit(False))
    faults = (
        records.groupBy("file_id", "show_id").agg(F.count_if(row_failures).alias("_bad_rows"), F.count("show_id").alias("_n"))
        .groupBy("file_id").agg((F.sum("_bad_rows") + F.count_if(F.col("_n") > 1)).alias("_faults"))
    )
    return (
        files.select("file_id", "file_name", "landed_at")
        .join(headers, "file_id", "left")
        .join(faults, "file_id", "left")
        .select(
            "file_id", "file_name", "landed_at",
            (F.coalesce("_columns_ok", F.lit(False)) & (F.coalesce("_faults", F.lit(0)) == 0)).alias("accepted"),
            F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
        )
    )


def last_accepted(verdicts: DataFrame) -> int | None:
    """The accepted delivery that landed last (ties to the larger id)."""
    last = verdicts.where("accepted").agg(F.max(F.struct(*DELIVERY_ORDER)).alias("w")).first()["w"]
    return last and last["file_id"]


def typed_records(files: DataFrame, file_id: int) -> DataFrame:
    """Typed records of one delivery; no other body is parsed."""
    parsed = csv.parse_files(files.where(F.col("file_id") == file_id))
    return coerce(csv.named_columns(parsed, TITLE_COLUMNS).select(*TITLE_COLUMNS), TITLE_CONTRACT)


def ingest_catalog_files(spark: SparkSession, files: DataFrame, database: str = "raw",
                         table: str = "titles") -> DataFrame:
    """Judge every delivery and replace the raw table with the last accepted one.

    The verdicts are computed and stored first; only then is the raw table
    replaced, once, with the records of the last accepted delivery, which is
    the state that replacing it delivery by delivery would leave.  With no
    accepted delivery the raw table is left untouched.  Returns the stored
    per-delivery log ``(file_id, file_name, accepted, n_records)``.
    """
    bodies = landed_bodies(spark, files.select("file_id", "body")).join(
        files.select("file_id", "file_name", "landed_at"), "file_id")
    log = publish_table(file_verdicts(bodies), "catalog_file_log", database)
    newest = last_accepted(log)
    if newest is not None:
        publish_table(typed_records(bodies, newest), table, database)
    return log.select("file_id", "file_name", "accepted", "n_records")


def accepted_raw_titles(spark: SparkSession, files: DataFrame) -> DataFrame | None:
    """Typed records of the newest accepted delivery, or ``None`` when none is accepted."""
    bodies = landed_bodies(spark, files.select("file_id", "body")).join(
        files.select("file_id", "file_name", "landed_at"), "file_id")
    newest = last_accepted(file_verdicts(bodies))
    return None if newest is None else typed_records(bodies, newest)
