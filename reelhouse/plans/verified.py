"""Publishing only warehouses that passed every check, however many deliveries there are.

All deliveries are judged and tested at once: their warehouses are built side by side, keyed by ``file_id``, and every
declared check counts its failures for each of them. What replaying them one after another would leave to readers follows from
the order of the deliveries that passed, and only that warehouse is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.contract import coerce
from reelhouse.plans import analyses, quality
from reelhouse.plans.catalog import STAR_RELATIONS, TITLE_COLUMNS, TITLE_CONTRACT, CatalogStar
from reelhouse.plans.ingest import DELIVERY_ORDER, file_verdicts, typed_records
from reelhouse.sources import catalog_files as csv
from reelhouse.sources.releases import publish_release
from reelhouse.sources.sinks import publish_table


def checked_deliveries(files: DataFrame, as_of=None) -> DataFrame:
    """``file_id``, ``landed_at``, ``status``, ``n_titles`` and ``n_failed_checks`` of every delivery."""
    verdicts = file_verdicts(files).select("file_id", "landed_at", "accepted").checkpoint()
    accepted = files.join(verdicts.where("accepted"), "file_id", "left_semi")
    records = coerce(csv.named_columns(csv.parse_files(accepted), TITLE_COLUMNS).select("file_id", *TITLE_COLUMNS), TITLE_CONTRACT)
    warehouses = CatalogStar(records.checkpoint(), by=["file_id"]).with_stored_lists()
    titles = warehouses.dim_title.groupBy("file_id").agg(F.count("*").alias("n_titles"))
    failed = quality.quality_report(warehouses, as_of).where("n_failures > 0").groupBy("file_id").agg(F.count("*").alias("n_failed"))
    n_failed = F.coalesce("n_failed", F.lit(0)).cast("bigint")
    status = F.when(~F.col("accepted"), "rejected").when(n_failed > 0, "failed").otherwise("passed")
    return (verdicts.join(titles, "file_id", "left").join(failed, "file_id", "left")
            .select("file_id", "landed_at", status.alias("status"),
                    F.when(F.col("accepted"), F.coalesce("n_titles", F.lit(0))).alias("n_titles"),
                    F.when(F.col("accepted"), n_failed).alias("n_failed_checks")))


def delivery_warehouse(files: DataFrame, file_id: int) -> dict[str, DataFrame]:
    """Every relation and analysis built from the records of one delivery alone."""
    star = CatalogStar(typed_records(files, file_id)).with_stored_lists()
    return {name: getattr(star, name) for name in STAR_RELATIONS} | {name: build(star) for name, build in analyses.ANALYSES.items()}


def publish_verified_warehouse(spark: SparkSession, files: DataFrame, database: str = "verified", as_of=None) -> DataFrame:
    """Judge and test every delivery, and let readers see the warehouse of the last one that passed.

    Returns and stores a record for each delivery, with the one whose warehouse is served after it. Readers use the relations
    in ``database``, which all switch together; if no delivery passed they stay as they are. Deliveries are few enough
    to be put in order in one task.
    """
    in_order = Window.orderBy(*DELIVERY_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    serving = F.last(F.when(F.col("status") == "passed", F.col("file_id")), ignorenulls=True).over(in_order)
    runs = publish_table(checked_deliveries(files, as_of).withColumn("serving_file_id", serving), "delivery_runs", f"{database}_log")
    last = runs.orderBy(*map(F.desc, DELIVERY_ORDER)).select("serving_file_id").first()
    if last and last[0] is not None:
        content = files.where(F.col("file_id") == last[0]).select(F.sha2("body", 256)).first()[0]
        publish_release(spark, delivery_warehouse(files, last[0]), database, f"{last[0]}-{content[:16]}")
    return runs.drop("landed_at")
