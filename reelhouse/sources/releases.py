"""Releases: several tables that readers always see together.

Every table of a database is stored with one partition for each release, and one small table names the release
that is served. Readers use views that show the served partition. So a new release is written unseen, and replacing the one
row that names it switches all tables at once. A job that stops anywhere leaves the old release in place and can be repeated.
A reader of several views during a switch can pin the release by name with :func:`served_tables`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.sinks import _check_name, ensure_database, publish_table

SERVED = "served_release"


def _store(database: str) -> str:
    return f"{_check_name(database)}_releases"


def served_release(spark: SparkSession, database: str) -> str | None:
    """The release that readers of ``database`` see, or ``None`` before the first."""
    table = f"{_store(database)}.{SERVED}"
    row = spark.table(table).first() if spark.catalog.tableExists(table) else None
    return row and row["release"]


def served_tables(spark: SparkSession, database: str) -> Callable[[str], DataFrame]:
    """A lookup of tables by name, all of them from the release that is served now."""
    release = served_release(spark, database)
    return lambda name: spark.table(f"{_store(database)}.{_check_name(name)}").where(F.col("release") == release).drop("release")


def store_table(table: DataFrame, name: str, database: str, release: str) -> None:
    """Write a table's partition for ``release``, in place of what an earlier attempt left there."""
    spark, full = table.sparkSession, f"{_store(database)}.{_check_name(name)}"
    if not spark.catalog.tableExists(full):
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + f"/releases/{database}/{name}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
        spark.sql(f"CREATE TABLE {full} ({columns}, release string) USING parquet PARTITIONED BY (release) LOCATION '{folder}'")
    spark.sql(f"INSERT OVERWRITE TABLE {full} PARTITION (release = '{release}') SELECT * FROM {{rows}}", rows=table)


def serve_release(spark: SparkSession, names: Iterable[str], database: str, release: str) -> None:
    """Show the stored tables of ``release`` to the readers of ``database``."""
    ensure_database(spark, database)
    pointer = f"{_store(database)}.{SERVED}"
    if not spark.catalog.tableExists(pointer):
        publish_table(spark.createDataFrame([], "release string"), SERVED, _store(database))
    for name in names:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            columns = ", ".join(f"`{c}`" for c in spark.table(f"{_store(database)}.{name}").columns if c != "release")
            spark.sql(f"CREATE VIEW {database}.{_check_name(name)} AS SELECT {columns} FROM {_store(database)}.{name} "
                      f"WHERE release = (SELECT max(release) FROM {pointer})")
    publish_table(spark.createDataFrame([(release,)], "release string").coalesce(1), SERVED, _store(database))


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], database: str, release: str) -> None:
    """Store all ``tables`` and then switch readers to them. A release that is served already stays as it is."""
    if served_release(spark, database) == release:
        return
    ensure_database(spark, _store(database))
    for name, table in tables.items():
        store_table(table, name, database, release)
    serve_release(spark, tables, database, release)
