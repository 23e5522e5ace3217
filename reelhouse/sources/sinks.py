"""Writing tables: replace loads into the session catalog or an external database.

A table is replaced in full and never appended to.  Every version is written to a
folder of its own and the table is then pointed at it, so readers see the old or
the new rows, a failed write changes nothing, and folders left by earlier sessions
are never in the way.  Replaced versions stay until storage retention removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.tables import COMPRESSION

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check_name(database)}")


def publish_table(df: DataFrame, name: str, database: str = "catalog") -> DataFrame:
    """Store ``df`` as ``database.name``, replacing it in full; return the stored table."""
    return serve_version(df.sparkSession, write_version(df, name, database), name, database)


def write_version(df: DataFrame, name: str, database: str) -> str:
    """Write ``df`` as a version of ``database.name`` that readers do not see yet; return its folder."""
    warehouse = df.sparkSession.conf.get("spark.sql.warehouse.dir").rstrip("/")
    version = f"{warehouse}/versions/{_check_name(database)}/{_check_name(name)}/{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(version)
    return version


def serve_version(spark: SparkSession, version: str, name: str, database: str) -> DataFrame:
    """Let readers of ``database.name`` see the rows in ``version``; return the table."""
    ensure_database(spark, database)
    full = f"{_check_name(database)}.{_check_name(name)}"
    written = spark.read.parquet(version)
    if spark.catalog.tableExists(full) and spark.table(full).dtypes == written.dtypes:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{version}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(full, path=version, source="parquet", schema=written.schema)
    spark.catalog.refreshTable(full)
    return spark.table(full)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` for SQL without storing it."""
    df.createOrReplaceTempView(_check_name(name))
    return df


def replace_load(df: DataFrame, database: str = "raw", table: str = "titles") -> int:
    """Create the database if needed, replace the table with ``df`` and return its row count.

    The count is read from the written table, so a rerun with the same input
    reports the same number and never duplicates rows.
    """
    stored = publish_table(df, table, database)
    return stored.count()


def replace_load_frame(df: DataFrame, database: str = "raw", table: str = "titles") -> DataFrame:
    """:func:`replace_load` returning a one-row ``(n_rows)`` DataFrame."""
    stored = publish_table(df, table, database)
    return stored.agg(F.count(F.lit(1)).alias("n_rows"))


def jdbc_replace_load(df: DataFrame, url: str, schema: str = "raw", table: str = "titles",
                      properties: dict | None = None) -> int:
    """Replace ``schema.table`` of a SQL database with ``df`` and return the stored row count.

    The rows are first written to a staging table; the schema is created if
    absent; then the old table is dropped and the staging table renamed in one
    transaction, so readers see either the old or the new table, never a
    partial one.  The count is read back from the database.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    schema, table = _check_name(schema), _check_name(table)
    staging = f"{table}__incoming"
    _jdbc_execute(spark, url, props, [f"CREATE SCHEMA {schema}"], ignore_errors=True)
    _jdbc_execute(spark, url, props, [f"DROP TABLE {schema}.{staging}"], ignore_errors=True)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", f"{schema}.{staging}")
    for key, value in props.items():
        writer = writer.option(key, value)
    writer.mode("overwrite").save()
    _jdbc_swap(spark, url, props, schema, staging, table)
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT COUNT(*) AS n_rows FROM {schema}.{table}")
    for key, value in props.items():
        reader = reader.option(key, value)
    return int(reader.load().collect()[0][0])


def _connection(spark: SparkSession, url: str, props: dict):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for key, value in props.items():
        jprops.setProperty(key, str(value))
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _jdbc_execute(spark, url, props, statements, ignore_errors=False):
    conn = _connection(spark, url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            try:
                stmt.execute(sql)
            except Exception:
                if not ignore_errors:
                    raise
    finally:
        conn.close()


def _jdbc_swap(spark, url, props, schema, staging, table):
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        rs = meta.getTables(None, schema.upper(), table.upper(), None)
        exists = rs.next()
        if not exists:
            rs = meta.getTables(None, schema, table, None)
            exists = rs.next()
        if exists:
            stmt.execute(f"DROP TABLE {schema}.{table}")
        if url.startswith("jdbc:derby:"):
            stmt.execute(f"RENAME TABLE {schema}.{staging} TO {table}")
        else:
            stmt.execute(f"ALTER TABLE {schema}.{staging} RENAME TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
