"""Stored tables over several sessions, and rows without an id."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components
from reelhouse.sources.sinks import publish_table
from tests.conftest import data_dir

BUILD = """
import sys
from reelhouse.plans import runners
from reelhouse.session import build_session
spark = build_session("local[4]", 4, extra={"spark.sql.warehouse.dir": sys.argv[1], "spark.checkpoint.dir": sys.argv[1] + "/work"})
for job in (runners.run_contract_quarantine, runners.run_ingest_catalog_files, runners.run_build_warehouse):
    print("ROWS", job(spark, sys.argv[2]).count())
"""


def test_a_second_session_replaces_the_tables_of_the_first(work_dir):
    counts = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", BUILD, os.path.join(work_dir, "shared"), data_dir("sf0.001")],
                             capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(__file__)))
        assert run.returncode == 0, run.stderr[-2000:]
        counts.append([line for line in run.stdout.splitlines() if line.startswith("ROWS")])
    assert len(counts[0]) == 3 and counts[0] == counts[1]


def test_a_failed_write_leaves_the_old_table(spark):
    publish_table(spark.range(3), "kept", "versions_test")
    broken = spark.range(3).select(F.raise_error(F.lit("made up")).cast("long").alias("id"))
    try:
        publish_table(broken, "kept", "versions_test")
    except Exception as error:
        assert "made up" in str(error)
    assert spark.table("versions_test.kept").count() == 3
    old = spark.table("versions_test.kept")
    assert publish_table(old.union(old), "kept", "versions_test").count() == 6
    assert publish_table(spark.range(2).withColumn("more", F.lit(1)), "kept", "versions_test").columns == ["id", "more"]


def test_a_chain_of_names_is_one_component(spark):
    links = spark.range(300).select(F.format_string("d%04d", "id").alias("a"), F.format_string("d%04d", F.col("id") + 1).alias("b"))
    assert {r.component_id for r in connected_components(links).collect()} == {"d0000"}
