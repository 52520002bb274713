"""Table writes repeat safely in a later session, and reviews tell existing objects from missing ones."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from lakeward.operators.ordered import global_rank
from lakeward.plans.review import dangling
from lakeward.plans.sharing import ShareRefused, shared_read
from lakeward.session import OwnFolders
from lakeward.sources.sinks import delete_replaced_versions, record_lineage, write_table

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
WRITES = """
import sys
from lakeward.session import build_session
from lakeward.sources.sinks import record_lineage, record_read, write_table
spark = build_session(master="local[2]", extra={"spark.sql.warehouse.dir": sys.argv[1]})
for rows in (3, int(sys.argv[2])):
    written = write_table(spark.range(rows), "numbers", "Numbers")
    record_lineage(spark, ["a"], "numbers")
    record_read(spark, "reader", "numbers", True)
print("COUNTS", written.count(), spark.table("lineage_log").count(), spark.table("read_audit_log").count())
"""


def test_second_process_replaces_tables_and_extends_logs(tmp_path):
    counts = []
    for rows in (5, 7):
        run = subprocess.run([sys.executable, "-c", WRITES, str(tmp_path / "warehouse"), str(rows)], cwd=ROOT,
                             env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True, timeout=300)
        assert "COUNTS" in run.stdout, run.stderr[-2000:]
        counts.append(run.stdout.split("COUNTS")[1].split())
    assert counts == [["5", "2", "2"], ["7", "4", "4"]]


def test_replaced_versions_go_and_all_else_stays(spark):
    folder = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    versions = lambda: [name for name in os.listdir(folder) if name.startswith("counted-")]
    for rows in (3, 4, 5):
        write_table(spark.range(rows), "counted")
        record_lineage(spark, ["a"], "counted")
    assert len(versions()) == 3 and delete_replaced_versions(spark, "counted") == 2 and len(versions()) == 1
    assert spark.table("counted").count() == 5 and spark.table("lineage_log").where("target_table_full_name = 'counted'").count() == 3
    assert delete_replaced_versions(spark, "counted") == delete_replaced_versions(spark, "never_written") == 0
    with pytest.raises(ValueError):
        OwnFolders().delete(spark, f"{folder}/{versions()[0]}")


def test_global_rank_is_gapless_with_a_carried_column(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), F.pmod("id", F.lit(40)).cast("int")).alias("carried"))
    ranks = global_rank(rows, [F.col("key")]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (400_000, 1, 400_000)


def test_grant_on_a_view_is_not_dangling(spark):
    grants = spark.createDataFrame([("ann", "SELECT", "TABLE", "c.s.view"), ("ann", "SELECT", "TABLE", "c.s.dropped"),
                                    ("ann", "USE SCHEMA", "SCHEMA", "c.s")], "principal string, privilege string, securable_type string, full_name string")
    objects = spark.createDataFrame([("VIEW", "c.s.view"), ("SCHEMA", "c.s"), ("CATALOG", "c.s.dropped")], "securable_type string, full_name string")
    assert [r["full_name"] for r in dangling(grants, objects).collect()] == ["c.s.dropped"]


def test_shared_read_refuses_tables_it_does_not_serve(spark, tmp_path):
    with pytest.raises(ShareRefused):
        shared_read(spark, str(tmp_path), table="main.other.customer")
