"""Sources and sinks round trips, warehouse pushdown, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from compare import spark_rows
from lakeward.plans import audit, factory, orders, tags
from lakeward.sources import files, sinks
from lakeward.sources.tables import FACTORY_SCHEMAS, read_factory


def _base(name="sf0.001"):
    from conftest import data_root
    return os.path.join(data_root(), name)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_file_round_trips(spark):
    scratch = tempfile.mkdtemp(prefix="files-")
    machines = read_factory(spark, _base(), "machines")
    back = sinks.parquet_sink(machines, os.path.join(scratch, "m"))
    assert spark_rows(back) == spark_rows(machines)
    orc = sinks.format_sink(machines, os.path.join(scratch, "orc"), "orc")
    assert spark_rows(orc) == spark_rows(machines)
    again = files.format_scan(spark, os.path.join(scratch, "orc"), "orc", FACTORY_SCHEMAS["machines"])
    assert spark_rows(again) == spark_rows(machines)
    sinks.external_table(spark, "ext_machines", os.path.join(scratch, "m"), FACTORY_SCHEMAS["machines"],
                         comment="machines from files")
    assert spark.catalog.getTable("ext_machines").description == "machines from files"
    hit = files.parameterized_scan(spark, None, None, "ext_machines", "machine_id = :m", {"m": 1})
    assert hit.count() == machines.where("machine_id = 1").count()


def test_documented_summary_and_view(spark):
    orders.segment_revenue_view(spark, _base())
    assert spark.catalog.getTable("order_analysis_summary").description
    assert spark.catalog.getTable("segment_revenue_view").tableType == "VIEW"
    lineage = spark.table("lineage_log").where("target_table_full_name = 'order_analysis_summary'")
    assert {r.source_table_full_name for r in lineage.collect()} >= {"orders", "customer", "nation", "lineitem"}


@pytest.mark.parametrize("job", [orders.summary_from_tables, factory.machine_health_summary,
                                  tags.governed_read,
                                 audit.audit_access_counts, audit.audit_user_sessions, factory.classify_readings])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, job):
    plan = _plan(job(spark, _base()))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark):
    df = audit.audit_access_counts(spark, _base())
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(event_date,2026-05-24)" in p and "EqualTo(action_name,getTable)" in p
               for p in pushed)
    assert "response" not in "".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    summary = orders.summary_from_tables(spark, _base())
    splan = _plan(summary)
    assert "l_tax" not in splan and "l_shipdate" not in splan


def test_row_filter_is_pushed_into_the_customer_scan(spark):
    df = orders.governed_order_summary(spark, _base())
    plan = _plan(df)
    assert "In(c_mktsegment, [AUTOMOBILE,BUILDING])" in plan


def test_table_format_sink_keeps_properties(spark):
    machines = read_factory(spark, _base(), "machines")
    name = "machines_with_properties"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    out = sinks.table_format_sink(machines, name, "parquet", {"owner_team": "plant", "layer": "master"})
    assert spark_rows(out) == spark_rows(machines)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["owner_team"] == "plant" and props["layer"] == "master"
    with pytest.raises(Exception):
        sinks.table_format_sink(machines, name, "parquet", replace=True)
