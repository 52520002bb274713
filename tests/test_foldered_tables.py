"""Streams follow tables that are folders of part files as well as single files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lakeward.sources.tables import AUDIT_SCHEMA, FACTORY_SCHEMAS
from lakeward.streaming import alerts, audit_feed, read_bursts, readings

AT = dt.datetime(2026, 5, 1, 12, 0)
# Each streaming job with the number of rows it has to return.
JOBS = {
    audit_feed.stream_audit_permission_changes: 1,
    readings.stream_ingest_readings: 3,
    alerts.stream_critical_alerts_hourly: 2,
    read_bursts.rapid_read_alerts: 1,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up tables, each written as a folder of two files."""
    base = tmp_path_factory.mktemp("tables")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{base}/{name}.parquet")

    write("machines", [(k, f"m{k}", "line", "plant", "running") for k in (1, 2)], FACTORY_SCHEMAS["machines"])
    reading = lambda key, machine, value, status: (key, 1, machine, AT, value, status, AT)
    write("sensor_readings", [reading(1, 1, Decimal(5), "critical"), reading(2, 2, Decimal(5), "Critical "), reading(3, 2, Decimal(5), "normal"),
                              reading(4, 2, None, "normal")], FACTORY_SCHEMAS["sensor_readings"])
    event = lambda key, action, name: (key, AT, AT.date(), ("ann",), "catalog", action, {"full_name_arg": name}, (200, None))
    write("audit_log", [event("1", "getTable", "c.s.a"), event("2", "getTable", "c.s.b"), event("3", "updatePermissions", "c.s.a")], AUDIT_SCHEMA)
    write("tag_log", [(1, AT, "SET", "c", "s", "a", None, "sensitivity", "confidential"), (2, AT, "SET", "c", "s", "b", None, "sensitivity", "confidential")],
          "seq long, event_time timestamp, op string, catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string")
    return str(base)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_reads_all_part_files(spark, tables, job):
    assert job(spark, tables).count() == JOBS[job]
