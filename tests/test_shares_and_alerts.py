"""Live shares, previews, erasures and burst alerts on small invented tables."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeward.plans.discovery import table_preview
from lakeward.plans.erasure import erase_customers
from lakeward.plans.sharing import ShareRefused, shared_read
from lakeward.plans.tags import coverage, governed_table_read
from lakeward.sources.tables import AUDIT_SCHEMA
from lakeward.streaming.read_bursts import read_alerts, start_read_alerts

GRANTS = "principal string, privilege string, securable_type string, full_name string"


def test_bursts_grow_and_join_with_late_events(spark, tmp_path):
    source, target = str(tmp_path / "landed"), str(tmp_path / "alerts")
    confidential = spark.createDataFrame([("c.s.a",), ("c.s.b",), ("c.s.d",)], "table_full_name string")

    def land(*reads):
        rows = [(key, at, at.date(), (user,), "catalogService", "getTable", {"full_name_arg": table}, (status, None)) for key, user, at, table, status in reads]
        spark.createDataFrame(rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        start_read_alerts(spark, source, confidential, target).awaitTermination()
        return sorted((r["user_email"], r["first_read"], r["last_read"], r["tables"], r["reads"]) for r in read_alerts(spark, target).collect())

    at = lambda minutes: dt.datetime(2026, 5, 1, 23, 0) + dt.timedelta(minutes=minutes)
    first = land(("1", "ann", at(0), "c.s.a", 200), ("2", "ann", at(20), "c.s.b", 200), ("3", "bob", at(0), "c.s.a", 200), ("4", "bob", at(5), "c.s.b", 403), ("5", "bob", at(6), "c.s.x", 200))
    assert first == [("ann", at(0), at(20), 2, 2)]
    second = land(("2", "ann", at(20), "c.s.b", 200), ("6", "ann", at(75), "c.s.a", 200), ("7", "ann", at(80), "c.s.d", 200), ("8", "bob", at(30), "c.s.b", 200))
    assert second == [("ann", at(0), at(20), 2, 2), ("ann", at(75), at(80), 2, 2), ("bob", at(0), at(30), 2, 2)]
    # A late read closes the gap over midnight, so two alerts become one.
    assert land(("9", "ann", at(48), "c.s.a", 200)) == [("ann", at(0), at(80), 3, 5), ("bob", at(0), at(30), 2, 2)]


def shares(spark, folder) -> str:
    tables = ["main.sales.nation", "main.sales.customer", "main.other.nation"]
    spark.createDataFrame([("SHARE", "s", tables), ("RECIPIENT", "partner", None)], "securable_type string, full_name string, shared_objects array<string>").write.parquet(f"{folder}/catalog_objects.parquet")
    spark.createDataFrame([(1, "GRANT", "partner", "SELECT", "SHARE", "s")], f"seq long, op string, {GRANTS}").write.parquet(f"{folder}/grant_log.parquet")
    spark.createDataFrame([(1, "SET", "main", "sales", "customer", "c_acctbal", "sensitivity", "confidential")],
                          "seq long, op string, catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string").write.parquet(f"{folder}/tag_log.parquet")
    for name in ("nation", "customer"):
        spark.range(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_shares_serve_what_has_a_source_and_no_policy(spark, tmp_path):
    folder = shares(spark, tmp_path)
    assert shared_read(spark, folder, "partner", "main.sales.nation").count() == 3
    for recipient, table in (("partner", "main.sales.customer"), ("partner", "main.other.nation"), ("partner", "main.sales.region"), ("stranger", "main.sales.nation")):
        with pytest.raises(ShareRefused):
            shared_read(spark, folder, recipient, table)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json"])
def test_previews_read_any_format_and_name(spark, tmp_path, fmt):
    spark.range(30).selectExpr("id", "concat('x', id) AS `odd name`").write.format(fmt).save(f"{tmp_path}/my-table 1.{fmt}")
    rows = table_preview(spark, str(tmp_path), "my-table 1", 7).collect()
    assert len(rows) == 7 and all(r["odd name"] == f"x{r['id']}" for r in rows)
    assert table_preview(spark, str(tmp_path), "my-table 1", 50).count() == 30
    with pytest.raises(ValueError):
        table_preview(spark, str(tmp_path), "missing")


def test_erasure_takes_orders_and_their_lines(spark):
    customer = spark.createDataFrame([(1, "a", 0, "X"), (2, "b", 0, "X"), (3, "c", 0, "X")], "c_custkey long, c_name string, c_nationkey int, c_mktsegment string")
    orders = spark.createDataFrame([(10, 1), (11, 2), (12, 9), (13, None)], "o_orderkey long, o_custkey long")
    lines = spark.createDataFrame([(k, 1, 1, 2, 10.0, 0.1) for k in (10, 10, 11, 11, 12, 13, None)],
                                  "l_orderkey long, l_suppkey long, l_partkey long, l_quantity long, l_extendedprice double, l_discount double")
    nation = spark.createDataFrame([(0, "N")], "n_nationkey int, n_name string")
    requests = spark.createDataFrame([(2,), (9,), (77,)], "c_custkey long")
    erase = lambda prefix, *tables: {r[0]: tuple(r)[1:] for r in erase_customers(requests, *tables, nation, prefix).collect()}
    assert erase("left_", customer, orders, lines) == {"customer": (3, 1, 2), "orders": (4, 2, 2), "lineitem": (7, 3, 4)}
    assert [r["c_custkey"] for r in spark.table("left_order_analysis_summary").collect()] == [1]
    left = [spark.table(f"left_{name}") for name in ("customer", "orders", "lineitem")]
    assert {n: gone for n, (_, gone, _) in erase("again_", *left).items()} == {"customer": 0, "orders": 0, "lineitem": 0}


def test_governed_reads_default_to_the_session_user(spark):
    user = spark.sql("SELECT current_user()").first()[0]
    grants = spark.createDataFrame([(user, p, t, n) for p, t, n in (("USE CATALOG", "CATALOG", "c"), ("USE SCHEMA", "SCHEMA", "c.s"), ("SELECT", "TABLE", "c.s.t"))], GRANTS)
    members = spark.createDataFrame([(user, "admins")], "user_email string, group_name string")
    objects = spark.createDataFrame([("TABLE", "c.s.t", None)], "securable_type string, full_name string, owner string")
    tags = spark.createDataFrame([], "catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string")
    assert governed_table_read(spark, spark.range(4), "c.s.t", None, grants, members, objects, tags).count() == 4


def test_coverage_counts_four_part_names_only(spark):
    objects = spark.createDataFrame([("COLUMN", n) for n in ("c.s.t.email", "c.s.t.id", "c.s.t", "c.s.t.x.email")], "securable_type string, full_name string")
    tags = spark.createDataFrame([("c", "s", "t", "id", "sensitivity", "public")], "catalog_name string, schema_name string, table_name string, column_name string, tag_name string, tag_value string")
    assert [tuple(r) for r in coverage(objects, tags).collect()] == [("c.s", 2, 1, 50.0, ["c.s.t.email"])]
