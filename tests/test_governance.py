"""Governed reads: persona laws for the segment row filter and the confidential column mask."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from lakeward.operators.tags import current_tags
from lakeward.plans.lineage import unmasked_copies
from lakeward.plans.policies import AccessDenied, GovernedReader, Policy
from lakeward.plans.tags import governed_table_read

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def customer(spark):
    # made-up customers for the test, including a NULL segment and an odd spelling
    rows = [(1, "a", 1, 10.0, "AUTOMOBILE"), (2, "b", 1, 20.0, "BUILDING"), (3, "c", 2, 30.0, "MACHINERY"),
            (4, "d", 2, 40.0, "FURNITURE"), (5, "e", 3, 50.0, None), (6, "f", 3, 60.0, "automobile")]
    return spark.createDataFrame(rows, "c_custkey long, c_name string, c_nationkey int, c_acctbal double, "
                                       "c_mktsegment string")


@pytest.fixture(scope="module")
def tags(spark):
    log = [(1, "SET", "main", "sales", "customer", "c_acctbal", "sensitivity", "confidential"),
           (2, "SET", "main", "sales", "customer", "c_mktsegment", "domain", "sales"),
           (3, "SET", "main", "sales", "customer", None, "domain", "sales")]
    df = spark.createDataFrame(log, "seq long, op string, catalog_name string, schema_name string, "
                                    "table_name string, column_name string, tag_name string, tag_value string")
    return current_tags(df)


def _read(customer, tags, groups, policies=None):
    reader = GovernedReader(tags) if policies is None else GovernedReader(tags, policies)
    return reader.apply(customer, "main.sales.customer", set(groups) | {"account users"})


@pytest.mark.parametrize("groups,keys", [
    ({"admins"}, {1, 2, 3, 4, 5, 6}),
    ({"data_governance_admins"}, {1, 2, 3, 4, 5, 6}),
    ({"sales_automobile"}, {1}),
    ({"sales_building"}, {2}),
    ({"sales_machinery"}, {3}),
    ({"sales_automobile", "sales_building"}, {1, 2}),
    ({"analysts"}, set()),
    (set(), set()),
])
def test_persona_matrix(customer, tags, groups, keys):
    out = _read(customer, tags, groups)
    rows = out.collect()
    assert {r.c_custkey for r in rows} == keys
    assert out.schema == customer.schema
    admin = bool(groups & {"admins", "data_governance_admins"})
    assert all((r.c_acctbal is None) != admin for r in rows)


def test_tagging_another_column_extends_the_mask(spark, customer):
    log = [(1, "SET", "main", "sales", "customer", "c_acctbal", "sensitivity", "confidential"),
           (2, "SET", "main", "sales", "customer", "c_name", "sensitivity", "confidential")]
    df = spark.createDataFrame(log, "seq long, op string, catalog_name string, schema_name string, "
                                    "table_name string, column_name string, tag_name string, tag_value string")
    out = _read(customer, current_tags(df), {"sales_automobile"})
    assert out.count() == customer.count()
    assert all(r.c_name is None and r.c_acctbal is None for r in out.collect())


def test_except_beats_to_and_dropping_policies_restores_rows(customer, tags):
    only_filter = (Policy("f", "ROW FILTER", "main.sales", "domain", "sales",
                          to_principals=("account users",), except_principals=("auditors",)),)
    assert _read(customer, tags, {"auditors"}, only_filter).count() == customer.count()
    assert _read(customer, tags, {"sales_machinery"}, only_filter).count() == 1
    assert sorted(map(tuple, _read(customer, tags, {"analysts"}, ()).collect())) == \
        sorted(map(tuple, customer.collect()))


def _grant_log(spark, rows):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    return spark.createDataFrame([(i + 1, t, *r) for i, r in enumerate(rows)],
                                 "seq long, event_time timestamp, op string, principal string, privilege string, "
                                 "securable_type string, full_name string")


def test_access_sequence_denied_granted_revoked(spark, customer, tags):
    from lakeward.operators.grants import grants_in_force
    members = spark.createDataFrame([("u@x.example", "sales_automobile")], "user_email string, group_name string")
    objects = spark.createDataFrame([(1, "TABLE", "main.sales.customer", "owner_team")],
                                    "object_id long, securable_type string, full_name string, owner string")
    base = [("GRANT", "sales_automobile", "USE CATALOG", "CATALOG", "main"),
            ("GRANT", "sales_automobile", "USE SCHEMA", "SCHEMA", "main.sales")]
    denied = grants_in_force(_grant_log(spark, base))
    with pytest.raises(AccessDenied):
        governed_table_read(spark, customer, "main.sales.customer", "u@x.example", denied, members, objects, tags)
    granted = grants_in_force(_grant_log(spark, base + [("GRANT", "sales_automobile", "SELECT", "SCHEMA",
                                                         "main.sales")]))
    out = governed_table_read(spark, customer, "main.sales.customer", "u@x.example", granted, members, objects, tags)
    assert {r.c_custkey for r in out.collect()} == {1}
    revoked = grants_in_force(_grant_log(spark, base + [("GRANT", "sales_automobile", "SELECT", "SCHEMA", "main.sales"),
                                                        ("REVOKE", "sales_automobile", "SELECT", "SCHEMA",
                                                         "main.sales")]))
    empty = governed_table_read(spark, customer, "main.sales.customer", "u@x.example", revoked, members, objects,
                                tags, on_denied="empty")
    assert empty.count() == 0
    trail = spark.table("read_audit_log").where(F.col("user") == "u@x.example")
    assert trail.count() >= 3


def test_governed_read_job_on_tables(spark):
    from conftest import data_root
    from lakeward.plans import tags as tag_jobs
    base = os.path.join(data_root(), "sf0.001")
    out = tag_jobs.governed_read(spark, base)
    raw = spark.read.parquet(f"{base}/customer.parquet")
    assert out.schema == raw.schema
    assert out.count() <= raw.count()


def test_row_filter_refuses_a_table_with_two_matching_columns(spark):
    from lakeward.plans.policies import AmbiguousFilter, GovernedReader
    tags = spark.createDataFrame([("main", "sales", "t", c, "domain", "sales") for c in ("a", "b")],
                                 "catalog_name string, schema_name string, table_name string, column_name string, "
                                 "tag_name string, tag_value string")
    with pytest.raises(AmbiguousFilter, match="a, b"):
        GovernedReader(tags).apply(spark.range(1), "main.sales.t", {"account users"})


def test_copies_of_confidential_columns_are_found_through_cycles(spark, tags):
    step = lambda a, b: (f"main.sales.{a}", "c_acctbal", f"main.sales.{b}", "c_acctbal")
    edges = [step("customer", "copy"), step("customer", "copy"), step("copy", "later"), step("later", "copy"), step("later", "customer"),
             step("other", "copy"), ("main.sales.customer", None, "main.sales.later", None)]
    names = "source_table_full_name string, source_column_name string, target_table_full_name string, target_column_name string"
    found = unmasked_copies(spark.createDataFrame(edges, names), tags).collect()
    assert sorted(map(tuple, found)) == [("main.sales.copy", "c_acctbal", None, 1), ("main.sales.later", "c_acctbal", None, 2)]
