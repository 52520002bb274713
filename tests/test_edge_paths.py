"""Refusals and edge paths: shared reads, subsets smaller than the data, missing inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeward.operators.grants import grants_in_force
from lakeward.operators.tags import current_tags
from lakeward.plans import orders, sharing
from lakeward.sources.tables import read_table

UTC = dt.timezone.utc


def _base(name="sf0.001"):
    from conftest import data_root
    return os.path.join(data_root(), name)


def _objects(spark):
    rows = [(1, "SHARE", "share_a", ["main.sales.order_analysis_summary", "main.sales.customer"]),
            (2, "RECIPIENT", "partner_x", None), (3, "RECIPIENT", "partner_y", None)]
    return spark.createDataFrame(rows, "object_id long, securable_type string, full_name string, "
                                       "shared_objects array<string>")


def _grants(spark, rows):
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    df = spark.createDataFrame([(i + 1, t, *r) for i, r in enumerate(rows)],
                               "seq long, event_time timestamp, op string, principal string, privilege string, "
                               "securable_type string, full_name string")
    return grants_in_force(df)


def _tags(spark, rows):
    df = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(rows)],
                               "seq long, op string, catalog_name string, schema_name string, table_name string, "
                               "column_name string, tag_name string, tag_value string")
    return current_tags(df)


def test_shared_read_refusals(spark):
    objects = _objects(spark)
    granted = _grants(spark, [("GRANT", "partner_x", "SELECT", "SHARE", "share_a")])
    no_tags = _tags(spark, [("SET", "main", "sales", "customer", None, "domain", "sales")])
    sharing.check_shared_read(spark, objects, granted, no_tags, "partner_x", "main.sales.order_analysis_summary")
    with pytest.raises(sharing.ShareRefused):
        sharing.check_shared_read(spark, objects, granted, no_tags, "partner_y", "main.sales.order_analysis_summary")
    revoked = _grants(spark, [("GRANT", "partner_x", "SELECT", "SHARE", "share_a"),
                              ("REVOKE ALL", "partner_x", None, "SHARE", "share_a")])
    with pytest.raises(sharing.ShareRefused):
        sharing.check_shared_read(spark, objects, revoked, no_tags, "partner_x", "main.sales.order_analysis_summary")
    masked = _tags(spark, [("SET", "main", "sales", "customer", "c_acctbal", "sensitivity", "confidential")])
    with pytest.raises(sharing.ShareRefused):
        sharing.check_shared_read(spark, objects, granted, masked, "partner_x", "main.sales.customer")
    entitled = {tuple(r) for r in sharing.entitlements(objects, granted).collect()}
    assert entitled == {("share_a", "partner_x", "main.sales.order_analysis_summary"),
                        ("share_a", "partner_x", "main.sales.customer")}


def test_order_subset_is_referentially_closed(spark):
    o = read_table(spark, _base(), "orders")
    li = read_table(spark, _base(), "lineitem")
    kept, lines = orders.order_subset(o, li, 100)
    keys = [r.o_orderkey for r in kept.collect()]
    assert len(keys) == 100 and keys == sorted(keys)[:100]
    assert max(keys) < o.where(~F.col("o_orderkey").isin(keys)).agg(F.min("o_orderkey")).first()[0]
    assert lines.join(kept, lines.l_orderkey == kept.o_orderkey, "left_anti").count() == 0
    assert lines.count() == li.where(F.col("l_orderkey").isin(keys)).count()


def test_empty_inputs_give_empty_or_zero_results(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("orders", "customer", "nation", "lineitem"):
        read_table(spark, _base(), name).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    assert orders.summary_from_tables(spark, folder).count() == 0
    row = orders.segment_order_count(spark, folder).first()
    assert row.c_mktsegment == "AUTOMOBILE" and row.orders == 0
