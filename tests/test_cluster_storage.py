"""Jobs that write tables run on a cluster whose executors share the warehouse folder, whatever its name."""

from __future__ import annotations

import pytest

from lakeward import session
from lakeward.plans import orders, tags
from lakeward.plans.erasure import erase_customers
from lakeward.sources.sinks import write_table
from lakeward.sources.tables import read_table



def erase_some_customers(spark, base):
    customer, *others = (read_table(spark, base, name) for name in ("customer", "orders", "lineitem", "nation"))
    return erase_customers(customer.where("c_custkey < 5"), customer, *others)


@pytest.fixture
def cluster(spark, monkeypatch):
    """The local session, taken for one whose tasks run on other machines."""
    monkeypatch.setattr(session, "on_one_machine", lambda spark: False)
    assert spark.conf.get("spark.sql.warehouse.dir").endswith("/spark-warehouse")
    return spark


def test_tables_go_to_a_shared_warehouse_of_any_name(cluster):
    assert write_table(cluster.range(7), "shared_numbers").count() == 7


def test_a_warehouse_that_loses_rows_is_refused(cluster, monkeypatch):
    monkeypatch.setattr(session, "is_shared", lambda spark, folder: False)
    with pytest.raises(ValueError):
        write_table(cluster.range(7), "lost_numbers")
