"""Erasing customers on request from all order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.plans.orders import SUMMARY_COMMENT, SUMMARY_TABLE, order_summary
from lakeward.sources.sinks import record_lineage, write_table


def erase_customers(requests: DataFrame, customer: DataFrame, orders: DataFrame, lineitem: DataFrame, nation: DataFrame, prefix: str = "kept_") -> DataFrame:
    """Write the tables without the customers in ``requests`` (c_custkey) and report what was removed.

    An order goes with its customer, even if the customer table lacks it, and a line item with
    its order. The tables are written as ``prefix`` and their name, and the order summary is rebuilt from them. Returns
    (table_name, rows_before, rows_removed, rows_after).
    """
    spark = customer.sparkSession
    keys = requests.select(F.col("c_custkey").alias("o_custkey")).distinct()
    removed_orders = orders.join(keys, "o_custkey", "left_semi").select(F.col("o_orderkey").alias("l_orderkey")).distinct()
    after = {"customer": customer.join(requests, "c_custkey", "left_anti").select(*customer.columns),
             "orders": orders.join(keys, "o_custkey", "left_anti").select(*orders.columns),
             "lineitem": lineitem.join(removed_orders, "l_orderkey", "left_anti").select(*lineitem.columns)}
    counts = []
    for before, (name, rows) in zip((customer, orders, lineitem), after.items()):
        after[name] = write_table(rows, prefix + name, f"Table {name} without erased customers.")
        counts.append((name, before.count(), after[name].count()))
    write_table(order_summary(after["orders"], after["customer"], nation, after["lineitem"]), prefix + SUMMARY_TABLE, SUMMARY_COMMENT)
    record_lineage(spark, [prefix + name for name in after] + ["nation"], prefix + SUMMARY_TABLE)
    return spark.createDataFrame([(name, n, n - left, left) for name, n, left in counts],
                                 "table_name string, rows_before long, rows_removed long, rows_after long")
