"""Following customers by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import half_up_ratio
from lakeward.plans.orders import net_units, units_to_money
from lakeward.sources.tables import read_table


def cohorts(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """(cohort_month, months_later, customers, retained_pct, net_revenue) for every month in which a cohort ordered.

    Line items are summed by order before they meet the orders, and orders by customer and month
    before customers are counted, so no distinct count is needed.
    """
    finite = lambda c: F.abs(F.col(c)) < F.lit(float("inf"))
    revenue = (lineitem.where(finite("l_extendedprice") & finite("l_discount")).groupBy(F.col("l_orderkey").alias("o_orderkey"))
                       .agg(F.sum(net_units("l_extendedprice", "l_discount")).alias("units")))
    months = (orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL").select("o_orderkey", "o_custkey", F.trunc("o_orderdate", "month").alias("month"))
                    .join(revenue, "o_orderkey", "left").groupBy("o_custkey", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")))
    first = months.groupBy("o_custkey").agg(F.min("month").alias("cohort_month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (months.join(first, "o_custkey").groupBy("cohort_month", later.cast("int").alias("months_later"))
                    .agg(F.count("*").alias("customers"), F.sum("units").alias("units")))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_later", "customers", half_up_ratio(F.col("customers") * 100, "size", 1).alias("retained_pct"),
                                                     units_to_money(F.col("units")).alias("net_revenue"))


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """How many customers of each first month order again later, and for how much."""
    return cohorts(read_table(spark, base, "orders"), read_table(spark, base, "lineitem"))


CUSTOMER_COHORTS_SQL = """
WITH o AS (SELECT o_orderkey, o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS month FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
f AS (SELECT o_custkey, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size FROM o GROUP BY o_custkey),
r AS (SELECT l_orderkey, sum(CAST(l_extendedprice AS DECIMAL(18,2)) * (1 - CAST(l_discount AS DECIMAL(18,2)))) AS revenue
      FROM lineitem WHERE isfinite(l_extendedprice) AND isfinite(l_discount) GROUP BY l_orderkey)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, count(DISTINCT o_custkey) AS customers,
       CAST(round(CAST(count(DISTINCT o_custkey) * 100 AS DECIMAL(18,4)) / size, 1) AS DOUBLE) AS retained_pct,
       CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS net_revenue
FROM o JOIN f USING (o_custkey) LEFT JOIN r ON l_orderkey = o_orderkey GROUP BY cohort_month, month, size
"""
