"""Whether masked tables still single people out by the facts that stay visible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.tags import CURRENT_TAGS_SQL, current_tags
from lakeward.sources.tables import read_table

CUSTOMER_TABLE = "main.sales.customer"


def uniqueness(rows: DataFrame, facts: Sequence[str]) -> DataFrame:
    """(facts, combinations, unique_customers) for every non-empty set of ``facts``.

    Rows are first reduced to distinct combinations of all facts. These are then grouped by every
    set at once, so the rows themselves are shuffled a single time. NULLs are equal to each other.
    """
    facts = sorted(facts)
    if not facts:
        return rows.limit(0).select(F.array().cast("array<string>").alias("facts"), F.lit(0).cast("long").alias("combinations"),
                                    F.lit(0).cast("long").alias("unique_customers"))
    whole = rows.groupBy(*facts).agg(F.count("*").alias("n"))
    groups = whole.cube(*facts).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    names = F.array(*[F.when(F.col("left_out").bitwiseAND(F.lit(1 << (len(facts) - 1 - k))) == 0, F.lit(name)) for k, name in enumerate(facts)])
    return (groups.where(F.col("left_out") < (1 << len(facts)) - 1).groupBy("left_out")
                  .agg(F.count("*").alias("combinations"), F.count_if(F.col("n") == 1).alias("unique_customers"))
                  .select(F.array_compact(names).alias("facts"), "combinations", "unique_customers"))


def customer_facts(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """What a reader can learn about each customer without the name: columns and ordering habits."""
    habits = orders.where("o_custkey IS NOT NULL").groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("*").alias("order_count"), F.to_date(F.max("o_orderdate")).alias("last_order_date"))
    return customer.join(habits, "c_custkey", "left").select(
        "c_nationkey", "c_acctbal", "c_mktsegment", F.coalesce("order_count", F.lit(0)).alias("order_count"), "last_order_date")


def masked_uniqueness(spark: SparkSession, base: str) -> DataFrame:
    """How many customers each set of unmasked facts singles out."""
    facts = customer_facts(read_table(spark, base, "customer"), read_table(spark, base, "orders"))
    tags = current_tags(read_table(spark, base, "tag_log")).where(
        (F.concat_ws(".", "catalog_name", "schema_name", "table_name") == CUSTOMER_TABLE) & F.col("column_name").isin(facts.columns)
        & (F.col("tag_name") == "sensitivity") & (F.col("tag_value") == "confidential"))
    masked = {row["column_name"] for row in tags.select("column_name").distinct().collect()}
    return uniqueness(facts, [c for c in facts.columns if c not in masked])


MASKED_UNIQUENESS_SQL = f"""
WITH o AS (SELECT o_custkey, count(*) AS n, CAST(max(o_orderdate) AS DATE) AS last FROM orders GROUP BY o_custkey),
f AS (SELECT c_nationkey, c_acctbal, c_mktsegment, coalesce(n, 0) AS order_count, last AS last_order_date
      FROM customer LEFT JOIN o ON o_custkey = c_custkey),
g AS (SELECT list_sort(list_filter([CASE WHEN grouping(c_nationkey) = 0 THEN 'c_nationkey' END, CASE WHEN grouping(c_acctbal) = 0 THEN 'c_acctbal' END,
               CASE WHEN grouping(c_mktsegment) = 0 THEN 'c_mktsegment' END, CASE WHEN grouping(order_count) = 0 THEN 'order_count' END,
               CASE WHEN grouping(last_order_date) = 0 THEN 'last_order_date' END], lambda x: x IS NOT NULL)) AS facts, count(*) AS n
      FROM f GROUP BY CUBE (c_nationkey, c_acctbal, c_mktsegment, order_count, last_order_date)),
m AS (SELECT column_name FROM ({CURRENT_TAGS_SQL}) WHERE catalog_name = 'main' AND schema_name = 'sales' AND table_name = 'customer'
      AND tag_name = 'sensitivity' AND tag_value = 'confidential' AND column_name IS NOT NULL)
SELECT facts, count(*) AS combinations, count(*) FILTER (n = 1) AS unique_customers
FROM g WHERE len(facts) > 0 AND NOT list_has_any(facts, (SELECT coalesce(list(column_name), []) FROM m)) GROUP BY facts
"""
