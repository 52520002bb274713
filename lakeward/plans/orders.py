"""Order analytics over the TPC-H style tables.

The per-customer order summary is the flagship job; the segment roll-ups,
rankings and analyst questions read it. Money is computed exactly in
DECIMAL(18,2) and rounded half-up, then exposed as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.columns import half_up_ratio
from lakeward.functions.identity import segment_predicate
from lakeward.operators.ordered import global_rank, top_k
from lakeward.sources.sinks import publish_view, record_lineage, write_table
from lakeward.sources.tables import read_table

SUMMARY_TABLE = "order_analysis_summary"
SUMMARY_COMMENT = ("Per-customer order summary: distinct orders, net revenue (price after discount, "
                   "rounded to cents), quantity, distinct suppliers and parts.")
SEGMENT_VIEW = "segment_revenue_view"
SEGMENT_VIEW_COMMENT = "Order summary rolled up to market segments, revenue rounded again after summing."


def net_units(price: str, discount: str):
    """``price * (1 - discount)`` exactly, in units of 1/10,000, as a long.

    Price and discount carry at most two decimals, so both become exact
    integers (cents, percent) and their product is exact; sums of longs stay
    on the fast fixed-width path that wide decimals would leave.
    """
    cents = F.round(F.col(price) * 100).cast("long")
    pct = F.round(F.col(discount) * 100).cast("long")
    return cents * (F.lit(100) - pct)


def units_to_money(units):
    """Units of 1/10,000 rounded half-up to cents, as a double."""
    return half_up_ratio(units, F.lit(100), 0) / 100


def order_summary(orders: DataFrame, customer: DataFrame, nation: DataFrame,
                  lineitem: DataFrame) -> DataFrame:
    """One row per customer with joined line items.

    Line items are joined to their order and aggregated per customer before
    any dimension join, so ``customer`` and ``nation`` meet one row per
    customer. The distinct counts run as three plain aggregations instead of
    one four-way row expansion: orders are counted as per-order groups (an
    order belongs to one customer), suppliers and parts as distinct
    (customer, key) pairs. Each branch reads only the columns that it counts, which moves
    fewer bytes than one joined copy of all of them. All joins are inner:
    customers without joined line items, and rows with unknown keys, drop out.
    """
    lines = lineitem.select("l_orderkey", "l_suppkey", "l_partkey", "l_quantity",
                            net_units("l_extendedprice", "l_discount").alias("units"))
    ords = orders.select("o_orderkey", "o_custkey")
    joined = lines.join(ords, lines.l_orderkey == ords.o_orderkey)
    per_order = (joined.groupBy("o_custkey", "o_orderkey")
                       .agg(F.sum("units").alias("units"), F.sum("l_quantity").alias("quantity")))
    per_customer = (per_order.groupBy("o_custkey")
                             .agg(F.count("*").alias("order_count"), F.sum("units").alias("units"),
                                  F.sum("quantity").alias("total_quantity")))
    suppliers = (joined.select("o_custkey", "l_suppkey").where(F.col("l_suppkey").isNotNull()).distinct()
                       .groupBy("o_custkey").agg(F.count("*").alias("distinct_suppliers")))
    parts = (joined.select("o_custkey", "l_partkey").where(F.col("l_partkey").isNotNull()).distinct()
                   .groupBy("o_custkey").agg(F.count("*").alias("distinct_parts")))
    measures = (per_customer.join(suppliers, "o_custkey", "left").join(parts, "o_custkey", "left")
                            .select("o_custkey", "order_count", "units", "total_quantity",
                                    F.coalesce("distinct_suppliers", F.lit(0)).alias("distinct_suppliers"),
                                    F.coalesce("distinct_parts", F.lit(0)).alias("distinct_parts")))
    return described_customers(measures, customer, nation)


def described_customers(measures: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """The summary columns from one row of measures for each customer."""
    cust = customer.select("c_custkey", "c_name", "c_mktsegment", "c_nationkey")
    nat = nation.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"))
    return (measures.withColumnRenamed("o_custkey", "c_custkey")
                    .join(cust, "c_custkey")
                    .join(nat, "c_nationkey")
                    .select("c_custkey", "c_name", "c_mktsegment", "nation", "order_count",
                            units_to_money(F.col("units")).alias("net_revenue"),
                            "total_quantity", "distinct_suppliers", "distinct_parts"))


def _order_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base, "orders"), read_table(spark, base, "customer"),
            read_table(spark, base, "nation"), read_table(spark, base, "lineitem"))


def summary_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_summary(*_order_inputs(spark, base))


def order_analysis_summary(spark: SparkSession, base: str, table: str = SUMMARY_TABLE) -> DataFrame:
    """Compute the order summary, write it as a documented table, record lineage."""
    written = write_table(summary_from_tables(spark, base), table, SUMMARY_COMMENT)
    record_lineage(spark, ["orders", "customer", "nation", "lineitem"], table)
    return written


ORDER_SUMMARY_SQL = """
SELECT c.c_custkey, c.c_name, c.c_mktsegment, n.n_name AS nation,
       count(DISTINCT o.o_orderkey) AS order_count,
       CAST(round(sum(CAST(l.l_extendedprice AS DECIMAL(18,2))
                      * (1 - CAST(l.l_discount AS DECIMAL(18,2)))), 2) AS DOUBLE) AS net_revenue,
       sum(l.l_quantity) AS total_quantity,
       count(DISTINCT l.l_suppkey) AS distinct_suppliers,
       count(DISTINCT l.l_partkey) AS distinct_parts
FROM orders o
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN lineitem l ON o.o_orderkey = l.l_orderkey
GROUP BY c.c_custkey, c.c_name, c.c_mktsegment, n.n_name
"""


def top_customers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest net revenue, ties by key, ranked 1..k."""
    return top_k(summary, [F.col("net_revenue").desc(), F.col("c_custkey").asc()], k)


def top_revenue_customers(orders: DataFrame, customer: DataFrame, nation: DataFrame, lineitem: DataFrame,
                          k: int = 10) -> DataFrame:
    """The k customers with the highest net revenue, with every summary column.

    Revenue alone decides the ranking, so it is computed first for all
    customers (one sum per customer, no distinct counts). The k winning keys then
    go into the scan of orders as a filter, and one more pass over the line items counts
    what these customers bought.
    """
    lines = lineitem.withColumn("units", net_units("l_extendedprice", "l_discount"))
    of_orders = lambda chosen: lines.join(chosen.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey")).groupBy("o_custkey")
    ranked = (of_orders(orders).agg(F.sum("units").alias("units"))
                               .join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"))
                               .join(nation.select(F.col("n_nationkey").alias("c_nationkey")), "c_nationkey")
                               .select("c_custkey", units_to_money(F.col("units")).alias("net_revenue")))
    best = [row["c_custkey"] for row in top_customers(ranked, k).collect()]
    measures = of_orders(orders.where(F.col("o_custkey").isin(best))).agg(
        F.count_distinct("o_orderkey").alias("order_count"), F.sum("units").alias("units"), F.sum("l_quantity").alias("total_quantity"),
        F.count_distinct("l_suppkey").alias("distinct_suppliers"), F.count_distinct("l_partkey").alias("distinct_parts"))
    return top_customers(described_customers(measures, customer, nation), k)


def top_customers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return top_revenue_customers(*_order_inputs(spark, base), k=10)


TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, c_custkey) AS INTEGER) AS rank, *
FROM ({ORDER_SUMMARY_SQL}) s
ORDER BY net_revenue DESC, c_custkey LIMIT 10
"""


SEGMENT_VIEW_QUERY = f"""
SELECT c_mktsegment, count(*) AS customers, sum(order_count) AS orders,
       CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS net_revenue,
       sum(total_quantity) AS quantity
FROM {SUMMARY_TABLE} GROUP BY c_mktsegment
"""


def segment_revenue_view(spark: SparkSession, base: str) -> DataFrame:
    """Publish the segment roll-up as a documented catalog view over the summary table."""
    order_analysis_summary(spark, base)
    view = publish_view(spark, SEGMENT_VIEW, SEGMENT_VIEW_QUERY, SEGMENT_VIEW_COMMENT)
    record_lineage(spark, [SUMMARY_TABLE], SEGMENT_VIEW)
    return view


SEGMENT_REVENUE_VIEW_SQL = f"""
SELECT c_mktsegment, count(*) AS customers, sum(order_count) AS orders,
       CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS net_revenue,
       sum(total_quantity) AS quantity
FROM ({ORDER_SUMMARY_SQL}) s GROUP BY c_mktsegment
"""


def segment_revenue(summary: DataFrame) -> DataFrame:
    """Net revenue per segment, ranked; ties by segment with NULL last."""
    per = (summary.groupBy("c_mktsegment")
                  .agg(F.round(F.sum(F.col("net_revenue").cast(T.DecimalType(18, 2))), 2)
                        .cast(T.DoubleType()).alias("net_revenue")))
    return _rank_small(per, [F.col("net_revenue").desc(), F.col("c_mktsegment").asc_nulls_last()])


def _rank_small(df: DataFrame, order) -> DataFrame:
    """Rank an aggregated result 1..n without gathering it into one task."""
    return global_rank(df, order, "rank")


def revenue_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return segment_revenue(summary_from_tables(spark, base))


REVENUE_BY_SEGMENT_SQL = f"""
SELECT c_mktsegment, net_revenue,
       CAST(row_number() OVER (ORDER BY net_revenue DESC, c_mktsegment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT c_mktsegment, CAST(round(sum(CAST(net_revenue AS DECIMAL(18,2))), 2) AS DOUBLE) AS net_revenue
      FROM ({ORDER_SUMMARY_SQL}) s GROUP BY c_mktsegment)
"""


def segment_customer_counts(customer: DataFrame) -> DataFrame:
    """Customer rows per segment (every row counts), ranked by count."""
    per = customer.groupBy("c_mktsegment").agg(F.count("*").alias("customers"))
    return _rank_small(per, [F.col("customers").desc(), F.col("c_mktsegment").asc_nulls_last()])


def customers_by_segment(spark: SparkSession, base: str) -> DataFrame:
    return segment_customer_counts(read_table(spark, base, "customer"))


CUSTOMERS_BY_SEGMENT_SQL = """
SELECT c_mktsegment, customers,
       CAST(row_number() OVER (ORDER BY customers DESC, c_mktsegment ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT c_mktsegment, count(*) AS customers FROM customer GROUP BY c_mktsegment)
"""


def top_parts_by_quantity(lineitem: DataFrame, part: DataFrame, k: int = 10) -> DataFrame:
    """Parts with the largest total ordered quantity, with their line count.

    Line items are aggregated per part key before the join, so the join to
    ``part`` sees one row per ordered part.
    """
    per_part = (lineitem.groupBy("l_partkey")
                        .agg(F.sum("l_quantity").alias("total_quantity"),
                             F.count("*").alias("line_count")))
    named = per_part.join(part.select("p_partkey", "p_name"), per_part.l_partkey == part.p_partkey)
    named = named.select("p_partkey", "p_name", "total_quantity", "line_count")
    return top_k(named, [F.col("total_quantity").desc_nulls_last(), F.col("p_partkey").asc()], k)


def most_ordered_parts(spark: SparkSession, base: str) -> DataFrame:
    return top_parts_by_quantity(read_table(spark, base, "lineitem"), read_table(spark, base, "part"), 10)


MOST_ORDERED_PARTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, p_partkey) AS INTEGER) AS rank,
       p_partkey, p_name, total_quantity, line_count
FROM (SELECT p.p_partkey, p.p_name, sum(l.l_quantity) AS total_quantity, count(*) AS line_count
      FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY p.p_partkey, p.p_name)
ORDER BY total_quantity DESC NULLS LAST, p_partkey LIMIT 10
"""


def top_by_supplier_count(summary: DataFrame, k: int = 10) -> DataFrame:
    cols = summary.select("c_custkey", "c_name", "c_mktsegment", "distinct_suppliers")
    return top_k(cols, [F.col("distinct_suppliers").desc(), F.col("c_custkey").asc()], k)


def customers_by_supplier_count(spark: SparkSession, base: str) -> DataFrame:
    return top_by_supplier_count(summary_from_tables(spark, base), 10)


CUSTOMERS_BY_SUPPLIER_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distinct_suppliers DESC, c_custkey) AS INTEGER) AS rank,
       c_custkey, c_name, c_mktsegment, distinct_suppliers
FROM ({ORDER_SUMMARY_SQL}) s ORDER BY distinct_suppliers DESC, c_custkey LIMIT 10
"""


def orders_in_segment(summary: DataFrame, segment: str) -> DataFrame:
    """One row: the segment and the total of its customers' order counts (0 if none)."""
    total = (summary.where(F.col("c_mktsegment") == F.lit(segment))
                    .agg(F.coalesce(F.sum("order_count"), F.lit(0)).cast("long").alias("orders")))
    return total.select(F.lit(segment).alias("c_mktsegment"), "orders")


def segment_order_count(spark: SparkSession, base: str, segment: str = "AUTOMOBILE") -> DataFrame:
    return orders_in_segment(summary_from_tables(spark, base), segment)


SEGMENT_ORDER_COUNT_SQL = f"""
SELECT 'AUTOMOBILE' AS c_mktsegment, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders
FROM ({ORDER_SUMMARY_SQL}) s WHERE c_mktsegment = 'AUTOMOBILE'
"""


def governed_summary(orders: DataFrame, customer: DataFrame, nation: DataFrame, lineitem: DataFrame,
                     groups) -> DataFrame:
    """The order summary over only the customer rows the caller's groups may see.

    The segment row filter resolves to a literal predicate and is applied to
    ``customer`` before the joins, so it is pushed into the customer scan.
    """
    visible = customer.where(segment_predicate("c_mktsegment", groups))
    return order_summary(orders, visible, nation, lineitem)


def governed_order_summary(spark: SparkSession, base: str,
                           groups=("sales_automobile", "sales_building")) -> DataFrame:
    return governed_summary(*_order_inputs(spark, base), groups=groups)


GOVERNED_ORDER_SUMMARY_SQL = f"""
SELECT * FROM ({ORDER_SUMMARY_SQL}) s WHERE c_mktsegment IN ('AUTOMOBILE', 'BUILDING')
"""


SUBSET_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem")


def order_subset(orders: DataFrame, lineitem: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """The n orders with the smallest keys and exactly their line items.

    The ordered limit plans as a distributed take-ordered; the line items are
    kept by a left-semi join, so every kept line item has its order.
    """
    kept = orders.orderBy("o_orderkey").limit(n)
    lines = lineitem.join(kept.select(F.col("o_orderkey").alias("l_orderkey")), "l_orderkey", "left_semi")
    return kept, lines


def ingest_order_subset(spark: SparkSession, base: str, n: int = 5000, prefix: str = "work_") -> DataFrame:
    """Snapshot five master tables whole plus a referentially closed order subset.

    Writes seven tables (replacing earlier copies) and reports the row
    count of each as read back after writing.
    """
    frames = {name: read_table(spark, base, name) for name in SUBSET_TABLES}
    frames["orders"], frames["lineitem"] = order_subset(frames["orders"], frames["lineitem"], n)
    counts = []
    for name in SUBSET_TABLES:
        written = write_table(frames[name], prefix + name, f"Working copy of {name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name string, row_count long")


INGEST_ORDER_SUBSET_SQL = """
SELECT 'region' AS table_name, count(*) AS row_count FROM region
UNION ALL SELECT 'nation', count(*) FROM nation
UNION ALL SELECT 'customer', count(*) FROM customer
UNION ALL SELECT 'supplier', count(*) FROM supplier
UNION ALL SELECT 'part', count(*) FROM part
UNION ALL SELECT 'orders', count(*) FROM (SELECT o_orderkey FROM orders ORDER BY o_orderkey LIMIT 5000)
UNION ALL SELECT 'lineitem', count(*) FROM lineitem
  WHERE l_orderkey IN (SELECT o_orderkey FROM orders ORDER BY o_orderkey LIMIT 5000)
"""



def sourcing_risk(lineitem: DataFrame, part: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per ordered part, its number of suppliers and the share of the largest one in the quantity.

    Quantities are added up per part and supplier first, so a part that holds many of the
    lines costs no more than its suppliers. Lines without a part, a supplier or a finite
    quantity don't count.
    """
    quantity = F.col("l_quantity").cast("double")
    sold = (lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_suppkey").isNotNull()
                           & (F.abs(quantity) < F.lit(float("inf"))))
                    .groupBy(F.col("l_partkey").cast("long").alias("p_partkey"), F.col("l_suppkey").cast("long").alias("suppkey"))
                    .agg(F.sum((F.round(quantity * 100)).cast("long")).alias("cents")))
    top = F.max(F.struct("cents", (-F.col("suppkey")).alias("negated")))
    parts = (sold.groupBy("p_partkey").agg(F.count("*").alias("suppliers"), F.sum("cents").alias("total"), top.alias("top"))
                 .select("p_partkey", "suppliers", "total", F.col("top.cents").alias("most"), (-F.col("top.negated")).alias("top_suppkey")))
    sign = F.when(F.col("total") < 0, -1).otherwise(1)
    return (parts.join(part.select(F.col("p_partkey").cast("long"), "p_name"), "p_partkey", "left")
                 .join(supplier.select(F.col("s_suppkey").cast("long").alias("top_suppkey"), F.col("s_name").alias("top_supplier")),
                       "top_suppkey", "left")
                 .select("p_partkey", "p_name", "suppliers", (F.col("total") / 100).alias("total_quantity"), "top_suppkey",
                         "top_supplier", half_up_ratio(F.col("most") * sign * 100, F.abs("total"), 1).alias("top_share_pct")))


def part_sourcing_risk(spark: SparkSession, base: str) -> DataFrame:
    return sourcing_risk(*[read_table(spark, base, name) for name in ("lineitem", "part", "supplier")])


PART_SOURCING_RISK_SQL = """
WITH s AS (SELECT l_partkey AS p_partkey, l_suppkey, sum(CAST(l_quantity AS DECIMAL(18, 2))) AS q FROM lineitem
           WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_quantity IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL),
r AS (SELECT *, sum(q) OVER w AS total, count(*) OVER w AS suppliers,
             row_number() OVER (PARTITION BY p_partkey ORDER BY q DESC, l_suppkey) AS place
      FROM s WINDOW w AS (PARTITION BY p_partkey))
SELECT r.p_partkey, p_name, suppliers, CAST(total AS DOUBLE) AS total_quantity, l_suppkey AS top_suppkey, s_name AS top_supplier,
       CASE WHEN total <> 0 THEN CAST(round(q * 100 / total, 1) AS DOUBLE) END AS top_share_pct
FROM r LEFT JOIN part p ON p.p_partkey = r.p_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey WHERE place = 1
"""
