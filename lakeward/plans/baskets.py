"""Parts that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import half_up_ratio
from lakeward.operators.ordered import top_k_per_group
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import read_table

# Orders with more parts than this are not paired part by part.
WIDE_ORDER = 500


def pair_counts(members: DataFrame, group: str, member: str) -> DataFrame:
    """(a, b, n) with a < b: in how many groups two members meet."""
    left, right = (members.select(group, F.col(member).alias(name)) for name in ("a", "b"))
    return left.join(right, group).where("a < b").groupBy("a", "b").agg(F.count("*").alias("n"))


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))


def best_partners(baskets: DataFrame, k: int, wide: int = WIDE_ORDER) -> DataFrame:
    """(a, b, n, rank): the ``k`` parts ``b`` that share the most orders with part ``a``, equal ones by part key.

    ``baskets`` has distinct (l_orderkey, l_partkey). The pairs of an order grow with the square of its parts, so
    orders with more than ``wide`` parts take another way, which is just as exact. Parts that lie in the same wide orders
    form a class, and only classes are paired. Of the partners that a part meets in wide orders alone, those with the
    most shared orders and then the smallest keys win, and they are the same for its whole class: k + 1 of them
    are enough, as one may be the part itself.
    """
    ranked = lambda pairs: top_k_per_group(pairs, ["a"], [F.desc("n"), F.col("b")], k)
    large = baskets.groupBy("l_orderkey").agg(F.count("*").alias("parts")).where(F.col("parts") > wide).select("l_orderkey").checkpoint()
    if large.isEmpty():
        return ranked(both_ways(pair_counts(baskets, "l_orderkey", "l_partkey")))
    crowded = baskets.join(large, "l_orderkey", "left_semi")
    # Two 64-bit hashes of the set of wide orders name a class.
    mark = F.struct(F.expr("bit_xor(xxhash64(l_orderkey))"), F.expr("bit_xor(xxhash64(l_orderkey, 'second'))"), F.count("*"))
    classes = crowded.groupBy("l_partkey").agg(mark.cast("string").alias("class"), F.count("*").alias("orders")).checkpoint()
    named = classes.select("l_partkey", "class")
    members = crowded.join(named, "l_partkey").select("l_orderkey", "class").distinct()
    within = classes.groupBy(F.col("class").alias("a"), F.col("class").alias("b")).agg(F.max("orders").alias("n"))
    met = both_ways(pair_counts(members, "l_orderkey", "class")).unionByName(within).checkpoint()
    firsts = top_k_per_group(named, ["class"], [F.col("l_partkey")], k + 1).select(F.col("class").alias("b"), F.col("l_partkey").alias("partner"))
    best = top_k_per_group(met.join(firsts, "b"), ["a"], [F.desc("n"), F.col("partner")], k + 1).select(F.col("a").alias("class"), "partner", "n")
    in_wide = named.join(best, "class").where("l_partkey <> partner").select(F.col("l_partkey").alias("a"), F.col("partner").alias("b"), "n")
    # Pairs that meet in narrow orders add the wide ones that they share. A part outside wide orders is a class of its own.
    narrow = pair_counts(baskets.join(large, "l_orderkey", "left_anti"), "l_orderkey", "l_partkey")
    for name in ("a", "b"):
        own = named.select(F.col("l_partkey").alias(name), F.col("class").alias(f"own_{name}"))
        narrow = narrow.join(own, name, "left").withColumn(f"class_{name}", F.coalesce(f"own_{name}", F.col(name).cast("string")))
    shared = met.select(F.col("a").alias("class_a"), F.col("b").alias("class_b"), F.col("n").alias("more"))
    added = narrow.join(shared, ["class_a", "class_b"], "left").select("a", "b", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"))
    contenders = ranked(both_ways(added)).drop("rank").unionByName(in_wide)
    return ranked(contenders.groupBy("a", "b").agg(F.max("n").alias("n")))


def partners(lineitem: DataFrame, part: DataFrame, k: int = 5, min_orders: int = 2, wide: int = WIDE_ORDER) -> DataFrame:
    """For every part, the ``k`` other parts that share the most orders with it, at least ``min_orders``.

    Equal counts rank by part key. Several lines of an order count once, and lines without an order or a part not at all.
    share_pct is the share of the part's orders that hold the other part too.
    """
    checkpoint_dir(lineitem.sparkSession)
    baskets = lineitem.where("l_orderkey IS NOT NULL AND l_partkey IS NOT NULL").select("l_orderkey", "l_partkey").distinct()
    held = baskets.groupBy("l_partkey").agg(F.count("*").alias("orders"))
    # A part in fewer orders can't share enough of them.
    frequent = baskets.join(held.where(F.col("orders") >= min_orders), "l_partkey", "left_semi").checkpoint()
    ranked = best_partners(frequent, k, wide).where(F.col("n") >= min_orders)
    names = part.select(F.col("p_partkey").alias("b"), F.col("p_name").alias("other_name"))
    return (ranked.join(names, "b", "left").join(held.withColumnRenamed("l_partkey", "a"), "a")
                  .select(F.col("a").alias("l_partkey"), "rank", F.col("b").alias("other_partkey"), "other_name", F.col("n").alias("orders_together"),
                          half_up_ratio(F.col("n") * 100, "orders", 1).alias("share_pct")))


def parts_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """The five parts most often ordered along with each part."""
    return partners(read_table(spark, base, "lineitem"), read_table(spark, base, "part"))


PARTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
held AS (SELECT l_partkey, count(*) AS orders FROM b GROUP BY l_partkey),
pairs AS (SELECT x.l_partkey, y.l_partkey AS other_partkey, count(*) AS orders_together
          FROM b x JOIN b y ON x.l_orderkey = y.l_orderkey AND x.l_partkey <> y.l_partkey GROUP BY ALL HAVING count(*) >= 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY l_partkey ORDER BY orders_together DESC, other_partkey) AS rank FROM pairs)
SELECT l_partkey, CAST(rank AS INTEGER) AS rank, other_partkey, p_name AS other_name, orders_together,
       CAST(round(CAST(orders_together * 100 AS DECIMAL(18,4)) / orders, 1) AS DOUBLE) AS share_pct
FROM ranked JOIN held USING (l_partkey) LEFT JOIN part ON p_partkey = other_partkey WHERE rank <= 5
"""
