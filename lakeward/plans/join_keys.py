"""Finding join keys by the values that columns hold, whatever the columns are called."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.columns import half_up_ratio
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import FACTORY_TABLES, ORDER_TABLES, read_table

WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column, kind, value, n) for every value of every whole-number and text column, NULL included.

    All tables are read once and counted map-side, so a frequent value is one row for each task.
    """
    parts = []
    for name, df in tables.items():
        cells = [F.struct(F.lit(f.name).alias("column"), F.lit("text" if isinstance(f.dataType, T.StringType) else "number").alias("kind"),
                          F.col(f"`{f.name}`").cast("string").alias("value"))
                 for f in df.schema.fields if isinstance(f.dataType, (*WHOLE, T.StringType))]
        if cells:
            parts.append(df.select(F.explode(F.array(*cells)).alias("cell")).select(F.lit(name).alias("table"), "cell.*"))
    return reduce(DataFrame.unionByName, parts).groupBy("table", "column", "kind", "value").agg(F.count("*").alias("n"))


def key_candidates(tables: Mapping[str, DataFrame], min_pct: int = 95) -> DataFrame:
    """Child columns of which at least ``min_pct`` percent of the non-NULL rows hold a value of a parent column.

    A parent column has rows, no NULL and no value twice. Values meet by value: each one
    brings the columns that hold it, a list no longer than there are columns, and
    pairs of columns are counted from these lists before anything is shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)
    counts = value_counts(tables).checkpoint()
    columns = counts.groupBy("table", "column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"), F.max("n").alias("most"))
    parents = columns.where("rows = filled AND most = 1").select("table", "column", F.lit(True).alias("parent"))
    holders = (counts.where("value IS NOT NULL").join(F.broadcast(parents), ["table", "column"], "left")
                     .groupBy("kind", "value").agg(F.collect_list(F.struct("table", "column", "n", "parent")).alias("holders"))
                     .where(F.exists("holders", lambda h: h["parent"])))
    pairs = (holders.withColumn("p", F.explode(F.filter("holders", lambda h: h["parent"])))
                    .withColumn("c", F.explode("holders")).where("c.table <> p.table")
                    .groupBy(F.col("c.table").alias("child_table"), F.col("c.column").alias("child_column"),
                             F.col("p.table").alias("parent_table"), F.col("p.column").alias("parent_column"))
                    .agg(F.sum("c.n").alias("matched"), F.count("*").alias("used")))
    child = columns.select(F.col("table").alias("child_table"), F.col("column").alias("child_column"), "filled")
    parent = columns.select(F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), F.col("rows").alias("values"))
    return (pairs.join(F.broadcast(child), ["child_table", "child_column"]).join(F.broadcast(parent), ["parent_table", "parent_column"])
                 .where(F.col("matched") * 100 >= F.col("filled") * min_pct)
                 .select("child_table", "child_column", "parent_table", "parent_column",
                         half_up_ratio(F.col("matched") * 100, "filled", 2).alias("matched_pct"),
                         half_up_ratio(F.col("used") * 100, "values", 2).alias("used_pct")))


def join_key_candidates(spark: SparkSession, base: str, min_pct: int = 95) -> DataFrame:
    """Join keys between the order and factory tables, found by value."""
    return key_candidates({name: read_table(spark, base, name) for name in ORDER_TABLES + FACTORY_TABLES}, min_pct)
