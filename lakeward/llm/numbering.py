"""Gapless row numbers inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_groups(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    A window over the whole group would sort it in one task. Instead every group is
    dealt into hashed parts, as many as the session has shuffle partitions. Parts are
    counted, each part starts where the parts before it end, and rows are numbered
    inside their part by ``order``. The order decides the numbers fully: rows that tie
    in all of its columns are interchangeable. A null group is a group of its own.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("__group", F.coalesce(F.col(group).cast("string"), F.lit("\u0000null"))).withColumn(
        "__part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy("__group").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("__group", "__part").agg(F.count("*").alias("__rows"))
                   .select("__group", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy("__group", "__part").orderBy(*order)
    return (dealt.withColumn("__row", F.row_number().over(inside))
                 .join(starts, ["__group", "__part"])
                 .withColumn(name, F.col("__start") + F.col("__row") - 1)
                 .drop("__group", "__part", "__row", "__start"))
