"""Connected components of a link table that no single machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another; component is its smallest member.

    ``links`` has integer columns ``a`` and ``b``, in any order, with repeats and null
    or self links allowed (they join nothing). Two steps alternate until the links stop changing: every node
    hands its larger neighbours to its smallest neighbour, then its smaller ones too.
    Components end as stars around their smallest node, after a number of rounds that
    grows with the logarithm of the table, however long a chain of links is. Hubs are
    safe: minima combine before the shuffle, and no neighbour list is ever gathered.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct().checkpoint())
    state = None
    while state != (state := _state(stars)):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        handed = stars.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = handed.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    leaves = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(stars: DataFrame) -> tuple:
    row = stars.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(a, b))").alias("mark")).first()
    return row["n"], row["mark"]
