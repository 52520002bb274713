"""Exact-size random sampling within groups, without collecting any group."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir

BIN_BITS = 10  # 1,024 slices of the random order at each level
LEVELS = 3


def stratified_sample(df: DataFrame, group: str, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """Per group of n rows, exactly max(1, round-half-up(fraction * n)) rows.

    Every row gets a pseudo-random 64-bit score from a hash of its unique
    ``key`` and the seed (stable if a task is recomputed); the sample is the
    k lowest scores of each group, i.e. a uniform draw without replacement.
    To find the k lowest without sorting a whole group in one task, scores
    are sliced into 1,024 ordered bins: a small count table per (group, bin)
    tells which bins are taken whole, which are skipped, and the one bin
    per group that is cut. The cut bin is sliced again in the same way, so that
    only a thousandth of a thousandth of a group is ranked, however large it is.
    """
    checkpoint_dir(df.sparkSession)
    frac = F.lit(Decimal(str(fraction))).cast("decimal(20,10)")
    left = df.withColumn("_u", F.xxhash64(F.col(key), F.lit(seed)))
    within, taken = [group], None
    for level in range(1, LEVELS):
        bin_ = f"_bin{level}"
        left = left.withColumn(bin_, F.shiftrightunsigned(F.col("_u"), 64 - BIN_BITS * level))
        wanted = [] if level == 1 else [F.first("_need").alias("_k")]
        counts = left.groupBy(*within, bin_).agg(F.count("*").alias("_c"), *wanted)
        if level == 1:
            size = F.sum("_c").over(Window.partitionBy(group))
            counts = counts.withColumn("_k", F.greatest(F.lit(1), F.round(frac * size, 0).cast("long")))
        before = Window.partitionBy(*within).orderBy(bin_).rowsBetween(Window.unboundedPreceding, -1)
        plan = (counts.withColumn("_need", F.col("_k") - F.coalesce(F.sum("_c").over(before), F.lit(0)))
                      .where(F.col("_need") > 0).select(*within, bin_, "_c", "_need"))
        within = [*within, bin_]
        picked = left.drop("_need").join(plan, within)
        whole = picked.where(F.col("_c") <= F.col("_need")).select(*df.columns)
        taken = whole if taken is None else taken.unionByName(whole)
        left = picked.where(F.col("_c") > F.col("_need")).drop("_c").checkpoint()
    ranked = left.withColumn("_r", F.row_number().over(Window.partitionBy(*within).orderBy("_u", key)))
    return taken.unionByName(ranked.where(F.col("_r") <= F.col("_need")).select(*df.columns))
