"""Ordered per-key operators that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a
machine, sensor or user holding a large share of the rows then becomes one
huge sort. These helpers window per (key, bucket) instead, where the bucket
is a coarse slice of the ordering (such as an hour of the timestamp), and
repair the bucket edges from a small per-bucket summary that has one row per
(key, bucket). The summary is windowed per key, but it holds only as many
rows as the key has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _bucketed(df: DataFrame, key: list[str], bucket: Column | str) -> tuple[DataFrame, str, bool]:
    """The frame with its bucket column; an existing column is kept and reused as is.

    Keys and buckets must be non-NULL. Stating that as a filter up front
    lets both uses of the frame (rows and bucket edges) share one plan, so
    the input is computed and shuffled once.
    """
    if isinstance(bucket, str):
        data, name, added = df, bucket, False
    else:
        data, name, added = df.withColumn("_bucket", bucket), "_bucket", True
    cond = F.col(name).isNotNull()
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return data.where(cond), name, added


def with_neighbour(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column | str,
                   fields: Sequence[str], direction: str = "prev", alias: str = "nb") -> DataFrame:
    """Add struct column ``alias`` holding ``fields`` of the previous or next row.

    Rows are ordered by ``order`` (ascending, unique within a key) inside
    each ``key``. ``bucket`` must be monotone in the order (e.g. the hour of
    the first order column); pass the name of an existing column to keep it,
    so that a following ordered step reuses the same partitioning. The
    result is NULL for the first (prev) or last (next) row of a key.
    """
    key = list(key)
    order = list(order)
    fields = list(fields)
    data, b, added = _bucketed(df, key, bucket)
    carried = F.struct(*_cols(order), *_cols(fields))
    w = Window.partitionBy(*key, b).orderBy(*_cols(order))
    if direction == "prev":
        inner = F.lag(carried).over(w)
        edge = F.max(carried)
    elif direction == "next":
        inner = F.lead(carried).over(w)
        edge = F.min(carried)
    else:
        raise ValueError("direction must be 'prev' or 'next'")
    data = data.withColumn("_inner", inner)
    edges = data.groupBy(*key, b).agg(edge.alias("_edge"))
    wb = Window.partitionBy(*key).orderBy(b)
    shift = F.lag("_edge") if direction == "prev" else F.lead("_edge")
    edges = edges.select(*key, b, shift.over(wb).alias("_across"))
    joined = data.join(edges, key + [b], "left")
    out = joined.withColumn(alias, F.coalesce(F.col("_inner"), F.col("_across"))).drop("_inner", "_across")
    return out.drop("_bucket") if added else out


def carry_forward(df: DataFrame, key: Sequence[str], order: Sequence[str], bucket: Column | str,
                  marker: str, alias: str) -> DataFrame:
    """Add ``alias``: the last non-NULL ``marker`` at or before each row of a key."""
    key = list(key)
    order = list(order)
    data, b, added = _bucketed(df, key, bucket)
    w = (Window.partitionBy(*key, b).orderBy(*_cols(order))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    data = data.withColumn("_inner", F.last(marker, ignorenulls=True).over(w))
    ordered_marker = F.when(F.col(marker).isNotNull(), F.struct(*_cols(order), F.col(marker).alias("_m")))
    edges = data.groupBy(*key, b).agg(F.max(ordered_marker)["_m"].alias("_edge"))
    wb = (Window.partitionBy(*key).orderBy(b)
                .rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(*key, b, F.last("_edge", ignorenulls=True).over(wb).alias("_before"))
    out = (data.join(edges, key + [b], "left")
               .withColumn(alias, F.coalesce(F.col("_inner"), F.col("_before")))
               .drop("_inner", "_before"))
    return out.drop("_bucket") if added else out


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1..k rank column first.

    ``orderBy().limit()`` plans as a distributed take-ordered (each task keeps
    its own k best), so only k rows per task reach the final merge. The rank
    is numbered over those k rows alone. ``order`` must end in a unique key
    so that ties are stable.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    ranked = best.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Per group, the first ``k`` rows in ``order`` with their rank.

    Meant for inputs that are already aggregated (one row per group and
    candidate), so each group holds few rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned, sorted and checkpointed, since partitions that were
    computed a second time could have other bounds; each row's rank is its
    position inside its range partition plus the number of rows in the
    partitions before it. The offset table has one row per partition (a
    size fixed by configuration), so it is broadcast. ``order`` must end in
    a unique key.
    """
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order)
    return (ordered.withColumn("_local", F.row_number().over(local))
                   .join(F.broadcast(offsets), "_part")
                   .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int"))
                   .drop("_part", "_local", "_offset"))
