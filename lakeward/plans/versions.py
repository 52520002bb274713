"""Comparing two versions of a keyed table before one replaces the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.session import checkpoint_dir


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(key, change, columns) for every key that was added, removed or changed.

    Both versions have one row for each ``key``. First only keys and row digests of 96 bits meet,
    which tells nearly all rows of a typical rebuild to be equal. Whole rows are then compared for the
    keys that are left. NULLs are equal to each other, and columns are matched by name; a column that only one version
    has differs wherever it isn't NULL.
    """
    checkpoint_dir(old.sparkSession)
    names = sorted({*old.columns, *new.columns} - {key})

    def value(df: DataFrame, name: str) -> Column:
        return F.col(f"`{name}`") if name in df.columns else F.lit(None)

    def digest(df: DataFrame, side: str) -> DataFrame:
        cells = [F.struct(value(df, name).isNull(), value(df, name)) for name in names]
        return df.select(key, F.struct(F.xxhash64(*cells).alias("a"), F.hash(*cells).alias("b")).alias(side))

    differing = (digest(old, "old").join(digest(new, "new"), key, "full").where("NOT old <=> new")
                 .select(key, F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change")).checkpoint())
    both = differing.where("change = 'changed'").select(key)
    side = lambda df: df.join(both, key, "left_semi").select(key, F.struct(*[value(df, name).alias(name) for name in names]).alias("row"))
    differs = lambda name: F.when(~F.col(f"o.row.`{name}`").eqNullSafe(F.col(f"n.row.`{name}`")), F.lit(name))
    columns = side(old).alias("o").join(side(new).alias("n"), key).select(key, F.array_compact(F.array(*map(differs, names))).alias("columns"))
    return differing.join(columns, key, "left").select(key, "change", F.coalesce("columns", F.array().cast("array<string>")).alias("columns"))

