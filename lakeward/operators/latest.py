"""Reducing repeated deliveries to one current row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def latest_by(df: DataFrame, key: str | Sequence[str], order_col: str,
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows are combined map-side before the shuffle on the key. Rows that tie on the
    order column must be identical copies, which makes the choice deterministic.
    Pass ``columns`` to carry only what the caller needs (column pruning reaches the scan).
    Columns of fixed width are kept by a hash aggregate; a text among them needs a
    sort, so callers that only test a text pass the outcome of the test instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in cols if c not in keys]
    if order_col not in carried:
        carried.append(order_col)
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in carried):
        result = df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(c) for c in carried])
    else:
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*carried), F.col(order_col)).alias("_latest"))
        result = latest.select(*keys, *[F.col("_latest." + c).alias(c) for c in carried])
    wanted = keys + [c for c in (columns if columns is not None else df.columns) if c not in keys]
    return result.select(*wanted)


def current_readings(readings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Sensor readings reduced to one row per reading_id, the latest received_at.

    Drops exact repeated deliveries and superseded re-sends in one pass.
    """
    return latest_by(readings, "reading_id", "received_at", columns)


def once_per(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Drop repeated deliveries where rows sharing ``key`` are identical copies.

    Because copies are identical, a plain ``distinct`` over the projected
    columns gives the same rows and runs as a hash aggregate; only columns
    that cannot be grouped (maps) fall back to de-duplicating on the key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        return df.dropDuplicates(keys)
    return df.distinct()
