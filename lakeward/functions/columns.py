"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def label(col: str | Column) -> Column:
    """Normalise a free-text label: trim surrounding blanks, lower-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def money(col: str | Column) -> Column:
    """A measure as exact DECIMAL(18,2); inputs carry at most two decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def count_if(cond: Column) -> Column:
    """``count(CASE WHEN cond THEN 1 END)``, as a LongType."""
    return F.count(F.when(cond, F.lit(1)))


def name_part(full_name: str | Column, index: int) -> Column:
    """The ``index``-th (0-based) dot-separated part of a full name."""
    c = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.split(c, r"\.").getItem(index)


def parent_name(full_name: str | Column) -> Column:
    """Full name without its last dot-separated part."""
    c = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.regexp_extract(c, r"^(.*)\.[^.]*$", 1)


def last_part(full_name: str | Column) -> Column:
    c = F.col(full_name) if isinstance(full_name, str) else full_name
    return F.substring_index(c, ".", -1)


def qualified_name(*parts: str | Column) -> Column:
    """Join parts with dots; NULL when any part is NULL."""
    pieces: list[Column] = []
    for p in parts:
        if pieces:
            pieces.append(F.lit("."))
        pieces.append(F.col(p) if isinstance(p, str) else p)
    return F.concat(*pieces)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micro_diff(later: str | Column, earlier: str | Column) -> Column:
    """Microseconds from ``earlier`` to ``later``.

    Local timestamps (without zone) are compared as written, so the result
    does not depend on the session time zone or its daylight-saving changes;
    zoned timestamps are compared as instants.
    """
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole minutes from ``earlier`` to ``later``, rounded down (floor)."""
    return F.floor(micro_diff(later, earlier) / F.lit(60_000_000)).cast(T.LongType())


EPOCH_LOCAL = "1970-01-01 00:00:00"


def micros(ts: str | Column) -> Column:
    """Microseconds of a timestamp after the epoch, suitable for differences and range frames.

    For local timestamps this is the wall-clock position as written,
    independent of the session time zone.
    """
    return micro_diff(ts, F.lit(EPOCH_LOCAL).cast(T.TimestampNTZType()))


HOUR_US = 3_600_000_000


def time_slice(ts: str | Column, hours: int = 1) -> Column:
    """Number of the slice of ``hours`` hours that a timestamp falls in; it grows with time."""
    return F.floor(micros(ts) / F.lit(hours * HOUR_US))


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places, as double.

    Both inputs are integers (counts, or sums in the smallest unit); the
    rounding is done in exact integer arithmetic, so no intermediate decimal
    or floating-point rounding can move a value across a .5 boundary.
    NULL when the denominator is 0 or NULL.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    n = n.cast("decimal(38,0)")
    d = F.nullif(d, F.lit(0)).cast("decimal(38,0)")
    factor = 10 ** scale
    scaled = F.abs(n) * F.lit(2 * factor) + d
    q = F.floor(scaled / (F.lit(2) * d).cast("decimal(38,0)"))
    # floor of a decimal quotient can round up at the last kept digit; correct it exactly
    q = F.when(q * F.lit(2) * d > scaled, q - 1).otherwise(q)
    return (F.signum(n) * q / F.lit(factor)).cast(T.DoubleType())


def percent(part: str | Column, total: str | Column, scale: int = 1) -> Column:
    """``part * 100 / total`` rounded half-up; NULL when total is 0."""
    p = F.col(part) if isinstance(part, str) else part
    return half_up_ratio(p * F.lit(100), total, scale)
