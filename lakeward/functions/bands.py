"""Sensor alarm bands and the label they give a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Alarm bands per sensor type: (type, direction, warning limit, critical limit).
# "high" means values above the limits are bad, "low" values below them.
# A value exactly on a limit takes the milder label.
SENSOR_BANDS = [
    ("temperature", "high", "85", "95"),
    ("pressure", "high", "4.0", "4.5"),
    ("vibration", "high", "7.0", "9.0"),
    ("humidity", "high", "70", "75"),
    ("rotation", "high", "4000", "4500"),
    ("flow_rate", "low", "10", "5"),
]

BAND_SCHEMA = T.StructType([
    T.StructField("band_type", T.StringType(), False),
    T.StructField("direction", T.StringType(), False),
    T.StructField("warning_limit", T.DecimalType(10, 2), False),
    T.StructField("critical_limit", T.DecimalType(10, 2), False),
])


def band_label(value: str | Column, sensor_type: str | Column, bands=SENSOR_BANDS) -> Column:
    """normal / warning / critical for a value of a (normalised) sensor type.

    NULL when the value is NULL or the type has no band. The rule list is a
    fixed handful of entries, so it compiles into one CASE expression and
    needs no join at all.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(sensor_type) if isinstance(sensor_type, str) else sensor_type
    expr = None
    for band_type, direction, warning, critical in bands:
        w = F.lit(warning).cast(T.DecimalType(10, 2))
        c = F.lit(critical).cast(T.DecimalType(10, 2))
        if direction == "high":
            lab = F.when(v > c, "critical").when(v > w, "warning").otherwise("normal")
        else:
            lab = F.when(v < c, "critical").when(v < w, "warning").otherwise("normal")
        cond = t == band_type
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr)
