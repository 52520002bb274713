"""Moments at which a sensor's level shifted for good, found from its own readings.

A run of readings is split where its running sum strays farthest from a steady rise, if
that is farther than chance allows. Both parts are then searched in the same way. All runs
of all sensors are searched at once, one round for each depth of splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import time_slice
from lakeward.session import checkpoint_dir

FEWEST_READINGS, LIMIT = 30, 1.63
# Values become whole numbers of this fraction, so sums are exact.
UNITS = 10_000
EXACT = "decimal(38,0)"


def running_sums(readings: DataFrame) -> DataFrame:
    """(sensor_id, reading_id, reading_time, place, x, total, squares): sums over a sensor's readings up to each one.

    A sensor's day is summed in one task, and days start from the sums of the days before, so a
    busy sensor is spread over many tasks.
    """
    rows = readings.select("sensor_id", "reading_id", "reading_time", F.round(F.col("value") * UNITS).cast("long").alias("x"), time_slice("reading_time", 24).alias("day"))
    square = F.col("x").cast(EXACT) * F.col("x")
    sums = {"place": F.count("*"), "total": F.sum("x"), "squares": F.sum(square)}
    before = Window.partitionBy("sensor_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("sensor_id", "day").agg(*[s.alias(c) for c, s in sums.items()])
    starts = days.select("sensor_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in sums])
    inside = Window.partitionBy("sensor_id", "day").orderBy("reading_time", "reading_id")
    return (rows.withColumns({c: s.over(inside) for c, s in sums.items()}).join(starts, ["sensor_id", "day"])
                .select("sensor_id", "reading_id", "reading_time", "x",
                        *[(F.col(c) + F.col(f"{c}_before")).cast("long" if c == "place" else EXACT).alias(c) for c in sums]))


def level_shifts(readings: DataFrame) -> DataFrame:
    """(reading_id, sensor_id, shift_time, mean_before, mean_after) for every split of a sensor's readings.

    ``readings`` has one row for each reading_id with a value. In a run of n readings with mean m and
    deviation s, d(k) = |sum of the first k - k m|. The run splits after the smallest k with the largest d, if d > 1.63 s sqrt(n)
    and n is at least 30. The means are those of the two parts of the run.
    """
    checkpoint_dir(readings.sparkSession)
    run = ["sensor_id", "begin"]
    rows = running_sums(readings).withColumn("begin", F.lit(0).cast("long")).checkpoint()
    found = None
    while True:
        # A run's sums are those at its last reading less those before its first one.
        runs = (rows.groupBy(*run).agg(F.count("*").alias("n"), F.max("place").alias("end"), F.min("place").alias("first"), F.sum("x").cast(EXACT).alias("sum"),
                                       F.sum(F.when(F.col("place") == F.col("begin") + 1, F.col("total") - F.col("x"))).cast(EXACT).alias("before"),
                                       F.sum(F.col("x").cast("double")).alias("rough"), F.sum(F.col("x").cast(EXACT) * F.col("x")).cast(EXACT).alias("squares_in"))
                    .where(F.col("n") >= FEWEST_READINGS))
        k = F.col("place") - F.col("begin")
        strays = F.abs((F.col("total") - F.col("before")) * F.col("n") - k * F.col("sum")).cast(EXACT)
        best = (rows.join(runs, run).where(k < F.col("n"))
                    .groupBy(*run).agg(F.max(F.struct(strays.alias("d"), (-k).alias("k"), (F.col("total") - F.col("before")).cast(EXACT).alias("left"))).alias("best"),
                                       F.first("n").alias("n"), F.first("sum").alias("sum"), F.first("squares_in").alias("squares_in")))
        # d = strays / n, and n s = sqrt(n * sum of squares - square of the sum).
        spread = F.sqrt((F.col("n") * F.col("squares_in") - F.col("sum") * F.col("sum")).cast("double"))
        splits = (best.where(F.col("best.d").cast("double") > LIMIT * spread * F.sqrt("n"))
                      .select(*run, (F.col("begin") - F.col("best.k")).alias("split"),
                              (F.col("best.left").cast("double") / -F.col("best.k") / UNITS).alias("mean_before"),
                              ((F.col("sum") - F.col("best.left")).cast("double") / (F.col("n") + F.col("best.k")) / UNITS).alias("mean_after")).checkpoint())
        if splits.isEmpty():
            break
        # Runs that didn't split are done and leave.
        rows = rows.join(splits, run).checkpoint()
        shifts = rows.where(F.col("place") == F.col("split") + 1).select("reading_id", "sensor_id", F.col("reading_time").alias("shift_time"), "mean_before", "mean_after")
        found = shifts if found is None else found.unionByName(shifts)
        rows = (rows.withColumn("begin", F.when(F.col("place") > F.col("split"), F.col("split")).otherwise(F.col("begin")))
                    .drop("split", "mean_before", "mean_after"))
    if found is None:
        found = rows.limit(0).select("reading_id", "sensor_id", F.col("reading_time").alias("shift_time"), F.lit(0.0).alias("mean_before"), F.lit(0.0).alias("mean_after"))
    return found
