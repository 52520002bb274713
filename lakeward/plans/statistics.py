"""Statistical summaries of sensor readings: approximate quantiles and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.bands import band_label
from lakeward.functions.columns import label
from lakeward.operators.latest import current_readings
from lakeward.operators.sampling import stratified_sample
from lakeward.sources.tables import read_factory

QUANTILE_ACCURACY = 10_000  # rank error at most 1/10,000 of a type's values


def value_quantiles(readings: DataFrame, sensors: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 95th and 99th percentile of values per sensor type.

    ``percentile_approx`` keeps a bounded-size sketch per type that merges
    map-side, so a type holding most readings costs no more memory than a
    rare one. Each reported value is one of the type's values.
    """
    cur = current_readings(readings, ["sensor_id", "value"]).where(F.col("value").isNotNull())
    types = sensors.select("sensor_id", label("sensor_type").alias("sensor_type"))
    typed = cur.join(types, "sensor_id")
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    per = typed.groupBy("sensor_type").agg(F.count("*").alias("n"), q.alias("_q"))
    return per.select("sensor_type", "n", *[F.col("_q")[i].cast("double").alias(name)
                                            for i, name in enumerate(["p50", "p95", "p99"])])


def reading_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return value_quantiles(read_factory(spark, base, "sensor_readings"), read_factory(spark, base, "sensors"))


def machine_sample(readings: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A uniform sample of current readings within every machine.

    Each machine with n current readings contributes exactly
    max(1, round-half-up(fraction * n)) readings.
    """
    cur = current_readings(readings)
    return stratified_sample(cur, "machine_id", "reading_id", fraction, seed)


def stratified_reading_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return machine_sample(read_factory(spark, base, "sensor_readings"), fraction, seed)


def band_drift(readings: DataFrame, sensors: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sensor type and week: learned median and spread, and how often the fixed bands fire.

    Lets a reviewer see whether the fixed alarm bands still fit: a median
    or 95th percentile creeping towards a band limit, or a rising share of
    warnings, shows drift. Weeks start on Monday (of reading_time).
    """
    cur = current_readings(readings, ["sensor_id", "reading_time", "value"]).where(F.col("value").isNotNull())
    types = sensors.select("sensor_id", label("sensor_type").alias("sensor_type"))
    typed = (cur.join(types, "sensor_id")
                .withColumn("week", F.date_trunc("week", "reading_time").cast("date"))
                .withColumn("band", band_label("value", "sensor_type")))
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    per = typed.groupBy("sensor_type", "week").agg(
        F.count("*").alias("n"), q.alias("_q"),
        F.count(F.when(F.col("band") == "warning", 1)).alias("warnings"),
        F.count(F.when(F.col("band") == "critical", 1)).alias("criticals"))
    return per.select("sensor_type", "week", "n", F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p95"), "warnings", "criticals",
                      ((F.col("warnings") + F.col("criticals")) / F.col("n")).alias("alarm_share"))


def reading_band_drift(spark: SparkSession, base: str) -> DataFrame:
    return band_drift(read_factory(spark, base, "sensor_readings"), read_factory(spark, base, "sensors"))
