"""Streaming hourly counts of critical readings per machine.

Rows that arrive more than a day after they were taken are ignored. A
reading counts once, in its latest delivery, so a re-sent reading whose
corrected status is no longer critical leaves the count. Every micro-batch
merges its latest versions into a ``versions`` table partitioned by reading
day (a re-send lands in the partition of its original) and recounts only
the hour windows of the days it touched, overwriting those partitions of
the ``counts`` table. Replaying a batch after a restart rewrites the same
partitions, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.columns import label, micros
from lakeward.operators.latest import latest_by
from lakeward.session import new_state_dir
from lakeward.sources.sinks import upsert_partitions
from lakeward.sources.tables import FACTORY_SCHEMAS, stream_path

LATE_LIMIT_US = 24 * 3_600_000_000


def timely_versions(batch: DataFrame) -> DataFrame:
    """Latest on-time delivery per reading, with its hour window and critical flag."""
    on_time = batch.where(micros("received_at") - micros("reading_time") <= F.lit(LATE_LIMIT_US))
    latest = latest_by(on_time, "reading_id", "received_at", ["machine_id", "reading_time", "status", "received_at"])
    return (latest.withColumn("window_start", F.date_trunc("hour", "reading_time").cast("timestamp_ntz"))
                  .withColumn("critical", label("status") == "critical")
                  .withColumn("day", F.to_date("reading_time"))
                  .select("reading_id", "machine_id", "window_start", "critical", "received_at", "day"))


def process_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    versions = upsert_partitions(timely_versions(batch), f"{target}/versions", "reading_id", "received_at", "day")
    counts = (versions.where(F.col("critical"))
                      .groupBy("machine_id", "window_start", "day").agg(F.count("*").alias("criticals")))
    days = [r.day for r in versions.select("day").distinct().collect()]
    touched = versions.sparkSession.createDataFrame([(d,) for d in days], "day date")
    # days whose windows lost every critical reading still need their partition replaced
    empty = touched.join(counts.select("day").distinct(), "day", "left_anti")
    placeholder = empty.select(F.lit(None).cast("long").alias("machine_id"),
                               F.lit(None).cast("timestamp_ntz").alias("window_start"), "day",
                               F.lit(0).cast("long").alias("criticals"))
    (counts.unionByName(placeholder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("day").parquet(f"{target}/counts"))


def start_alerts(spark: SparkSession, source_dir: str, target: str, glob: str | None = None,
                 checkpoint: str | None = None, available_now: bool = True,
                 max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(FACTORY_SCHEMAS["sensor_readings"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (reader.parquet(source_dir).writeStream
                    .foreachBatch(lambda df, bid: process_batch(df, bid, target))
                    .option("checkpointLocation", checkpoint or f"{target}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return (spark.read.parquet(f"{target}/counts").where(F.col("machine_id").isNotNull())
                 .select("machine_id", "window_start", F.col("criticals").cast("long")))


def stream_critical_alerts_hourly(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Hourly counts over the readings in ``base``. A given ``target`` is resumed; without one the stream starts anew."""
    target = target or new_state_dir(spark, "stream_alerts")
    start_alerts(spark, stream_path(base, "sensor_readings"), target).awaitTermination()
    return hourly_counts(spark, target)


STREAM_CRITICAL_ALERTS_HOURLY_SQL = """
WITH v AS (
  SELECT * FROM sensor_readings WHERE received_at - reading_time <= INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
SELECT machine_id, date_trunc('hour', reading_time) AS window_start, count(*) AS criticals
FROM v WHERE lower(trim(status)) = 'critical' GROUP BY ALL
"""
