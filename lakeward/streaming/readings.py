"""Continuous ingestion of sensor readings with upsert by reading id and quarantine.

The stream reads new reading files as they land. Every micro-batch:

1. drops exact repeated deliveries and keeps, per reading id, its latest
   version in the batch (greatest received_at);
2. checks each version: value present, status one of normal / warning /
   critical after trimming and lower-casing, machine known;
3. merges the versions into the ``versions`` table (latest received_at per
   reading id wins, whether valid or not), rewriting only the id blocks it
   touches, and writes the invalid versions with their reasons to
   ``quarantine`` under the batch id.

Both writes replace exactly what the same batch wrote before, so a batch
replayed after a restart changes nothing; the stream checkpoint records
which files were consumed. The readings table is the set of latest versions
that are valid, with the status normalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.columns import label
from lakeward.operators.latest import latest_by
from lakeward.session import new_state_dir
from lakeward.sources.sinks import upsert_partitions
from lakeward.sources.tables import FACTORY_SCHEMAS, read_factory, stream_path

VALID_STATUSES = ("normal", "warning", "critical")
ID_BLOCK = 1_000_000
READING_COLUMNS = ["reading_id", "sensor_id", "machine_id", "reading_time", "value", "status", "received_at"]


def check_versions(batch: DataFrame, machines: DataFrame) -> DataFrame:
    """Latest version per reading id in the batch with a ``reasons`` array (empty when valid)."""
    latest = latest_by(batch.dropDuplicates(), "reading_id", "received_at", READING_COLUMNS[1:])
    known = machines.select(F.col("machine_id").alias("_known")).distinct()
    checked = latest.join(known, latest.machine_id == known._known, "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("value").isNull(), F.lit("value:null")),
        F.when(~F.coalesce(label("status").isin(*VALID_STATUSES), F.lit(False)), F.lit("status:invalid")),
        F.when(F.col("_known").isNull(), F.lit("machine_id:unknown"))))
    return checked.withColumn("reasons", reasons).drop("_known")


def process_batch(batch: DataFrame, batch_id: int, machines: DataFrame, target: str,
                  id_block: int = ID_BLOCK) -> None:
    checked = check_versions(batch, machines).withColumn(
        "id_block", F.floor(F.col("reading_id") / F.lit(id_block)).cast("long"))
    upsert_partitions(checked, f"{target}/versions", "reading_id", "received_at", "id_block")
    (checked.where(F.size("reasons") > 0).withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{target}/quarantine"))


def start_ingest(spark: SparkSession, source_dir: str, machines: DataFrame, target: str,
                 glob: str | None = None, checkpoint: str | None = None,
                 available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the ingestion stream from ``source_dir`` into ``target``."""
    reader = spark.readStream.schema(FACTORY_SCHEMAS["sensor_readings"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir)
    writer = (stream.writeStream
                    .foreachBatch(lambda df, bid: process_batch(df, bid, machines, target))
                    .option("checkpointLocation", checkpoint or f"{target}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def readings_table(spark: SparkSession, target: str) -> DataFrame:
    """Latest valid version of every reading, status normalised."""
    versions = spark.read.parquet(f"{target}/versions")
    return (versions.where(F.size("reasons") == 0)
                    .withColumn("status", label("status"))
                    .select(*READING_COLUMNS))


def stream_ingest_readings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Run the ingestion stream over the readings in ``base`` until caught up; return the table.

    A given ``target`` is resumed; without one the stream starts anew.
    """
    target = target or new_state_dir(spark, "stream_readings")
    query = start_ingest(spark, stream_path(base, "sensor_readings"), read_factory(spark, base, "machines"), target)
    query.awaitTermination()
    return readings_table(spark, target)


STREAM_INGEST_READINGS_SQL = """
WITH v AS (
  SELECT * FROM (SELECT DISTINCT * FROM sensor_readings)
  QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
SELECT reading_id, sensor_id, machine_id, reading_time, value, lower(trim(status)) AS status, received_at FROM v
WHERE value IS NOT NULL AND lower(trim(status)) IN ('normal', 'warning', 'critical')
  AND machine_id IN (SELECT machine_id FROM machines)
"""
