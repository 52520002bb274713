"""Streaming alerts when a user reads several confidential tables in quick succession.

Every micro-batch merges its reads by event id into a table partitioned by day and cuts the
days that it touched into pieces: reads of a user within one hour that follow each other without a
gap. Alerts are stitched from these small pieces whenever they are read. So an alert is there as soon as a
batch completes it, late events extend or join bursts instead of adding alerts, and a batch
that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.operators.tags import CURRENT_TAGS_SQL, current_tags
from lakeward.plans.audit import TABLE_ACTIONS, table_object
from lakeward.session import new_state_dir
from lakeward.sources.sinks import overwrite_partitions, upsert_partitions
from lakeward.sources.tables import AUDIT_SCHEMA, read_table, stream_path

GAP_MINUTES, MIN_TABLES = 30, 2
PIECE_SCHEMA = "user_email string, first_read timestamp, last_read timestamp, tables array<string>, reads long, day date"


def confidential_tables(tag_log: DataFrame) -> DataFrame:
    """Full names of the tables that are tagged confidential, themselves or in a column."""
    return (current_tags(tag_log).where("tag_name = 'sensitivity' AND tag_value = 'confidential'")
                                 .select(F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("table_full_name")).distinct())


def confidential_reads(audit: DataFrame, confidential: DataFrame) -> DataFrame:
    return (audit.where(F.col("action_name").isin(*TABLE_ACTIONS) & (F.col("response.status_code") == 200) & F.col("user_identity.email").isNotNull())
                 .select("event_id", "event_time", F.col("user_identity.email").alias("user_email"), table_object().alias("table_full_name"))
                 .join(confidential, "table_full_name", "left_semi").withColumn("day", F.to_date("event_time")))


def bursts(parts: DataFrame, within: list[str], gap_minutes: int) -> DataFrame:
    """Join parts (first_read, last_read, tables, reads) of a user that follow each other closely enough."""
    order = Window.partitionBy(*within).orderBy("first_read", "last_read")
    apart = F.col("first_read") > F.lag("last_read").over(order) + F.make_dt_interval(mins=F.lit(gap_minutes))
    return (parts.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("burst", F.sum("apart").over(order))
                 .groupBy(*within, "burst").agg(F.min("first_read").alias("first_read"), F.max("last_read").alias("last_read"),
                                                F.array_distinct(F.flatten(F.collect_list("tables"))).alias("tables"), F.sum("reads").alias("reads")).drop("burst"))


def merge_reads(batch: DataFrame, confidential: DataFrame, target: str, gap_minutes: int) -> None:
    reads = upsert_partitions(confidential_reads(batch, confidential), f"{target}/reads", "event_id", "event_time", "day")
    single = reads.select("user_email", "day", F.hour("event_time").alias("hour"), F.col("event_time").alias("first_read"), F.col("event_time").alias("last_read"),
                          F.array("table_full_name").alias("tables"), F.lit(1).cast("long").alias("reads"))
    pieces = bursts(single, ["user_email", "day", "hour"], gap_minutes)
    overwrite_partitions(pieces.select("user_email", "first_read", "last_read", "tables", "reads", "day"), f"{target}/pieces", "day")


def start_read_alerts(spark: SparkSession, source_dir: str, confidential: DataFrame, target: str, glob: str | None = None, available_now: bool = True,
                      max_files: int | None = None, gap_minutes: int = GAP_MINUTES) -> StreamingQuery:
    """Follow the audit log in ``source_dir``. Started again with the same ``target``, it goes on where it stopped."""
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(lambda batch, _: merge_reads(batch, confidential, target, gap_minutes))
                    .option("checkpointLocation", f"{target}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_alerts(spark: SparkSession, target: str, gap_minutes: int = GAP_MINUTES, min_tables: int = MIN_TABLES) -> DataFrame:
    """(user_email, first_read, last_read, tables, reads): one row for each burst with enough distinct tables."""
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(f"{target}/pieces").drop("day")
    return (bursts(pieces, ["user_email"], gap_minutes).withColumn("tables", F.size("tables").cast("long")).where(F.col("tables") >= min_tables)
                  .select("user_email", "first_read", "last_read", "tables", "reads"))


def rapid_read_alerts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Alerts over the audit log in ``base``. A given ``target`` is resumed; without one the stream starts anew."""
    target = target or new_state_dir(spark, "read_alerts")
    start_read_alerts(spark, stream_path(base, "audit_log"), confidential_tables(read_table(spark, base, "tag_log")), target).awaitTermination()
    return read_alerts(spark, target)


RAPID_READ_ALERTS_SQL = f"""
WITH c AS (SELECT DISTINCT catalog_name || '.' || schema_name || '.' || table_name AS t FROM ({CURRENT_TAGS_SQL})
           WHERE tag_name = 'sensitivity' AND tag_value = 'confidential'),
r AS (SELECT DISTINCT event_id, event_time, user_identity.email AS user_email,
             CASE WHEN action_name = 'getTable' THEN request_params['full_name_arg'] ELSE request_params['table_full_name'] END AS t
      FROM audit_log WHERE action_name IN ('getTable', 'generateTemporaryTableCredential') AND response.status_code = 200
        AND user_identity.email IS NOT NULL),
s AS (SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_email ORDER BY event_time, event_id) > INTERVAL 30 MINUTE AS apart
      FROM r WHERE t IN (SELECT t FROM c)),
b AS (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY user_email ORDER BY event_time, event_id) AS burst FROM s)
SELECT user_email, min(event_time) AS first_read, max(event_time) AS last_read, count(DISTINCT t) AS tables, count(*) AS reads
FROM b GROUP BY user_email, burst HAVING count(DISTINCT t) >= 2
"""
