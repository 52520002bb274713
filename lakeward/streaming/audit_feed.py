"""Streaming alert feed of permission and sharing changes from the audit log.

Events may land late and more than once. Every micro-batch merges its alerts by event
id into an alerts table partitioned by event day, and touches only the days it has events of.
So each event is there once, however late or often it lands, and a batch replayed after
a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.session import new_state_dir
from lakeward.sources.sinks import upsert_partitions
from lakeward.sources.tables import AUDIT_SCHEMA, stream_path

CHANGE_ACTIONS = ("updatePermissions", "createShare", "updateShare", "createRecipient")
ALERT_SCHEMA = "event_id string, event_time timestamp, user string, action_name string, object string"


def change_alerts(audit: DataFrame) -> DataFrame:
    """One alert per delivered permission or sharing change, with the day of the event."""
    params = F.col("request_params")
    obj = F.coalesce(F.try_element_at(params, F.lit("full_name_arg")), F.try_element_at(params, F.lit("name")))
    return (audit.where(F.col("action_name").isin(*CHANGE_ACTIONS))
                 .select("event_id", "event_time", F.col("user_identity.email").alias("user"), "action_name",
                         obj.alias("object"), F.to_date("event_time").alias("day")))


def merge_alerts(batch: DataFrame, alerts_path: str) -> None:
    upsert_partitions(batch, alerts_path, "event_id", "event_time", "day")


def start_feed(spark: SparkSession, source_dir: str, alerts_path: str, glob: str | None = None,
               checkpoint: str | None = None, available_now: bool = True,
               max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (change_alerts(reader.parquet(source_dir)).writeStream
              .foreachBatch(lambda batch, _: merge_alerts(batch, alerts_path))
              .option("checkpointLocation", checkpoint or alerts_path.rstrip("/") + "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def alerts_table(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts so far, one row per event."""
    return spark.read.schema(f"{ALERT_SCHEMA}, day date").parquet(alerts_path).drop("day")


def stream_audit_permission_changes(spark: SparkSession, base: str, alerts_path: str | None = None) -> DataFrame:
    """Alerts of the audit log in ``base``. A given ``alerts_path`` is resumed; without one the feed starts anew."""
    alerts_path = alerts_path or new_state_dir(spark, "permission_alerts")
    start_feed(spark, stream_path(base, "audit_log"), alerts_path).awaitTermination()
    return alerts_table(spark, alerts_path)


STREAM_AUDIT_PERMISSION_CHANGES_SQL = f"""
SELECT DISTINCT event_id, event_time, user_identity.email AS "user", action_name,
       coalesce(request_params['full_name_arg'], request_params['name']) AS object
FROM audit_log WHERE action_name IN ({', '.join(repr(a) for a in CHANGE_ACTIONS)})
"""
