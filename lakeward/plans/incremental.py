"""Incremental, restartable jobs: landing audit batches and merging daily fact increments.

Both jobs keep their progress in the output folders themselves, so a
stopped run resumes where it was, and a batch that is run again rewrites
exactly the partitions it wrote before (no duplicates, no double counting).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.functions.columns import label, percent
from lakeward.operators.latest import latest_by, once_per
from lakeward.plans.factory import HEALTH_MEASURES
from lakeward.session import checkpoint_dir, new_state_dir
from lakeward.sources.sinks import overwrite_partitions
from lakeward.sources.tables import AUDIT_SCHEMA, read_factory, read_table

EPOCH = dt.date(1970, 1, 1)


def _exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------- audit landing

def batch_number(date_col: Column, batch_days: int) -> Column:
    return F.floor(F.datediff(date_col, F.lit(EPOCH)) / F.lit(batch_days)).cast("long").alias("batch")


def land_audit(audit: DataFrame, target: str, batch_days: int = 7) -> DataFrame:
    """Land audit events batch by batch into ``target``, partitioned by event_date.

    Batches are consecutive ``batch_days`` of event_date, processed in time
    order. Only batches with events that the target lacks are run, whatever
    their age, so late events land and a stopped run resumes. Each is merged
    with what the target already holds for its dates (one row per event_id)
    and written over exactly those date partitions. Rerunning a batch
    rewrites the same rows.
    """
    spark = audit.sparkSession
    checkpoint_dir(spark)
    landed = _exists(spark, target)
    events = audit.select("event_id", "event_date")
    missing = events if landed is None else events.join(landed.select("event_id", "event_date"),
                                                        ["event_id", "event_date"], "left_anti")
    for (b,) in missing.select(batch_number(F.col("event_date"), batch_days)).distinct().sort(F.col("batch")).collect():
        first, last = (EPOCH + dt.timedelta(days=n * batch_days) for n in (b, b + 1))
        last -= dt.timedelta(days=1)
        land_batch(audit.where(F.col("event_date").between(F.lit(first), F.lit(last))), target, first, last)
    return spark.read.schema(AUDIT_SCHEMA).parquet(target).select(*AUDIT_SCHEMA.fieldNames())


def land_batch(batch: DataFrame, target: str, first_day: dt.date, last_day: dt.date) -> None:
    """Merge one batch into the target's partitions for [first_day, last_day]."""
    spark = batch.sparkSession
    existing = _exists(spark, target)
    merged = batch
    if existing is not None:
        held = existing.where(F.col("event_date").between(F.lit(first_day), F.lit(last_day)))
        merged = merged.unionByName(held.select(*batch.columns))
    merged = merged.dropDuplicates(["event_id"]).checkpoint()
    overwrite_partitions(merged, target, "event_date")


def ingest_audit_incremental(spark: SparkSession, base: str, target: str | None = None,
                             batch_days: int = 7) -> DataFrame:
    """Land the audit log of ``base``. A given ``target`` is resumed; without one the job starts anew."""
    target = target or new_state_dir(spark, "audit_events")
    return land_audit(read_table(spark, base, "audit_log"), target, batch_days)


INGEST_AUDIT_INCREMENTAL_SQL = "SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY event_id) = 1"


# ---------------------------------------------------------------- machine health merge

def reading_contribution(status: Column, sign: Column) -> list[Column]:
    s = label(status)
    return [F.when(s == "warning", sign).otherwise(F.lit(0)).cast("long").alias("sensor_warning_count"),
            F.when(s == "critical", sign).otherwise(F.lit(0)).cast("long").alias("sensor_critical_count")]


def _zero(names: list[str]) -> list[Column]:
    return [F.lit(0).cast("long").alias(n) for n in names]


READING_MEASURES = ["sensor_warning_count", "sensor_critical_count"]
OTHER_MEASURES = [c for c in HEALTH_MEASURES if c not in READING_MEASURES]


def _day_range(col: str, after: dt.date | None, through: dt.date | None) -> Column:
    """Rows of the pending days, as a range on the raw timestamp so it reaches the scan."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(col) >= F.lit(after + dt.timedelta(days=1)).cast("timestamp_ntz"))
    if through is not None:
        cond = cond & (F.col(col) < F.lit(through + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return cond


def daily_deltas(readings: DataFrame, events: DataFrame, inspections: DataFrame,
                 prior_versions: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Per (machine, day) measure changes of the given increments, and the new reading versions.

    A reading's version of a day is its latest delivery received that day.
    Each version adds its contribution on its day and withdraws the one of
    the reading's previous version (an earlier day, or the committed state),
    so a re-sent reading replaces its earlier contribution. The window that
    pairs versions is per reading id, which holds only a few versions.
    """
    versions = latest_by(readings.withColumn("day", F.to_date("received_at")), ["reading_id", "day"],
                         "received_at", ["machine_id", "status", "received_at"]).withColumn("_pending", F.lit(True))
    if prior_versions is not None:
        known = latest_by(prior_versions.join(versions.select("reading_id").distinct(), "reading_id", "left_semi"),
                          "reading_id", "received_at", ["machine_id", "status", "received_at", "day"])
        versions = versions.unionByName(known.withColumn("_pending", F.lit(False)))
    w = Window.partitionBy("reading_id").orderBy("received_at")
    paired = (versions.withColumn("_prev", F.lag(F.struct("machine_id", "status")).over(w))
                      .where(F.col("_pending")))
    added = paired.select("machine_id", "day", *reading_contribution(F.col("status"), F.lit(1)))
    withdrawn = (paired.where(F.col("_prev").isNotNull())
                       .select(F.col("_prev.machine_id").alias("machine_id"), "day",
                               *reading_contribution(F.col("_prev.status"), F.lit(-1))))
    parts = [added.select("machine_id", "day", *READING_MEASURES, *_zero(OTHER_MEASURES)),
             withdrawn.select("machine_id", "day", *READING_MEASURES, *_zero(OTHER_MEASURES))]
    ev = once_per(events.select("event_id", "machine_id", "event_type", "event_time", "duration_minutes"),
                  "event_id")
    t = label("event_type")
    parts.append(ev.select("machine_id", F.to_date("event_time").alias("day"), *_zero(READING_MEASURES),
                           F.when(t == "error", 1).otherwise(0).cast("long").alias("error_event_count"),
                           F.when(t == "maintenance", F.coalesce(F.col("duration_minutes"), F.lit(0)))
                            .otherwise(0).cast("long").alias("total_maintenance_minutes"),
                           *_zero(HEALTH_MEASURES[4:])))
    iq = once_per(inspections.select("inspection_id", "machine_id", "inspection_time", "result", "defect_count"),
                  "inspection_id")
    r = label("result")
    parts.append(iq.select("machine_id", F.to_date("inspection_time").alias("day"), *_zero(HEALTH_MEASURES[:4]),
                           F.lit(1).cast("long").alias("total_inspection_count"),
                           F.when(r == "pass", 1).otherwise(0).cast("long").alias("passed_inspection_count"),
                           F.when(r == "fail", 1).otherwise(0).cast("long").alias("failed_inspection_count"),
                           F.coalesce(F.col("defect_count"), F.lit(0)).cast("long").alias("total_defect_count")))
    delta = parts[0]
    for p in parts[1:]:
        delta = delta.unionByName(p)
    daily = delta.groupBy("machine_id", "day").agg(*[F.sum(c).cast("long").alias(c) for c in HEALTH_MEASURES])
    current = versions.where(F.col("_pending")).select("reading_id", "machine_id", "status", "received_at", "day")
    return daily, current


def merge_increments(machines: DataFrame, readings: DataFrame, events: DataFrame, inspections: DataFrame,
                     target: str, through: dt.date | None = None, rerun_from: dt.date | None = None) -> DataFrame:
    """Merge daily fact increments (by receipt or event day) into per-machine totals under ``target``.

    Layout: ``summary/day=D`` holds, for each machine whose measures changed
    on D, its totals after D; ``readings/day=D`` the reading versions of D, of
    which a run reads only the files that reach into the range of its own reading ids;
    ``increments`` one row per merged day and run (written last, the commit
    record). A run merges the newest merged day again, since more of its facts
    may have arrived, and every day after it (up to ``through``): per-day
    deltas are added to the totals before them as a running sum per machine,
    so the totals are never rebuilt from all facts. ``rerun_from``
    recomputes from that day on and overwrites the same partitions, which
    leaves the result unchanged.
    """
    spark = machines.sparkSession
    root = target.rstrip("/")
    summary_path, state_path, log_path = f"{root}/summary", f"{root}/readings", f"{root}/increments"
    log = _exists(spark, log_path)
    last = log.agg(F.max("day")).first()[0] if log is not None else None
    if last is not None:
        last = min(last, rerun_from or last) - dt.timedelta(days=1)
    pending = readings.where(_day_range("received_at", last, through))
    state = _exists(spark, state_path)
    prior = None
    if state is not None and last is not None:
        # Ids rise with time, so the file statistics rule out nearly all days before the oldest re-sent reading.
        lowest, highest = pending.agg(F.min("reading_id"), F.max("reading_id")).first()
        prior = state.where((F.col("day") <= F.lit(last)) & F.col("reading_id").between(F.lit(lowest), F.lit(highest)))
    daily, current = daily_deltas(pending, events.where(_day_range("event_time", last, through)),
                                  inspections.where(_day_range("inspection_time", last, through)), prior)
    daily = daily.checkpoint()
    if not daily.isEmpty():
        summary = _exists(spark, summary_path)
        start = None
        if summary is not None and last is not None:
            start = latest_by(summary.where(F.col("day") <= F.lit(last)), "machine_id", "day", HEALTH_MEASURES)
            start = start.withColumn("day", F.lit(last))
        rows = daily if start is None else daily.unionByName(start.select(*daily.columns))
        running = Window.partitionBy("machine_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        totals = rows.select("machine_id", "day", *[F.sum(c).over(running).cast("long").alias(c)
                                                      for c in HEALTH_MEASURES])
        if last is not None:
            totals = totals.where(F.col("day") > F.lit(last))
        overwrite_partitions(totals, summary_path, "day")
        overwrite_partitions(current, state_path, "day")
        days = daily.select("day").distinct().withColumn("committed_at", F.current_timestamp())
        days.write.mode("append").parquet(log_path)
    summary = _exists(spark, summary_path)
    measures = latest_by(summary, "machine_id", "day", HEALTH_MEASURES) if summary is not None else None
    out = machines.select("machine_id", "machine_name", "production_line", "factory",
                          F.col("status").alias("machine_status"))
    if measures is not None:
        out = out.join(measures, "machine_id", "left")
    for c in HEALTH_MEASURES:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long")) if c in out.columns \
            else out.withColumn(c, F.lit(0).cast("long"))
    return out.withColumn("quality_pass_rate_pct", percent("passed_inspection_count", "total_inspection_count", 1))


def upsert_machine_health(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Machine health of ``base``. A given ``target`` is resumed; without one the job starts anew."""
    checkpoint_dir(spark)
    target = target or new_state_dir(spark, "machine_health_increments")
    return merge_increments(read_factory(spark, base, "machines"), read_factory(spark, base, "sensor_readings"),
                            read_factory(spark, base, "production_events"),
                            read_factory(spark, base, "quality_inspections"), target)


def _health_sql() -> str:
    from lakeward.plans.factory import MACHINE_HEALTH_SUMMARY_SQL
    return MACHINE_HEALTH_SUMMARY_SQL


UPSERT_MACHINE_HEALTH_SQL = _health_sql()


