"""Machine-health analytics over the factory tables.

Inputs are the plant's machine and sensor masters (file catalog) and three
fact tables (warehouse): sensor readings, production events and quality
inspections. Facts arrive dirty: readings are re-sent and repeated, events
and inspections are delivered twice, labels come in case and blank variants.
Every job first reduces facts to their current form (``operators.latest``)
and compares labels after trimming and lower-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.bands import band_label
from lakeward.functions.columns import count_if, half_up_ratio, label, micros, minutes_between, percent
from lakeward.operators.latest import current_readings, once_per
from lakeward.operators.ordered import global_rank, top_k
from lakeward.sources.sinks import record_lineage, write_table
from lakeward.sources.tables import read_factory

HEALTH_TABLE = "machine_health_summary"
HEALTH_COMMENT = ("One row per machine: sensor warnings and criticals, error events, maintenance minutes, "
                  "inspections, defects and quality pass rate, from the machine master and the warehouse facts.")

# DuckDB text: current readings (latest received_at per reading_id).
CURRENT_READINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn
  FROM sensor_readings) WHERE rn = 1
"""
EVENTS_ONCE_SQL = "SELECT DISTINCT * FROM production_events"
INSPECTIONS_ONCE_SQL = "SELECT DISTINCT * FROM quality_inspections"


def _read(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_factory(spark, base, n) for n in names]


# ---------------------------------------------------------------- masters

def machine_counts_by_line(machines: DataFrame) -> DataFrame:
    return machines.groupBy("factory", "production_line").agg(F.count("*").alias("machines"))


def machines_by_line(spark: SparkSession, base: str) -> DataFrame:
    return machine_counts_by_line(read_factory(spark, base, "machines"))


MACHINES_BY_LINE_SQL = "SELECT factory, production_line, count(*) AS machines FROM machines GROUP BY ALL"


# ---------------------------------------------------------------- readings

def status_summary(readings: DataFrame) -> DataFrame:
    """Current readings per normalised status with their average value (2 places)."""
    cur = current_readings(readings, ["value", "status"])
    per = (cur.groupBy(label("status").alias("status"))
              .agg(F.count("*").alias("n"),
                   F.sum((F.col("value") * 100).cast("long")).alias("_cents"),
                   F.count("value").alias("_valued")))
    return per.select("status", "n", (half_up_ratio("_cents", "_valued", 0) / 100).alias("avg_value"))


def readings_by_status(spark: SparkSession, base: str) -> DataFrame:
    return status_summary(read_factory(spark, base, "sensor_readings"))


READINGS_BY_STATUS_SQL = f"""
SELECT lower(trim(status)) AS status, count(*) AS n,
       CASE WHEN count(value) = 0 THEN NULL ELSE
         CAST(sign(sum(CAST(value * 100 AS BIGINT)))
              * ((2 * abs(sum(CAST(value * 100 AS BIGINT))) + count(value)) // (2 * count(value))) AS DOUBLE) / 100
       END AS avg_value
FROM ({CURRENT_READINGS_SQL}) GROUP BY lower(trim(status))
"""


def critical_counts(readings: DataFrame) -> DataFrame:
    """Critical current readings per machine (machines outside the master included)."""
    cur = current_readings(readings.withColumn("critical", label("status") == "critical"), ["machine_id", "critical"])
    return (cur.where("critical")
               .groupBy("machine_id").agg(F.count("*").alias("criticals")))


def critical_readings_by_machine(spark: SparkSession, base: str) -> DataFrame:
    return critical_counts(read_factory(spark, base, "sensor_readings"))


CRITICAL_READINGS_BY_MACHINE_SQL = f"""
SELECT machine_id, count(*) AS criticals FROM ({CURRENT_READINGS_SQL})
WHERE lower(trim(status)) = 'critical' GROUP BY machine_id
"""


def classify(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Label each current reading normal / warning / critical by its sensor type's band.

    The band rules compile to one CASE expression; the only join is the
    lookup of the sensor type, left outer so unknown sensors keep their row.
    """
    cur = current_readings(readings, ["sensor_id", "machine_id", "value", "status"])
    types = sensors.select("sensor_id", label("sensor_type").alias("sensor_type"))
    labelled = cur.join(types, "sensor_id", "left")
    return labelled.withColumn("band", band_label("value", "sensor_type"))


def classify_readings(spark: SparkSession, base: str) -> DataFrame:
    readings, sensors = _read(spark, base, "sensor_readings", "sensors")
    return classify(readings, sensors).select("reading_id", "sensor_type", "value", "band")


BAND_CASE_SQL = """
CASE WHEN value IS NULL THEN NULL
  WHEN sensor_type = 'temperature' THEN CASE WHEN value > 95 THEN 'critical' WHEN value > 85 THEN 'warning' ELSE 'normal' END
  WHEN sensor_type = 'pressure' THEN CASE WHEN value > 4.5 THEN 'critical' WHEN value > 4.0 THEN 'warning' ELSE 'normal' END
  WHEN sensor_type = 'vibration' THEN CASE WHEN value > 9.0 THEN 'critical' WHEN value > 7.0 THEN 'warning' ELSE 'normal' END
  WHEN sensor_type = 'humidity' THEN CASE WHEN value > 75 THEN 'critical' WHEN value > 70 THEN 'warning' ELSE 'normal' END
  WHEN sensor_type = 'rotation' THEN CASE WHEN value > 4500 THEN 'critical' WHEN value > 4000 THEN 'warning' ELSE 'normal' END
  WHEN sensor_type = 'flow_rate' THEN CASE WHEN value < 5 THEN 'critical' WHEN value < 10 THEN 'warning' ELSE 'normal' END
END
"""

CLASSIFIED_SQL = f"""
SELECT r.reading_id, r.machine_id, r.status, lower(trim(s.sensor_type)) AS sensor_type, r.value
FROM ({CURRENT_READINGS_SQL}) r LEFT JOIN sensors s ON r.sensor_id = s.sensor_id
"""

CLASSIFY_READINGS_SQL = f"""
SELECT reading_id, sensor_type, value, {BAND_CASE_SQL} AS band FROM ({CLASSIFIED_SQL})
"""


def band_mismatches(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    checked = (classify(readings, sensors)
               .where(F.col("band").isNotNull() & F.col("status").isNotNull())
               .withColumn("_recorded", label("status")))
    return (checked.groupBy("machine_id")
                   .agg(F.count("*").alias("checked"),
                        count_if(F.col("_recorded") != F.col("band")).alias("mismatches")))


def reading_band_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return band_mismatches(*_read(spark, base, "sensor_readings", "sensors"))


READING_BAND_MISMATCH_SQL = f"""
SELECT machine_id, count(*) AS checked, count(*) FILTER (WHERE lower(trim(status)) <> band) AS mismatches
FROM (SELECT *, {BAND_CASE_SQL} AS band FROM ({CLASSIFIED_SQL}))
WHERE band IS NOT NULL AND status IS NOT NULL GROUP BY machine_id
"""


def daily_sensor_stats(readings: DataFrame) -> DataFrame:
    cur = current_readings(readings, ["sensor_id", "reading_time", "value"])
    return (cur.groupBy("sensor_id", F.to_date("reading_time").alias("day"))
               .agg(F.count("*").alias("readings"),
                    F.min("value").alias("min_value"),
                    F.max("value").alias("max_value"),
                    (F.sum("value").cast(T.DoubleType()) / F.nullif(F.count("value"), F.lit(0))).alias("avg_value")))


def sensor_daily_stats(spark: SparkSession, base: str) -> DataFrame:
    return daily_sensor_stats(read_factory(spark, base, "sensor_readings"))


SENSOR_DAILY_STATS_SQL = f"""
SELECT sensor_id, CAST(reading_time AS DATE) AS day, count(*) AS readings,
       min(value) AS min_value, max(value) AS max_value,
       CAST(sum(value) AS DOUBLE) / count(value) AS avg_value
FROM ({CURRENT_READINGS_SQL}) GROUP BY ALL
"""


def late_readings(readings: DataFrame) -> DataFrame:
    """Per machine and reading day: readings that arrived over an hour late and the worst delay."""
    cur = current_readings(readings, ["machine_id", "reading_time", "received_at"])
    delay_us = micros("received_at") - micros("reading_time")
    late = cur.where(delay_us > F.lit(3_600_000_000))
    return (late.groupBy("machine_id", F.to_date("reading_time").alias("day"))
                .agg(F.count("*").alias("late_readings"),
                     F.max(minutes_between("received_at", "reading_time")).alias("max_delay_minutes")))


def late_readings_report(spark: SparkSession, base: str) -> DataFrame:
    return late_readings(read_factory(spark, base, "sensor_readings"))


LATE_READINGS_REPORT_SQL = f"""
SELECT machine_id, CAST(reading_time AS DATE) AS day, count(*) AS late_readings,
       max(CAST(floor(epoch_us(received_at - reading_time) / 60000000) AS BIGINT)) AS max_delay_minutes
FROM ({CURRENT_READINGS_SQL})
WHERE received_at - reading_time > INTERVAL 1 HOUR GROUP BY ALL
"""


def deduplicated_readings(readings: DataFrame) -> DataFrame:
    return current_readings(readings)


def dedup_sensor_readings(spark: SparkSession, base: str, table: str = "sensor_readings_current") -> DataFrame:
    """Write the readings reduced to one current row per reading_id and read them back."""
    return write_table(deduplicated_readings(read_factory(spark, base, "sensor_readings")), table,
                       "Sensor readings with repeated deliveries and superseded re-sends removed.")


DEDUP_SENSOR_READINGS_SQL = CURRENT_READINGS_SQL


# ---------------------------------------------------------------- events

def downtime(events: DataFrame) -> DataFrame:
    """Maintenance minutes and error events per machine, events counted once."""
    ev = once_per(events.select("event_id", "machine_id", "event_type", "duration_minutes"), "event_id")
    t = label("event_type")
    return (ev.groupBy("machine_id")
              .agg(F.sum(F.when(t == "maintenance", F.col("duration_minutes")).otherwise(F.lit(0)))
                    .cast("long").alias("maintenance_min"),
                   count_if(t == "error").alias("error_events")))


def machine_downtime(spark: SparkSession, base: str) -> DataFrame:
    return downtime(read_factory(spark, base, "production_events"))


MACHINE_DOWNTIME_SQL = f"""
SELECT machine_id,
       CAST(sum(CASE WHEN lower(trim(event_type)) = 'maintenance' THEN duration_minutes ELSE 0 END) AS BIGINT)
         AS maintenance_min,
       count(*) FILTER (WHERE lower(trim(event_type)) = 'error') AS error_events
FROM ({EVENTS_ONCE_SQL}) GROUP BY machine_id
"""


# ---------------------------------------------------------------- health summary

HEALTH_MEASURES = ["sensor_warning_count", "sensor_critical_count", "error_event_count",
                   "total_maintenance_minutes", "total_inspection_count", "passed_inspection_count",
                   "failed_inspection_count", "total_defect_count"]


def reading_measures(readings: DataFrame) -> DataFrame:
    """Warning and critical counts per machine over current readings.

    Raw readings (with received_at) are reduced to their current version
    first; a warehouse table keyed by reading_id is already current.
    """
    s = label("status")
    cur = readings.withColumns({"warning": s == "warning", "critical": s == "critical"})
    if "received_at" in readings.columns:
        cur = current_readings(cur, ["machine_id", "warning", "critical"])
    return (cur.groupBy("machine_id")
               .agg(count_if(F.col("warning")).alias("sensor_warning_count"),
                    count_if(F.col("critical")).alias("sensor_critical_count")))


def event_measures(events: DataFrame) -> DataFrame:
    ev = once_per(events.select("event_id", "machine_id", "event_type", "duration_minutes"), "event_id")
    t = label("event_type")
    return (ev.groupBy("machine_id")
              .agg(count_if(t == "error").alias("error_event_count"),
                   F.sum(F.when(t == "maintenance", F.col("duration_minutes"))).cast("long")
                    .alias("total_maintenance_minutes")))


def inspection_measures(inspections: DataFrame) -> DataFrame:
    iq = once_per(inspections.select("inspection_id", "machine_id", "result", "defect_count"), "inspection_id")
    r = label("result")
    return (iq.groupBy("machine_id")
              .agg(F.count("*").alias("total_inspection_count"),
                   count_if(r == "pass").alias("passed_inspection_count"),
                   count_if(r == "fail").alias("failed_inspection_count"),
                   F.sum("defect_count").cast("long").alias("total_defect_count")))


def assemble_health(machines: DataFrame, measures: list[DataFrame]) -> DataFrame:
    """Left-join pre-aggregated measures onto the machine master; absent measures become 0.

    Each fact table is aggregated to one row per machine before any join,
    so joins never multiply facts; facts of unknown machines fall away.
    """
    out = machines.select("machine_id", "machine_name", "production_line", "factory",
                          F.col("status").alias("machine_status"))
    for m in measures:
        out = out.join(m, "machine_id", "left")
    for c in HEALTH_MEASURES:
        if c in out.columns:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    if "total_inspection_count" in out.columns:
        out = out.withColumn("quality_pass_rate_pct",
                             percent("passed_inspection_count", "total_inspection_count", 1))
    return out


def health_summary(machines: DataFrame, readings: DataFrame, events: DataFrame,
                   inspections: DataFrame) -> DataFrame:
    return assemble_health(machines, [reading_measures(readings), event_measures(events),
                                      inspection_measures(inspections)])


def factory_inputs(spark: SparkSession, base: str, warehouse: dict | None = None) -> list[DataFrame]:
    """Machines from the file catalog; facts from the warehouse when given, else files."""
    machines = read_factory(spark, base, "machines")
    if warehouse:
        from lakeward.sources.jdbc import jdbc_scan
        facts = [jdbc_scan(spark, warehouse["url"], name, properties=warehouse.get("properties"))
                 for name in ("sensor_readings", "production_events", "quality_inspections")]
    else:
        facts = _read(spark, base, "sensor_readings", "production_events", "quality_inspections")
    return [machines] + facts


def machine_health_summary(spark: SparkSession, base: str, warehouse: dict | None = None,
                           table: str = HEALTH_TABLE) -> DataFrame:
    """Cross-source job: build the health summary, write it documented, record lineage."""
    summary = health_summary(*factory_inputs(spark, base, warehouse))
    written = write_table(summary, table, HEALTH_COMMENT)
    record_lineage(spark, ["machines", "sensor_readings", "production_events", "quality_inspections"], table)
    return written


def health_sql(readings_sql: str, events_sql: str, inspections_sql: str) -> str:
    """DuckDB text of the health summary over the given current fact sources."""
    return f"""
WITH r AS (
  SELECT machine_id,
         count(*) FILTER (WHERE lower(trim(status)) = 'warning') AS w,
         count(*) FILTER (WHERE lower(trim(status)) = 'critical') AS c
  FROM ({readings_sql}) GROUP BY machine_id),
e AS (
  SELECT machine_id, count(*) FILTER (WHERE lower(trim(event_type)) = 'error') AS err,
         sum(duration_minutes) FILTER (WHERE lower(trim(event_type)) = 'maintenance') AS maint
  FROM ({events_sql}) GROUP BY machine_id),
i AS (
  SELECT machine_id, count(*) AS total,
         count(*) FILTER (WHERE lower(trim(result)) = 'pass') AS passed,
         count(*) FILTER (WHERE lower(trim(result)) = 'fail') AS failed,
         sum(defect_count) AS defects
  FROM ({inspections_sql}) GROUP BY machine_id)
SELECT m.machine_id, m.machine_name, m.production_line, m.factory, m.status AS machine_status,
       coalesce(r.w, 0) AS sensor_warning_count, coalesce(r.c, 0) AS sensor_critical_count,
       coalesce(e.err, 0) AS error_event_count, CAST(coalesce(e.maint, 0) AS BIGINT) AS total_maintenance_minutes,
       coalesce(i.total, 0) AS total_inspection_count, coalesce(i.passed, 0) AS passed_inspection_count,
       coalesce(i.failed, 0) AS failed_inspection_count, CAST(coalesce(i.defects, 0) AS BIGINT) AS total_defect_count,
       CASE WHEN coalesce(i.total, 0) = 0 THEN NULL
            ELSE CAST((2 * i.passed * 1000 + i.total) // (2 * i.total) AS DOUBLE) / 10 END AS quality_pass_rate_pct
FROM machines m LEFT JOIN r USING (machine_id) LEFT JOIN e USING (machine_id) LEFT JOIN i USING (machine_id)
"""


MACHINE_HEALTH_SUMMARY_SQL = health_sql(CURRENT_READINGS_SQL, EVENTS_ONCE_SQL, INSPECTIONS_ONCE_SQL)


def risk_ranking(health: DataFrame) -> DataFrame:
    """Every machine ranked by criticals, then errors (both descending), then id."""
    cols = health.select("machine_id", "sensor_critical_count", "error_event_count")
    order = [F.col("sensor_critical_count").desc(), F.col("error_event_count").desc(),
             F.col("machine_id").asc()]
    return global_rank(cols, order, "risk_rank")


def machine_risk_ranking(spark: SparkSession, base: str) -> DataFrame:
    machines, readings, events = _read(spark, base, "machines", "sensor_readings", "production_events")
    health = assemble_health(machines, [reading_measures(readings), event_measures(events)])
    return risk_ranking(health)


MACHINE_RISK_RANKING_SQL = f"""
SELECT machine_id, sensor_critical_count, error_event_count,
       CAST(row_number() OVER (ORDER BY sensor_critical_count DESC, error_event_count DESC, machine_id)
            AS INTEGER) AS risk_rank
FROM ({MACHINE_HEALTH_SUMMARY_SQL})
"""


def worst_pass_rate(health: DataFrame, k: int = 5) -> DataFrame:
    inspected = (health.where(F.col("total_inspection_count") > 0)
                       .select("machine_id", "machine_name", "quality_pass_rate_pct"))
    return top_k(inspected, [F.col("quality_pass_rate_pct").asc(), F.col("machine_id").asc()], k)


def worst_pass_rate_machines(spark: SparkSession, base: str) -> DataFrame:
    machines, inspections = _read(spark, base, "machines", "quality_inspections")
    return worst_pass_rate(assemble_health(machines, [inspection_measures(inspections)]), 5)


WORST_PASS_RATE_MACHINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY quality_pass_rate_pct, machine_id) AS INTEGER) AS rank,
       machine_id, machine_name, quality_pass_rate_pct
FROM ({MACHINE_HEALTH_SUMMARY_SQL}) WHERE total_inspection_count > 0
ORDER BY quality_pass_rate_pct, machine_id LIMIT 5
"""


def factory_criticals(health: DataFrame) -> DataFrame:
    return health.groupBy("factory").agg(F.sum("sensor_critical_count").cast("long").alias("criticals"))


def criticals_by_factory(spark: SparkSession, base: str) -> DataFrame:
    machines, readings = _read(spark, base, "machines", "sensor_readings")
    return factory_criticals(assemble_health(machines, [reading_measures(readings)]))


CRITICALS_BY_FACTORY_SQL = f"""
SELECT factory, CAST(sum(sensor_critical_count) AS BIGINT) AS criticals
FROM ({MACHINE_HEALTH_SUMMARY_SQL}) GROUP BY factory
"""


def longest_maintenance(health: DataFrame, k: int = 10) -> DataFrame:
    cols = health.select("machine_id", "machine_name", "total_maintenance_minutes")
    return top_k(cols, [F.col("total_maintenance_minutes").desc(), F.col("machine_id").asc()], k)


def longest_maintenance_machines(spark: SparkSession, base: str) -> DataFrame:
    machines, events = _read(spark, base, "machines", "production_events")
    return longest_maintenance(assemble_health(machines, [event_measures(events)]), 10)


LONGEST_MAINTENANCE_MACHINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_maintenance_minutes DESC, machine_id) AS INTEGER) AS rank,
       machine_id, machine_name, total_maintenance_minutes
FROM ({MACHINE_HEALTH_SUMMARY_SQL}) ORDER BY total_maintenance_minutes DESC, machine_id LIMIT 10
"""


def problem_machine_filter(health: DataFrame, min_errors: int = 3, max_rate: float = 50.0) -> DataFrame:
    return (health.where((F.col("error_event_count") >= min_errors)
                         & F.col("quality_pass_rate_pct").isNotNull()
                         & (F.col("quality_pass_rate_pct") <= max_rate))
                  .select("machine_id", "error_event_count", "quality_pass_rate_pct"))


def problem_machines(spark: SparkSession, base: str, min_errors: int = 3, max_rate: float = 50.0) -> DataFrame:
    machines, events, inspections = _read(spark, base, "machines", "production_events", "quality_inspections")
    health = assemble_health(machines, [event_measures(events), inspection_measures(inspections)])
    return problem_machine_filter(health, min_errors, max_rate)


PROBLEM_MACHINES_SQL = f"""
SELECT machine_id, error_event_count, quality_pass_rate_pct FROM ({MACHINE_HEALTH_SUMMARY_SQL})
WHERE error_event_count >= 3 AND quality_pass_rate_pct IS NOT NULL AND quality_pass_rate_pct <= 50.0
"""


# ---------------------------------------------------------------- inspections

def inspector_summary(inspections: DataFrame) -> DataFrame:
    iq = once_per(inspections.select("inspection_id", "inspector_name", "result", "defect_count"),
                  "inspection_id")
    r = label("result")
    per = (iq.groupBy(label("inspector_name").alias("inspector"))
             .agg(F.count("*").alias("inspections"),
                  count_if(r == "fail").alias("fails"),
                  F.coalesce(F.sum("defect_count"), F.lit(0)).cast("long").alias("defects"),
                  count_if(r == "pass").alias("_passes")))
    return per.select("inspector", "inspections", "fails", "defects",
                      percent("_passes", "inspections", 1).alias("pass_rate_pct"))


def inspector_defect_summary(spark: SparkSession, base: str) -> DataFrame:
    return inspector_summary(read_factory(spark, base, "quality_inspections"))


INSPECTOR_DEFECT_SUMMARY_SQL = f"""
SELECT lower(trim(inspector_name)) AS inspector, count(*) AS inspections,
       count(*) FILTER (WHERE lower(trim(result)) = 'fail') AS fails,
       CAST(coalesce(sum(defect_count), 0) AS BIGINT) AS defects,
       CAST((2 * count(*) FILTER (WHERE lower(trim(result)) = 'pass') * 1000 + count(*)) // (2 * count(*))
            AS DOUBLE) / 10 AS pass_rate_pct
FROM ({INSPECTIONS_ONCE_SQL}) GROUP BY lower(trim(inspector_name))
"""
