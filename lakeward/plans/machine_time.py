"""Time-ordered machine and sensor jobs: run intervals, runtime, gaps, smoothing.

Ordering happens per machine or sensor. Because one machine holds a large
share of all facts, the ordered steps window per (machine or sensor, hour)
and repair the hour edges from a per-hour summary (``operators.ordered``),
so no single task has to sort a whole hot machine or even one of its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.functions.columns import HOUR_US, half_up_ratio, label, micros, minutes_between, time_slice
from lakeward.operators.latest import current_readings, once_per
from lakeward.operators.ordered import with_neighbour
from lakeward.sources.tables import read_factory

# Rolling averages are computed in slices of this many hours, or of the window where that is longer.
SLICE_HOURS = 4


def run_intervals(events: DataFrame) -> DataFrame:
    """Each start event with the stop event that directly follows it, if any.

    Start and stop events of a machine are ordered by time, then id; a
    start's interval ends at the next event when that is a stop, otherwise
    it stays open (stop_time NULL).
    """
    ev = once_per(events.select("event_id", "machine_id", "event_type", "event_time"), "event_id")
    ss = (ev.withColumn("kind", label("event_type"))
            .where(F.col("kind").isin("start", "stop")))
    nb = with_neighbour(ss, ["machine_id"], ["event_time", "event_id"], time_slice("event_time"),
                        ["kind"], direction="next", alias="nx")
    stop = F.when(F.col("nx.kind") == "stop", F.col("nx.event_time"))
    return (nb.where(F.col("kind") == "start")
              .select("machine_id", F.col("event_id").alias("start_event_id"),
                      F.col("event_time").alias("start_time"), stop.alias("stop_time"))
              .withColumn("run_minutes", minutes_between("stop_time", "start_time")))


def machine_run_intervals(spark: SparkSession, base: str) -> DataFrame:
    return run_intervals(read_factory(spark, base, "production_events"))


RUN_INTERVALS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, machine_id, lower(trim(event_type)) AS kind, event_time
  FROM production_events WHERE lower(trim(event_type)) IN ('start', 'stop')),
n AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(event_time) OVER w AS next_time
  FROM ev WINDOW w AS (PARTITION BY machine_id ORDER BY event_time, event_id))
SELECT machine_id, event_id AS start_event_id, event_time AS start_time,
       CASE WHEN next_kind = 'stop' THEN next_time END AS stop_time,
       CASE WHEN next_kind = 'stop'
            THEN CAST(floor(epoch_us(next_time - event_time) / 60000000) AS BIGINT) END AS run_minutes
FROM n WHERE kind = 'start'
"""
MACHINE_RUN_INTERVALS_SQL = RUN_INTERVALS_SQL


def daily_runtime(intervals: DataFrame) -> DataFrame:
    """Run intervals split at midnight and summed per machine and calendar day.

    Each closed interval [start, stop) expands to the days it overlaps (a
    bounded, per-interval list), so the split runs row-parallel.
    """
    closed = intervals.where(F.col("stop_time").isNotNull() & (F.col("stop_time") > F.col("start_time")))
    last_instant = F.col("stop_time") - F.expr("INTERVAL 1 MICROSECOND")
    days = closed.withColumn("day", F.explode(F.sequence(F.to_date("start_time"), F.to_date(last_instant))))
    day_start = F.col("day").cast(T.TimestampNTZType())
    day_end = F.date_add(F.col("day"), 1).cast(T.TimestampNTZType())
    overlap = micros(F.least(F.col("stop_time"), day_end)) - micros(F.greatest(F.col("start_time"), day_start))
    return (days.withColumn("_us", overlap)
                .where(F.col("_us") > 0)
                .groupBy("machine_id", "day")
                .agg(F.floor(F.sum("_us") / F.lit(1_000_000)).cast("long").alias("run_seconds"),
                     F.count("*").alias("intervals")))


def machine_daily_runtime(spark: SparkSession, base: str) -> DataFrame:
    return daily_runtime(run_intervals(read_factory(spark, base, "production_events")))


MACHINE_DAILY_RUNTIME_SQL = f"""
WITH iv AS (SELECT * FROM ({RUN_INTERVALS_SQL}) WHERE stop_time IS NOT NULL AND stop_time > start_time),
d AS (
  SELECT machine_id, start_time, stop_time,
         unnest(generate_series(CAST(start_time AS DATE), CAST(stop_time - INTERVAL 1 MICROSECOND AS DATE),
                                INTERVAL 1 DAY)) AS day_ts
  FROM iv),
o AS (
  SELECT machine_id, CAST(day_ts AS DATE) AS day,
         epoch_us(least(stop_time, day_ts + INTERVAL 1 DAY) - greatest(start_time, day_ts)) AS us
  FROM d)
SELECT machine_id, day, CAST(floor(sum(us) / 1000000) AS BIGINT) AS run_seconds, count(*) AS intervals
FROM o WHERE us > 0 GROUP BY machine_id, day
"""


def reading_gaps(readings: DataFrame, threshold_minutes: int = 60) -> DataFrame:
    """Consecutive current readings of a sensor more than ``threshold_minutes`` apart."""
    cur = current_readings(readings, ["sensor_id", "reading_time"])
    nb = with_neighbour(cur, ["sensor_id"], ["reading_time", "reading_id"], time_slice("reading_time"),
                        [], direction="prev", alias="pv")
    gap_us = micros("reading_time") - micros(F.col("pv.reading_time"))
    return (nb.where(F.col("pv").isNotNull() & (gap_us > F.lit(threshold_minutes * 60_000_000)))
              .select("sensor_id", F.col("pv.reading_time").alias("gap_start"),
                      F.col("reading_time").alias("gap_end"))
              .withColumn("gap_minutes", minutes_between("gap_end", "gap_start")))


def sensor_reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    return reading_gaps(read_factory(spark, base, "sensor_readings"))


SENSOR_READING_GAPS_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn
    FROM sensor_readings) WHERE rn = 1),
p AS (
  SELECT sensor_id, reading_time,
         lag(reading_time) OVER (PARTITION BY sensor_id ORDER BY reading_time, reading_id) AS prev_time
  FROM cur)
SELECT sensor_id, prev_time AS gap_start, reading_time AS gap_end,
       CAST(floor(epoch_us(reading_time - prev_time) / 60000000) AS BIGINT) AS gap_minutes
FROM p WHERE prev_time IS NOT NULL AND reading_time - prev_time > INTERVAL 60 MINUTE
"""


def rolling_average(readings: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Trailing average of each sensor's values over (t - 1 hour, t] at every reading.

    Windows run per sensor and slice of a few hours. A reading that a window of the next
    slice can reach is also copied there as context only; only a slice's own rows
    are emitted. Each partition is bounded by a sensor's rows of two slices.
    """
    cur = current_readings(readings, ["sensor_id", "reading_time", "value"])
    hours = max(SLICE_HOURS, -(-window_us // HOUR_US))
    own = (cur.withColumn("_us", micros("reading_time")).withColumn("_slice", time_slice("reading_time", hours))
              .withColumn("_own", F.lit(True)))
    context = (own.where((F.col("_slice") + 1) * F.lit(hours * HOUR_US) - F.col("_us") < F.lit(window_us))
                  .withColumn("_slice", F.col("_slice") + 1).withColumn("_own", F.lit(False)))
    both = own.unionByName(context)
    w = Window.partitionBy("sensor_id", "_slice").orderBy("_us").rangeBetween(-(window_us - 1), 0)
    n = F.count("value").over(w)
    total = F.sum("value").over(w)
    return (both.withColumn("rolling_n", n)
                .withColumn("rolling_avg", total.cast(T.DoubleType()) / F.nullif(F.col("rolling_n"), F.lit(0)))
                .where(F.col("_own"))
                .select("reading_id", "sensor_id", "reading_time", "rolling_n", "rolling_avg"))


def reading_rolling_average(spark: SparkSession, base: str) -> DataFrame:
    return rolling_average(read_factory(spark, base, "sensor_readings"))


READING_ROLLING_AVERAGE_SQL = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) AS rn
    FROM sensor_readings) WHERE rn = 1)
SELECT reading_id, sensor_id, reading_time,
       count(value) OVER w AS rolling_n,
       CAST(sum(value) OVER w AS DOUBLE) / nullif(count(value) OVER w, 0) AS rolling_avg
FROM cur
WINDOW w AS (PARTITION BY sensor_id ORDER BY reading_time
             RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""


def utilization(events: DataFrame) -> DataFrame:
    """Per machine and day: running seconds, utilization percent, maintenance minutes and errors.

    One row per (machine, day) with running time or maintenance or error
    events. Utilization is running seconds * 100 / 86,400, rounded half-up to
    one place. Runtime comes from paired start/stop intervals split at
    midnight; maintenance minutes are non-NULL durations of maintenance
    events by event day; events count once per event_id.
    """
    runtime = daily_runtime(run_intervals(events)).select("machine_id", "day", "run_seconds")
    ev = once_per(events.select("event_id", "machine_id", "event_type", "event_time", "duration_minutes"),
                  "event_id")
    t = label("event_type")
    per_day = (ev.where(t.isin("maintenance", "error"))
                 .groupBy("machine_id", F.to_date("event_time").alias("day"))
                 .agg(F.coalesce(F.sum(F.when(t == "maintenance", F.col("duration_minutes"))), F.lit(0))
                       .cast("long").alias("maintenance_minutes"),
                      F.count(F.when(t == "error", 1)).alias("error_events")))
    both = runtime.join(per_day, ["machine_id", "day"], "full")
    run = F.coalesce(F.col("run_seconds"), F.lit(0)).cast("long")
    return both.select("machine_id", "day", run.alias("run_seconds"),
                       half_up_ratio(run * F.lit(100), F.lit(86_400), 1).alias("utilization_pct"),
                       F.coalesce(F.col("maintenance_minutes"), F.lit(0)).cast("long").alias("maintenance_minutes"),
                       F.coalesce(F.col("error_events"), F.lit(0)).cast("long").alias("error_events"))


def machine_utilization(spark: SparkSession, base: str) -> DataFrame:
    return utilization(read_factory(spark, base, "production_events"))


MACHINE_UTILIZATION_SQL = f"""
WITH rt AS ({MACHINE_DAILY_RUNTIME_SQL}),
ev AS (
  SELECT machine_id, CAST(event_time AS DATE) AS day,
         CAST(coalesce(sum(duration_minutes) FILTER (WHERE lower(trim(event_type)) = 'maintenance'), 0) AS BIGINT)
           AS maintenance_minutes,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'error') AS error_events
  FROM (SELECT DISTINCT event_id, machine_id, event_type, event_time, duration_minutes FROM production_events)
  WHERE lower(trim(event_type)) IN ('maintenance', 'error') GROUP BY ALL),
j AS (SELECT coalesce(rt.machine_id, ev.machine_id) AS machine_id, coalesce(rt.day, ev.day) AS day,
             CAST(coalesce(rt.run_seconds, 0) AS BIGINT) AS run_seconds,
             coalesce(ev.maintenance_minutes, 0) AS maintenance_minutes, coalesce(ev.error_events, 0) AS error_events
      FROM rt FULL JOIN ev ON rt.machine_id = ev.machine_id AND rt.day = ev.day)
SELECT machine_id, day, run_seconds,
       CAST((2 * run_seconds * 1000 + 86400) // (2 * 86400) AS DOUBLE) / 10 AS utilization_pct,
       maintenance_minutes, error_events
FROM j
"""


SILENT_AS_OF = "2026-05-31"
SILENT_DAYS = 7


def silent(sensors: DataFrame, readings: DataFrame, as_of: str = SILENT_AS_OF, days: int = SILENT_DAYS) -> DataFrame:
    """Sensors of the master with no current reading in the ``days`` days before ``as_of``.

    The window is [as_of - days, as_of + 1 day) of reading_time. Each silent
    sensor comes with its last reading time overall (NULL if it never sent
    one). Readings are reduced per sensor first, so the join sees one row
    per sensor.
    """
    cur = current_readings(readings, ["sensor_id", "reading_time"])
    start = F.date_sub(F.lit(as_of).cast("date"), days).cast(T.TimestampNTZType())
    end = F.date_add(F.lit(as_of).cast("date"), 1).cast(T.TimestampNTZType())
    per_sensor = cur.groupBy("sensor_id").agg(
        F.max("reading_time").alias("last_reading_time"),
        F.count(F.when((F.col("reading_time") >= start) & (F.col("reading_time") < end), 1)).alias("_recent"))
    return (sensors.select("sensor_id", "sensor_name", "sensor_type")
                   .join(per_sensor, "sensor_id", "left")
                   .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
                   .select("sensor_id", "sensor_name", "sensor_type", "last_reading_time"))


def silent_sensors(spark: SparkSession, base: str, as_of: str = SILENT_AS_OF, days: int = SILENT_DAYS) -> DataFrame:
    return silent(read_factory(spark, base, "sensors"), read_factory(spark, base, "sensor_readings"), as_of, days)


SILENT_SENSORS_SQL = f"""
WITH cur AS (SELECT * FROM sensor_readings
             QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1),
p AS (SELECT sensor_id, max(reading_time) AS last_reading_time,
             count(*) FILTER (WHERE reading_time >= DATE '{SILENT_AS_OF}' - INTERVAL {SILENT_DAYS} DAY
                                AND reading_time < DATE '{SILENT_AS_OF}' + INTERVAL 1 DAY) AS recent
      FROM cur GROUP BY sensor_id)
SELECT s.sensor_id, s.sensor_name, s.sensor_type, p.last_reading_time
FROM sensors s LEFT JOIN p USING (sensor_id) WHERE coalesce(p.recent, 0) = 0
"""


def precursors(events: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """For every error event, the machine's warning and critical readings in the ``hours`` before it.

    Errors and readings are never paired. Each error looks up how many readings its machine
    had before its start and before its end, and takes the difference. These running
    counts are kept per (machine, hour), with the sums of earlier hours added, so
    that a busy machine is spread over many tasks.
    """
    errors = (once_per(events.select("event_id", "machine_id", "event_type", "event_time"), "event_id")
              .where(label("event_type") == "error").drop("event_type"))
    begin = F.col("event_time") - F.make_dt_interval(hours=F.lit(hours))
    asked = errors.select("*", F.explode(F.map_from_arrays(F.array(F.lit(1), F.lit(-1)), F.array("event_time", begin))).alias("sign", "at"))
    alarms = (current_readings(readings.withColumns({"warning": (label("status") == "warning").cast("int"),
                                                     "critical": (label("status") == "critical").cast("int")}),
                               ["machine_id", "reading_time", "warning", "critical"])
              .where("machine_id IS NOT NULL AND warning + critical > 0")
              .select("machine_id", F.col("reading_time").alias("at"), "warning", "critical"))
    rows = asked.unionByName(alarms, allowMissingColumns=True).withColumn("us", micros("at")).withColumn("hour", time_slice("at"))
    sums = {"warnings": F.sum("warning"), "criticals": F.sum("critical"), "last": F.max(F.when(F.col("critical") == 1, F.col("at")))}
    inside = Window.partitionBy("machine_id", "hour").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hourly = rows.groupBy("machine_id", "hour").agg(*[total.alias(name) for name, total in sums.items()])
    before = hourly.select("machine_id", "hour", F.sum("warnings").over(earlier).alias("old_warnings"),
                           F.sum("criticals").over(earlier).alias("old_criticals"), F.max("last").over(earlier).alias("old_last"))
    counted = (rows.withColumns({name: total.over(inside) for name, total in sums.items()}).where("sign IS NOT NULL")
                   .join(before, ["machine_id", "hour"], "left"))
    change = lambda name: F.sum(F.col("sign") * (F.coalesce(name, F.lit(0)) + F.coalesce(f"old_{name}", F.lit(0)))).alias(name)
    last = F.max(F.when(F.col("sign") == 1, F.greatest("last", "old_last")))
    return (counted.groupBy("event_id", "machine_id", "event_time").agg(change("warnings"), change("criticals"), last.alias("last"))
                   .select("event_id", "machine_id", "event_time", "warnings", "criticals",
                           F.when(F.col("last") >= begin, F.col("last")).alias("last_critical_time")))


def error_precursors(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Whether alarms announced each machine error a day ahead."""
    return precursors(read_factory(spark, base, "production_events"), read_factory(spark, base, "sensor_readings"), hours)


ERROR_PRECURSORS_SQL = """
WITH e AS (SELECT DISTINCT event_id, machine_id, event_time FROM production_events WHERE lower(trim(event_type)) = 'error'),
r AS (SELECT machine_id, reading_time, lower(trim(status)) AS status FROM sensor_readings
      QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
SELECT event_id, e.machine_id, event_time, count(*) FILTER (status = 'warning') AS warnings,
       count(*) FILTER (status = 'critical') AS criticals, max(reading_time) FILTER (status = 'critical') AS last_critical_time
FROM e LEFT JOIN r ON r.machine_id = e.machine_id AND reading_time >= event_time - INTERVAL 24 HOUR AND reading_time < event_time
GROUP BY ALL
"""
