"""Streams and incremental jobs survive stops: resumed runs equal one-shot runs, replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck, spark_rows
from lakeward.plans import incremental
from lakeward.sources.tables import read_factory, read_table
from lakeward.streaming import alerts, audit_feed, readings


def _base(name="sf0.001"):
    from conftest import data_root
    return os.path.join(data_root(), name)


def _split(table: str, order: str, parts: int, folder: str):
    """Write a table as ``parts`` files in arrival order, as they would land."""
    t = pq.read_table(os.path.join(_base(), f"{table}.parquet")).sort_by(order)
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _landing(table, order, parts):
    staged = tempfile.mkdtemp(prefix="staged-")
    landing = tempfile.mkdtemp(prefix="landing-")
    return _split(table, order, parts, staged), landing


def _release(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def test_readings_stream_resumes_without_loss_or_duplicates(spark):
    paths, landing = _landing("sensor_readings", "received_at", 4)
    target = tempfile.mkdtemp(prefix="ingest-")
    machines = read_factory(spark, _base(), "machines")
    _release(paths, landing, 2)
    readings.start_ingest(spark, landing, machines, target, max_files=1).awaitTermination()
    _release(paths, landing, 4)
    readings.start_ingest(spark, landing, machines, target, max_files=1).awaitTermination()
    result = readings.readings_table(spark, target)
    assert_same(result, duck(_base()), readings.STREAM_INGEST_READINGS_SQL)
    before = spark_rows(result)
    readings.start_ingest(spark, landing, machines, target).awaitTermination()
    replay = spark.read.parquet(paths[-1])
    readings.process_batch(replay, 3, machines, target)
    assert spark_rows(readings.readings_table(spark, target)) == before
    quarantined = spark.read.parquet(f"{target}/quarantine")
    assert quarantined.count() > 0 and quarantined.where("size(reasons) = 0").count() == 0


def test_alert_stream_resumes_without_double_counting(spark):
    paths, landing = _landing("sensor_readings", "received_at", 3)
    target = tempfile.mkdtemp(prefix="alerts-")
    _release(paths, landing, 1)
    alerts.start_alerts(spark, landing, target).awaitTermination()
    _release(paths, landing, 3)
    alerts.start_alerts(spark, landing, target, max_files=1).awaitTermination()
    result = alerts.hourly_counts(spark, target)
    assert_same(result, duck(_base()), alerts.STREAM_CRITICAL_ALERTS_HOURLY_SQL)
    alerts.process_batch(spark.read.parquet(paths[0]), 0, target)
    assert_same(alerts.hourly_counts(spark, target), duck(_base()), alerts.STREAM_CRITICAL_ALERTS_HOURLY_SQL)


def test_permission_feed_delivers_each_event_once(spark):
    paths, landing = _landing("audit_log", "event_time", 3)
    alerts_path = os.path.join(tempfile.mkdtemp(prefix="feed-"), "alerts")
    # the newest file lands first, and the middle one lands twice
    for released in ([paths[2]], [paths[1]], paths):
        for p in released:
            os.link(p, os.path.join(landing, f"{len(os.listdir(landing))}.parquet"))
        audit_feed.start_feed(spark, landing, alerts_path, max_files=1).awaitTermination()
    assert_same(audit_feed.alerts_table(spark, alerts_path), duck(_base()), audit_feed.STREAM_AUDIT_PERMISSION_CHANGES_SQL)


def _health(spark, target, **kw):
    base = _base()
    return incremental.merge_increments(read_factory(spark, base, "machines"),
                                        read_factory(spark, base, "sensor_readings"),
                                        read_factory(spark, base, "production_events"),
                                        read_factory(spark, base, "quality_inspections"), target, **kw)


def test_health_merge_resumes_and_reruns(spark):
    from lakeward.plans.factory import MACHINE_HEALTH_SUMMARY_SQL
    target = tempfile.mkdtemp(prefix="health-")
    _health(spark, target, through=dt.date(2026, 3, 20))
    partial_days = spark.read.parquet(f"{target}/increments").count()
    assert partial_days > 0
    resumed = _health(spark, target)
    assert_same(resumed, duck(_base()), MACHINE_HEALTH_SUMMARY_SQL)
    # one folder for each day of receipt, however many readings there are
    received = read_factory(spark, _base(), "sensor_readings").selectExpr("to_date(received_at) AS day").distinct().count()
    assert len([f for f in os.listdir(f"{target}/readings") if f.startswith("day=")]) == received
    rerun = _health(spark, target, rerun_from=dt.date(2026, 4, 1))
    assert_same(rerun, duck(_base()), MACHINE_HEALTH_SUMMARY_SQL)


def test_audit_landing_resumes_and_reruns(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="land-"), "audit")
    audit = read_table(spark, _base(), "audit_log")
    cut = dt.date(2026, 4, 10)
    incremental.land_audit(audit.where(audit.event_date < cut), target)
    full = incremental.land_audit(audit, target)
    assert_same(full, duck(_base()), incremental.INGEST_AUDIT_INCREMENTAL_SQL)
    landed = full.count()
    first = audit.where(audit.event_date < dt.date(2026, 3, 8))
    incremental.land_batch(first, target, dt.date(2026, 3, 1), dt.date(2026, 3, 7))
    again = spark.read.parquet(target)
    assert again.count() == landed
    assert again.select("event_id").distinct().count() == again.count()


def test_health_merge_takes_the_rest_of_a_day(spark):
    from lakeward.plans.factory import MACHINE_HEALTH_SUMMARY_SQL
    target = tempfile.mkdtemp(prefix="health-")
    machines, *facts = (read_factory(spark, _base(), name) for name in
                        ("machines", "sensor_readings", "production_events", "quality_inspections"))
    noon = "timestamp_ntz'2026-04-10 12:00:00'"
    times = ("received_at", "event_time", "inspection_time")
    incremental.merge_increments(machines, *[f.where(f"{t} < {noon}") for f, t in zip(facts, times)], target)
    assert_same(incremental.merge_increments(machines, *facts, target), duck(_base()), MACHINE_HEALTH_SUMMARY_SQL)


def test_late_audit_events_land_on_old_dates(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="late-"), "audit")
    audit = read_table(spark, _base(), "audit_log")
    incremental.land_audit(audit.where("pmod(hash(event_id), 3) > 0"), target)
    assert_same(incremental.land_audit(audit, target), duck(_base()), incremental.INGEST_AUDIT_INCREMENTAL_SQL)


def test_jobs_without_a_target_start_anew(spark):
    folder = tempfile.mkdtemp(prefix="replaced-")
    rows = pq.read_table(os.path.join(_base(), "audit_log.parquet"))
    for size in (200, 50):
        pq.write_table(rows.slice(0, size), os.path.join(folder, "audit_log.parquet"))
        expected = len(set(rows.slice(0, size)["event_id"].to_pylist()))
        assert incremental.ingest_audit_incremental(spark, folder).count() == expected


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_dedup_output_is_a_fixed_point(spark, folder):
    from lakeward.plans.factory import deduplicated_readings
    once = deduplicated_readings(read_factory(spark, _base(folder), "sensor_readings"))
    twice = deduplicated_readings(once)
    assert spark_rows(once) == spark_rows(twice)
    assert once.count() == once.select("reading_id").distinct().count()
