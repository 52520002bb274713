"""Jobs whose output SQL cannot state exactly, checked by laws and brute force on real tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import duck
from lakeward.plans import audit, models, statistics

FOLDERS = ["sf0.001", "odd"]


def _base(name):
    from conftest import data_root
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_readers_within_bounds(spark, folder):
    base = _base(folder)
    got = {r.object: (r.events, r.approx_readers) for r in audit.approx_distinct_table_readers(spark, base).collect()}
    exact = duck(base).execute("""
        SELECT request_params['full_name_arg'] AS object, count(DISTINCT event_id), count(DISTINCT user_identity.email)
        FROM audit_log WHERE action_name = 'getTable' AND request_params['full_name_arg'] IS NOT NULL
          AND user_identity.email IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {o for o, _, _ in exact}
    for obj, events, readers in exact:
        e, approx = got[obj]
        assert e == events
        assert abs(approx - readers) <= (1 if readers < 20 else 0.05 * readers)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_meet_rank_error_bound(spark, folder):
    base = _base(folder)
    got = {r.sensor_type: r for r in statistics.reading_value_quantiles(spark, base).collect()}
    values = {}
    rows = duck(base).execute("""
        WITH cur AS (SELECT * FROM sensor_readings
                     QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
        SELECT lower(trim(s.sensor_type)), CAST(c.value AS DOUBLE) FROM cur c JOIN sensors s USING (sensor_id)
        WHERE c.value IS NOT NULL""").fetchall()
    for t, v in rows:
        values.setdefault(t, []).append(v)
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].n == n
        for q, v in ((0.5, got[t].p50), (0.95, got[t].p95), (0.99, got[t].p99)):
            assert v in vs
            below = sum(1 for x in vs if x < v) / n
            at_or_below = sum(1 for x in vs if x <= v) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample_counts_per_machine(spark, folder):
    base = _base(folder)
    sample = statistics.stratified_reading_sample(spark, base)
    counts = {r.machine_id: r.n for r in sample.groupBy("machine_id").agg(F.count("*").alias("n")).collect()}
    con = duck(base)
    current = con.execute("""
        SELECT machine_id, count(*) FROM (SELECT * FROM sensor_readings
          QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1) GROUP BY 1""").fetchall()
    want = {m: max(1, int((Decimal(n) * Decimal("0.01")).quantize(Decimal(1), rounding="ROUND_HALF_UP")))
            for m, n in current}
    assert counts == want
    assert sample.select("reading_id").distinct().count() == sample.count()


def test_anomaly_profiles_match_exact_median(spark):
    base = _base("sf0.001")
    scored = models.reading_anomaly_model(spark, base)
    assert scored.count() == spark.read.parquet(f"{base}/sensor_readings.parquet").select("reading_id").distinct().count()
    rows = duck(base).execute("""
        WITH cur AS (SELECT * FROM sensor_readings
                     QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
        SELECT sensor_id, CAST(value AS DOUBLE) FROM cur WHERE value IS NOT NULL
          AND sensor_id IN (SELECT sensor_id FROM sensors)""").fetchall()
    per = {}
    for s, v in rows:
        per.setdefault(s, []).append(v)
    profiles = {r.sensor_id: r.expected_value for r in scored.where("expected_value IS NOT NULL")
                                                            .select("sensor_id", "expected_value").distinct().collect()}
    for s, vs in per.items():
        vs.sort()
        assert profiles[s] in vs
        rank = sum(1 for x in vs if x < profiles[s]) / len(vs)
        assert rank <= 0.5 + 0.01
    flagged = scored.where("is_anomaly").count()
    assert 0 < flagged < scored.count() * 0.5


def test_failure_model_scores_every_inspection(spark):
    base = _base("sf0.01")
    scored = models.inspection_failure_model(spark, base)
    n = spark.read.parquet(f"{base}/quality_inspections.parquet").select("inspection_id").distinct().count()
    assert scored.count() == n
    probs = [r.failure_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    splits = {r.split for r in scored.select("split").distinct().collect()}
    assert splits == {"train", "test"}
    feats = models.inspection_features(spark.read.parquet(f"{base}/quality_inspections.parquet"),
                                       spark.read.parquet(f"{base}/sensor_readings.parquet"),
                                       spark.read.parquet(f"{base}/production_events.parquet"))
    feats = feats.withColumn("inspection_time_s", F.unix_micros(F.col("inspection_time").cast("timestamp"))
                             .cast("double"))
    auc = models.held_out_auc(models.train_failure_model(feats))
    assert auc is None or 0.0 <= auc <= 1.0


def _brute_justified(base):
    """Replay the grant log per read event in plain Python."""
    con = duck(base)
    log = con.execute("SELECT seq, event_time, op, principal, upper(privilege), securable_type, full_name "
                      "FROM grant_log ORDER BY seq").fetchall()
    groups = {}
    for u, g in con.execute("SELECT user_email, group_name FROM memberships").fetchall():
        groups.setdefault(u, set()).add(g)
    owners = {}
    for t, n, o in con.execute("SELECT securable_type, full_name, owner FROM catalog_objects "
                               "WHERE owner IS NOT NULL").fetchall():
        owners.setdefault(o, set()).add(("OBJECT" if t not in ("CATALOG", "SCHEMA") else t, n))
    reads = con.execute("""
        SELECT DISTINCT event_id, event_time, user_identity.email,
               CASE WHEN action_name = 'getTable' THEN request_params['full_name_arg']
                    ELSE request_params['table_full_name'] END AS object
        FROM audit_log WHERE action_name IN ('getTable', 'generateTemporaryTableCredential')""").fetchall()
    out = {}
    for event_id, t, user, obj in reads:
        if user is None or obj is None:
            continue
        state = {}
        for seq, et, op, p, priv, st, name in log:
            if et > t:
                continue
            if op == "GRANT":
                state[(p, priv, st, name)] = True
            elif op == "REVOKE":
                state.pop((p, priv, st, name), None)
            else:
                for key in [k for k in state if k[0] == p and k[2] == st and k[3] == name]:
                    state.pop(key)
        principals = {user, "account users"} | groups.get(user, set())
        c, s = obj.split(".")[0], ".".join(obj.split(".")[:2])
        held = set()
        for (p, priv, st, name) in state:
            if p in principals:
                level = st if st in ("CATALOG", "SCHEMA") else "OBJECT"
                held.add((level, name, priv))
        for p in principals:
            for level, name in owners.get(p, ()):
                held.add((level, name, "OWNER"))
        strong = {"ALL PRIVILEGES", "OWNER"}

        def has(levels, priv):
            return any((lv, nm, pv) in held for lv, nm in levels for pv in strong | {priv})
        uc = has([("CATALOG", c)], "USE CATALOG")
        us = has([("CATALOG", c), ("SCHEMA", s)], "USE SCHEMA")
        sel = has([("CATALOG", c), ("SCHEMA", s), ("OBJECT", obj)], "SELECT")
        out[event_id] = uc and us and sel
    return out


def test_failure_model_learns_a_planted_signal(spark):
    # made-up plant for the test: a machine fails an inspection when it had many critical readings that week
    import random
    rnd = random.Random(7)
    start = dt.datetime(2026, 3, 1)
    readings, inspections = [], []
    rid = 0
    for i in range(400):
        machine = i % 40
        when = start + dt.timedelta(days=10 + i // 8, hours=rnd.randrange(24))
        bad = rnd.random() < 0.3
        for _ in range(rnd.randrange(8, 14) if bad else rnd.randrange(0, 3)):
            rid += 1
            t = when - dt.timedelta(days=rnd.randrange(1, 6), hours=rnd.randrange(24))
            readings.append((rid, 1, machine, t, Decimal("99.00"), "critical", t))
        for _ in range(5):
            rid += 1
            t = when - dt.timedelta(days=rnd.randrange(1, 7))
            readings.append((rid, 1, machine, t, Decimal("50.00"), "normal", t))
        inspections.append((i, machine, "anna", when, "fail" if bad else "pass", 0, None))
    r = spark.createDataFrame(readings, "reading_id long, sensor_id long, machine_id long, "
                                        "reading_time timestamp_ntz, value decimal(10,2), status string, "
                                        "received_at timestamp_ntz")
    q = spark.createDataFrame(inspections, "inspection_id long, machine_id long, inspector_name string, "
                                           "inspection_time timestamp_ntz, result string, defect_count int, "
                                           "notes string")
    e = spark.createDataFrame([], "event_id long, machine_id long, event_type string, event_time timestamp_ntz, "
                                  "duration_minutes int, description string")
    feats = models.inspection_features(q, r, e).withColumn(
        "inspection_time_s", F.unix_micros(F.col("inspection_time").cast("timestamp")).cast("double"))
    scored = models.train_failure_model(feats)
    auc = models.held_out_auc(scored)
    assert auc is not None and auc > 0.9
    assert scored.count() == 400


@pytest.mark.parametrize("folder", FOLDERS)
def test_band_drift_counts_and_quantiles(spark, folder):
    base = _base(folder)
    got = {(r.sensor_type, r.week): r for r in statistics.reading_band_drift(spark, base).collect()}
    rows = duck(base).execute("""
        WITH cur AS (SELECT * FROM sensor_readings
                     QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY received_at DESC) = 1)
        SELECT lower(trim(s.sensor_type)), CAST(date_trunc('week', c.reading_time) AS DATE), CAST(c.value AS DOUBLE)
        FROM cur c JOIN sensors s USING (sensor_id) WHERE c.value IS NOT NULL""").fetchall()
    groups = {}
    for t, w, v in rows:
        groups.setdefault((t, w), []).append(v)
    assert set(got) == set(groups)
    for key, vs in groups.items():
        vs.sort()
        r = got[key]
        assert r.n == len(vs) and r.p50 in vs and r.p95 in vs
        assert sum(1 for x in vs if x < r.p50) / len(vs) <= 0.51
        assert 0.0 <= r.alarm_share <= 1.0
