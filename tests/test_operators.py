"""Shared operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeward.functions.bands import band_label
from lakeward.functions.columns import half_up_ratio, percent
from lakeward.operators import sampling
from lakeward.operators.grants import grants_in_force
from lakeward.operators.graph import nearest, reachable, strongly_connected
from lakeward.operators.latest import current_readings
from lakeward.operators.ordered import carry_forward, global_rank, top_k, with_neighbour
from lakeward.operators.sampling import stratified_sample
from lakeward.operators.tags import current_tags
from lakeward.plans.constraints import duplicate_keys
from lakeward.plans.machine_time import rolling_average, run_intervals

T0 = dt.datetime(2026, 3, 1)


def test_current_readings_keeps_latest_delivery(spark):
    rows = [(1, 10, 1, T0, Decimal("1.00"), "normal", T0),
            (1, 10, 1, T0, Decimal("1.00"), "normal", T0),  # exact repeat
            (1, 10, 1, T0, Decimal("9.00"), "critical", T0 + dt.timedelta(hours=5)),  # re-send
            (2, 11, 2, T0, None, None, T0)]
    df = spark.createDataFrame(rows, "reading_id long, sensor_id long, machine_id long, reading_time timestamp_ntz, "
                                     "value decimal(10,2), status string, received_at timestamp_ntz")
    got = {r.reading_id: (r.value, r.status) for r in current_readings(df).collect()}
    assert got == {1: (Decimal("9.00"), "critical"), 2: (None, None)}
    again = current_readings(current_readings(df))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current_readings(df).collect()))


def test_grants_fold_revoke_and_revoke_all(spark):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    log = [(1, t, "REVOKE", "a", "SELECT", "TABLE", "c.s.t"),       # revoke before any grant: no effect
           (2, t, "GRANT", "a", "select", "TABLE", "c.s.t"),        # lower case privilege
           (3, t, "GRANT", "a", "SELECT", "TABLE", "c.s.t"),        # granted twice: one row
           (4, t, "GRANT", "b", "MODIFY", "SCHEMA", "c.s"),
           (5, t, "REVOKE ALL", "b", None, "SCHEMA", "c.s"),
           (6, t, "GRANT", "c", "USE CATALOG", "CATALOG", "c"),
           (7, t, "REVOKE", "c", "USE CATALOG", "CATALOG", "c"),
           (8, t, "GRANT", "c", "USE CATALOG", "CATALOG", "c"),     # re-granted after revoke
           (9, t, "GRANT", "d", "ALL PRIVILEGES", "CATALOG", "c")]
    df = spark.createDataFrame(log, "seq long, event_time timestamp, op string, principal string, privilege string, "
                                    "securable_type string, full_name string")
    got = sorted(map(tuple, grants_in_force(df).collect()))
    assert got == [("a", "SELECT", "TABLE", "c.s.t"), ("c", "USE CATALOG", "CATALOG", "c"),
                   ("d", "ALL PRIVILEGES", "CATALOG", "c")]
    earlier = sorted(map(tuple, grants_in_force(df.where("seq <= 6")).collect()))
    assert ("c", "USE CATALOG", "CATALOG", "c") in earlier and ("b", "MODIFY", "SCHEMA", "c.s") not in earlier


def test_tag_replay_ignores_rejected_values_and_unset(spark):
    log = [(1, "SET", "m", "s", "t", None, "domain", "sales"),
           (2, "SET", "m", "s", "t", None, "domain", "Sales"),          # rejected: case matters
           (3, "SET", "m", "s", "t", "c1", "sensitivity", "confidential"),
           (4, "UNSET", "m", "s", "t", "c1", "sensitivity", None),
           (5, "SET", "m", "s", "t", "c2", "owner_team", ""),           # free key: anything goes
           (6, "SET", "m", "s", "t", "c2", "layer", "secret")]          # rejected
    df = spark.createDataFrame(log, "seq long, op string, catalog_name string, schema_name string, table_name string, "
                                    "column_name string, tag_name string, tag_value string")
    got = sorted((r.column_name or "", r.tag_name, r.tag_value) for r in current_tags(df).collect())
    assert got == [("", "domain", "sales"), ("c2", "owner_team", "")]


def test_band_endpoints_take_the_milder_label(spark):
    cases = [("temperature", "85.00", "normal"), ("temperature", "85.01", "warning"),
             ("temperature", "95.00", "warning"), ("temperature", "95.01", "critical"),
             ("temperature", "-5.00", "normal"), ("flow_rate", "10.00", "normal"),
             ("flow_rate", "9.99", "warning"), ("flow_rate", "5.00", "warning"),
             ("flow_rate", "4.99", "critical"), ("flow_rate", "400.00", "normal"),
             ("acoustic", "1.00", None), (None, "1.00", None), ("pressure", None, None)]
    df = spark.createDataFrame([(t, Decimal(v) if v else None) for t, v, _ in cases],
                               "sensor_type string, value decimal(10,2)")
    got = [r.band for r in df.select(band_label("value", "sensor_type").alias("band")).collect()]
    assert got == [c[2] for c in cases]


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (1, 200)], "n long, d long")
    got = [r.v for r in df.select(half_up_ratio("n", "d", 2).alias("v")).collect()]
    assert got == [0.13, -0.13, 0.67, None, 0.01]
    pct = [r.v for r in df.select(percent("n", "d", 1).alias("v")).collect()]
    assert pct == [12.5, -12.5, 66.7, None, 0.5]


def _events(spark, n=400, keys=3, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.randrange(keys) if rnd.random() > 0.5 else 0  # key 0 is hot
        rows.append((k, i, T0 + dt.timedelta(minutes=rnd.randrange(60 * 24 * 10)), rnd.random() < 0.2))
    return spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, flag boolean")


def test_bucketed_neighbour_matches_plain_window(spark):
    df = _events(spark)
    day = F.to_date("ts")
    w = Window.partitionBy("k").orderBy("ts", "id")
    for direction, fn in (("prev", F.lag), ("next", F.lead)):
        got = with_neighbour(df, ["k"], ["ts", "id"], day, ["flag"], direction, "nb")
        got = {r.id: (r.nb.id if r.nb else None) for r in got.collect()}
        want = {r.id: r.o for r in df.select("id", fn("id").over(w).alias("o")).collect()}
        assert got == want


def test_bucketed_carry_forward_matches_plain_window(spark):
    df = _events(spark).withColumn("marker", F.when(F.col("flag"), F.col("id")))
    got = carry_forward(df, ["k"], ["ts", "id"], F.to_date("ts"), "marker", "last_marker")
    got = {r.id: r.last_marker for r in got.collect()}
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r.id: r.o for r in df.select("id", F.last("marker", ignorenulls=True).over(w).alias("o")).collect()}
    assert got == want


def test_global_rank_and_top_k(spark):
    df = _events(spark, n=300)
    order = [F.col("ts").desc(), F.col("id").asc()]
    ranked = {r.id: r.rank for r in global_rank(df, order).collect()}
    want = {r.id: r.rank for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert ranked == want
    top = top_k(df, order, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5] and [r.id for r in top] == sorted(want, key=want.get)[:5]


def test_stratified_sample_exact_counts(spark):
    rnd = random.Random(5)
    rows = [(i, 0 if rnd.random() < 0.6 else rnd.randrange(1, 30)) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, g long")
    sample = stratified_sample(df, "g", "id", 0.01, seed=11)
    got = {r.g: r.n for r in sample.groupBy("g").agg(F.count("*").alias("n")).collect()}
    sizes = {}
    for _, g in rows:
        sizes[g] = sizes.get(g, 0) + 1
    want = {g: max(1, int((Decimal(n) * Decimal("0.01")).quantize(Decimal(1), rounding="ROUND_HALF_UP")))
            for g, n in sizes.items()}
    assert got == want
    assert sample.select("id").distinct().count() == sample.count()
    assert sample.join(df, ["id", "g"], "left_anti").count() == 0
    other = stratified_sample(df, "g", "id", 0.01, seed=12)
    assert set(r.id for r in other.collect()) != set(r.id for r in sample.collect())


def _bfs_closure(edges):
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    out = {}
    for start in nodes:
        frontier, seen, depth = {start}, {}, 0
        while frontier:
            depth += 1
            nxt = {b for a, b in edges if a in frontier}
            fresh = {n for n in nxt if n not in seen}
            for n in fresh:
                seen[n] = depth
            frontier = fresh
        for n, d in seen.items():
            out[(start, n)] = d
    return out


def test_reachable_matches_bfs_with_cycles_and_diamonds(spark):
    edges = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("d", "b"), ("e", "e"), ("f", "a"), ("a", "b")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {(r.origin, r.reached): r.depth for r in reachable(df).collect()}
    assert got == _bfs_closure(set(edges))
    scc = {r.node: (r.component, r.size) for r in strongly_connected(df).collect()}
    assert scc == {"b": ("b", 3), "c": ("b", 3), "d": ("b", 3), "e": ("e", 1)}


def test_components_and_distances_of_a_random_graph(spark):
    draw = random.Random(4)
    edges = [(f"n{draw.randrange(60):02}", f"n{draw.randrange(60):02}") for _ in range(75)]
    edges += [("n15", "a1"), ("a1", "a2"), ("a2", "a1"), ("a2", "z0"), ("z0", "z1"), ("z1", "z2"), ("z2", "z1"), ("z2", "z3")]
    df = spark.createDataFrame(edges, "a string, b string")
    closure = _bfs_closure(set(edges))
    members = {a: [b for b in {n for e in edges for n in e} if (a, b) in closure and (b, a) in closure] for a, b in closure if a == b}
    assert len({min(m) for m in members.values()}) > 1
    assert {r.node: (r.component, r.size) for r in strongly_connected(df).collect()} == {n: (min(m), len(m)) for n, m in members.items()}
    seeds = {edges[0][0], edges[1][0]}
    expected = {}
    for (a, b), depth in closure.items():
        if a in seeds:
            expected[b] = min(depth, expected.get(b, depth))
    assert {r.node: r.depth for r in nearest(df, spark.createDataFrame([(s,) for s in seeds], "a string")).collect()} == expected
    assert strongly_connected(df.limit(0)).count() == 0


def test_one_busy_day_is_spread_over_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        readings = spark.range(5_000).selectExpr("id AS reading_id", "1L AS sensor_id", "CAST(1 AS DECIMAL(10,2)) AS value",
                                                 "TIMESTAMP_NTZ'2026-03-01' + make_dt_interval(0, 0, 0, id * 17) AS reading_time",
                                                 "TIMESTAMP_NTZ'2026-03-05' AS received_at")
        events = readings.selectExpr("reading_id AS event_id", "sensor_id AS machine_id", "'start' AS event_type", "reading_time AS event_time")
        for result in (rolling_average(readings), run_intervals(events)):
            held = [r["n"] for r in result.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
            assert sum(held) == 5_000 and len(held) > 2 and max(held) < 3_500
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_reachable_from_seeds(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y")]
    df = spark.createDataFrame(edges, "a string, b string")
    seeds = spark.createDataFrame([("a",)], "a string")
    got = {(r.origin, r.reached): r.depth for r in reachable(df, seeds).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2}


def test_local_time_differences_ignore_the_session_zone(spark):
    from lakeward.functions.columns import micros, minutes_between
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 01:30:00' AS a, timestamp_ntz'2026-03-08 03:30:00' AS b")
        row = df.select(minutes_between("b", "a").alias("m"), (micros("b") - micros("a")).alias("us")).first()
        assert row.m == 120 and row.us == 7_200_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hot_key_is_spread_over_several_tasks(spark):
    """A key holding a third of the rows must not end up in one task."""
    rows = [(0 if i % 3 == 0 else i % 50, i, T0 + dt.timedelta(hours=i % (24 * 30))) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz")
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_neighbour(df, ["k"], ["ts", "id"], F.to_date("ts"), [], "prev", "pv")
        parts = (out.where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count())
        assert parts > 1
        ranked = global_rank(df, [F.col("ts").asc(), F.col("id").asc()])
        assert ranked.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)


def test_sample_is_the_lowest_scores_at_every_depth_of_slicing(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BIN_BITS", 2)
    df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, id % 30, 0) AS g", "id AS extra")
    scores = df.withColumn("u", F.shiftrightunsigned(F.xxhash64("id", F.lit(5)), 1)).withColumn("top", F.xxhash64("id", F.lit(5)) < 0).collect()
    expected = set()
    for g in {r.g for r in scores}:
        rows = sorted((r.top, r.u, r.id) for r in scores if r.g == g)
        expected |= {key for *_, key in rows[:max(1, int(0.07 * len(rows) + 0.5))]}
    found = stratified_sample(df, "g", "id", 0.07, seed=5).collect()
    assert {r.id for r in found} == expected and len(found) == len(expected) and all(r.extra == r.id for r in found)


def test_duplicate_keys_bound_the_keys_of_a_task(spark):
    keys = spark.range(4000).union(spark.range(4000)).union(spark.sql("SELECT CAST(NULL AS BIGINT) FROM range(3)"))
    found = duplicate_keys(keys, "numbers", ["id"], task_rows=1000)
    tasks = found.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("keys")).collect()
    assert sum(t["keys"] for t in tasks) == 4000
    assert max(t["keys"] for t in tasks) < 1000
    assert {r.occurrences for r in found.select("occurrences").distinct().collect()} == {2}
