"""Jobs that search tables for keys, groups, habits and shifts, against direct computations on small invented rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from lakeward.plans.groups import shared_grant_sets
from lakeward.plans.join_keys import key_candidates
from lakeward.plans.level_shifts import level_shifts
from lakeward.plans.lineage import refresh_levels
from lakeward.plans.reading_habits import unusual_table_reads
from lakeward.plans.versions import changed_rows


def test_join_keys_are_found_by_value(spark):
    tables = {"part": spark.createDataFrame([(k, f"p{k}", 1) for k in range(40)], "pk int, name string, same int"),
              "line": spark.createDataFrame([(k % 20, None if k == 3 else f"p{k % 50}", k) for k in range(100)], "a long, b string, c long"),
              "odd": spark.createDataFrame([(None, "1"), (1, "1")], "id long, number string"),
              "empty": spark.createDataFrame([], "id long")}
    rows = {(t, c): [r[c] for r in df.collect()] for t, df in tables.items() for c in df.columns}
    expected = set()
    for (ct, cc), child in rows.items():
        for (pt, pc), parent in rows.items():
            held = [v for v in child if v is not None]
            if ct == pt or not held or not parent or None in parent or len(set(parent)) < len(parent):
                continue
            matched = sum(v in parent for v in held)
            if matched * 100 >= 79 * len(held):
                expected.add((ct, cc, pt, pc, round(matched * 100 / len(held) + 1e-9, 2), round(len(set(held) & set(parent)) * 100 / len(parent) + 1e-9, 2)))
    assert {tuple(r) for r in key_candidates(tables, min_pct=79).collect()} == expected
    assert ("line", "a", "part", "pk", 100.0, 50.0) in expected and ("line", "b", "part", "name", 79.8, 100.0) in expected


def test_grant_sets_equal_all_intersections(spark):
    draw = random.Random(4)
    held = {f"u{k}@x": {f"t{draw.randint(0, 9)}" for _ in range(draw.randint(0, 7))} for k in range(9)}
    held["u9@x"] = set(held["u8@x"])
    rows = [(user, "SELECT", "TABLE", table) for user, tables in held.items() for table in tables] + [("team", "SELECT", "TABLE", "t1"), ("u1@x", None, "TABLE", "t1")]
    found = {(tuple(r["grants"]), tuple(r["users"]), r["saved"]) for r in shared_grant_sets(
        spark.createDataFrame(rows, "principal string, privilege string, securable_type string, full_name string")).collect()}
    expected = set()
    for size in range(2, len(held) + 1):
        for users in combinations(held, size):
            common = set.intersection(*(held[u] for u in users))
            everyone = tuple(sorted(u for u in held if common <= held[u]))
            if len(common) >= 2:
                expected.add((tuple(sorted(f"SELECT ON TABLE {t}" for t in common)), everyone, len(common) * len(everyone) - len(common)))
    assert found == expected and found


@pytest.mark.parametrize("seed", [1, 2])
def test_refresh_levels_rise_along_every_edge(spark, seed):
    draw = random.Random(seed)
    edges = [(f"t{draw.randint(0, 29):02}", f"t{draw.randint(0, 29):02}") for _ in range(32)] + [("a", "a"), (None, "fresh"), ("x", "y"), ("y", "x"), ("y", "z")]
    found = {r["full_name"]: (r["level"], r["cycle"]) for r in refresh_levels(
        spark.createDataFrame([(s, None, t, None) for s, t in edges], "source_table_full_name string, source_column_name string, target_table_full_name string, target_column_name string")).collect()}
    names = {n for edge in edges for n in edge if n}
    reach = {n: {n} for n in names}
    for _ in names:
        for s, t in edges:
            if s:
                reach[s] |= reach[t]
    together = {n: {m for m in reach[n] if n in reach[m]} for n in names}
    level = dict.fromkeys(names, 0)
    for _ in names:
        for s, t in edges:
            if s and t not in together[s]:
                for member in together[t]:
                    level[member] = max(level[member], level[s] + 1)
    assert found == {n: (level[n], min(together[n]) if len(together[n]) > 1 else None) for n in names}


def test_one_read_of_another_groups_table_ranks_first(spark):
    draw, moment, rows = random.Random(7), dt.datetime(2026, 5, 1), []
    for group in range(12):
        for user in range(20):
            for table in draw.sample(range(10), 8):
                rows += [(f"g{group}u{user}@x", f"g{group}t{table}", moment)] * draw.randint(3, 9)
    rows += [("g3u4@x", "g7t1", moment), ("alone@x", "own", moment)]
    reads = spark.createDataFrame([(str(k), t, u, name) for k, (u, name, t) in enumerate(rows)], "event_id string, event_time timestamp, user_email string, table_full_name string")
    found = unusual_table_reads(reads).orderBy("rank").collect()
    assert (found[0]["user_email"], found[0]["table_full_name"], found[0]["reads"]) == ("g3u4@x", "g7t1", 1) and found[0]["score"] > found[1]["score"] + 0.1
    assert [r["rank"] for r in found] == list(range(1, len({r[:2] for r in rows}) + 1)) and sum(r["reads"] for r in found) == len(rows)


def test_shifts_equal_searching_each_sensor(spark):
    draw, begin = np.random.default_rng(5), dt.datetime(2026, 3, 1)
    rows, expected = [], []
    for sensor, levels in enumerate([[10], [10, 12], [10, 30, 10], [5, 5.2, 9, 1], [7]]):
        values = np.round(np.concatenate([draw.normal(level, 0.5, 70) for level in levels]), 2) if sensor != 4 else np.full(29, 7.0)
        times = [begin + dt.timedelta(hours=7 * (k // 2)) for k in range(len(values))]
        rows += [(sensor * 1_000 + k, sensor, t, float(v)) for k, (t, v) in enumerate(zip(times, values))]
        cents, runs = np.round(values * 100).astype(int), [(0, len(values))]
        while runs:
            a, b = runs.pop()
            part, n = cents[a:b], b - a
            strays = np.abs(np.cumsum(part)[:-1] * n - np.arange(1, n) * part.sum())
            if n >= 30 and strays.max() / n > 1.63 * part.std() * n ** 0.5:
                k = a + int(strays.argmax()) + 1
                expected.append((sensor * 1_000 + k, sensor, times[k], round(values[a:k].mean(), 6), round(values[k:b].mean(), 6)))
                runs += [(a, k), (k, b)]
    readings = spark.createDataFrame(rows, "reading_id long, sensor_id long, reading_time timestamp_ntz, value double")
    found = [(r[0], r[1], r[2], round(r[3], 6), round(r[4], 6)) for r in level_shifts(readings).collect()]
    assert sorted(found) == sorted(expected) and len(expected) >= 5
    assert level_shifts(readings.limit(0)).count() == 0


def test_changes_name_the_columns_that_differ(spark):
    schema = "id long, a string, `b c` double, d array<int>"
    old = spark.createDataFrame([(1, "x", 1.0, [1]), (2, "x", None, None), (3, " x", 0.0, []), (4, "gone", 1.0, None), (5, None, 2.0, [2])], schema)
    new = spark.createDataFrame([(1, "x", 1.0, [1]), (2, "X", None, []), (3, "x", 0.0, []), (6, "new", 1.0, None), (5, "", None, [2])], schema)
    rows = lambda a, b: {r["id"]: (r["change"], r["columns"]) for r in changed_rows(a, b, "id").collect()}
    assert rows(old, new) == {2: ("changed", ["a", "d"]), 3: ("changed", ["a"]), 4: ("removed", []), 5: ("changed", ["a", "b c"]), 6: ("added", [])}
    assert rows(new, old) == {k: ({"added": "removed", "removed": "added"}.get(c, c), n) for k, (c, n) in rows(old, new).items()}
    assert rows(old, old) == {}
