"""Property tests on random inputs: closure against breadth-first search, grant fold against replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeward.operators.grants import grants_in_force
from lakeward.operators.graph import reachable

NODES = st.sampled_from(list("abcdefg"))


def _bfs(edges):
    out = {}
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    for start in nodes:
        seen, frontier, depth = {}, {start}, 0
        while frontier:
            depth += 1
            fresh = {b for a, b in edges if a in frontier and b not in seen}
            for n in fresh:
                seen[n] = depth
            frontier = fresh
        out.update({(start, n): d for n, d in seen.items()})
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(NODES, NODES), min_size=1, max_size=14))
def test_closure_matches_bfs(spark, edges):
    df = spark.createDataFrame(edges, "a string, b string")
    got = {(r.origin, r.reached): r.depth for r in reachable(df).collect()}
    assert got == _bfs(set(edges))


OPS = st.sampled_from(["GRANT", "GRANT", "REVOKE", "REVOKE ALL"])
PRIVS = st.sampled_from(["SELECT", "select", "MODIFY"])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(OPS, st.sampled_from(["p", "q"]), PRIVS, st.sampled_from(["t1", "t2"])),
                min_size=1, max_size=12))
def test_grant_fold_matches_replay(spark, events):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i + 1, t, op, p, None if op == "REVOKE ALL" else priv, "TABLE", name)
            for i, (op, p, priv, name) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, event_time timestamp, op string, principal string, "
                                     "privilege string, securable_type string, full_name string")
    state = set()
    for _, _, op, p, priv, st_, name in rows:
        if op == "GRANT":
            state.add((p, priv.upper(), st_, name))
        elif op == "REVOKE":
            state.discard((p, priv.upper(), st_, name))
        else:
            state = {g for g in state if not (g[0] == p and g[2] == st_ and g[3] == name)}
    assert set(map(tuple, grants_in_force(df).collect())) == state
