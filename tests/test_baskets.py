"""Parts ordered together: equal to counting all pairs, whatever the size of the orders."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from lakeward.plans.baskets import partners


def counted(baskets: dict[int, set[int]], k: int, least: int) -> dict[tuple[int, int], tuple[int, int]]:
    """(part, rank) -> (partner, shared orders), from all pairs of every order."""
    shared = Counter(pair for parts in baskets.values() for pair in permutations(parts, 2))
    best = {}
    for (a, b), n in shared.items():
        if n >= least:
            best.setdefault(a, []).append((-n, b))
    return {(a, rank): (b, -n) for a, found in best.items() for rank, (n, b) in enumerate(sorted(found)[:k], 1)}


@pytest.mark.parametrize("wide", [0, 4, 12, 500])
def test_partners_equal_a_count_of_all_pairs(spark, wide):
    draw = np.random.default_rng(5)
    baskets = {order: set(draw.integers(0, 60, draw.integers(1, 9)).tolist()) for order in range(120)}
    baskets |= {200: set(range(0, 50)), 201: set(range(10, 60)), 202: set(range(0, 60, 2)), 203: set(range(100, 140)), 204: set(range(100, 140))}
    rows = [(order, part) for order, parts in baskets.items() for part in parts]
    rows += rows[:50] + [(None, 1), (None, 2), (1, None), (1, None)]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_partkey long").repartition(4)
    parts = spark.createDataFrame([(n, f"part {n}") for n in range(1, 130)], "p_partkey long, p_name string")
    found = partners(lines, parts, k=3, min_orders=2, wide=wide).collect()
    assert {(r["l_partkey"], r["rank"]): (r["other_partkey"], r["orders_together"]) for r in found} == counted(baskets, 3, 2)
    assert all(r["other_name"] == (f"part {r['other_partkey']}" if 1 <= r["other_partkey"] < 130 else None) for r in found)
    assert len(found) == len({(r["l_partkey"], r["rank"]) for r in found})


def test_no_orders_no_partners(spark):
    lines = spark.createDataFrame([], "l_orderkey long, l_partkey long")
    assert partners(lines, spark.createDataFrame([], "p_partkey long, p_name string")).count() == 0
