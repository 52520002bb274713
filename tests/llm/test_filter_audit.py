"""The interactions of text filters against applying them one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from lakeward.llm import filter_audit
from lakeward.llm.filter_audit import failed_filters, filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents() -> list:
    """Invented texts that fail every mixture of filters, with copies, repeated ids and odd rows."""
    draw = random.Random(9)
    rows = []
    for k in range(160):
        words = [f"w{draw.randint(0, draw.choice([40, 4000]))}" for _ in range(draw.choice([1, 150, 199, 200, 400]))]
        words += draw.choice([[], ["LOUD"] * 20, ["a|b"], ["é日"], [" "]])
        rows.append((k, draw.choice([" ", "\n", " \t"]).join(words), draw.choice(["en", "de", None, "fr"])))
    rows += [(200 + k, rows[k * 3][1], draw.choice(["en", "de"])) for k in range(30)]
    return rows + [(300, None, "en"), (301, "", "xx"), (None, rows[0][1], "en"), (5, rows[9][1], "de"), rows[4], (302, "É" * 50 + "A", "en")]


def fails(rows: list) -> list[set]:
    first = {}
    for key, text, _ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    result = []
    for key, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": key is not None and first[text] < key}
        result.append({name for name, failed in tests.items() if failed})
    return result


@pytest.mark.parametrize("range_bits", [16, 2])
def test_interactions_equal_filtering_in_turn(spark, monkeypatch, range_bits):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", range_bits)
    rows = documents()
    failed = fails(rows)
    docs = spark.createDataFrame([(k, t, p, (k or 1) % 3 == 0 or None, (k or 1) % 7 == 0, "x") for k, t, p in rows],
                                 "doc_id long, text string, part string, good boolean, toxic boolean, failed string")
    checked = failed_filters(docs)
    assert sorted(r["failed"] for r in checked.collect()) == sorted("".join(sorted(f)) for f in failed)
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filter_interactions(checked).collect()}
    parts = {p or "" for *_, p in rows}
    assert len(found) == 600 * len(parts)
    for part in parts:
        members = [(f, (k or 1) % 3 == 0, (k or 1) % 7 == 0) for (k, _, p), f in zip(rows, failed) if (p or "") == part]
        removed_in_all = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                row = found[part, "".join(order), step]
                failing = sum(name in m[0] for m in members)
                assert (row["kept"], row["removed"], row["redundant"]) == (len(left), len(gone), failing - len(gone))
                assert row["unique_fails"] == sum(m[0] == {name} for m in members)
                assert (row["good_lost"], row["toxic_lost"]) == (sum(m[1] for m in gone), sum(m[2] for m in gone))
                removed_in_all[name] += len(gone)
        assert all(row["shapley"] == removed_in_all[order[step - 1]] for (p, order, step), row in found.items() if p == part)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, part string, good boolean, toxic boolean")
    assert filter_interactions(failed_filters(docs)).count() == 0
