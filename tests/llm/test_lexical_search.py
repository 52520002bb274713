"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from lakeward.llm import lexical_search
from lakeward.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def tables() -> tuple[list, list]:
    """Invented documents and items with ties, repeats, odd characters and rows without terms."""
    draw = random.Random(4)
    words = [f"w{k}" for k in range(60)] + ["É", "é", "日本", "a-b", "A_B", "ab", "aB", "w1w2"]
    weights = [1 / (k + 1) for k in range(len(words))]
    text = lambda n: draw.choice([" ", "--", "\n"]).join(draw.choices(words, weights, k=n))
    docs = [(k, text(draw.randint(1, 60))) for k in range(300)]
    docs += [(1000 + k, docs[k][1]) for k in range(80)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, docs[0][1]), (7, docs[7][1])]
    return docs, [(k, text(draw.randint(1, 12))) for k in range(12)] + [(50, "unheardof"), (51, None), (52, "..."), (53, "ab"), (3, "w9 w9 w59")]


@pytest.mark.parametrize(("at_once", "group"), [(1 << 20, 100_000), (40, 20)])
def test_ranks_equal_brute_force(spark, monkeypatch, at_once, group):
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "GROUP_TERMS", group)
    docs, items = tables()
    counts = [(key, Counter(terms(text))) for key, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, length = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(term for _, c in counts for term in c)
    wanted: dict[int, set] = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    expected = []
    for item, own in wanted.items():
        scores = []
        for (key, tf), size in zip(counts, sizes):
            norm = 50 + 50 * size * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 20 * norm)) for t in own)
            if score > 0 and key is not None:
                scores.append((-score, key))
        expected += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:50], 1)]
    found = ranked_search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_empty_tables_find_nothing(spark):
    docs, items = (spark.createDataFrame([], schema) for schema in ("doc_id long, text string", "item_id long, text string"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search(docs, items).count() == 0 and ranked_search(docs, some).count() == 0
