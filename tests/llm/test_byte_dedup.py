"""Repeated byte strings against brute force, with every way that the operator takes."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lakeward.llm import byte_dedup
from lakeward.llm.byte_dedup import cuts, remove_repeated_bytes
from lakeward.llm.run_index import matching_lengths

LENGTH = 200


def texts() -> list:
    """Invented documents: shared passages, copies, runs of one letter, repeated lines, and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghiéü", k=draw.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passages = [prose(60) for _ in range(5)]
    rows = []
    for k in range(120):
        extra = ["", draw.choice(passages), "x" * draw.choice([199, 200, 201, 3000]), (prose(7) + " ") * 30, draw.choice(passages) * 2][k % 5]
        rows.append((k, prose(draw.randint(0, 100)) + extra + prose(20)))
    rows += [(500, rows[7][1]), (501, None), (502, ""), (503, "a" * 200), (504, "b" * 199), (505, "c" * 201), (None, passages[0]), (None, None),
             (3, "another text under an id in use " * 3 + passages[1]), (500, rows[7][1])]
    return rows


def expected(rows: list) -> list:
    bodies = [(text or "").encode() for _, text in rows]
    windows = Counter(t[at:at + LENGTH] for t in bodies for at in range(len(t) - LENGTH + 1))
    result = []
    for (key, _), text in zip(rows, bodies):
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - LENGTH + 1):
            if windows[text[at:at + LENGTH]] > 1:
                gone[at:at + LENGTH] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        result.append((-1 if key is None else key, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(result)


@pytest.mark.parametrize("crowded", [1 << 20, 3_000])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(byte_dedup, "ANCHOR_BYTES", crowded)
    rows = texts()
    docs = spark.createDataFrame([(k, t, "kept", 1) for k, t in rows], "doc_id long, text string, n_spans string, anchor int")
    found = remove_repeated_bytes(docs).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in found) == expected(rows)
    assert {r["anchor"] for r in found} == {1}
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


def test_cuts_tile_all_windows(monkeypatch):
    monkeypatch.setattr(byte_dedup, "PIECE", 700)
    bodies = [(text or "").encode() for _, text in texts()]
    found = cuts(bodies, LENGTH)
    for number, text in enumerate(bodies):
        own = found[found["text"] == number].sort_values("start")
        starts = [at for start, size in zip(own["start"], own["size"]) for at in range(start, start + size - LENGTH + 1)]
        assert starts == list(range(len(text) - LENGTH + 1))


def test_matching_lengths_equal_brute_force():
    draw = random.Random(1)
    for k in range(400):
        text = bytes(draw.choices(b"ab" if k % 2 else b"abc\xff", k=draw.randint(0, 50))) * draw.choice([1, 1, 3])
        common = lambda i, j: next((n for n in range(len(text)) if max(i, j) + n >= len(text) or text[i + n] != text[j + n]), 0)
        longest = [max((common(i, j) for j in range(len(text)) if j != i), default=0) for i in range(len(text))]
        assert matching_lengths(np.frombuffer(text, np.uint8)).tolist() == longest
