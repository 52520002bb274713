"""Near-duplicate and passage operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeward.llm import embedding_dedup, simhash as simhash_module
from lakeward.llm.components import connected_components
from lakeward.llm.embedding_dedup import embedding_groups
from lakeward.llm.simhash import simhash, simhash_groups
from lakeward.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, fingerprint string, component_id string, n_removed string"


def texts() -> list:
    """Invented documents: shared passages, copies, repeats inside a text, and odd rows."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    passage = " ".join(draw.choices(words, k=70))
    rows = [(k, " ".join(draw.choices(words, k=draw.randint(1, 200)))) for k in range(40)]
    rows += [(100, f"start {passage} end"), (101, f"other\t{passage}\n\nwords"), (102, passage), (103, "one two " * 80), (104, "one two " * 30),
             (105, None), (106, ""), (107, "  \n "), (108, rows[3][1]), (109, rows[3][1]), (110, "é x́  日本"), (None, passage), (102, passage)]
    return [(k, t, "kept", "kept", "kept") for k, t in rows]


def smallest_reachable(ids: list[int], linked: np.ndarray) -> dict[int, int]:
    labels = np.array(ids)
    for _ in ids:
        labels = np.minimum(labels, np.where(linked, labels, 1 << 60).min(axis=1))
    return dict(zip(ids, labels.tolist()))


def test_components_of_chains_and_hubs(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(500, k) for k in range(100, 160)] + [(7, 7), (900, 901), (901, 900), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in [*range(100, 160), 500]}, 900: 900, 901: 900}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    rows = texts()
    found = simhash_groups(spark.createDataFrame(rows, SCHEMA), shingle=3, bits=12).collect()
    assert len(found) == len(rows)
    prints = {r["doc_id"]: np.int64(r["fingerprint"]).astype(np.uint64) for r in found if r["doc_id"] is not None}
    assert all(int(np.int64(simhash((t or "").encode(), 3)).astype(np.uint64)) == int(prints[k]) for k, t, *_ in rows if k is not None)
    ids = sorted(prints)
    values = np.array([prints[k] for k in ids], np.uint64)
    expected = smallest_reachable(ids, np.bitwise_count(values[:, None] ^ values) <= 12)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == expected
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [5, 50])
def test_passages_equal_brute_force(spark, length):
    rows = texts()
    first: dict[tuple, int] = {}
    for k, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = (text or "").split()
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at:at + length]), k)
    expected = []
    for k, text, *_ in rows:
        words = (text or "").split()
        gone = set()
        for at in range(len(words) - length + 1):
            if k is not None and first[tuple(words[at:at + length])] < k:
                gone |= set(range(at, at + length))
        expected.append((k or -1, " ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone)))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    assert sorted((r["doc_id"] or -1, r["kept_text"], r["n_words"], r["n_removed"]) for r in found) == sorted(expected)
    assert any(e[3] for e in expected)


def test_embedding_groups_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [(centres[k % 12] + draw.normal(size=8) * 0.2).tolist() for k in range(150)]
    rows = [(k, v) for k, v in enumerate(vectors)] + [(200, vectors[0]), (201, [2 * x for x in vectors[1]]), (202, [0.0] * 8), (203, None),
                                                     (204, []), (205, [float("nan")] * 8), (206, [1.0, None]), (207, [1.0, 0.0]), (208, [float("inf")] * 8)]
    found = {r["vec_id"]: r for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    valid = [(k, np.array(v)) for k, v in rows if k < 202]
    unit = np.array([v / np.linalg.norm(v) for _, v in valid])
    linked = unit @ unit.T >= 0.95
    expected = smallest_reachable([k for k, _ in valid], linked)
    assert {k: found[k]["component_id"] for k in expected} == expected
    assert [found[k]["n_links"] for k, _ in valid] == (linked.sum(axis=1) - 1).tolist()
    assert all((found[k]["n_links"], found[k]["component_id"], found[k]["kept"]) == (0, k, True) for k in range(202, 209))


def test_vectors_under_one_key_stay_apart(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.001]), (3, None), (3, [0.0, 2.0]), (None, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = sorted((r["vec_id"] or -1, r["n_links"], r["component_id"] or -1) for r in embedding_groups(rows).collect())
    assert found == [(-1, 0, -1), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3), (3, 1, 1)]


def test_many_cells_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VALUES", 1)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(300, 6))
    vectors = centres[draw.integers(0, 300, 3_000)] + draw.normal(size=(3_000, 6)) * 0.15
    found = {r["vec_id"]: r for r in embedding_groups(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[k]["n_links"] for k in range(3_000)] == (linked.sum(axis=1) - 1).tolist()
    labels, before = np.arange(3_000), None
    while before is None or (labels != before).any():
        before, labels = labels, np.where(linked, labels, 3_000).min(axis=1)
    assert [found[k]["component_id"] for k in range(3_000)] == labels.tolist()


def test_many_leaves_find_the_same_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(simhash_module, "LEAF_SIZE", 16)
    draw = random.Random(2)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(draw.choices(words, k=draw.randint(3, 40))) for _ in range(900)]
    texts += [f"{draw.choice(texts)} {draw.choice(words)}" for _ in range(900)]
    found = {r["doc_id"]: r for r in simhash_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=3, bits=6).collect()}
    values = np.array([np.int64(found[k]["fingerprint"]).astype(np.uint64) for k in range(len(texts))])
    linked = np.bitwise_count(values[:, None] ^ values) <= 6
    labels, before = np.arange(len(texts)), None
    while before is None or (labels != before).any():
        before, labels = labels, np.where(linked, labels, len(texts)).min(axis=1)
    assert [found[k]["component_id"] for k in range(len(texts))] == labels.tolist() and len(set(labels.tolist())) < len(texts) - 100
