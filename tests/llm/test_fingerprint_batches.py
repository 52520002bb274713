"""Batches of texts are fingerprinted in slices, so memory doesn't follow the size of a batch."""

from __future__ import annotations

import pyarrow as pa

from lakeward.llm import fingerprints


def test_batches_are_taken_in_slices(monkeypatch):
    texts = [None if k % 50 == 0 else f"line {k % 300}\n" + " ".join(f"and {k * n % 997} more words" for n in range(k % 90)) for k in range(1_000)]
    others = texts[1:] + texts[:1]
    own, other = fingerprints.fingerprint_texts(texts), fingerprints.fingerprint_texts(others)
    expected = list(zip(own, other, fingerprints.likeness(own, other).tolist()))
    sizes, whole = [], fingerprints.fingerprint_texts
    monkeypatch.setattr(fingerprints, "fingerprint_texts", lambda part: sizes.append(len(part)) or whole(part))
    names = ["fingerprint", "next_fingerprint", "near_next"]
    found = fingerprints.compare_batch(names, pa.array(texts), pa.array(others)).to_pylist()
    assert [tuple(row[name] for name in names) for row in found] == expected
    assert max(sizes) <= fingerprints.ROWS_AT_ONCE and sum(sizes) == 2 * len(texts)
