"""Hashes of words and of runs of words, computed for many texts at once.

Words are what ASCII white space (0x20, 0x09 to 0x0D) separates in the UTF-8 text.
All hashes are polynomials modulo 2^64 read off running sums, so any word or run
costs the same few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

BYTE_BASE = 0x9E3779B97F4A7C15
RUN_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
BYTE_VALUE = np.random.default_rng(7).integers(1, 2 ** 64, 256, dtype=np.uint64)
# Texts are hashed in groups of about this many bytes, which keeps the arrays in the processor's cache.
GROUP_BYTES = 1 << 18


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, extended as needed."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 2 ** 64))
        self.tables = [np.ones(1, np.uint64)] * 2

    def up_to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(1 << 16, 2 * n)
            for k, base in enumerate(self.bases):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                self.tables[k] = np.multiply.accumulate(table)
        return self.tables[0][:n], self.tables[1][:n]


BYTE_POWERS = Powers(BYTE_BASE)
RUN_POWERS = [Powers(base) for base in RUN_BASES]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of all bits to all others."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xE7037ED1A0B428DB)
    values ^= values >> np.uint64(32)
    return values


def hashed_words(texts: Sequence[bytes | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each word of all texts in order, and each text's number of words."""
    hashes, counts = [], []
    for group in _groups(texts):
        sizes = np.array([len(t) + 1 for t in group])
        data = np.frombuffer(b" ".join(group) + b" ", np.uint8)
        space = SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[0::2], edges[1::2]
        power, inverse = BYTE_POWERS.up_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[LOWER[data] if lower else data] * power[:-1], out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[starts]) * inverse[starts]))
        counts.append(np.diff(np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))))
    if not counts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(counts)


def in_parts(frames: Iterator[pd.DataFrame], column: str = "text", most_bytes: int = 1 << 21) -> Iterator[pd.DataFrame]:
    """The same rows in frames of about ``most_bytes`` of text, so that work arrays stay small."""
    for frame in frames:
        part = np.cumsum([len(t or b"") for t in frame[column]]) // most_bytes
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for start, end in zip(edges, edges[1:]):
            yield frame.iloc[start:end]


def _groups(texts: Sequence[bytes | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append(text or b"")
        size += len(group[-1]) + 1
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def run_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """The hash of ``length`` consecutive word hashes from every position that has as many left."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    power, inverse = RUN_POWERS[which].up_to(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * inverse[:len(words) - length + 1])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive values from every position that has as many left."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])
