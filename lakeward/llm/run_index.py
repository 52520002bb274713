"""A run-length compressed Burrows-Wheeler index of one block of text, and the repeats that it shows.

Suffixes in sorted order have their longest matches next to them. The characters in front of
them, in that order, form the Burrows-Wheeler transform, which falls into few runs where text
repeats. Only at the ends of runs are suffix positions sampled and compared. Inside a run
two neighbours are preceded by the same character, so their match is one shorter than that
of the positions before them, and one pass over the text yields all matching lengths.
"""

from __future__ import annotations

import numpy as np

# Never part of UTF-8, so no match that counts reaches over the end of a piece.
END = 0xFF
# A sort key holds the ranks of several stretches and the position, which limits a block.
MOST_BYTES = (1 << 21) - 1


def suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Positions of all suffixes in sorted order, and ranks by their first 1, ... characters.

    Each round sorts by several ranks in a row, so the length that is told apart
    doubles or triples until all suffixes differ.
    """
    size = len(text)
    bits = np.uint64(max(1, size.bit_length()))
    together = 64 // int(bits) - 1
    spots = np.arange(size, dtype=np.uint64)
    # The first key packs whole characters above the position.
    length = min(7, (64 - int(bits)) // 8)
    key = np.zeros(size, np.uint64)
    padded = np.concatenate((text, np.zeros(length, np.uint8)))
    for k in range(length):
        key = (key << np.uint64(8)) | padded[k:k + size]
    levels = []
    while True:
        key = np.sort((key << bits) | spots)
        order = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        key >>= bits
        new = np.ones(size, bool)
        new[1:] = key[1:] != key[:-1]
        rank = np.zeros(size + together * length, np.uint64)  # past the end: 0, before all others
        rank[order] = np.cumsum(new)
        levels.append((length, rank))
        if new.all():
            return order, levels
        key = rank[:size].copy()
        for k in range(1, together):
            key = (key << bits) | rank[k * length:k * length + size]
        length *= together


def matched(levels: list[tuple[int, np.ndarray]], text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many characters the suffixes at ``left`` and ``right`` have in common."""
    size, total = len(text), np.zeros(len(left), np.int64)
    for length, rank in reversed(levels):
        going = np.arange(len(left))
        while len(going):
            a, b = left[going] + total[going], right[going] + total[going]
            going = going[(np.maximum(a, b) + length <= size) & (rank[np.minimum(a, size)] == rank[np.minimum(b, size)])]
            total[going] += length
    going = np.arange(len(left))
    while len(going):
        a, b = left[going] + total[going], right[going] + total[going]
        inside = np.maximum(a, b) < size
        going = going[inside][text[a[inside]] == text[b[inside]]]
        total[going] += 1
    return total


def matching_lengths(text: np.ndarray) -> np.ndarray:
    """For every position, the longest stretch from there that also starts at another position."""
    size = len(text)
    if size < 2:
        return np.zeros(size, np.int64)
    order, levels = suffix_order(text)
    before = text[order - 1]
    start_of_run = before[1:] != before[:-1]
    start_of_run |= (order[1:] == 0) | (order[:-1] == 0)
    heads = np.flatnonzero(start_of_run) + 1
    above, below = order[heads - 1], order[heads]
    common = matched(levels, text, above, below)
    reach = np.zeros(size, np.int64)
    np.maximum.at(reach, above, above + common)
    np.maximum.at(reach, below, below + common)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(size), 0)


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its stretches of ``length`` bytes start a second time in any piece."""
    text = np.frombuffer(b"".join(piece + bytes([END]) for piece in pieces), np.uint8)
    long = matching_lengths(text) >= length
    result, at = [], 0
    for piece in pieces:
        result.append(long[at:at + max(0, len(piece) - length + 1)])
        at += len(piece) + 1
    return result
