"""Document fingerprints that don't depend on paragraph order and can be updated in place.

A fingerprint has three parts: the number of pieces, a sum of paragraph hashes, and lanes
that sum piece hashes. Equal multisets of paragraphs have equal sums whatever their order.
A paragraph is inserted by adding its hashes and deleted by subtracting them, without the rest of the text.

Pieces are short stretches of a paragraph. Where they are cut depends on the bytes nearby only, so
an edit changes the pieces around it and leaves the others. The lanes come in levels. Half of
all pieces go to the first level, half of the rest to the next, and so on, each into one
lane. Lanes in which two fingerprints agree therefore tell how many pieces differ, which gives a graded likeness.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.words import BYTE_POWERS, BYTE_VALUE, mixed, sliding_minimum

# With so many levels, the last one tells apart texts of more than 2^31 bytes, the most that a row can hold.
LEVELS, LANES = 24, 16
WIDTH = LEVELS * LANES
# The chance that a piece goes to a given lane of each level.
SHARES = 0.5 ** np.minimum(np.arange(1, LEVELS + 1), LEVELS - 1) / LANES
# A piece starts where the hash of the next bytes is the smallest within this many bytes on both sides.
REACH = 8
# Where bytes repeat and no hash is the smallest, pieces end after this many bytes.
LONGEST_PIECE = 64
BYTES_AT_ONCE = 1 << 18
# A batch is taken in slices of so many rows, as only their texts and sums have to be in memory beside it.
ROWS_AT_ONCE = 256


def paragraphs(text: str | None) -> list[str]:
    """The lines of a text that hold more than white space."""
    return [line for line in (text or "").split("\n") if line and not line.isspace()]


def piece_hashes(lines: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all pieces of some paragraphs, and the paragraph of each."""
    gap = b"\n" * REACH  # keeps the cuts of a paragraph independent of its neighbours
    data = np.frombuffer(gap + gap.join(lines) + gap, np.uint8)
    sizes = np.array([len(line) for line in lines])
    firsts = REACH + np.cumsum(sizes + REACH) - sizes - REACH
    windows = np.lib.stride_tricks.sliding_window_view(data, 4).copy().view(np.uint32)[:, 0] * np.uint32(0x9E3779B1)
    windows ^= windows >> np.uint32(15)
    windows *= np.uint32(0x85EBCA77)
    windows[data[:len(windows)] == 10] = 2 ** 32 - 1
    windows = np.concatenate((windows, np.full(REACH, 2 ** 32 - 1, np.uint32)))
    lowest = sliding_minimum(windows, REACH)
    at = np.arange(REACH, len(data) - REACH)
    cuts = at[(windows[at] < lowest[at - REACH]) & (windows[at] < lowest[at + 1])]
    starts = np.union1d(cuts, firsts)
    owner = np.searchsorted(firsts, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), (firsts + sizes)[owner])
    parts = -(-(ends - starts) // LONGEST_PIECE)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends, owner = np.repeat(starts, parts) + part * LONGEST_PIECE, np.repeat(ends, parts), np.repeat(owner, parts)
    ends = np.minimum(ends, starts + LONGEST_PIECE)
    power, inverse = BYTE_POWERS.up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * power[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), owner


def in_groups(parts: Sequence[Sequence[str]]) -> Iterator[tuple[list[bytes], list[int]]]:
    """The paragraphs of all texts in groups of some size, with the number of each one's text."""
    lines, owners, size = [], [], 0
    for number, part in enumerate(parts):
        for line in part:
            lines.append(line.encode())
            owners.append(number)
            size += len(lines[-1])
            if size >= BYTES_AT_ONCE:
                yield lines, owners
                lines, owners, size = [], [], 0
    if lines:
        yield lines, owners


def summed(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of pieces, the sum of paragraph hashes and the lanes of each text."""
    counts, wholes, lanes = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64), np.zeros(len(texts) * WIDTH, np.uint16)
    for lines, owners in in_groups([paragraphs(t) for t in texts]):
        owners = np.array(owners)
        np.add.at(wholes, owners, np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64))
        hashes, line = piece_hashes(lines)
        owner = owners[line]
        level = np.minimum(np.bitwise_count(~hashes & (hashes - np.uint64(1))), LEVELS - 1).astype(np.int64)
        lane = (hashes >> np.uint64(60)).astype(np.int64)
        np.add.at(lanes, owner * WIDTH + level * LANES + lane, (hashes >> np.uint64(40)).astype(np.uint16))
        counts += np.bincount(owner, minlength=len(texts))
    return counts, wholes, lanes.reshape(len(texts), WIDTH)


def written(counts: np.ndarray, wholes: np.ndarray, lanes: np.ndarray) -> list[str]:
    """Fingerprints as text: 8 digits for the number of pieces, 16 for the paragraphs, 4 for each lane."""
    return [f"{int(n) % 2 ** 32:08x}{int(w):016x}{row.tobytes().hex()}" for n, w, row in zip(counts, wholes, lanes.astype(">u2"))]


def read(fingerprints: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(len(fingerprints), 12 + 2 * WIDTH)
    return (data[:, :4].copy().view(">u4")[:, 0].astype(np.int64), data[:, 4:12].copy().view(">u8")[:, 0].astype(np.uint64),
            data[:, 12:].copy().view(">u2").astype(np.uint16))


def fingerprint_texts(texts: Sequence[str | None]) -> list[str]:
    return written(*summed(texts))


def update_fingerprint(fingerprint: str, inserted: str = "", deleted: str = "") -> str:
    """The fingerprint after the paragraphs of one text are inserted and those of another deleted."""
    return written(*[old + new[:1] - new[1:] for old, new in zip(read([fingerprint]), summed([inserted, deleted]))])[0]


def likeness(one: Sequence[str], other: Sequence[str], most: int | None = None) -> np.ndarray:
    """The estimated share of pieces that pairs of texts have in common: 1 for equal fingerprints.

    If d pieces differ, a lane that takes a share s of all pieces agrees with chance (1 - s)^d. The
    most likely d is taken, between the difference and the sum of the piece counts. The values tried
    for d reach up to ``most``, which is the largest sum of these pairs unless given.
    """
    if not len(one):
        return np.zeros(0)
    (n, v, a), (m, w, b) = read(one), read(other)
    same = (n == m) & (v == w) & (a == b).all(axis=1)
    agree = (a == b).reshape(-1, LEVELS, LANES).sum(axis=2)
    most = int((n + m).max()) if most is None else most
    sizes = np.unique(np.concatenate((np.arange(min(most, 64) + 1), np.geomspace(64, max(64, most), 200).astype(np.int64))))
    chance = np.clip((1 - SHARES)[:, None] ** sizes, 1e-300, 1 - 2.0 ** -40)
    fit = agree @ np.log(chance) + (LANES - agree) @ np.log1p(-chance)
    differing = np.clip(sizes[fit.argmax(axis=1)], np.maximum(np.abs(n - m), ~same), np.maximum(n + m, 1))
    return np.where(same, 1.0, np.clip(1 - differing / np.maximum(n + m, 1), 0, 1))


def compare_batch(names: Sequence[str], *texts: pa.Array) -> pa.Array:
    """Rows of the fields of ``compare_fingerprints``, for its text and the others."""
    slices = [slice(start, start + ROWS_AT_ONCE) for start in range(0, len(texts[0]), ROWS_AT_ONCE)]
    own, *rest = [pa.chunked_array([pa.array(fingerprint_texts(t[part].to_pylist()), pa.string()) for part in slices], pa.string()).combine_chunks()
                  for t in texts]
    columns = [own]
    for other in rest:
        most = max((int(a.as_py()[:8], 16) + int(b.as_py()[:8], 16) for a, b in zip(own, other)), default=0)
        near = [likeness(own[part].to_pylist(), other[part].to_pylist(), most) for part in slices]
        columns += [other, pa.array(np.concatenate([np.zeros(0), *near]))]
    return pa.StructArray.from_arrays(columns, names)


def compare_fingerprints(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Add the fingerprint of ``text`` and, for each other text column, its fingerprint and their likeness.

    The columns are fingerprint, and <other>_fingerprint and near_<other> for each name in
    ``others``; they replace input columns of the same names. Null, empty and blank texts
    have no paragraphs and equal fingerprints. Repeated rows get equal results.
    """
    names = ["fingerprint", *[name for other in others for name in (f"{other}_fingerprint", f"near_{other}")]]
    types = ", ".join(f"`{name}` {'double' if name.startswith('near_') else 'string'}" for name in names)

    @F.arrow_udf(types)
    def compared(*texts: pa.Array) -> pa.Array:
        return compare_batch(names, *texts)

    return (rows.withColumn("__compared", compared(text, *others))
                .withColumns({name: F.col(f"__compared.`{name}`") for name in names}).drop("__compared"))
