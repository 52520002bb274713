"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A document's fingerprint has one bit for each of 64 majority votes among the hashes
of its word shingles, so texts that share most shingles differ in few bits. All
pairs within a given number of bits are found exactly: a vantage-point tree halves
the fingerprints again and again by their Hamming distance to a chosen fingerprint.
By the triangle inequality, a pair that a split separates has its nearer member
within that many bits of the boundary, so only those members are copied to the far side,
and every leaf can then be searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.components import connected_components
from lakeward.llm.storage import read_corpus, stored

SEED = 42
# The tree is planned from this many fingerprints at most; all others only pass through it.
PLANNING_SAMPLE = 32_768
# Leaves aim at this many fingerprints, and a search task holds twice as many before it is split.
LEAF_SIZE = 2_048


def simhash(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a text's lower-cased word shingles; 0 without words.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start:start + 65_536].astype(">u8").view(np.uint8)
        votes += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row."""
    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(key).alias("doc_id"), votes(F.col(text).cast("binary")).alias("fingerprint"))


@dataclass
class Split:
    """One vantage point: fingerprints within ``radius`` bits go to ``near``, the others to ``far``."""

    point: np.uint64
    radius: int
    near: Split | int
    far: Split | int


def plan_tree(sample: np.ndarray, leaf_size: int) -> tuple[Split | int, int]:
    """A vantage-point tree over the sample, and its number of leaves."""
    leaves = 0

    def grow(members: np.ndarray) -> Split | int:
        nonlocal leaves
        if len(members) > leaf_size:
            # Of a few candidates, the best vantage point spreads the distances most.
            spread = [np.bitwise_count(members ^ p) for p in members[:: max(1, len(members) // 8)][:8]]
            distance = max(spread, key=np.var)
            point = members[int(np.argmin(distance))]
            radius = int(np.median(distance))
            if radius == distance.max():
                radius -= 1
            near = distance <= radius
            if near.any():
                return Split(point, radius, grow(members[near]), grow(members[~near]))
        leaves += 1
        return leaves - 1

    return grow(sample), leaves


def route(tree: Split | int, prints: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions in ``prints``) for every leaf in which a fingerprint is searched."""
    stack = [(tree, np.arange(len(prints)))]
    while stack:
        node, at = stack.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            yield node, at
            continue
        distance = np.bitwise_count(prints[at] ^ node.point).astype(np.int64)
        stack.append((node.near, at[distance <= node.radius]))
        stack.append((node.far, at[distance > node.radius - bits]))


def local_links(prints: np.ndarray, ids: np.ndarray, bits: int) -> tuple[list[int], list[int]]:
    """Links that connect every group of fingerprints joined by steps of at most ``bits``.

    Each member is linked to the first one found of its group, so that a group of any
    density gives one link less than it has members.
    """
    left, prints, a, b = ids, prints, [], []
    while len(left) > 1:
        heads = min(len(left), 64)
        close = np.bitwise_count(prints[:heads, None] ^ prints[None, :]) <= bits
        linked = np.flatnonzero(close.sum(axis=1) > 1)
        gone = np.zeros(len(left), bool)
        for head in linked:
            if gone[head]:
                continue
            gone[head] = True
            reached = np.flatnonzero(close[head] & ~gone)
            while len(reached):
                gone[reached] = True
                a += [int(left[head])] * len(reached)
                b += left[reached].tolist()
                rest = np.flatnonzero(~gone)
                hit = np.zeros(len(rest), bool)
                for start in range(0, len(reached), 64):
                    hit |= (np.bitwise_count(prints[reached[start:start + 64], None] ^ prints[None, rest]) <= bits).any(axis=0)
                reached = rest[hit]
        gone[:heads] = True
        left, prints = left[~gone], prints[~gone]
    return a, b


def near_links(classes: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in 1 to ``bits`` bits, enough to connect each group.

    ``classes`` has distinct fingerprints, each with an id.
    """
    sample = classes.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(PLANNING_SAMPLE).toPandas()
    total = classes.count()
    share = len(sample) / max(1, total)
    tree, leaves = plan_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), max(16, int(LEAF_SIZE * share)))

    def to_leaves(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for leaf, at in route(tree, prints, bits):
                yield frame.iloc[at].assign(leaf=leaf)

    routed = classes.mapInPandas(to_leaves, "fingerprint long, id long, leaf int")
    # A crowded leaf is cut into slices, and every pair of slices is searched by a task of its own.
    held = {row["leaf"]: row["n"] for row in routed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    slices = [max(1, -(-held.get(leaf, 0) // (4 * LEAF_SIZE))) for leaf in range(leaves)]
    many = F.element_at(F.array(*[F.lit(n) for n in slices]), F.col("leaf") + 1)
    own = F.pmod(F.xxhash64("fingerprint"), many).cast("int")
    dealt = (routed.withColumn("slices", many).withColumn("own", own)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
                   .select("fingerprint", "id", "leaf", F.least("own", "other").alias("first"),
                           F.greatest("own", "other").alias("second")))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = local_links(frame["fingerprint"].to_numpy(np.int64).view(np.uint64), frame["id"].to_numpy(), bits)
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    return dealt.groupBy("leaf", "first", "second").applyInPandas(search, "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked where their fingerprints differ in at most ``bits`` bits, and
    component_id is the smallest id reachable through links, its own included. ``key``
    is an integer column. Null and empty texts have fingerprint 0 and are linked like
    others. A row without an id gets a null component unless its fingerprint occurs
    with an id too, and links nothing. Rows that repeat an id stay apart, each with the
    component of its own text. Very long texts are read whole.
    """
    prints = stored(fingerprints(docs, key, text, shingle))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id IS NOT NULL"))
    components = connected_components(near_links(classes, bits))
    named = (classes.join(components, classes["id"] == components["node"], "left")
                    .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits at most."""
    groups = simhash_groups(read_corpus(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
