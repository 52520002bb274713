"""Removal of long passages that an earlier document already has.

A window is a fixed number of consecutive words. Two passes find the windows that
several documents share. The first builds a count-min sketch of the whole corpus:
every batch of documents counts into a small sketch, the sketches are added up, and
the sums never fall below the true counts. The second pass groups exactly, by a
96-bit hash, only the windows that the sketch takes for repeated.

The sketch doesn't count the windows themselves but their anchors. A window's anchor
is the smallest hash among its inner runs of half its length. Equal windows have equal
anchors, so no repeated window is lost, while neighbouring windows mostly share one,
which leaves about one anchor for every 13 windows of 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus
from lakeward.llm.words import hashed_words, in_parts, run_hashes, sliding_minimum

# Two rows of cells; a row has 2^16 to 2^29 cells, of which one bit each (repeated or not) reaches the second pass.
ROWS = 2
FEWEST_BITS, MOST_BITS = 16, 29
SLICE_BITS = 20
# A task passes its counts on whenever it has met this many anchors.
ANCHORS_AT_ONCE = 1 << 20


def windows(texts: list[bytes | None], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, words of each text, start positions of all windows and the texts they lie in."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - length + 1, 0))
    first = np.cumsum(np.maximum(counts - length + 1, 0)) - np.maximum(counts - length + 1, 0)
    starts = np.arange(len(text)) - first[text] + (ends - counts)[text] if len(text) else text
    return words, counts, starts, text


def anchors(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The anchor of each window."""
    inner = (length + 1) // 2
    return sliding_minimum(run_hashes(words, inner), length - inner + 1)[starts] if len(starts) else np.zeros(0, np.uint64)


def cells(anchor: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each anchor in every row of the sketch."""
    return [((anchor * np.uint64(odd)) >> np.uint64(64 - bits)).astype(np.int64)
            for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)[:ROWS]]


def repeated_cells(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """Packed bits of the merged sketch: whether a cell counts two documents or more."""
    slices = 1 << max(0, bits - SLICE_BITS)

    def counted(met: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        for row, cell in enumerate(cells(np.concatenate(met), bits)):
            cell.sort()
            firsts = np.flatnonzero(np.diff(cell, prepend=-1))
            count = np.minimum(np.diff(np.append(firsts, len(cell))), 2).astype(np.uint8)
            cell = cell[firsts]
            bounds = np.searchsorted(cell >> SLICE_BITS, np.arange(slices + 1))
            full = np.flatnonzero(np.diff(bounds))
            inside = (cell & ((1 << SLICE_BITS) - 1)).astype(np.uint32)
            yield pd.DataFrame({"slice": row * slices + full,
                                "cells": [inside[bounds[s]:bounds[s + 1]].tobytes() for s in full],
                                "counts": [count[bounds[s]:bounds[s + 1]].tobytes() for s in full]})

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met, size = [], 0
        for frame in in_parts(frames):
            words, _, starts, text = windows(list(frame["text"]), length)
            anchor = anchors(words, starts, length)
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
            met.append(pd.DataFrame({"anchor": anchor[new], "text": text[new]}).drop_duplicates()["anchor"].to_numpy())
            size += len(met[-1])
            if size >= ANCHORS_AT_ONCE:
                yield from counted(met)
                met, size = [], 0
        if size:
            yield from counted(met)

    def merge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, total = None, np.zeros(1 << SLICE_BITS, np.uint8)
        for part in parts:
            for slice_, cell, count in zip(part["slice"], part["cells"], part["counts"]):
                if slice_ != at:
                    if at is not None:
                        yield pd.DataFrame({"slice": [at], "bits": [np.packbits(total > 1).tobytes()]})
                    at, total = slice_, np.zeros(1 << SLICE_BITS, np.uint8)
                where = np.frombuffer(cell, np.uint32)
                total[where] = np.minimum(total[where] + np.frombuffer(count, np.uint8), 2)
        if at is not None:
            yield pd.DataFrame({"slice": [at], "bits": [np.packbits(total > 1).tobytes()]})

    sketches = docs.mapInPandas(sketch, "slice long, cells binary, counts binary")
    merged = (sketches.repartition("slice").sortWithinPartitions("slice")
                      .mapInPandas(merge, "slice long, bits binary"))
    result = np.zeros((ROWS * slices, (1 << SLICE_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        result[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return result.reshape(ROWS, -1)


def sketch_bits(docs: DataFrame) -> int:
    """Cells a row, as a power of two: about eight for every anchor of the corpus."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BITS, max(FEWEST_BITS, int(size / 6 / 13 * 8).bit_length()))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, starts): hashes of the document's windows that also start in a smaller doc_id."""
    bits = sketch_bits(docs)
    marks = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, length, bits))

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames):
            words, _, starts, text = windows(list(frame["text"]), length)
            anchor = anchors(words, starts, length)
            hit = np.ones(len(anchor), bool)
            for row, cell in zip(marks.value, cells(anchor, bits)):
                hit &= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
            at = starts[hit]
            if len(at):
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].to_numpy()[text[hit]], "a": run_hashes(words, length)[at].view(np.int64),
                    "b": (run_hashes(words, length, 1)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)}).drop_duplicates()

    # Both uses below find the candidates anew: that takes less time than the space to keep them is worth.
    found = docs.mapInPandas(candidates, "doc_id long, a long, b int")
    first = found.groupBy("a", "b").agg(F.min("doc_id").alias("first"))
    later = found.join(first, ["a", "b"]).where("doc_id > first")
    return later.groupBy("doc_id").agg(F.collect_list("a").alias("starts"))


def without_repeats(text: bytes | None, starts: np.ndarray | None, length: int) -> tuple[str, int, int]:
    """The words left, joined by one space, the number of words and the number removed."""
    words = (text or b"").split()
    if starts is None or not len(starts):
        return b" ".join(words).decode(), len(words), 0
    hashes, _ = hashed_words([text])
    hit = np.isin(run_hashes(hashes, length).view(np.int64), starts)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(hit)] += hit
    edges[length:] -= hit[:len(words) + 1 - length]
    keep = np.cumsum(edges[:-1]) == 0
    return b" ".join(w for w, k in zip(words, keep) if k).decode(), len(words), int((~keep).sum())


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """The documents with kept_text, n_words and n_removed.

    Every word goes that is covered by a window of ``length`` words whose sequence also
    starts in a document with a smaller ``key``, an integer column. Windows are judged on the input, so
    the first document with a passage keeps it, and a passage repeated only inside one
    document stays. kept_text joins the remaining words by one space; the text column
    is left as it was. Null and empty texts have no words. A document without a key loses
    nothing and takes nothing from others; rows that share a key count as one document.
    The columns that are added replace input columns of the same names.
    """
    bodies = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    marks = repeated_windows(bodies, length).select(F.col("doc_id").alias("__id"), F.col("starts").alias("__starts"))

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(t, s, length) for t, s in zip(texts, starts)],
                            columns=["kept_text", "n_words", "n_removed"])

    joined = docs.join(marks, docs[key] == marks["__id"], "left")
    return (joined.withColumn("__cut", cut(F.col(text).cast("binary"), F.col("__starts")))
                  .withColumns({name: F.col(f"__cut.{name}") for name in ("kept_text", "n_words", "n_removed")})
                  .drop("__cut", "__id", "__starts"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 50 words from earlier documents are removed."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
