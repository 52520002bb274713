"""Removal of every long byte string that occurs more than once in the corpus.

A window is a fixed number of bytes, 200 by default. Its anchor is the smallest hash among the
short strings inside it, so equal windows have equal anchors, wherever they stand. Neighbouring
windows mostly share their anchor and form a cut: one stretch of text for about 85 windows.
Cuts whose anchor occurs once hold no repeated window. The others meet by anchor in
blocks of bounded size, where a run-length compressed index finds the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.run_index import repeated_starts
from lakeward.llm.storage import read_corpus, stored
from lakeward.llm.words import BYTE_POWERS, BYTE_VALUE, in_parts, mixed, sliding_minimum

# Bytes inside a window from which its anchor is chosen.
INNER = 32
# Texts are hashed in pieces and groups below 2^20 bytes, so that a place fits the low bits of a hash.
PLACE_BITS = 20
PIECE, GROUP = 1 << 19, 1 << 18
LONGEST_CUT = 1_024
# Bytes of cuts in one index, in one task, and under one anchor; windows of fuller anchors are counted one by one.
INDEX_BYTES, TASK_BYTES, ANCHOR_BYTES = 1 << 16, 1 << 22, 1 << 20
# The map of repeated anchors has about 16 cells for each of them, up to 2^28 cells (32 MB).
FEWEST_BITS, MOST_BITS = 16, 28
MAP_CELLS = 1 << 15  # in one value of Spark's bitmap functions


def grouped_pieces(texts: Sequence[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Groups of (text, offset, bytes); a long text comes in pieces that share length - 1 bytes."""
    group, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - length + 1), PIECE):
            group.append((number, offset, text[offset:offset + PIECE + length - 1]))
            size += len(group[-1][2])
            if size >= GROUP:
                yield group
                group, size = [], 0
    if group:
        yield group


def cuts(texts: Sequence[bytes], length: int) -> pd.DataFrame:
    """text, start, size, anchor, content (a hash) and places (where the anchor stands) of all cuts."""
    found = []
    for group in grouped_pieces(texts, length):
        sizes = np.array([len(piece) for *_, piece in group])
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(piece for *_, piece in group), np.uint8)
        power, inverse = BYTE_POWERS.up_to(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUE[data] * power[:-1], out=sums[1:])
        hashes = mixed((sums[INNER:] - sums[:-INNER]) * inverse[:len(data) - INNER + 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        smallest = sliding_minimum((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), length - INNER + 1)
        # Windows over the end of a piece lie between its last start and the next piece.
        edges = np.unique(np.concatenate((np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, ends - sizes, ends - length + 1)))
        edges = edges[edges < len(smallest)]
        piece = np.searchsorted(ends, edges, side="right")
        inside = edges <= ends[piece] - length
        starts, stops, piece = edges[inside], np.append(edges[1:], len(smallest))[inside], piece[inside]
        anchor = hashes[(smallest[starts] & low).astype(np.int64)]
        # Neighbours with equal anchors at different places belong together, up to a size.
        joined = np.zeros(len(starts), bool)
        joined[1:] = (anchor[1:] == anchor[:-1]) & (piece[1:] == piece[:-1])
        first = np.maximum.accumulate(np.where(joined, 0, np.arange(len(starts))))
        part = (starts - starts[first]) // LONGEST_CUT
        joined[1:] &= part[1:] == part[:-1]
        heads = np.flatnonzero(~joined)
        starts, stops = starts[heads], stops[np.append(heads[1:], len(stops)) - 1]
        names, offsets = np.array([number for number, *_ in group]), np.array([offset for _, offset, _ in group])
        at = piece[heads]
        found.append(pd.DataFrame({
            "text": names[at], "start": starts - (ends - sizes)[at] + offsets[at], "size": stops - starts + length - 1,
            "anchor": anchor[heads].view(np.int64),
            "content": mixed((sums[stops + length - 1] - sums[starts]) * inverse[starts]).view(np.int64),
            "places": np.diff(np.append(heads, len(joined)))}))
    return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("text", "start", "size", "anchor", "content", "places")})


def repeated_anchors(bodies: DataFrame, length: int) -> DataFrame:
    """Anchors that stand at two places or more."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames):
            yield cuts(list(frame["text"]), length).groupby("anchor", as_index=False, sort=False)["places"].sum()

    anchors = bodies.select("text").mapInPandas(counted, "anchor long, places long")
    return stored(anchors.groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1").select("anchor"))


def anchor_map(anchors: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for every cell, set if a repeated anchor falls into it, and the bits of a cell number.

    It only spares work: beyond some 10^8 repeated anchors it lets more cuts through, which
    the exact join with the anchors then drops.
    """
    bits = min(MOST_BITS, max(FEWEST_BITS, (16 * anchors.count()).bit_length()))
    cell = F.shiftrightunsigned("anchor", 64 - bits) + 1  # Spark's bitmaps number cells from 1
    parts = (anchors.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("part"))
                    .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("cells")))
    result = np.zeros(((1 << bits) // MAP_CELLS, MAP_CELLS // 8), np.uint8)
    for row in parts.toLocalIterator():
        result[row["part"] - 1] = np.frombuffer(row["cells"], np.uint8)
    return result.reshape(-1), bits


def shared_cuts(bodies: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """The cuts (id, body, start, size, anchor, content) whose anchors are repeated."""
    cells, bits = anchor_map(anchors)
    marks = bodies.sparkSession.sparkContext.broadcast(cells)

    def marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in in_parts(frames):
            found = cuts(list(frame["text"]), length)
            cell = (found["anchor"].to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
            found = found[(marks.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)]
            text = found["text"].to_numpy()
            yield found.assign(id=frame["id"].to_numpy()[text], body=frame["body"].to_numpy()[text])[["id", "body", "start", "size", "anchor", "content"]]

    return stored(bodies.mapInPandas(marked, "id long, body int, start long, size int, anchor long, content long"))


def with_texts(bodies: DataFrame, places: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` and the text of every place (id, body, start, size); rows that repeat a body give it once."""
    wanted = places.groupBy("id", "body").agg(F.collect_list(F.struct(*dict.fromkeys(["start", "size", *columns]))).alias("places"))
    once = bodies.groupBy("id", "body").agg(F.first("text").alias("text"))
    piece = lambda p: F.struct(*[p[c].alias(c) for c in columns], F.substring(F.col("text"), p["start"].cast("int") + 1, p["size"]).alias("text"))
    return once.join(wanted, ["id", "body"]).select("id", "body", F.explode(F.transform("places", piece)).alias("p")).select("id", "body", "p.*")


def indexed(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Stretches of repeated window starts (anchor, content, first, last) in one task's cuts."""
    frame = frame.sort_values(["anchor", "content"])
    anchor, copies = frame["anchor"].to_numpy(), frame["copies"].to_numpy()
    # A cut that occurs more than once stands in the index twice, which is all that matching needs. The second
    # ones come in reverse order: matches then end with their cut, so few rounds of sorting tell all suffixes apart.
    size = (frame["text"].map(len).to_numpy() + 1) * copies
    heads = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    loads = np.add.reduceat(size, heads)
    rows, begin, load = [], 0, 0
    bounds = []
    for head, own in zip(heads, loads):
        if load and load + own > INDEX_BYTES:
            bounds.append((begin, head))
            begin, load = head, 0
        load += own
    bounds.append((begin, len(frame)))
    for begin, end in bounds:
        part = frame.iloc[begin:end]
        texts = list(part["text"])
        again = [t for t, n in zip(texts, part["copies"]) if n > 1]
        for a, c, hit in zip(part["anchor"], part["content"], repeated_starts(texts + again[::-1], length)):
            edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
            rows += [(a, c, first, last) for first, last in zip(edges[0::2], edges[1::2] - 1)]
    return pd.DataFrame(rows, columns=["anchor", "content", "first", "last"])


def repeated_spans(bodies: DataFrame, length: int) -> DataFrame:
    """(id, body, spans): the byte ranges [begin, end) of a text that repeated windows cover."""
    anchors = repeated_anchors(bodies, length)
    shared = shared_cuts(bodies, anchors, length)
    kinds = stored(shared.groupBy("anchor", "content").agg(
        *[F.first(c).alias(c) for c in ("id", "body", "start", "size")], F.least(F.count("*"), F.lit(2)).cast("int").alias("copies"))
        .join(anchors, "anchor", "left_semi"))
    crowded = stored(kinds.groupBy("anchor").agg(F.sum(F.col("size") * F.col("copies")).alias("load")).where(F.col("load") > ANCHOR_BYTES).select("anchor"))
    kept = kinds.join(crowded, "anchor", "left_anti")
    tasks = (kept.agg(F.sum(F.col("size") * F.col("copies"))).first()[0] or 0) // TASK_BYTES + 1
    found = stored(with_texts(bodies, kept, ["anchor", "content", "copies"])
                   .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
                   .applyInPandas(lambda frame: indexed(frame, length), "anchor long, content long, first int, last int"))
    begin, end = (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end")
    spans = shared.join(found, ["anchor", "content"]).select("id", "body", begin, end)
    if not crowded.isEmpty():
        spans = spans.unionByName(repeated_windows(bodies, shared.join(crowded, "anchor", "left_semi"), length))
    return stored(spans.groupBy("id", "body").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))


def repeated_windows(bodies: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """(id, body, begin, end) of the repeated windows in cuts of crowded anchors, by the hashes of whole windows.

    So many different texts share such an anchor that no single index should hold them.
    """
    begins = F.sequence(F.lit(0), F.octet_length("text") - length)
    window = lambda at: F.substring(F.col("text"), at + 1, length)
    hashed = lambda at: F.struct((F.col("start") + at).alias("begin"), F.xxhash64(window(at)).alias("a"), F.hash(window(at)).alias("b"))
    windows = stored(with_texts(bodies, places, ["start"]).select("id", "body", F.explode(F.transform(begins, hashed)).alias("w")).select("id", "body", "w.*"))
    again = stored(windows.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b"))
    return windows.join(again, ["a", "b"]).select("id", "body", "begin", (F.col("begin") + length).alias("end"))


def without_spans(text: bytes, spans: Sequence) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number removed and the number of stretches removed."""
    kept, at, stretches = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if begin > at or not stretches:
            kept.append(text[at:begin])
            stretches += 1
        at = max(at, end)
    kept.append(text[at:])
    rest = b"".join(kept)
    return rest, len(text) - len(rest), stretches


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """The documents with kept_bytes, n_bytes, n_removed and n_spans.

    Every byte of the UTF-8 text goes that is covered by ``length`` bytes which also start
    anywhere else, in another document or the same one; the two may overlap. All copies go,
    the first one too, as strings are judged on the input. A character may be cut
    in two, so kept_bytes is binary. n_spans counts the stretches removed. Null and empty texts have no
    bytes. Rows that repeat or lack the integer ``key`` are documents like any other. The
    columns that are added replace input columns of the same names.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    names = {"__id": F.coalesce(F.col(key).cast("long"), F.xxhash64(text)), "__body": F.hash(text)}
    bodies = docs.select(names["__id"].alias("id"), names["__body"].alias("body"), body.alias("text")).where(F.octet_length("text") >= length)
    spans = repeated_spans(bodies, length).select(F.col("id").alias("__id"), F.col("body").alias("__body"), F.col("spans").alias("__spans"))

    @F.pandas_udf("kept_bytes binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0, 0) if t is None else without_spans(t, m) for t, m in zip(texts, marks)],
                            columns=["kept_bytes", "n_removed", "n_spans"])

    joined = docs.withColumns(names).join(spans, ["__id", "__body"], "left")
    return (joined.withColumn("__cut", cut(F.when(F.col("__spans").isNotNull(), body), F.col("__spans")))
                  .withColumns({"kept_bytes": F.coalesce("__cut.kept_bytes", body), "n_bytes": F.octet_length(body).cast("long"),
                                "n_removed": F.col("__cut.n_removed"), "n_spans": F.col("__cut.n_spans")})
                  .drop("__cut", "__id", "__body", "__spans"))


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that occur twice are removed."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
