"""Ranked full-text search that needs no index of the documents.

The terms of all items form one Aho-Corasick automaton, each with a boundary on both
sides, so that a term never matches inside a longer one. A scan of the texts counts
every term of a document at once. The first scan counts in how many documents each term occurs, the
second one scores: a rare term weighs more, and repeats in a long document count less.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus, stored
from lakeward.llm.words import in_parts

# Terms are runs of ASCII letters and digits and of characters beyond ASCII. All other bytes become blanks.
TERM_BYTE = bytes(b + 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
# Items are searched in groups with at most this many terms, repeats between items included.
GROUP_TERMS = 100_000
SCORED_AT_ONCE = 1 << 20
SCALE, SATURATION, NORM = 1_000_000_000, 1_000, 20


def plain(text: bytes | None) -> bytes:
    """The lower-cased terms with blanks between them."""
    return (text or b"").translate(TERM_BYTE)


class TermCounter:
    """Counts the terms of a group of items in texts. The automaton is built where it is used."""

    def __init__(self, terms: list[bytes]):
        self.terms = terms
        self.automaton = None

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "automaton": None}

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms in a plain text, and how often each occurs."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for number, term in enumerate(self.terms):
                self.automaton.add_word(f" {term.decode('latin-1')} ", number)
            self.automaton.make_automaton()
        found = [number for _, number in self.automaton.iter(f" {text.decode('latin-1')} ")]
        return np.unique(np.array(found, np.int64), return_counts=True)


def item_groups(items: DataFrame) -> Iterator[tuple[list, list[set[bytes]]]]:
    """The items and their terms, in groups that fit the memory of every task."""
    names, terms, size = [], [], 0
    merged = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).cast("binary").alias("text"))
    for row in merged.orderBy("item_id").toLocalIterator():
        own = set(plain(row["text"]).split())
        if names and size + len(own) > GROUP_TERMS:
            yield names, terms
            names, terms, size = [], [], 0
        names.append(row["item_id"])
        terms.append(own)
        size += len(own)
    if names:
        yield names, terms


def term_statistics(docs: DataFrame, counter: TermCounter) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms in all, and the documents that hold each of the counter's terms."""
    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, length = np.zeros(len(counter.terms), np.int64), 0, 0
        for frame in in_parts(frames):
            for text in map(plain, frame["text"]):
                n = len(text.split())
                documents, length = documents + (n > 0), length + n
                holding[counter.count(text)[0]] += 1
        term = np.flatnonzero(holding)
        yield pd.DataFrame({"term": np.append(term, [-2, -1]), "n": np.append(holding[term], [documents, length])})

    sums = dict(docs.select("text").mapInPandas(counted, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    return sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(counter.terms))], np.int64)


def best(frame: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` rows of every item by score, then by document."""
    frame = frame.sort_values(["item", "score", "doc_id"], ascending=[True, False, True])
    return frame[frame.groupby("item").cumcount() < top]


def search_group(docs: DataFrame, names: list, terms: list[set[bytes]], top: int) -> DataFrame:
    """(item, doc_id, score): the best documents of each task for every item of the group, by its number."""
    counter = TermCounter(sorted(set().union(*terms)))
    documents, length, holding = term_statistics(docs, counter)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    place = {term: k for k, term in enumerate(counter.terms)}
    item_of = np.array([i for i, own in enumerate(terms) for _ in own], np.int64)
    term_of = np.array([place[term] for own in terms for term in own], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((counter, weights, item_of[np.argsort(term_of, kind="stable")],
                                                       np.searchsorted(np.sort(term_of), np.arange(len(counter.terms) + 1))))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, weights, items, starts = shared.value
        kept, met, size = pd.DataFrame({"item": [], "doc_id": [], "score": []}).astype("int64"), [], 0
        floor = np.zeros(len(names), np.int64)  # a document at or below it can't be among the best of this task
        for frame in in_parts(frames):
            for key, text in zip(frame["doc_id"], map(plain, frame["text"])):
                found, tf = counter.count(text)
                if not len(found):
                    continue
                norm = 50 + 50 * len(text.split()) * documents // length
                parts = weights[found] * ((SCALE * tf) // (SATURATION * tf + NORM * norm))
                # The items of each term found, with its part of the score.
                runs = starts[found + 1] - starts[found]
                at = np.arange(runs.sum()) + np.repeat(starts[found] - np.cumsum(runs) + runs, runs)
                scores = np.zeros(len(names), np.int64)
                np.add.at(scores, items[at], np.repeat(parts, runs))
                item = np.flatnonzero(scores > floor)
                met.append((item, np.full(len(item), key), scores[item]))
                size += len(item)
                if size >= SCORED_AT_ONCE:
                    kept, met, size = best(pd.concat([kept, joined(met)]), top), [], 0
                    full = kept.groupby("item")["score"].agg(["size", "min"])
                    full = full[full["size"] >= top]
                    floor[full.index] = full["min"] - 1  # an equal score may still win by its document
        yield best(pd.concat([kept, joined(met)]), top)

    return docs.where("doc_id IS NOT NULL").mapInPandas(scored, "item int, doc_id long, score long")


def joined(met: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    columns = [np.concatenate(c) for c in zip(*met)] if met else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("item", "doc_id", "score"), columns)))


def ranked_search(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Only documents with a score
    above 0 are ranked, equal scores by ascending doc_id. Null texts have no terms, and an item
    without terms finds nothing. Rows that share an item_id are one item. Rows that repeat a doc_id are ranked one by
    one; documents without an id are not ranked, but count in the statistics.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    result = None
    for names, terms in item_groups(items):
        order = [F.desc("score"), F.asc("doc_id")]
        found = search_group(texts, names, terms, top)
        # Winners of single tasks meet in a few rounds, so that no task sorts those of the whole corpus.
        some = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
        all_ = Window.partitionBy("item").orderBy(*order)
        ranked = (found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
                       .withColumn("rank", F.row_number().over(all_)).where(F.col("rank") <= top))
        numbers = spark.createDataFrame(list(enumerate(names)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        part = stored(ranked.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score"))
        result = part if result is None else result.unionByName(part)
    return result if result is not None else items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark passage best."""
    return ranked_search(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
