"""Log-probabilities of whole texts under an n-gram model counted over the corpus.

The model is a weighted automaton. Its states are the word sequences seen in training,
an arc carries the log-probability of a next word, and a failure arc leads to the state
of the shorter sequence at the price of the probability that this leaves. A text is
read once from left to right, with the current state carried along.

The model grows with the corpus, so no machine holds all of it. Documents are dealt into
blocks, and each block works with the part of the automaton that its texts can reach: it sends the
sorted hashes of its n-grams to the buckets that count them, and gets the counts back
in the same order, without the hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus, stored
from lakeward.llm.words import hashed_words, run_hashes

END = np.uint64(0x5851F42D4C957F2D)
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20


class Block:
    """The n-grams of a group of texts, each known by its place among the sorted distinct ones of its order."""

    def __init__(self, texts: list[bytes | None], order: int):
        words, counts = hashed_words(texts, lower=True)
        self.tokens = np.insert(words, np.cumsum(counts), END)
        self.sizes = counts + 1
        place = np.arange(len(self.tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.grams = []
        for length in range(1, order + 1):
            # An n-gram belongs to the position of its last token and never reaches into the text before.
            ends = np.flatnonzero(place >= length - 1)
            keys = run_hashes(self.tokens, length)[ends - length + 1]
            sorting = np.argsort(keys)
            keys = keys[sorting]
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            number = np.empty(len(keys), np.int64)
            number[sorting] = np.cumsum(new) - 1
            self.grams.append((keys[new], ends, number))


def bucket_starts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins among sorted keys, and the end."""
    bounds = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def asked(frame: pd.DataFrame, order: int, buckets: int) -> pd.DataFrame:
    """A block's distinct n-grams with their counts in its training texts, one row for each bucket."""
    block = Block(list(frame["text"]), order)
    training = np.repeat(~frame["held_out"].to_numpy(bool), block.sizes)
    rows = []
    for length, (keys, ends, number) in enumerate(block.grams):
        counts = np.bincount(number[training[ends]], minlength=len(keys)).astype(np.uint32)
        starts = bucket_starts(keys, buckets)
        rows += [(int(frame["block"].iloc[0]), length * buckets + b, keys[s:e].tobytes(), counts[s:e].tobytes())
                 for b, (s, e) in enumerate(zip(starts, starts[1:])) if e > s]
    return pd.DataFrame(rows, columns=["block", "bucket", "keys", "counts"])


def count_width(counts: np.ndarray) -> int:
    """Bytes that the largest of the counts needs: 1, 2, 4 or 8."""
    return np.min_scalar_type(int(counts.max())).itemsize


def answered(frame: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The corpus-wide counts for every block's request to a bucket, and the bucket's totals.

    Totals are the n-grams counted, the distinct ones and those seen once, in a row of block -1.
    """
    parts = [np.frombuffer(k, np.uint64) for k in frame["keys"]]
    keys = np.concatenate(parts)
    sorting = np.argsort(keys)
    new = np.flatnonzero(np.diff(keys[sorting].view(np.int64), prepend=~keys[sorting[:1]].view(np.int64)))
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in frame["counts"]])
    totals = np.add.reduceat(counts[sorting], new, dtype=np.int64)
    whole = np.empty(len(keys), np.int64)
    whole[sorting] = np.repeat(totals, np.diff(np.append(new, len(keys))))
    bucket = int(frame["bucket"].iloc[0])
    split = np.split(whole, np.cumsum([len(p) for p in parts])[:-1])
    own = {"block": -1, "length": bucket // buckets, "total": totals.sum(), "distinct": (totals > 0).sum(), "once": (totals == 1).sum(), "counts": b"", "width": 0}
    widths = [count_width(c) for c in split]
    result = pd.DataFrame({"block": frame["block"], "length": 0, "total": 0, "distinct": 0, "once": 0, "width": widths,
                           "counts": [c.astype(f"u{w}").tobytes() for c, w in zip(split, widths)]})
    return pd.concat([result, pd.DataFrame([own])]).assign(bucket=bucket)


def automaton(block: Block, counts: list[np.ndarray], tokens: int, new: list[float]) -> tuple[list[np.ndarray], list[float]]:
    """Arc and failure weights at every position, by the length of the state they leave.

    new[k] is the chance that an n-gram of k + 1 tokens is a new one, estimated by the
    share of those seen once. A known word has probability (1 - new[0]) c / N without context, and all
    unknown words together have new[0]. After a context h of k tokens it is
    p(w | h) = (1 - new[k]) c(h w) / c(h) + new[k] p(w | shorter h). Where h w was never
    seen, only the second part is left: the failure weight new[k] times the shorter
    state's arc. A missing arc is NaN.
    """
    size = len(block.tokens)
    here = np.zeros((len(counts), size))
    for row, count, (_, ends, number) in zip(here, counts, block.grams):
        row[ends] = count[number]
    chance = np.where(here[0] > 0, (1 - new[0]) * here[0] / max(1, tokens), new[0])
    arcs, failures = [np.log10(chance)], [0.0]
    for length in range(1, len(counts)):
        context = np.concatenate(([0.0], here[length - 1][:-1]))
        chance = np.where(context > 0, (1 - new[length]) * here[length] / np.maximum(context, 1) + new[length] * chance, chance)
        arcs.append(np.where(here[length] > 0, np.log10(chance), np.nan))
        failures.append(float(np.log10(new[length])))
    return arcs, failures


def traverse(arcs: list[list[float]], failures: list[float], known: list[bool]) -> float:
    """Read one text from left to right and add up the weights on the way."""
    longest = len(arcs) - 1
    state, total = 0, 0.0
    for at, seen in enumerate(known):
        weight = arcs[state][at]
        while weight != weight:  # NaN: no such arc, so fall back to the shorter state
            total += failures[state]
            state -= 1
            weight = arcs[state][at]
        total += weight
        if state < longest and (state or seen):
            state += 1
    return total


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Words are lower-cased in A-Z, and every text ends with a token of its own. The model
    of n-grams up to ``order`` learns from the rows for which ``held_out`` is not true.
    Scores are base-10 logarithms of the probability of the whole text; base_score is
    that of single words with 0.1 added to each count. n_known counts the tokens seen in
    training. Null and empty texts consist of the end token. Rows that repeat a key are scored one by one.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = size // BLOCK_BYTES + 1, size // BUCKET_BYTES + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)))
    requests = dealt.groupBy("block").applyInPandas(lambda frame: asked(frame, order, buckets), "block long, bucket long, keys binary, counts binary")
    answers = stored(requests.groupBy("bucket").applyInPandas(
        lambda frame: answered(frame, buckets), "block long, length long, total long, distinct long, once long, counts binary, width int, bucket long"))
    sums = {row["length"]: row for row in answers.where("block = -1").groupBy("length").agg(
        *[F.sum(c).alias(c) for c in ("total", "distinct", "once")]).collect()}
    new = [(sums[k]["once"] + 0.5) / (sums[k]["total"] + 1) if k in sums else 0.5 for k in range(order)]
    tokens, words = (sums[0]["total"], sums[0]["distinct"]) if sums else (0, 0)
    score = scorer(order, buckets, tokens, words, new)
    return (dealt.groupBy("block").cogroup(answers.where("block >= 0").select("block", "bucket", "counts", "width").groupBy("block"))
                 .applyInPandas(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def scorer(order: int, buckets: int, tokens: int, words: int, new: list[float]) -> Callable:
    def score(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block(list(frame["text"]), order)
        answers = answers.sort_values("bucket")
        parts = [(b // buckets, np.frombuffer(c, f"u{w}")) for b, c, w in zip(answers["bucket"], answers["counts"], answers["width"])]
        counts = [np.concatenate([np.zeros(0, np.int64), *[c.astype(np.int64) for length, c in parts if length == k]]) for k in range(order)]
        seen = counts[0][block.grams[0][2]]
        ends = np.cumsum(block.sizes)
        starts = ends - block.sizes
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (words + 1)))
        arcs, failures = automaton(block, counts, tokens, new)
        known = seen > 0
        return pd.DataFrame({
            "doc_id": frame["doc_id"], "held_out": frame["held_out"], "n_tokens": block.sizes,
            "n_known": np.add.reduceat(known.astype(np.int64), starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(base, starts),
            "score": [traverse([a[s:e].tolist() for a in arcs], failures, known[s:e].tolist()) for s, e in zip(starts, ends)]})

    return score


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability; the model never learns from the tenth of documents that it is tested on."""
    docs = read_corpus(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
