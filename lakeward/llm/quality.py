"""Which documents are worth training on, judged by their text and by the sites they come from.

Logistic models, one for each kind of flaw, read each document by itself. Their estimates are then gathered by site
and by section of a site with grouped sums, and give each site and section an own rate of
good documents. Rates are shrunk by empirical Bayes: a section with few documents is drawn
toward its site, and a site with few documents toward the whole corpus, as strongly as the
spread between well-known sites tells. A document's final odds are those of its text,
multiplied by how much better or worse its section does than the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus, stored
from lakeward.llm.words import hashed_words

FEATURE_BITS = 18
TEXTS_AT_ONCE = 256
# A document is kept from this probability on: above one half, as a bad document does more harm than a good one adds.
LEAST_PROBABILITY = 0.7
# Punctuation parts words here, so that "word," and "word" are the same feature.
PARTED = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
# Byte classes whose shares describe a text's style.
STYLES = [np.isin(np.arange(256), list(chars)) for chars in
          (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:", b"!?", b"#$%&*+<=>@^_{|}~", b"\"'()[]-/\\`")]
# Word features, 16 bins for each style and for the share of distinct words, and a constant.
SIZE = (1 << FEATURE_BITS) + 16 * (len(STYLES) + 1) + 1


def features(texts: Sequence[bytes | None]) -> Iterator[np.ndarray]:
    """The features present in each text: its distinct words, and bins of its style and variety."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        group = [t or b"" for t in texts[start:start + TEXTS_AT_ONCE]]
        words, counts = hashed_words([t.translate(PARTED) for t in group], lower=True)
        words = (words >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        end = 0
        for text, count in zip(group, counts):
            distinct = np.unique(words[end:end + count])
            end += count
            used = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            shares = [used[s].sum() / max(1, len(text)) for s in STYLES] + [len(distinct) / max(1, count)]
            bins = np.minimum(15, np.round(-2 * np.log2(np.maximum(shares, 1 / 256)))).astype(np.int32)
            yield np.concatenate((distinct, (1 << FEATURE_BITS) + 16 * np.arange(len(bins), dtype=np.int32) + bins))


def telling(rows: Sequence[np.ndarray], flawed: np.ndarray, least_score: float = 4.0) -> np.ndarray:
    """Which features are clearly more or less frequent in flawed documents (z-score of the two shares)."""
    used = [np.bincount(np.concatenate([row for row, f in zip(rows, flawed) if f == side] or [np.zeros(0, int)]), minlength=SIZE)
            for side in (False, True)]
    sizes = [max(1, int((flawed == side).sum())) for side in (False, True)]
    share = (used[0] + used[1] + 1) / (sum(sizes) + 2)
    noise = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(used[1] / sizes[1] - used[0] / sizes[0]) >= least_score * noise


def fit(rows: Sequence[np.ndarray], flawed: np.ndarray, passes: int = 30, rate: float = 0.2, decay: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model of one flaw over its telling features, the constant last."""
    weights, squares = np.zeros(SIZE), np.full(SIZE, 1e-8)
    if not len(rows):
        return weights
    chosen = telling(rows, flawed)
    rows = [np.append(row[chosen[row]], SIZE - 1) for row in rows]
    shuffled = np.random.default_rng(11)
    for _ in range(passes):
        for batch in np.array_split(shuffled.permutation(len(rows)), -(-len(rows) // 64)):
            at = np.concatenate([rows[i] for i in batch])
            sizes = np.array([len(rows[i]) for i in batch])
            score = np.add.reduceat(weights[at], np.concatenate(([0], np.cumsum(sizes)[:-1])))
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - flawed[batch]
            used, where = np.unique(at, return_inverse=True)
            gradient = np.bincount(where, np.repeat(error, sizes)) / len(batch) + decay * weights[used]
            squares[used] += gradient ** 2
            weights[used] -= rate * gradient / np.sqrt(squares[used])
    return weights


def train(docs: DataFrame, labels: DataFrame, training_rows: int) -> np.ndarray:
    """One row of weights for each flaw, fitted on at most ``training_rows`` labelled documents, picked by the hash of their ids."""
    flaws = [c for c in labels.columns if c != "doc_id"]
    picked = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([row.astype(np.int32).tobytes() for row in features(list(texts))])

    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id")
                .select("doc_id", packed("text").alias("__row"), *flaws).toPandas().sort_values("doc_id"))
    present = [np.frombuffer(row, np.int32) for row in rows["__row"]]
    return np.array([fit(present, rows[flaw].to_numpy(bool)) for flaw in flaws])


def shrinkage(groups: DataFrame, rate: str) -> float:
    """How many documents' worth of evidence a group's prior has, from the spread between groups.

    ``groups`` has n documents, their sum of estimates and of squared estimates, and the
    prior mean in column ``rate``. Between-group variance is what remains of the spread of
    the groups' means after the noise that their sizes explain (method of moments).
    """
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - F.col(rate), 2)).alias("spread"),
        F.sum((F.col("squares") - F.pow("total", F.lit(2)) / F.col("n")) / (F.col("n") - 1)).alias("noise"),
        F.sum("n").alias("n"), F.sum(F.col(rate) * (1 - F.col(rate)) * F.col("n")).alias("scale")).first()
    if not row["n"]:
        return 1.0
    between = max(1e-6, (row["spread"] - row["noise"]) / row["n"])
    return max(1.0, row["scale"] / row["n"] / between - 1)


def odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def judged(estimates: DataFrame) -> DataFrame:
    """Add site_rate, section_rate and probability to rows of (doc_id, site, section, evidence).

    A document's own estimate is left out of the rates that it is judged by.
    """
    sums = [F.count("*").alias("n"), F.sum("evidence").alias("total"), F.sum(F.col("evidence") * F.col("evidence")).alias("squares")]
    sections = stored(estimates.groupBy("site", "section").agg(*sums))
    whole = sections.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).first()
    overall = ((whole["total"] or 0) + 0.5) / ((whole["n"] or 0) + 1)
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).withColumn("prior", F.lit(overall))
    site_weight = shrinkage(sites, "prior")
    sites = sites.select("site", F.col("n").alias("site_n"), F.col("total").alias("site_total"),
                         ((F.col("total") + site_weight * overall) / (F.col("n") + site_weight)).alias("prior"))
    known = sections.join(sites, sections["site"].eqNullSafe(sites["site"])).drop(sites["site"])
    section_weight = shrinkage(known, "prior")
    known = known.select(F.col("site").alias("in_site"), F.col("section").alias("in_section"), "n", "total", "site_n", "site_total")
    own = F.col("evidence")
    site_rate = (F.col("site_total") - own + site_weight * overall) / (F.col("site_n") - 1 + site_weight)
    section_rate = (F.col("total") - own + section_weight * F.col("site_rate")) / (F.col("n") - 1 + section_weight)
    held = lambda rate: F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return (estimates.join(known, F.col("site").eqNullSafe(F.col("in_site")) & F.col("section").eqNullSafe(F.col("in_section")))
                     .withColumn("site_rate", held(site_rate)).withColumn("section_rate", held(section_rate))
                     .withColumn("probability", 1 / (1 + F.exp(odds(F.lit(overall)) - odds(F.col("section_rate")) - odds(held(own)))))
                     .select("doc_id", "site", "section", "evidence", "site_rate", "section_rate", "probability"))


def document_quality(docs: DataFrame, labels: DataFrame, site: Column, section: Column, key: str = "doc_id",
                     text: str = "text", training_rows: int = 20_000) -> DataFrame:
    """One row per document: doc_id, site, section, evidence, site_rate, section_rate, probability.

    ``labels`` has doc_id and a true-or-false column for each kind of flaw;
    ``training_rows`` bounds how many of them the text models are fitted on. Everything
    else covers every document. evidence is the estimate from the text alone that a
    document has no flaw, probability the final one. Null texts are
    read as empty ones. Null sites and sections are groups like any other. Rows that
    repeat an id are judged one by one. Without labels no text has evidence for a flaw.
    """
    rows = docs.select(F.col(key).alias("doc_id"), site.cast("string").alias("site"), section.cast("string").alias("section"),
                       F.col(text).cast("binary").alias("text"))
    weights = train(rows, labels, training_rows)

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        scores = np.array([weights[:, row].sum(axis=1) + weights[:, -1] for row in features(list(texts))]).reshape(-1, len(weights))
        return pd.Series((1 / (1 + np.exp(np.clip(scores, -30, 30)))).prod(axis=1))

    return judged(stored(rows.select("doc_id", "site", "section", evidence("text").alias("evidence"))))


def flaw_labels(labels: DataFrame) -> DataFrame:
    """The two flaws that labels tell of: low quality and toxic wording."""
    return labels.select("doc_id", (F.col("quality") == 0).alias("poor"), (F.col("toxic") == 1).alias("toxic"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality estimate, with its source as site and its language there as section, and whether to keep it."""
    docs, labels = read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "labels")
    scored = document_quality(docs, flaw_labels(labels), F.col("source"), F.col("lang"))
    return scored.withColumn("keep", F.col("probability") >= LEAST_PROBABILITY)
