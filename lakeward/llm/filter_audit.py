"""How text filters interact: what each removes alone, after others, and in every order.

For every part of the corpus and every filter, the rows that fail are kept as sorted
posting lists, cut into ranges of row numbers. The lists of a range are merged with each other:
a filter's list less the union of the filters before it is what it still
removes. Sizes add up over the ranges, so no list is ever whole in one place, and the texts are read once
for all orders of the filters.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.llm.storage import read_corpus, stored

# Rows of one range, as a power of two.
RANGE_BITS = 16
FEWEST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT, MARKS = 200, 50, 3, b"#$%&*|"
CAPITALS = bytes(range(0x41, 0x5B))
FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first


def flaws(text: bytes) -> str:
    """Letters of the filters that one text fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3% capital
    letters A to Z. D: a character such as #, $ or |, which markup and tables leave behind.
    """
    words = text.split()
    length = len(text) - (0 if text.isascii() else len(text) - len(text.translate(None, FOLLOWING)))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (("A" if len(words) < FEWEST_WORDS else "") + ("B" if 100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words) else "")
            + ("C" if 100 * capitals > MOST_CAPITALS_PERCENT * length else "") + ("D" if len(text.translate(None, MARKS)) < len(text) else ""))


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``failed``, the letters of the filters that each fails.

    Besides the four filters on the text itself, E fails every document whose text a smaller ``key`` also has.
    Null texts count as empty. A document without a key fails no E.
    """
    @F.pandas_udf("failed string, digest binary")
    def checked(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(flaws(t), blake2b(t, digest_size=16).digest()) for t in texts], columns=["failed", "digest"])

    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = stored(docs.withColumns({"__key": F.col(key), "__checked": checked(body)}).drop(text)
                      .withColumns({"failed": F.col("__checked.failed"), "__digest": F.col("__checked.digest")}).drop("__checked"))
    # Joined on the key as well, so that a text with many copies is no hot key.
    firsts = rows.groupBy("__digest").agg(F.min("__key").alias("__key")).withColumn("__first", F.lit(True))
    first = F.coalesce("__first", F.col("__key").isNull())
    return (rows.join(firsts, ["__key", "__digest"], "left")
                .withColumn("failed", F.when(first, F.col("failed")).otherwise(F.concat("failed", F.lit("E"))))
                .drop("__key", "__digest", "__first"))


def lacking(these: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of one sorted list that the other lacks; the shorter one gallops through the longer."""
    if not len(these) or not len(others):
        return these
    if len(these) <= len(others):
        at = np.minimum(np.searchsorted(others, these), len(others) - 1)
        return these[others[at] != these]
    at = np.minimum(np.searchsorted(these, others), len(these) - 1)
    kept = np.ones(len(these), bool)
    kept[at[these[at] == others]] = False
    return these[kept]


def marginal_sizes(lists: dict[str, np.ndarray], filters: str, labels: Sequence[str]) -> list[tuple]:
    """(filter, filters before it, removed, removed with each label) for every filter after every set of others."""
    none = np.zeros(0, np.int64)
    unions, rows = {"": none}, []
    for size in range(len(filters)):
        for before, union in [(b, u) for b, u in unions.items() if len(b) == size]:
            for name in filters:
                if name in before:
                    continue
                new = lacking(lists.get(name, none), union)
                rows.append((name, before, len(new), *[len(new) - len(lacking(new, lists.get(label, none))) for label in labels]))
                after = "".join(sorted(before + name))
                if after not in unions:
                    unions[after] = np.sort(np.concatenate((union, new)), kind="stable")
    return rows


def filter_interactions(rows: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes at every step of every order of ``filters``, for each part.

    ``rows`` has part, failed (letters of the failed filters), good and toxic. Returns
    part, filter_order, step, kept (after the step), removed (at it), redundant (failing, but removed
    before), unique_fails (failing this filter only), good_lost, toxic_lost and shapley (removed, summed over all orders). A null
    part is the empty string, null labels are false, and rows that are equal count one by one. An empty table gives no rows.
    """
    labels = ["good", "toxic"]
    flag = lambda name: F.when(F.col(name), F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))
    # Row numbers are written down, so that a repeated task finds the same ones.
    numbered = stored(rows.select(F.monotonically_increasing_id().alias("row"), F.coalesce("part", F.lit("")).alias("part"),
                                  F.concat(F.array(F.lit("all")), F.filter(F.split("failed", ""), lambda f: f != ""), *map(flag, labels)).alias("lists")))
    postings = (numbered.select("part", F.shiftright("row", RANGE_BITS).alias("range"), "row", F.explode("lists").alias("list"))
                        .groupBy("part", "range", "list").agg(F.sort_array(F.collect_list("row")).alias("ids")))

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        lists = dict(zip(frame["list"], map(np.asarray, frame["ids"])))
        result = pd.DataFrame(marginal_sizes(lists, filters, labels), columns=["filter", "before", "removed", "good_lost", "toxic_lost"])
        return result.assign(part=frame["part"].iloc[0], documents=len(lists["all"]))

    sums = ["documents", "removed", "good_lost", "toxic_lost"]
    sizes = (postings.groupBy("part", "range").applyInPandas(merged, "part string, filter string, before string, " + ", ".join(f"{c} long" for c in sums))
                     .groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in sums]))
    orders = [("".join(order), step + 1, name, "".join(sorted(order[:step]))) for order in permutations(filters) for step, name in enumerate(order)]
    steps = stored(sizes.join(F.broadcast(rows.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before string")),
                              ["filter", "before"]))
    whole = steps.groupBy("part", "filter").agg(
        F.sum("removed").alias("shapley"), F.max(F.when(F.col("step") == 1, F.col("removed"))).alias("failing"),
        F.max(F.when(F.col("step") == len(filters), F.col("removed"))).alias("unique_fails"))
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return (steps.withColumn("kept", F.col("documents") - so_far).join(whole, ["part", "filter"])
                 .select("part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
                         "unique_fails", "good_lost", "toxic_lost", "shapley"))


def language_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of five text filters in every language, with the labelled documents that each loses."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", F.col("lang").alias("part"))
    labels = read_corpus(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(failed_filters(docs).join(labels, "doc_id", "left"))
