"""Length buckets with the least padding, and batches of a fixed token budget inside them.

Every document of a bucket is padded to the bucket's longest length. The bucket
boundaries come from a dynamic program over the histogram of all lengths, which
finds the boundaries that waste the fewest padding tokens in total. Inside a bucket,
documents form batches of as many rows as fit the token budget.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.numbering import number_in_groups
from lakeward.llm.storage import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
# Lengths keep 13 leading bits, so a histogram has at most 4,096 lengths for every doubling.
EXACT_BITS = 13


def word_count(text: Column) -> Column:
    """Number of words; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def histogram_length(length: Column) -> Column:
    """The length, rounded up to 13 leading bits: exact up to 8,192, within 1/4,096 above.

    So the histogram stays small, and boundaries cost at most 1/4,096 more padded tokens than the best ones.
    """
    extra = F.greatest(F.lit(0), F.length(F.bin(length)) - EXACT_BITS)
    step = F.pow(F.lit(2.0), extra)
    return (F.ceil(length / step) * step).cast("long")


def least_padding_boundaries(histogram: Sequence[tuple[int, int]], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding in total.

    ``histogram`` has (length, documents). With the lengths in order, let n(i) be the
    number of documents among the first i lengths. A bucket that ends at length j and
    starts after length i holds n(j) - n(i) documents padded to L(j). The cost of a
    layout is the padded size of all buckets: cost(j) = min over i < j of
    cost'(i) + L(j) * (n(j) - n(i)). For each i this is a line in L(j), so the lower
    envelope of the lines answers every j in one pass per bucket.
    """
    rows = sorted((int(length), int(n)) for length, n in histogram if n)
    lengths = [length for length, _ in rows]
    below = [0]
    for _, n in rows:
        below.append(below[-1] + n)
    size = len(rows)
    if not size:
        return []
    cost: list[int | None] = [0] + [None] * size
    starts: list[list[int]] = []
    for _ in range(min(buckets, size)):
        lines: deque[tuple[int, int, int]] = deque()
        reached: list[int | None] = [None] * (size + 1)
        start = [0] * (size + 1)
        for j in range(1, size + 1):
            if cost[j - 1] is not None:
                new = (-below[j - 1], cost[j - 1], j - 1)
                while len(lines) > 1 and _never_lowest(lines[-2], lines[-1], new):
                    lines.pop()
                lines.append(new)
            x = lengths[j - 1]
            while len(lines) > 1 and lines[1][0] * x + lines[1][1] <= lines[0][0] * x + lines[0][1]:
                lines.popleft()
            if lines:
                slope, base, start[j] = lines[0]
                reached[j] = slope * x + base + x * below[j]
        cost = reached
        starts.append(start)
    ends, j = [], size
    for start in reversed(starts):
        ends.append(lengths[j - 1])
        j = start[j]
    return ends[::-1]


def _never_lowest(first: tuple, middle: tuple, last: tuple) -> bool:
    """Whether the middle of three lines of falling slope is nowhere the lowest."""
    return (last[1] - first[1]) * (first[0] - middle[0]) <= (middle[1] - first[1]) * (first[0] - last[0])


def pack_batches(docs: DataFrame, length: Column, order: Sequence[str], buckets: int = 16,
                 token_budget: int = 65_536) -> DataFrame:
    """The documents with n_tokens, bucket, bucket_length, batch and batch_row.

    ``length`` is a document's number of tokens and ``order`` names columns that tell
    documents apart. A batch takes token_budget / bucket_length rows of one bucket;
    where a single document is above the budget, each makes a batch of its own.
    Batches are numbered from 0 inside their bucket, and only the last one of a bucket
    can have room left. Null texts have length 0. An empty table gives an empty one.
    The columns that are added replace input columns of the same names.
    """
    counted = docs.withColumn("n_tokens", length.cast("long")).withColumn("__length", histogram_length(F.col("n_tokens")))
    histogram = counted.groupBy("__length").agg(F.count("*").alias("rows"), F.max("n_tokens").alias("longest")).collect()
    longest = {row["__length"]: row["longest"] for row in histogram}
    ends = least_padding_boundaries([(row["__length"], row["rows"]) for row in histogram], buckets) or [0]
    known = sorted(longest)
    padded = [longest[known[bisect_left(known, end)]] if known else 0 for end in ends]
    number = F.size(F.filter(F.array(*[F.lit(end).cast("long") for end in ends]), lambda end: end < F.col("__length")))
    placed = (counted.withColumn("bucket", number)
                     .withColumn("bucket_length", F.element_at(F.array(*[F.lit(p).cast("long") for p in padded]),
                                                               F.col("bucket") + 1)))
    rows = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.greatest(F.lit(1), F.col("bucket_length"))))
    numbered = number_in_groups(placed.drop("__length"), "bucket", order, "__place")
    return (numbered.withColumn("batch", F.floor(F.col("__place") / rows))
                    .withColumn("batch_row", F.pmod(F.col("__place"), rows).cast("int")).drop("__place"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Length bucket and training batch of every document, counted in words."""
    docs = stored(read_corpus(spark, folder, "documents").select("doc_id", word_count(F.col("text")).alias("words")))
    return pack_batches(docs, F.col("words"), ["doc_id", "words"]).drop("words")
