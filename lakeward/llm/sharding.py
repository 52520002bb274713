"""Stable assignment of documents to output shards by jump consistent hashing.

A key's hash drives a chain of growing jumps 0 = b0 < b1 < b2 < ... The key lives in
the last jump target below the number of shards. No table of shards is kept, every
shard gets an equal share of the keys, and when a shard is appended a key either
stays where it is or moves into the new shard (Lamping and Veach, 2014).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.numbering import number_in_groups
from lakeward.llm.storage import read_corpus

# A chain reaches 2^31 shards after about 21 jumps on average; one of 128 jumps is beyond any chance.
LONGEST_CHAIN = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to shards - 1) of a key; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    steps = F.sequence(F.lit(1), F.lit(min(shards, LONGEST_CHAIN)))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(chain: Column, step: Column) -> Column:
        # Uniform in (0, 1]: the upper 53 bits of a hash of the key and the step.
        chance = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2 ** 53))
        # From b the next target is floor((b + 1) / chance); targets past the last shard all mean "stop".
        target = F.least(F.floor((chain["next"] + 1) / chance), F.lit(shards).cast("long"))
        return F.when(chain["next"] < shards, F.struct(chain["next"].alias("at"), target.alias("next"))).otherwise(chain)

    return F.aggregate(steps, start, jump, lambda chain: chain["at"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard, its place in the shard, and its shard once one more is appended.

    Returns ``key``, size (UTF-8 bytes of the text and one for the line end),
    text_crc32, shard, slot (0, 1, 2, ... inside the shard) and grown_shard. A null
    text counts as an empty one. Rows that repeat a key share its shard, each with a
    slot of its own. The text itself stays behind: only the small columns are shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"), jump_shard(F.col(key), shards + 1).alias("grown_shard"))
    placed = number_in_groups(rows, "shard", ["key", "text_crc32", "size"], "slot")
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's place in 16 output shards, decided by its id alone."""
    placed = assign_shards(read_corpus(spark, folder, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
