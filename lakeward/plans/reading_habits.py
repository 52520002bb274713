"""Learning from the audit log who usually reads which tables."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.latest import once_per
from lakeward.operators.ordered import global_rank
from lakeward.plans.audit import TABLE_ACTIONS, table_object
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import read_table

# Random signs for each table; the similarity of two readers is estimated to within about 1 / sqrt(128).
SIGNS = 128


def table_reads(audit: DataFrame) -> DataFrame:
    """Successful reads (event_id, event_time, user_email, table_full_name), each event once."""
    return (audit.where(F.col("action_name").isin(*TABLE_ACTIONS) & (F.col("response.status_code") == 200))
                 .select("event_id", "event_time", F.col("user_identity.email").alias("user_email"), table_object().alias("table_full_name"))
                 .where("user_email IS NOT NULL AND table_full_name IS NOT NULL").transform(lambda d: once_per(d, "event_id")))


def _signs(table: str) -> Column:
    """The table's own direction: +1 or -1 in each dimension, drawn by a hash of its name."""
    def half(number: int) -> Column:
        bits = F.xxhash64(F.col(table), F.lit(number))
        return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.call_function("shiftright", bits, k).bitwiseAND(F.lit(1)) * 2.0 - 1.0)

    return F.concat(*map(half, range(SIGNS // 64)))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def unusual_table_reads(reads: DataFrame) -> DataFrame:
    """(user_email, table_full_name, reads, last_read, score, rank), the most unusual pairs first.

    Two readers are alike if they read the same tables, and often. A table fits a user as far
    as its other readers are like the user, judged by all tables but this one; the score is 1
    minus their mean likeness. Likeness is a cosine between profiles of random signs, so it takes one
    sum for each user and one for each table, and never pairs of users. Where there is nothing to judge by (no other reader, or no other table
    read) the score is 0.5.
    """
    checkpoint_dir(reads.sparkSession)
    total = lambda c: vector_to_array(Summarizer.sum(array_to_vector(F.col(c))))
    weighted = F.transform(_signs("table_full_name"), lambda s: s * F.log1p(F.col("reads").cast("double")))
    pairs = (reads.groupBy("user_email", "table_full_name").agg(F.count("*").alias("reads"), F.max("event_time").alias("last_read"))
                  .withColumn("own", weighted).checkpoint())
    users = pairs.groupBy("user_email").agg(total("own").alias("profile"), F.count("*").alias("tables"))
    others = F.zip_with("profile", "own", lambda p, o: p - o)
    known = F.col("tables") > 1
    length = F.sqrt(_dot(F.col("rest"), F.col("rest")))
    without = (pairs.join(users, "user_email").withColumn("rest", others).withColumn("length", length)
                    .withColumn("rest", F.when(known & (F.col("length") > 1e-9), F.transform("rest", lambda x: x / F.col("length"))))
                    .drop("own", "profile", "tables", "length").checkpoint())
    tables = without.where("rest IS NOT NULL").groupBy("table_full_name").agg(total("rest").alias("readers"), F.count("*").alias("n"))
    likeness = (_dot(F.col("rest"), F.col("readers")) - 1) / (F.col("n") - 1)
    scored = (without.join(tables, "table_full_name", "left")
                     .withColumn("score", F.when(F.col("rest").isNotNull() & (F.col("n") > 1), F.round(1 - likeness, 9)).otherwise(0.5)))
    ranked = global_rank(scored.select("user_email", "table_full_name", "reads", "last_read", "score"),
                         [F.desc("score"), F.asc("user_email"), F.asc("table_full_name")])
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def unusual_reads(spark: SparkSession, base: str) -> DataFrame:
    """Every user's tables, ranked by how little they fit what similar users read."""
    return unusual_table_reads(table_reads(read_table(spark, base, "audit_log")))
