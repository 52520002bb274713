"""Free-text search over the names and comments of tables and views, best match first."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import last_part
from lakeward.operators.ordered import global_rank
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import read_table

QUERY = "downtime torque 点検"
WORD = r"[\p{L}\p{Nd}]+"


def ranked_assets(catalog_objects: DataFrame, query: str) -> DataFrame:
    """(object_id, full_name, certified, score, rank) of the assets that hold a word of the query.

    A word counts more the fewer assets have it, and repeats count less in a long comment. Only the query's words
    are counted for each asset; how many assets have them comes from one aggregate of a single row.
    """
    spark = catalog_objects.sparkSession
    checkpoint_dir(spark)
    words = sorted({w.lower() for w in re.findall(r"[^\W_]+", query)})
    text = F.lower(F.concat_ws(" ", last_part("full_name"), "comment"))
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    times = lambda word: F.size(F.filter("words", lambda w: w == word))
    assets = (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW")).withColumn("words", found)
                             .select("object_id", "full_name", "certified", F.size("words").alias("length"),
                                     *[times(word).alias(f"f{k}") for k, word in enumerate(words)]).checkpoint())
    counts = assets.agg(F.count("*").alias("n"), F.avg("length").alias("mean"), *[F.count_if(F.col(f"f{k}") > 0).alias(f"n{k}") for k in range(len(words))]).first()
    score = F.lit(0.0)
    for k in range(len(words)):
        f, n = F.col(f"f{k}"), counts[f"n{k}"]
        weight = F.log(F.lit(1 + (counts["n"] - n + 0.5) / (n + 0.5)))
        score += F.when(f > 0, weight * f * 2.2 / (f + 0.3 + 0.9 * F.col("length") / F.lit(counts["mean"]))).otherwise(0.0)
    hits = assets.where(" OR ".join(f"f{k} > 0" for k in range(len(words))) or "false")
    ranked = global_rank(hits.select("object_id", "full_name", "certified", F.round(score, 6).alias("score")), [F.desc("score"), F.asc("object_id")])
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def ranked_asset_search(spark: SparkSession, base: str, query: str = QUERY) -> DataFrame:
    """Tables and views that match the query, the best first."""
    return ranked_assets(read_table(spark, base, "catalog_objects"), query)


RANKED_ASSET_SEARCH_SQL = r"""
WITH a AS (
  SELECT object_id, full_name, certified,
         regexp_extract_all(lower(regexp_extract(full_name, '[^.]*$') || ' ' || coalesce(comment, '')), '[\p{L}\p{Nd}]+') AS words
  FROM catalog_objects WHERE securable_type IN ('TABLE', 'VIEW')),
q AS (SELECT unnest(['downtime', 'torque', '点検']) AS word),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM a),
d AS (SELECT word, count(*) AS n FROM q JOIN a ON list_contains(a.words, q.word) GROUP BY word),
r AS (
  SELECT object_id, full_name, certified,
         round(sum(ln(1 + (s.n - d.n + 0.5) / (d.n + 0.5)) * f * 2.2 / (f + 0.3 + 0.9 * len(words) / s.mean)), 6) AS score
  FROM (SELECT a.*, word, len(list_filter(words, lambda w: w = word)) AS f FROM a, q) JOIN d USING (word), s
  WHERE f > 0 GROUP BY ALL)
SELECT object_id, full_name, certified, score, row_number() OVER (ORDER BY score DESC, object_id) AS rank FROM r
"""
