"""Lineage analysis over recorded table- and column-level edges.

Edges are recorded one to three times and the graph has diamonds and
cycles. Transitive questions use the frontier loop of
``operators.graph.reachable``, which finds each pair once at its shortest
depth and stops on cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.graph import nearest, reachable, strongly_connected
from lakeward.operators.ordered import top_k
from lakeward.operators.tags import CURRENT_TAGS_SQL, current_tags
from lakeward.sources.tables import read_table


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lineage_edges")


def table_edges(lineage: DataFrame) -> DataFrame:
    """Distinct (source, target) table pairs from table- and column-level rows."""
    return (lineage.where(F.col("source_table_full_name").isNotNull())
                   .select(F.col("source_table_full_name").alias("source"),
                           F.col("target_table_full_name").alias("target"))
                   .distinct())


def latest_upstream(lineage: DataFrame, target: str, k: int = 20) -> DataFrame:
    rows = (lineage.where(F.col("source_column_name").isNull() & F.col("target_column_name").isNull()
                          & (F.col("target_table_full_name") == target))
                   .select("source_table_full_name", "target_table_full_name", "event_time"))
    return top_k(rows, [F.col("event_time").desc(), F.col("source_table_full_name").asc_nulls_last()], k)


def table_lineage_latest(spark: SparkSession, base: str, target: str = "main.sales.order_analysis_summary",
                         k: int = 20) -> DataFrame:
    return latest_upstream(_edges(spark, base), target, k)


TABLE_LINEAGE_LATEST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, source_table_full_name NULLS LAST) AS INTEGER) AS rank,
       source_table_full_name, target_table_full_name, event_time
FROM lineage_edges
WHERE source_column_name IS NULL AND target_column_name IS NULL
  AND target_table_full_name = 'main.sales.order_analysis_summary'
ORDER BY event_time DESC, source_table_full_name NULLS LAST LIMIT 20
"""


def upstream(lineage: DataFrame) -> DataFrame:
    """(target, source, depth): every table each table transitively derives from."""
    e = table_edges(lineage)
    steps = e.select(F.col("target").alias("a"), F.col("source").alias("b"))
    return reachable(steps).select(F.col("origin").alias("target"), F.col("reached").alias("source"),
                                   F.col("depth").cast("int"))


def upstream_closure(spark: SparkSession, base: str) -> DataFrame:
    return upstream(_edges(spark, base))


_EDGES_SQL = ("SELECT DISTINCT source_table_full_name AS s, target_table_full_name AS t "
              "FROM lineage_edges WHERE source_table_full_name IS NOT NULL")

UPSTREAM_CLOSURE_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
r(target, source, depth) USING KEY (target, source) AS (
  SELECT t, s, 1 FROM e
  UNION
  SELECT r.target, e.s, r.depth + 1 FROM r JOIN e ON e.t = r.source
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r rr WHERE rr.target = r.target AND rr.source = e.s))
SELECT target, source, CAST(depth AS INTEGER) AS depth FROM r
"""

IMPACT_SOURCES = ("main.sales.orders", "main.factory.machines")


def downstream(lineage: DataFrame, sources) -> DataFrame:
    """(changed, affected, depth): what a change to each of ``sources`` reaches."""
    e = table_edges(lineage)
    steps = e.select(F.col("source").alias("a"), F.col("target").alias("b"))
    seeds = lineage.sparkSession.createDataFrame([(s,) for s in sources], "a string")
    return reachable(steps, seeds).select(F.col("origin").alias("changed"), F.col("reached").alias("affected"),
                                          F.col("depth").cast("int"))


def downstream_impact(spark: SparkSession, base: str, sources=IMPACT_SOURCES) -> DataFrame:
    return downstream(_edges(spark, base), sources)


DOWNSTREAM_IMPACT_SQL = f"""
WITH RECURSIVE e AS ({_EDGES_SQL}),
r(changed, affected, depth) USING KEY (changed, affected) AS (
  SELECT s, t, 1 FROM e WHERE s IN ({', '.join(repr(s) for s in IMPACT_SOURCES)})
  UNION
  SELECT r.changed, e.t, r.depth + 1 FROM r JOIN e ON e.s = r.affected
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r rr WHERE rr.changed = r.changed AND rr.affected = e.t))
SELECT changed, affected, CAST(depth AS INTEGER) AS depth FROM r
"""


def column_edges(lineage: DataFrame) -> DataFrame:
    """(source, target) column pairs, each a struct of table ``t`` and column ``c``."""
    names = ["source_table_full_name", "source_column_name", "target_table_full_name", "target_column_name"]
    return lineage.dropna(subset=names).select(
        F.struct(F.col(names[0]).alias("t"), F.col(names[1]).alias("c")).alias("source"),
        F.struct(F.col(names[2]).alias("t"), F.col(names[3]).alias("c")).alias("target"))


def column_upstream(lineage: DataFrame) -> DataFrame:
    """Source columns behind every output column, with the shortest path length."""
    closure = reachable(column_edges(lineage).select(F.col("target").alias("a"), F.col("source").alias("b")))
    return closure.select(F.col("origin.t").alias("target_table"), F.col("origin.c").alias("target_column"),
                          F.col("reached.t").alias("source_table"), F.col("reached.c").alias("source_column"),
                          F.col("depth").cast("int"))


def column_lineage_closure(spark: SparkSession, base: str) -> DataFrame:
    return column_upstream(_edges(spark, base))


COLUMN_LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT source_table_full_name AS st, source_column_name AS sc,
                  target_table_full_name AS tt, target_column_name AS tc
  FROM lineage_edges WHERE source_table_full_name IS NOT NULL AND source_column_name IS NOT NULL
    AND target_table_full_name IS NOT NULL AND target_column_name IS NOT NULL),
r(target_table, target_column, source_table, source_column, depth)
  USING KEY (target_table, target_column, source_table, source_column) AS (
  SELECT tt, tc, st, sc, 1 FROM e
  UNION
  SELECT r.target_table, r.target_column, e.st, e.sc, r.depth + 1
  FROM r JOIN e ON e.tt = r.source_table AND e.tc = r.source_column
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r rr WHERE rr.target_table = r.target_table
    AND rr.target_column = r.target_column AND rr.source_table = e.st AND rr.source_column = e.sc))
SELECT target_table, target_column, source_table, source_column, CAST(depth AS INTEGER) AS depth FROM r
"""


def cycles(lineage: DataFrame) -> DataFrame:
    """Tables on lineage cycles with their strongly connected component."""
    scc = strongly_connected(table_edges(lineage).select(F.col("source").alias("a"), F.col("target").alias("b")))
    return scc.select(F.col("node").alias("full_name"), "component", F.col("size").cast("long"))


def lineage_cycles(spark: SparkSession, base: str) -> DataFrame:
    return cycles(_edges(spark, base))


LINEAGE_CYCLES_SQL = f"""
WITH c AS ({UPSTREAM_CLOSURE_SQL}),
on_cycle AS (SELECT target AS node FROM c WHERE target = source),
m AS (SELECT a.target AS node, a.source AS other FROM c a JOIN c b ON a.target = b.source AND a.source = b.target
      WHERE a.target IN (SELECT node FROM on_cycle))
SELECT node AS full_name, min(other) AS component, count(*) AS size FROM m GROUP BY node
"""


def refresh_levels(lineage: DataFrame) -> DataFrame:
    """(full_name, level, cycle): the order in which tables can be rebuilt after their inputs.

    Tables of a cycle count as one. Those that nothing left leads to form the next level and are
    taken away with their edges, so the number of rounds is that of levels.
    """
    edges = table_edges(lineage)
    cyclic = cycles(lineage.where("source_table_full_name <> target_table_full_name")).select("full_name", F.col("component").alias("cycle")).checkpoint()
    tables = edges.select(F.explode(F.array("source", "target")).alias("full_name")).unionByName(
        lineage.select(F.col("target_table_full_name").alias("full_name"))).where("full_name IS NOT NULL").distinct()
    tables = tables.join(cyclic, "full_name", "left").withColumn("unit", F.coalesce("cycle", "full_name")).checkpoint()
    unit = lambda end: tables.select(F.col("full_name").alias(end), F.col("unit").alias(end[0]))
    left = edges.join(unit("source"), "source").join(unit("target"), "target").where("s <> t").select("s", "t").distinct().checkpoint()
    waiting, levels, level = tables.select("unit").distinct().checkpoint(), None, 0
    while not waiting.isEmpty():
        blocked = left.select(F.col("t").alias("unit")).distinct().checkpoint()
        ready = waiting.join(blocked, "unit", "left_anti").withColumn("level", F.lit(level))
        levels = ready if levels is None else levels.unionByName(ready)
        left = left.join(blocked.select(F.col("unit").alias("s")), "s", "left_semi").select("s", "t").checkpoint()
        waiting, level = blocked, level + 1
    if levels is None:
        levels = waiting.withColumn("level", F.lit(0))
    return tables.join(levels, "unit").select("full_name", "level", "cycle")


def refresh_order(spark: SparkSession, base: str) -> DataFrame:
    """Every table of the lineage graph with the step at which to refresh it."""
    return refresh_levels(_edges(spark, base))


REFRESH_ORDER_SQL = f"""
WITH RECURSIVE n AS (SELECT s AS full_name FROM ({_EDGES_SQL}) UNION SELECT target_table_full_name FROM lineage_edges),
c AS ({LINEAGE_CYCLES_SQL.replace('count(*) AS size', 'count(*) AS members')}),
u AS (SELECT n.full_name, CASE WHEN members > 1 THEN component END AS cycle,
             CASE WHEN members > 1 THEN component ELSE n.full_name END AS unit FROM n LEFT JOIN c USING (full_name)),
e AS (SELECT DISTINCT a.unit AS s, b.unit AS t FROM ({_EDGES_SQL}) x JOIN u a ON a.full_name = x.s JOIN u b ON b.full_name = x.t
      WHERE a.unit <> b.unit),
r(unit, level) AS (SELECT unit, 0 FROM u UNION SELECT e.t, r.level + 1 FROM r JOIN e ON e.s = r.unit)
SELECT u.full_name, CAST(max(r.level) AS INTEGER) AS level, u.cycle FROM u JOIN r USING (unit) GROUP BY u.full_name, u.cycle
"""


def unmasked_copies(lineage: DataFrame, tags: DataFrame) -> DataFrame:
    """Columns that derive from a confidential column but aren't tagged confidential.

    ``distance`` counts the steps from the closest confidential column, and
    ``sensitivity`` is the column's own tag, NULL without one.
    """
    own = (tags.where((F.col("tag_name") == "sensitivity") & F.col("column_name").isNotNull())
               .select(F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("table_full_name"),
                       "column_name", F.col("tag_value").alias("sensitivity")))
    confidential = own.where("sensitivity = 'confidential'").select(
        F.struct(F.col("table_full_name").alias("t"), F.col("column_name").alias("c")).alias("a"))
    steps = column_edges(lineage).select(F.col("source").alias("a"), F.col("target").alias("b"))
    copies = nearest(steps, confidential).select(F.col("node.t").alias("table_full_name"), F.col("node.c").alias("column_name"),
                                                 F.col("depth").alias("distance"))
    return (copies.join(own, ["table_full_name", "column_name"], "left")
                  .where("sensitivity IS NULL OR sensitivity <> 'confidential'")
                  .select("table_full_name", "column_name", "sensitivity", "distance"))


def unmasked_sensitive_copies(spark: SparkSession, base: str) -> DataFrame:
    """Copies of confidential columns that the tag-driven mask misses."""
    return unmasked_copies(_edges(spark, base), current_tags(read_table(spark, base, "tag_log")))


UNMASKED_SENSITIVE_COPIES_SQL = f"""
WITH RECURSIVE tag AS (
  SELECT catalog_name || '.' || schema_name || '.' || table_name AS t, column_name AS c, tag_value AS v
  FROM ({CURRENT_TAGS_SQL}) WHERE tag_name = 'sensitivity' AND column_name IS NOT NULL),
e AS (SELECT DISTINCT source_table_full_name AS st, source_column_name AS sc,
                      target_table_full_name AS tt, target_column_name AS tc
      FROM lineage_edges WHERE source_table_full_name IS NOT NULL AND source_column_name IS NOT NULL
        AND target_table_full_name IS NOT NULL AND target_column_name IS NOT NULL),
r(t, c, d) USING KEY (t, c) AS (
  SELECT t, c, 0 FROM tag WHERE v = 'confidential'
  UNION
  SELECT e.tt, e.tc, min(r.d) + 1 FROM r JOIN e ON e.st = r.t AND e.sc = r.c
  WHERE NOT EXISTS (SELECT 1 FROM recurring.r k WHERE k.t = e.tt AND k.c = e.tc) GROUP BY ALL)
SELECT r.t AS table_full_name, r.c AS column_name, tag.v AS sensitivity, CAST(r.d AS INTEGER) AS distance
FROM r LEFT JOIN tag USING (t, c) WHERE tag.v IS DISTINCT FROM 'confidential'
"""
