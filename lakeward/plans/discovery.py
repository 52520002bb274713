"""Metadata discovery over the exported catalog and query log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import last_part, name_part, parent_name, qualified_name
from lakeward.operators.ordered import top_k_per_group
from lakeward.sources.files import parameterized_scan, stored_format
from lakeward.sources.tables import read_table


def _objects(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_objects")


def inventory(catalog_objects: DataFrame) -> DataFrame:
    """Every table and view with its name parts and storage metadata."""
    return (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW"))
                           .select("object_id", name_part("full_name", 0).alias("table_catalog"),
                                   name_part("full_name", 1).alias("table_schema"),
                                   name_part("full_name", 2).alias("table_name"), "securable_type", "table_type",
                                   "data_format", "storage_location", "comment", "certified"))


def table_inventory(spark: SparkSession, base: str) -> DataFrame:
    return inventory(_objects(spark, base))


TABLE_INVENTORY_SQL = """
SELECT object_id, split_part(full_name, '.', 1) AS table_catalog, split_part(full_name, '.', 2) AS table_schema,
       split_part(full_name, '.', 3) AS table_name, securable_type, table_type, data_format, storage_location,
       comment, certified
FROM catalog_objects WHERE securable_type IN ('TABLE', 'VIEW')
"""


def columns_named(catalog_objects: DataFrame, names) -> DataFrame:
    """Tables holding a column with one of ``names`` (exact, case-sensitive)."""
    cols = catalog_objects.where(F.col("securable_type") == "COLUMN")
    return (cols.where(last_part("full_name").isin(*names))
                .select(parent_name("full_name").alias("table_full_name"),
                        last_part("full_name").alias("column_name"), "data_type"))


def column_search(spark: SparkSession, base: str, names=("machine_id", "c_custkey")) -> DataFrame:
    return columns_named(_objects(spark, base), names)


COLUMN_SEARCH_SQL = r"""
SELECT regexp_extract(full_name, '^(.*)\.[^.]*$', 1) AS table_full_name,
       regexp_extract(full_name, '[^.]*$') AS column_name, data_type
FROM catalog_objects WHERE securable_type = 'COLUMN'
  AND regexp_extract(full_name, '[^.]*$') IN ('machine_id', 'c_custkey')
"""


def insights(query_log: DataFrame, k: int = 3) -> DataFrame:
    """Per table, the top-k users by queries and the top-k join columns by queries listing them.

    Both are counted per (table, candidate) first; the ranking window then
    sees one row per candidate, not one per query.
    """
    users = (query_log.groupBy("table_full_name", F.col("user_email").alias("value"))
                      .agg(F.count("*").alias("n")).withColumn("kind", F.lit("user")))
    joins = (query_log.select("table_full_name", F.explode(F.array_distinct("join_columns")).alias("value"))
                      .groupBy("table_full_name", "value").agg(F.count("*").alias("n"))
                      .withColumn("kind", F.lit("join_column")))
    ranked = top_k_per_group(users.unionByName(joins), ["table_full_name", "kind"],
                             [F.col("n").desc(), F.col("value").asc()], k)
    return ranked.select("table_full_name", "kind", "rank", "value", "n")


def table_insights(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return insights(read_table(spark, base, "query_log"), k)


TABLE_INSIGHTS_SQL = """
WITH c AS (
  SELECT table_full_name, 'user' AS kind, user_email AS value, count(*) AS n FROM query_log GROUP BY ALL
  UNION ALL
  SELECT table_full_name, 'join_column', value, count(*) FROM (
    SELECT query_id, table_full_name, unnest(list_distinct(join_columns)) AS value FROM query_log) GROUP BY ALL)
SELECT table_full_name, kind, rank, value, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_full_name, kind ORDER BY n DESC, value) AS INTEGER) AS rank
  FROM c) WHERE rank <= 3
"""


def schemas_by_prefix(catalog_objects: DataFrame, prefix: str) -> DataFrame:
    """Table, view and column counts of every schema whose name starts with ``prefix``."""
    schemas = (catalog_objects.where((F.col("securable_type") == "SCHEMA")
                                     & F.substring_index("full_name", ".", -1).startswith(prefix)
                                     & F.col("full_name").contains("."))
                              .select(F.col("full_name").alias("schema_full_name")))
    members = (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW", "COLUMN"))
                              .select(qualified_name(name_part("full_name", 0), name_part("full_name", 1))
                                      .alias("schema_full_name"), "securable_type"))
    counts = members.groupBy("schema_full_name").agg(
        F.count(F.when(F.col("securable_type") == "TABLE", 1)).alias("tables"),
        F.count(F.when(F.col("securable_type") == "VIEW", 1)).alias("views"),
        F.count(F.when(F.col("securable_type") == "COLUMN", 1)).alias("columns"))
    return (schemas.join(counts, "schema_full_name", "left")
                   .select("schema_full_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                 for c in ("tables", "views", "columns")]))


def schema_inventory(spark: SparkSession, base: str, prefix: str = "ops") -> DataFrame:
    return schemas_by_prefix(_objects(spark, base), prefix)


SCHEMA_INVENTORY_SQL = """
SELECT s.full_name AS schema_full_name,
  (SELECT count(*) FROM catalog_objects o WHERE o.securable_type = 'TABLE' AND starts_with(o.full_name, s.full_name || '.')) AS tables,
  (SELECT count(*) FROM catalog_objects o WHERE o.securable_type = 'VIEW' AND starts_with(o.full_name, s.full_name || '.')) AS views,
  (SELECT count(*) FROM catalog_objects o WHERE o.securable_type = 'COLUMN' AND starts_with(o.full_name, s.full_name || '.')) AS columns
FROM catalog_objects s WHERE s.securable_type = 'SCHEMA' AND starts_with(split_part(s.full_name, '.', 2), 'ops')
"""


def locate(catalog_objects: DataFrame, table: str, excluded=("information_schema",)) -> DataFrame:
    """Per catalog, the first schema (code-point order) holding a table or view named ``table``."""
    found = (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW")
                                   & (name_part("full_name", 2) == table)
                                   & ~name_part("full_name", 1).isin(*excluded))
                            .select(name_part("full_name", 0).alias("catalog"),
                                    name_part("full_name", 1).alias("schema")))
    return found.groupBy("catalog").agg(F.min("schema").alias("schema"))


def locate_table(spark: SparkSession, base: str, table: str = "order_analysis_summary",
                 excluded=("information_schema",)) -> DataFrame:
    return locate(_objects(spark, base), table, excluded)


LOCATE_TABLE_SQL = """
SELECT split_part(full_name, '.', 1) AS catalog, min(split_part(full_name, '.', 2)) AS schema
FROM catalog_objects WHERE securable_type IN ('TABLE', 'VIEW')
  AND split_part(full_name, '.', 3) = 'order_analysis_summary'
  AND split_part(full_name, '.', 2) NOT IN ('information_schema')
GROUP BY 1
"""


def statement_ranks(query_log: DataFrame, k: int = 3) -> DataFrame:
    """Per table, the ``k`` statements run most often on it, with their runs and distinct users.

    Statements are the same only if their whole texts are equal.
    """
    runs = (query_log.groupBy("table_full_name", "statement_text")
                     .agg(F.count("*").alias("n"), F.count_distinct("user_email").alias("users")))
    ranked = top_k_per_group(runs, ["table_full_name"], [F.col("n").desc(), F.col("statement_text").asc()], k)
    return ranked.select("table_full_name", "rank", "statement_text", "n", "users")


def frequent_statements(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return statement_ranks(read_table(spark, base, "query_log"), k)


FREQUENT_STATEMENTS_SQL = """
WITH s AS (SELECT table_full_name, statement_text, count(*) AS n, count(DISTINCT user_email) AS users
           FROM query_log GROUP BY ALL)
SELECT table_full_name, CAST(row_number() OVER (PARTITION BY table_full_name ORDER BY n DESC, statement_text) AS INTEGER) AS rank,
       statement_text, n, users
FROM s QUALIFY rank <= 3
"""


def undocumented(catalog_objects: DataFrame) -> DataFrame:
    """Tables and views without a comment, or with columns without one.

    A comment of blanks only counts as missing.
    """
    missing = F.trim(F.coalesce("comment", F.lit(""))) == ""
    columns = (catalog_objects.where(F.col("securable_type") == "COLUMN")
                              .groupBy(parent_name("full_name").alias("full_name"))
                              .agg(F.count("*").alias("columns"),
                                   F.sort_array(F.collect_list(F.when(missing, last_part("full_name")))).alias("undocumented")))
    return (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW"))
                           .select("object_id", "full_name", "owner", missing.alias("comment_missing"))
                           .join(columns, "full_name", "left")
                           .select("object_id", "full_name", "owner", "comment_missing",
                                   F.coalesce("columns", F.lit(0)).alias("columns"),
                                   F.coalesce("undocumented", F.array().cast("array<string>")).alias("undocumented"))
                           .where(F.col("comment_missing") | (F.size("undocumented") > 0)))


def documentation_gaps(spark: SparkSession, base: str) -> DataFrame:
    return undocumented(_objects(spark, base))


DOCUMENTATION_GAPS_SQL = r"""
WITH o AS (SELECT *, trim(coalesce(comment, '')) = '' AS missing FROM catalog_objects),
c AS (SELECT regexp_extract(full_name, '^(.*)\.[^.]*$', 1) AS full_name, count(*) AS columns,
             list_sort(coalesce(list(regexp_extract(full_name, '[^.]*$')) FILTER (missing), [])) AS undocumented
      FROM o WHERE securable_type = 'COLUMN' GROUP BY 1)
SELECT o.object_id, o.full_name, o.owner, o.missing AS comment_missing, coalesce(c.columns, 0) AS columns,
       coalesce(c.undocumented, []) AS undocumented
FROM o LEFT JOIN c USING (full_name)
WHERE o.securable_type IN ('TABLE', 'VIEW') AND (o.missing OR len(c.undocumented) > 0)
"""


def table_preview(spark: SparkSession, base: str, table: str = "customer", n: int = 10) -> DataFrame:
    """A few rows of the named table, in whatever file format it is stored. Only as many rows as asked for are read."""
    path, fmt = stored_format(spark, base, table)
    return parameterized_scan(spark, None, fmt, path).limit(n)
