"""Tag governance jobs: validation, current tags, policy bindings and governed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import last_part, percent
from lakeward.functions.identity import ADMIN_GROUPS, ALL_USERS, SEGMENT_GROUPS
from lakeward.operators.joins import pair_with_all
from lakeward.operators.tags import (CURRENT_TAGS_SQL, GOVERNED_TAGS, TAG_VALID_SQL, current_tags as replay_tags,
                                     tag_value_valid)
from lakeward.plans.policies import DEFAULT_POLICIES, AccessDenied, GovernedReader, bindings, policies_frame
from lakeward.plans.privileges import access_decisions, current_grants
from lakeward.sources.sinks import record_read
from lakeward.sources.tables import read_table

CUSTOMER_TABLE = "main.sales.customer"
CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def _tags(spark: SparkSession, base: str) -> DataFrame:
    return replay_tags(read_table(spark, base, "tag_log"))


def tag_checks(tag_log: DataFrame) -> DataFrame:
    return (tag_log.where(F.col("op") == "SET")
                   .select("seq", "tag_name", "tag_value", tag_value_valid().alias("valid")))


def validate_tags(spark: SparkSession, base: str) -> DataFrame:
    return tag_checks(read_table(spark, base, "tag_log"))


VALIDATE_TAGS_SQL = f"SELECT seq, tag_name, tag_value, {TAG_VALID_SQL} AS valid FROM tag_log WHERE op = 'SET'"


def current_tags(spark: SparkSession, base: str) -> DataFrame:
    return _tags(spark, base)


def policy_bindings(spark: SparkSession, base: str) -> DataFrame:
    return bindings(policies_frame(spark), _tags(spark, base))


POLICY_BINDINGS_SQL = f"""
WITH t AS ({CURRENT_TAGS_SQL}),
p(policy_name, kind, scope, tag_name, tag_value) AS (VALUES
  {', '.join(f"('{p.name}', '{p.kind}', '{p.scope}', '{p.tag_name}', '{p.tag_value}')" for p in DEFAULT_POLICIES)})
SELECT p.policy_name, p.kind, t.catalog_name || '.' || t.schema_name || '.' || t.table_name AS table_full_name,
       t.column_name
FROM p JOIN t ON t.column_name IS NOT NULL AND t.tag_name = p.tag_name AND t.tag_value = p.tag_value
  AND t.catalog_name || '.' || t.schema_name = p.scope
"""


def _tags_on(table_full_name: str, tag_name: str, tag_value: str) -> str:
    cat, sch, tbl = table_full_name.split(".")
    return (f"SELECT column_name FROM ({CURRENT_TAGS_SQL}) WHERE catalog_name = '{cat}' AND schema_name = '{sch}' "
            f"AND table_name = '{tbl}' AND column_name IS NOT NULL AND tag_name = '{tag_name}' "
            f"AND tag_value = '{tag_value}'")


def column_mask_customer(spark: SparkSession, base: str, groups=("sales_automobile",)) -> DataFrame:
    """customer with its confidential-tagged columns nulled for non-admin groups."""
    reader = GovernedReader(_tags(spark, base), tuple(p for p in DEFAULT_POLICIES if p.kind == "COLUMN MASK"))
    return reader.apply(read_table(spark, base, "customer"), CUSTOMER_TABLE, set(groups) | {ALL_USERS})


COLUMN_MASK_CUSTOMER_SQL = "WITH m AS (" + _tags_on(CUSTOMER_TABLE, "sensitivity", "confidential") + ") SELECT " + \
    ", ".join(f"CASE WHEN '{c}' IN (SELECT column_name FROM m) THEN NULL ELSE {c} END AS {c}"
              for c in CUSTOMER_COLUMNS) + " FROM customer"


def row_filter_customer(spark: SparkSession, base: str, groups=("sales_automobile", "sales_building")) -> DataFrame:
    """customer rows that pass the segment row filter for the given groups."""
    reader = GovernedReader(_tags(spark, base), tuple(p for p in DEFAULT_POLICIES if p.kind == "ROW FILTER"))
    return reader.apply(read_table(spark, base, "customer"), CUSTOMER_TABLE, set(groups) | {ALL_USERS})


def _filter_sql(segments: list[str]) -> str:
    allowed = ", ".join(f"'{s}'" for s in segments) or "NULL"
    return " AND ".join(f"('{c}' NOT IN (SELECT column_name FROM f) OR CAST({c} AS VARCHAR) IN ({allowed}))"
                        for c in CUSTOMER_COLUMNS)


ROW_FILTER_CUSTOMER_SQL = "WITH f AS (" + _tags_on(CUSTOMER_TABLE, "domain", "sales") + \
    ") SELECT * FROM customer WHERE " + _filter_sql(["AUTOMOBILE", "BUILDING"])


def user_groups(memberships: DataFrame, user: str) -> set[str]:
    """One user's groups (a handful of rows) plus the implicit all-users group."""
    rows = memberships.where(F.col("user_email") == user).select("group_name").distinct().collect()
    return {r.group_name for r in rows} | {ALL_USERS}


def governed_table_read(spark: SparkSession, table: DataFrame, table_full_name: str, user: str | None,
                        grants: DataFrame, memberships: DataFrame, catalog_objects: DataFrame,
                        tags: DataFrame, on_denied: str = "raise") -> DataFrame:
    """Read ``table`` as ``user``: access check, row filters on raw values, then masks.

    Without a ``user``, the one who runs the session reads.

    The access decision concerns one user and one table, so its single row
    is collected to decide; table rows never reach the Spark driver. Every read
    is recorded in the audit trail. When a privilege is missing the read is
    refused with ``AccessDenied`` (``on_denied="raise"``) or returns no rows
    (``on_denied="empty"``).
    """
    user = user or spark.range(1).select(F.current_user()).first()[0]
    request = spark.createDataFrame([(user, table_full_name)], "user_email string, table_full_name string")
    decision = access_decisions(request, grants, memberships, catalog_objects).collect()
    allowed = bool(decision and decision[0].allowed)
    missing = list(decision[0].missing) if decision else ["SELECT", "USE CATALOG", "USE SCHEMA"]
    record_read(spark, user, table_full_name, allowed, ",".join(missing))
    if not allowed:
        if on_denied == "raise":
            raise AccessDenied(f"{user} lacks {', '.join(missing)} on {table_full_name}")
        return table.limit(0)
    return GovernedReader(tags).apply(table, table_full_name, user_groups(memberships, user))


def governed_read(spark: SparkSession, base: str, user: str = "gov.admin@plantworks.example",
                  on_denied: str = "empty") -> DataFrame:
    return governed_table_read(spark, read_table(spark, base, "customer"), CUSTOMER_TABLE, user,
                               current_grants(spark, base), read_table(spark, base, "memberships"),
                               read_table(spark, base, "catalog_objects"), _tags(spark, base), on_denied)


def _governed_customer_sql(user: str) -> str:
    from lakeward.plans.privileges import CHECK_ACCESS_SQL
    access = CHECK_ACCESS_SQL.replace("SELECT DISTINCT user_email, table_full_name FROM query_log",
                                      f"SELECT '{user}' AS user_email, '{CUSTOMER_TABLE}' AS table_full_name")
    admin = f"(SELECT count(*) > 0 FROM memberships WHERE user_email = '{user}' AND group_name IN " \
            f"({', '.join(repr(g) for g in ADMIN_GROUPS)}))"
    seg_case = " ".join(f"WHEN '{grp}' THEN '{seg}'" for seg, grp in SEGMENT_GROUPS.items())
    segs = f"(SELECT CASE group_name {seg_case} END FROM memberships WHERE user_email = '{user}')"
    filt = " AND ".join(f"('{c}' NOT IN (SELECT column_name FROM f) OR CAST({c} AS VARCHAR) IN {segs})"
                        for c in CUSTOMER_COLUMNS)
    cols = ", ".join(f"CASE WHEN NOT {admin} AND '{c}' IN (SELECT column_name FROM m) THEN NULL ELSE {c} END AS {c}"
                     for c in CUSTOMER_COLUMNS)
    return (f"WITH f AS ({_tags_on(CUSTOMER_TABLE, 'domain', 'sales')}), "
            f"m AS ({_tags_on(CUSTOMER_TABLE, 'sensitivity', 'confidential')}) "
            f"SELECT {cols} FROM customer WHERE (SELECT bool_and(allowed) FROM ({access})) "
            f"AND ({admin} OR ({filt}))")


GOVERNED_READ_SQL = _governed_customer_sql("gov.admin@plantworks.example")


def visibility(customer: DataFrame, memberships: DataFrame) -> DataFrame:
    """Per user and segment: customer rows visible under the row filter, and the mask state.

    Customers are counted per segment first; users then meet those few
    counts, admins through a salted all-pairs join, others through their
    sales groups.
    """
    per_segment = customer.groupBy("c_mktsegment").agg(F.count("*").alias("visible_rows"))
    flags = memberships.groupBy("user_email").agg(
        F.bool_or(F.col("group_name").isin(*ADMIN_GROUPS)).alias("_admin"))
    admins = flags.where(F.col("_admin")).select("user_email")
    admin_rows = pair_with_all(admins, per_segment).withColumn("acctbal_masked", F.lit(False))
    group_segments = F.create_map(*[x for seg, grp in SEGMENT_GROUPS.items() for x in (F.lit(grp), F.lit(seg))])
    entitled = (memberships.join(flags.where(~F.col("_admin")), "user_email")
                           .select("user_email", group_segments[F.col("group_name")].alias("c_mktsegment"))
                           .where(F.col("c_mktsegment").isNotNull()).distinct())
    other_rows = entitled.join(per_segment, "c_mktsegment").withColumn("acctbal_masked", F.lit(True))
    cols = ["user_email", "c_mktsegment", "visible_rows", "acctbal_masked"]
    return admin_rows.select(*cols).unionByName(other_rows.select(*cols))


def visibility_report(spark: SparkSession, base: str) -> DataFrame:
    return visibility(read_table(spark, base, "customer"), read_table(spark, base, "memberships"))


VISIBILITY_REPORT_SQL = f"""
WITH seg AS (SELECT c_mktsegment, count(*) AS visible_rows FROM customer GROUP BY c_mktsegment),
u AS (SELECT user_email, bool_or(group_name IN ({', '.join(repr(g) for g in ADMIN_GROUPS)})) AS adm
      FROM memberships GROUP BY user_email),
e AS (SELECT DISTINCT m.user_email,
        CASE m.group_name {' '.join(f"WHEN '{grp}' THEN '{seg}'" for seg, grp in SEGMENT_GROUPS.items())} END AS s
      FROM memberships m JOIN u USING (user_email) WHERE NOT u.adm)
SELECT u.user_email, seg.c_mktsegment, seg.visible_rows, false AS acctbal_masked FROM u, seg WHERE u.adm
UNION ALL
SELECT e.user_email, seg.c_mktsegment, seg.visible_rows, true FROM e JOIN seg ON seg.c_mktsegment = e.s
"""


def tags_in_schema(tags: DataFrame, catalog: str, schema: str, column_level: bool) -> DataFrame:
    scoped = tags.where((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema))
    if column_level:
        return scoped.where(F.col("column_name").isNotNull()).select("table_name", "column_name", "tag_name",
                                                                      "tag_value")
    return scoped.where(F.col("column_name").isNull()).select("table_name", "tag_name", "tag_value")


def table_tags_report(spark: SparkSession, base: str, catalog: str = "main", schema: str = "sales") -> DataFrame:
    return tags_in_schema(_tags(spark, base), catalog, schema, column_level=False)


TABLE_TAGS_REPORT_SQL = f"""
SELECT table_name, tag_name, tag_value FROM ({CURRENT_TAGS_SQL})
WHERE catalog_name = 'main' AND schema_name = 'sales' AND column_name IS NULL
"""


def column_tags_report(spark: SparkSession, base: str, catalog: str = "main", schema: str = "sales") -> DataFrame:
    return tags_in_schema(_tags(spark, base), catalog, schema, column_level=True)


COLUMN_TAGS_REPORT_SQL = f"""
SELECT table_name, column_name, tag_name, tag_value FROM ({CURRENT_TAGS_SQL})
WHERE catalog_name = 'main' AND schema_name = 'sales' AND column_name IS NOT NULL
"""


def usage(tags: DataFrame, governed=GOVERNED_TAGS) -> DataFrame:
    """Table and column uses per tag key; governed keys appear even when unused."""
    used = tags.groupBy("tag_name").agg(F.count(F.when(F.col("column_name").isNull(), 1)).alias("table_uses"),
                                        F.count(F.when(F.col("column_name").isNotNull(), 1)).alias("column_uses"))
    spark = tags.sparkSession
    zeros = spark.createDataFrame([(k, 0, 0) for k in governed], "tag_name string, table_uses long, column_uses long")
    return (used.unionByName(zeros).groupBy("tag_name")
                .agg(F.sum("table_uses").cast("long").alias("table_uses"),
                     F.sum("column_uses").cast("long").alias("column_uses")))


def tag_usage(spark: SparkSession, base: str) -> DataFrame:
    return usage(_tags(spark, base))


TAG_USAGE_SQL = f"""
SELECT tag_name, CAST(sum(t) AS BIGINT) AS table_uses, CAST(sum(c) AS BIGINT) AS column_uses FROM (
  SELECT tag_name, count(*) FILTER (WHERE column_name IS NULL) AS t,
         count(*) FILTER (WHERE column_name IS NOT NULL) AS c
  FROM ({CURRENT_TAGS_SQL}) GROUP BY tag_name
  UNION ALL SELECT * FROM (VALUES {', '.join(f"('{k}', 0, 0)" for k in GOVERNED_TAGS)}))
GROUP BY tag_name
"""


def search(catalog_objects: DataFrame, tags: DataFrame, text: str = "", tag_name: str | None = None,
           tag_value: str | None = None) -> DataFrame:
    """Tables and views whose name contains ``text`` (any case) and that carry a table tag."""
    assets = catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW"))
    if text:
        assets = assets.where(F.lower(last_part("full_name")).contains(text.lower()))
    if tag_name is not None:
        tagged = (tags.where(F.col("column_name").isNull() & (F.col("tag_name") == tag_name)
                             & (F.col("tag_value") == F.lit(tag_value)))
                      .select(F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("full_name")))
        assets = assets.join(tagged, "full_name", "left_semi")
    return assets.select("full_name", "securable_type", "certified")


def search_assets(spark: SparkSession, base: str, text: str = "", tag_name: str = "domain",
                  tag_value: str = "procurement") -> DataFrame:
    return search(read_table(spark, base, "catalog_objects"), _tags(spark, base), text, tag_name, tag_value)


SEARCH_ASSETS_SQL = f"""
SELECT full_name, securable_type, certified FROM catalog_objects o
WHERE securable_type IN ('TABLE', 'VIEW') AND EXISTS (
  SELECT 1 FROM ({CURRENT_TAGS_SQL}) t
  WHERE t.column_name IS NULL AND t.tag_name = 'domain' AND t.tag_value = 'procurement'
    AND t.catalog_name || '.' || t.schema_name || '.' || t.table_name = o.full_name)
"""



# Parts of column names that suggest personal or financial data.
SENSITIVE_WORDS = ("email", "phone", "address", "birth", "salary", "balance", "acctbal")


def coverage(catalog_objects: DataFrame, tags: DataFrame, words=SENSITIVE_WORDS) -> DataFrame:
    """Per schema, how many columns have a sensitivity tag, and the untagged ones with a name like ``words``.

    Columns whose full name isn't of the form catalog.schema.table.column belong to no schema and don't count.
    """
    parts = F.split("full_name", r"\.")
    place = ["catalog_name", "schema_name", "table_name", "column_name"]
    columns = (catalog_objects.where((F.col("securable_type") == "COLUMN") & (F.size(parts) == len(place))).select("full_name").distinct()
                              .select("full_name", *[parts[k].alias(name) for k, name in enumerate(place)]))
    tagged = (tags.where((F.col("tag_name") == "sensitivity") & F.col("column_name").isNotNull())
                  .select(*place, F.lit(True).alias("tagged")))
    suspect = F.col("tagged").isNull() & F.lower("column_name").rlike("|".join(words))
    return (columns.join(tagged, place, "left")
                   .groupBy(F.concat_ws(".", "catalog_name", "schema_name").alias("schema_full_name"))
                   .agg(F.count("*").alias("columns"), F.count("tagged").alias("tagged_columns"),
                        F.sort_array(F.collect_list(F.when(suspect, F.col("full_name")))).alias("suspects"))
                   .select("schema_full_name", "columns", "tagged_columns",
                           percent("tagged_columns", "columns", 1).alias("tagged_pct"), "suspects"))


def tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    return coverage(read_table(spark, base, "catalog_objects"), _tags(spark, base))


TAG_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT [catalog_name, schema_name, table_name, column_name] AS parts FROM ({CURRENT_TAGS_SQL})
           WHERE tag_name = 'sensitivity' AND column_name IS NOT NULL),
c AS (SELECT full_name, string_split(full_name, '.') AS parts FROM catalog_objects WHERE securable_type = 'COLUMN'
      AND len(string_split(full_name, '.')) = 4 GROUP BY ALL),
m AS (SELECT c.*, t.parts IS NOT NULL AS tagged FROM c LEFT JOIN t ON c.parts = t.parts)
SELECT parts[1] || '.' || parts[2] AS schema_full_name, count(*) AS columns, count(*) FILTER (tagged) AS tagged_columns,
       (2000 * count(*) FILTER (tagged) + count(*)) // (2 * count(*)) / 10.0 AS tagged_pct,
       list_sort(coalesce(list(full_name) FILTER (NOT tagged AND regexp_matches(lower(parts[4]), '{'|'.join(SENSITIVE_WORDS)}')), []))
         AS suspects
FROM m GROUP BY 1
"""


def ambiguous(tags: DataFrame, tag_name: str, tag_value: str) -> DataFrame:
    """Tables on which one tag marks two or more columns, so that a filter can't tell which to use."""
    return (tags.where((F.col("tag_name") == tag_name) & (F.col("tag_value") == tag_value) & F.col("column_name").isNotNull())
                .groupBy(F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("table_full_name"))
                .agg(F.sort_array(F.collect_set("column_name")).alias("columns"))
                .where(F.size("columns") > 1))


def ambiguous_row_filters(spark: SparkSession, base: str) -> DataFrame:
    """Tables whose rows can't be filtered by sales domain; a governed read refuses them."""
    return ambiguous(_tags(spark, base), "domain", "sales")


AMBIGUOUS_ROW_FILTERS_SQL = f"""
SELECT catalog_name || '.' || schema_name || '.' || table_name AS table_full_name, list_sort(list(DISTINCT column_name)) AS columns
FROM ({CURRENT_TAGS_SQL}) WHERE tag_name = 'domain' AND tag_value = 'sales' AND column_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT column_name) > 1
"""
