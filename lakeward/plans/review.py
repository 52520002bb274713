"""Access review: unused grants and tables, grants that point nowhere, readers of sensitive tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.identity import ALL_USERS
from lakeward.operators.grants import GRANT_KEY, grants_in_force
from lakeward.operators.graph import nearest
from lakeward.operators.latest import once_per
from lakeward.operators.tags import CURRENT_TAGS_SQL, current_tags
from lakeward.plans.audit import AS_OF, TABLE_ACTIONS, param, sensitive_tables, since, table_object
from lakeward.plans.lineage import table_edges
from lakeward.plans.privileges import ALL_PRIVILEGES, CURRENT_GRANTS_SQL, user_principals
from lakeward.sources.tables import read_table

GRANTABLE = ("CATALOG", "SCHEMA", "TABLE", "VIEW", "SHARE")
IDLE_DAYS = 30


def dangling(grants: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """Grants in force on catalogs, schemas, tables, views or shares missing from the catalog.

    Grants on views are logged with the type TABLE, so tables and views count as one type.
    """
    kind = F.when(F.col("securable_type") == "VIEW", "TABLE").otherwise(F.col("securable_type"))
    known = catalog_objects.select(kind.alias("kind"), "full_name").distinct()
    return (grants.where(F.col("securable_type").isin(*GRANTABLE)).withColumn("kind", kind)
                  .join(known, ["kind", "full_name"], "left_anti")
                  .select("principal", "privilege", "securable_type", "full_name"))


def dangling_grants(spark: SparkSession, base: str) -> DataFrame:
    return dangling(grants_in_force(read_table(spark, base, "grant_log")), read_table(spark, base, "catalog_objects"))


DANGLING_GRANTS_SQL = f"""
SELECT g.* FROM ({CURRENT_GRANTS_SQL}) g
WHERE g.securable_type IN ({', '.join(repr(t) for t in GRANTABLE)})
  AND NOT EXISTS (SELECT 1 FROM catalog_objects o
                  WHERE replace(o.securable_type, 'VIEW', 'TABLE') = replace(g.securable_type, 'VIEW', 'TABLE')
                    AND o.full_name = g.full_name)
"""


def idle_holders(grants: DataFrame, memberships: DataFrame, audit: DataFrame, as_of: dt.date,
                 days: int = IDLE_DAYS) -> DataFrame:
    """Users holding grants in force directly, with no audit event in the last ``days`` days.

    One row per user: the number of direct grants they hold and their last
    event date overall (NULL if they never appear in the audit log).
    """
    users = memberships.select("user_email").distinct()
    held = (grants.join(users, grants.principal == users.user_email, "left_semi")
                  .groupBy(F.col("principal").alias("user_email")).agg(F.count("*").alias("direct_grants")))
    activity = (audit.where(F.col("user_identity.email").isNotNull())
                     .groupBy(F.col("user_identity.email").alias("user_email"))
                     .agg(F.max("event_date").alias("last_event_date")))
    recent = (audit.where(since(as_of, days) & F.col("user_identity.email").isNotNull())
                   .select(F.col("user_identity.email").alias("user_email")).distinct())
    return (held.join(recent, "user_email", "left_anti")
                .join(activity, "user_email", "left"))


def dormant_grant_holders(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = IDLE_DAYS) -> DataFrame:
    return idle_holders(grants_in_force(read_table(spark, base, "grant_log")), read_table(spark, base, "memberships"),
                        read_table(spark, base, "audit_log"), as_of, days)


DORMANT_GRANT_HOLDERS_SQL = f"""
WITH g AS ({CURRENT_GRANTS_SQL}),
held AS (SELECT principal AS user_email, count(*) AS direct_grants FROM g
         WHERE principal IN (SELECT user_email FROM memberships) GROUP BY principal),
act AS (SELECT user_identity.email AS user_email, max(event_date) AS last_event_date FROM audit_log
        WHERE user_identity.email IS NOT NULL GROUP BY 1)
SELECT h.user_email, h.direct_grants, a.last_event_date FROM held h LEFT JOIN act a USING (user_email)
WHERE NOT EXISTS (SELECT 1 FROM audit_log l WHERE l.user_identity.email = h.user_email
                  AND l.event_date >= DATE '2026-05-31' - INTERVAL {IDLE_DAYS} DAY)
"""


def sensitive_readers(audit: DataFrame, tags: DataFrame, as_of: dt.date, days: int = IDLE_DAYS) -> DataFrame:
    """Per sensitive table and reader: successful getTable reads within the window."""
    reads = (audit.where(since(as_of, days) & (F.col("action_name") == "getTable")
                         & (F.col("response.status_code") == 200))
                  .select("event_id", param("full_name_arg").alias("object"),
                          F.col("user_identity.email").alias("reader"))
                  .where(F.col("object").isNotNull())
                  .transform(lambda d: once_per(d, "event_id")))
    return (reads.join(sensitive_tables(tags), "object")
                 .groupBy("object", "reader").agg(F.count("*").alias("reads")))


def sensitive_table_readers(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = IDLE_DAYS) -> DataFrame:
    return sensitive_readers(read_table(spark, base, "audit_log"), current_tags(read_table(spark, base, "tag_log")),
                             as_of, days)


SENSITIVE_TABLE_READERS_SQL = f"""
WITH s AS (SELECT DISTINCT catalog_name || '.' || schema_name || '.' || table_name AS object
           FROM ({CURRENT_TAGS_SQL}) WHERE tag_name = 'sensitivity' AND tag_value = 'confidential'),
r AS (SELECT DISTINCT event_id, request_params['full_name_arg'] AS object, user_identity.email AS reader
      FROM audit_log WHERE event_date >= DATE '2026-05-31' - INTERVAL {IDLE_DAYS} DAY
        AND action_name = 'getTable' AND response.status_code = 200)
SELECT object, reader, count(*) AS reads FROM r WHERE object IN (SELECT object FROM s) GROUP BY ALL
"""


def table_reads(audit: DataFrame) -> DataFrame:
    """(event_id, event_time, reader, object) of every successful table read, each event once."""
    return (audit.where(F.col("action_name").isin(*TABLE_ACTIONS) & (F.col("response.status_code") == 200))
                 .select("event_id", "event_time", F.col("user_identity.email").alias("reader"), table_object().alias("object"))
                 .where(F.col("object").isNotNull())
                 .transform(lambda d: once_per(d, "event_id")))


TABLE_READS_SQL = """
SELECT DISTINCT event_id, event_time, event_date, user_identity.email AS reader,
       CASE action_name WHEN 'getTable' THEN request_params['full_name_arg'] ELSE request_params['table_full_name'] END AS object
FROM audit_log WHERE action_name IN ('getTable', 'generateTemporaryTableCredential') AND response.status_code = 200
"""


def unused(catalog_objects: DataFrame, audit: DataFrame, lineage: DataFrame, as_of: dt.date, days: int = IDLE_DAYS) -> DataFrame:
    """Tables and views that nobody read in the last ``days`` days and that nothing in use derives from.

    Shared tables are in use. Use is passed from each table to those it derives from,
    so tables that only feed each other stay unused. ``last_written`` is the latest
    lineage record that names the table as target.
    """
    read = table_reads(audit.where(since(as_of, days))).select(F.col("object").alias("a"))
    shared = catalog_objects.where("securable_type = 'SHARE'").select(F.explode("shared_objects").alias("a"))
    seeds = read.unionByName(shared).distinct()
    passed = nearest(table_edges(lineage).select(F.col("target").alias("a"), F.col("source").alias("b")), seeds)
    in_use = seeds.select(F.col("a").alias("full_name")).unionByName(passed.select(F.col("node").alias("full_name")))
    written = lineage.groupBy(F.col("target_table_full_name").alias("full_name")).agg(F.max("event_time").alias("last_written"))
    return (catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW"))
                           .join(in_use, "full_name", "left_anti").join(written, "full_name", "left")
                           .select("object_id", "full_name", "owner", "last_written"))


def unused_assets(spark: SparkSession, base: str, as_of: dt.date = AS_OF, days: int = IDLE_DAYS) -> DataFrame:
    """Tables and views that could be retired."""
    return unused(read_table(spark, base, "catalog_objects"), read_table(spark, base, "audit_log"),
                  read_table(spark, base, "lineage_edges"), as_of, days)


UNUSED_ASSETS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT source_table_full_name AS s, target_table_full_name AS t FROM lineage_edges),
used(name) AS (
  SELECT object FROM ({TABLE_READS_SQL}) WHERE event_date >= DATE '{AS_OF}' - INTERVAL {IDLE_DAYS} DAY
  UNION SELECT unnest(shared_objects) FROM catalog_objects WHERE securable_type = 'SHARE'
  UNION SELECT e.s FROM used JOIN e ON e.t = used.name)
SELECT object_id, full_name, owner, (SELECT max(event_time) FROM lineage_edges WHERE target_table_full_name = full_name) AS last_written
FROM catalog_objects o WHERE securable_type IN ('TABLE', 'VIEW') AND NOT EXISTS (SELECT 1 FROM used WHERE name = o.full_name)
"""


def grant_usage(grants: DataFrame, memberships: DataFrame, audit: DataFrame) -> DataFrame:
    """Every grant that allows reading, with the reads it covered, their readers and the last one.

    Reads are counted per reader and table, then per reader and securable (the table, its
    schema, its catalog), and only then meet the reader's groups, so the join grows with
    readers and tables and not with the log.
    """
    parts = F.split("object", r"\.")
    schema = F.concat_ws(".", parts[0], parts[1])
    counts = [F.sum("reads").alias("reads"), F.max("last_read").alias("last_read")]
    per_table = (table_reads(audit).where(F.col("reader").isNotNull() & (F.size(parts) == 3))
                 .groupBy("reader", "object").agg(F.count("*").alias("reads"), F.max("event_time").alias("last_read")))
    covers = F.create_map(F.lit("CATALOG"), parts[0], F.lit("SCHEMA"), schema, F.lit("TABLE"), F.col("object"))
    per_securable = (per_table.select("reader", "reads", "last_read", F.explode(covers).alias("securable_type", "full_name"))
                              .groupBy("reader", "securable_type", "full_name").agg(*counts))
    readers = per_table.select(F.col("reader").alias("user_email")).distinct()
    principals = (user_principals(memberships)
                  .unionByName(readers.select("user_email", F.explode(F.array("user_email", F.lit(ALL_USERS))).alias("principal")))
                  .distinct())
    used = (per_securable.join(principals, F.col("reader") == F.col("user_email"))
                         .groupBy("principal", "securable_type", "full_name").agg(*counts, F.count("*").alias("readers")))
    reading = grants.where(F.col("privilege").isin("SELECT", ALL_PRIVILEGES) & F.col("securable_type").isin("CATALOG", "SCHEMA", "TABLE"))
    return (reading.join(used, ["principal", "securable_type", "full_name"], "left")
                   .select(*GRANT_KEY, F.coalesce("reads", F.lit(0)).alias("reads"), F.coalesce("readers", F.lit(0)).alias("readers"), "last_read"))


def grant_usage_review(spark: SparkSession, base: str) -> DataFrame:
    """Which read grants are used, by how many readers and until when."""
    return grant_usage(grants_in_force(read_table(spark, base, "grant_log")), read_table(spark, base, "memberships"),
                       read_table(spark, base, "audit_log"))


GRANT_USAGE_REVIEW_SQL = f"""
WITH r AS (SELECT *, string_split(object, '.') AS p FROM ({TABLE_READS_SQL}) WHERE reader IS NOT NULL AND len(string_split(object, '.')) = 3),
m AS (SELECT user_email, group_name AS principal FROM memberships
      UNION SELECT reader, reader FROM r UNION SELECT reader, 'account users' FROM r),
c AS (SELECT event_id, event_time, reader, m.principal,
             unnest([{{'k': 'CATALOG', 'n': p[1]}}, {{'k': 'SCHEMA', 'n': p[1] || '.' || p[2]}}, {{'k': 'TABLE', 'n': object}}]) AS o
      FROM r JOIN m ON m.user_email = r.reader)
SELECT g.principal, g.privilege, g.securable_type, g.full_name, count(DISTINCT event_id) AS reads,
       count(DISTINCT reader) AS readers, max(event_time) AS last_read
FROM ({CURRENT_GRANTS_SQL}) g LEFT JOIN c ON c.principal = g.principal AND c.o.k = g.securable_type AND c.o.n = g.full_name
WHERE g.privilege IN ('SELECT', 'ALL PRIVILEGES') AND g.securable_type IN ('CATALOG', 'SCHEMA', 'TABLE')
GROUP BY ALL
"""
