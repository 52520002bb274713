"""Audit-log analysis: recent activity, access counts, denials, sessions, dashboards.

The audit log delivers some events twice (same event_id, identical rows),
so every job filters first (the date and action predicates reach the
Parquet scan), projects the few fields it needs and only then drops
repeated event ids, which keeps the de-duplication shuffle small.
Dates are UTC calendar dates; ``as_of`` is always a parameter, never the
wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.columns import count_if, micros, time_slice
from lakeward.operators.latest import once_per
from lakeward.operators.ordered import carry_forward, top_k, with_neighbour
from lakeward.operators.tags import CURRENT_TAGS_SQL, current_tags
from lakeward.sources.tables import read_table

AS_OF = dt.date(2026, 5, 31)
TABLE_ACTIONS = ("getTable", "generateTemporaryTableCredential")
GOVERNANCE_ACTIONS = ("createTable", "generateTemporaryTableCredential", "updatePermissions", "createShare",
                      "updateShare", "createRecipient", "getTable")
SESSION_GAP_MINUTES = 30


def param(key: str) -> Column:
    """A request parameter; NULL when the map or the key is missing."""
    return F.try_element_at(F.col("request_params"), F.lit(key))


def table_object() -> Column:
    """The table an access event names: full_name_arg, or table_full_name for credentials."""
    return F.when(F.col("action_name") == "generateTemporaryTableCredential", param("table_full_name")) \
            .otherwise(param("full_name_arg"))


def since(as_of: dt.date, days: int) -> Column:
    """Inclusive lower bound on event_date with no upper bound."""
    return F.col("event_date") >= F.date_sub(F.lit(as_of), days)


def _audit(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "audit_log")


def user_activity(audit: DataFrame, user: str, as_of: dt.date, days: int = 1, k: int = 50) -> DataFrame:
    events = (audit.where(since(as_of, days) & (F.col("user_identity.email") == user))
                   .select("event_id", "event_time", F.col("user_identity.email").alias("user"),
                           "service_name", "action_name", "request_params")
                   .transform(lambda d: once_per(d, "event_id")))
    return top_k(events, [F.col("event_time").desc(), F.col("event_id").asc()], k)


def audit_user_activity(spark: SparkSession, base: str, user: str = "svc-ingest@plantworks.example",
                        as_of: dt.date = AS_OF, days: int = 1, k: int = 50) -> DataFrame:
    return user_activity(_audit(spark, base), user, as_of, days, k)


AUDIT_USER_ACTIVITY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, event_id) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT event_id, event_time, user_identity.email AS "user", service_name, action_name, request_params
  FROM audit_log WHERE event_date >= DATE '2026-05-31' - INTERVAL 1 DAY
    AND user_identity.email = 'svc-ingest@plantworks.example')
ORDER BY event_time DESC, event_id LIMIT 50
"""


def catalog_actions(audit: DataFrame, service: str, actions, as_of: dt.date, days: int = 1, k: int = 50) -> DataFrame:
    events = (audit.where(since(as_of, days) & (F.col("service_name") == service)
                          & F.col("action_name").isin(*actions))
                   .select("event_id", "event_time", F.col("user_identity.email").alias("user"), "action_name",
                           param("full_name_arg").alias("object"))
                   .transform(lambda d: once_per(d, "event_id")))
    return top_k(events, [F.col("event_time").desc(), F.col("event_id").asc()], k)


def audit_catalog_actions(spark: SparkSession, base: str, service: str = "catalogService",
                          actions=GOVERNANCE_ACTIONS, as_of: dt.date = AS_OF, days: int = 1,
                          k: int = 50) -> DataFrame:
    return catalog_actions(_audit(spark, base), service, actions, as_of, days, k)


AUDIT_CATALOG_ACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY event_time DESC, event_id) AS INTEGER) AS rank, * FROM (
  SELECT DISTINCT event_id, event_time, user_identity.email AS "user", action_name,
         request_params['full_name_arg'] AS object
  FROM audit_log WHERE event_date >= DATE '2026-05-31' - INTERVAL 1 DAY AND service_name = 'catalogService'
    AND action_name IN ({', '.join(repr(a) for a in GOVERNANCE_ACTIONS)}))
ORDER BY event_time DESC, event_id LIMIT 50
"""


def access_counts(audit: DataFrame, catalog: str, schema: str, as_of: dt.date, days: int = 7, k: int = 50,
                  strict: bool = False) -> DataFrame:
    """getTable events per object and reader within the window.

    By default the object matches the LIKE pattern ``catalog.schema%``, so
    sibling schemas (``ops2``, ``ops_archive``) match too and ``_`` is a
    wildcard; ``strict=True`` matches only objects inside ``catalog.schema.``.
    """
    obj = param("full_name_arg")
    match = obj.startswith(f"{catalog}.{schema}.") if strict else obj.like(f"{catalog}.{schema}%")
    events = (audit.where(since(as_of, days) & (F.col("action_name") == "getTable") & match)
                   .select("event_id", obj.alias("object"), F.col("user_identity.email").alias("accessed_by"))
                   .transform(lambda d: once_per(d, "event_id")))
    counted = events.groupBy("object", "accessed_by").agg(F.count("*").alias("access_count"))
    return top_k(counted, [F.col("access_count").desc(), F.col("object").asc(),
                           F.col("accessed_by").asc_nulls_last()], k)


def audit_access_counts(spark: SparkSession, base: str, catalog: str = "fab00", schema: str = "ops",
                        as_of: dt.date = AS_OF, days: int = 7, k: int = 50) -> DataFrame:
    return access_counts(_audit(spark, base), catalog, schema, as_of, days, k)


AUDIT_ACCESS_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY access_count DESC, object, accessed_by NULLS LAST) AS INTEGER) AS rank, *
FROM (
  SELECT object, accessed_by, count(*) AS access_count FROM (
    SELECT DISTINCT event_id, request_params['full_name_arg'] AS object, user_identity.email AS accessed_by
    FROM audit_log WHERE event_date >= DATE '2026-05-31' - INTERVAL 7 DAY AND action_name = 'getTable'
      AND request_params['full_name_arg'] LIKE 'fab00.ops%')
  GROUP BY object, accessed_by)
ORDER BY access_count DESC, object, accessed_by NULLS LAST LIMIT 50
"""


def sensitive_tables(tags: DataFrame) -> DataFrame:
    """catalog.schema.table names with a current sensitivity = confidential tag on the table or a column."""
    return (tags.where((F.col("tag_name") == "sensitivity") & (F.col("tag_value") == "confidential"))
                .select(F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("object"))
                .distinct())


def dashboard(audit: DataFrame, tags: DataFrame) -> DataFrame:
    """Daily sensitive-table reads, permission changes and share creations (zeros kept).

    Only table-access events carry an object, so only they meet the
    sensitive-table set; the other events never enter that join, which keeps
    the many object-less events from piling onto one join key.
    """
    events = (audit.select("event_id", "event_date", "action_name",
                           F.when(F.col("action_name").isin(*TABLE_ACTIONS), table_object()).alias("object"))
                   .transform(lambda d: once_per(d, "event_id")))
    per_day = (events.groupBy("event_date")
                     .agg(count_if(F.col("action_name") == "updatePermissions").alias("permission_changes"),
                          count_if(F.col("action_name") == "createShare").alias("shares_created")))
    reads = (events.where(F.col("object").isNotNull())
                   .join(sensitive_tables(tags), "object")
                   .groupBy("event_date").agg(F.count("*").alias("sensitive_reads")))
    return (per_day.join(reads, "event_date", "left")
                   .select("event_date", F.coalesce("sensitive_reads", F.lit(0)).alias("sensitive_reads"),
                           "permission_changes", "shares_created"))


def audit_dashboard(spark: SparkSession, base: str) -> DataFrame:
    return dashboard(_audit(spark, base), current_tags(read_table(spark, base, "tag_log")))


AUDIT_DASHBOARD_SQL = f"""
WITH s AS (SELECT DISTINCT catalog_name || '.' || schema_name || '.' || table_name AS object
           FROM ({CURRENT_TAGS_SQL}) WHERE tag_name = 'sensitivity' AND tag_value = 'confidential'),
e AS (SELECT DISTINCT event_id, event_date, action_name,
        CASE WHEN action_name = 'getTable' THEN request_params['full_name_arg']
             WHEN action_name = 'generateTemporaryTableCredential' THEN request_params['table_full_name'] END AS object
      FROM audit_log)
SELECT event_date,
       count(*) FILTER (WHERE object IN (SELECT object FROM s)) AS sensitive_reads,
       count(*) FILTER (WHERE action_name = 'updatePermissions') AS permission_changes,
       count(*) FILTER (WHERE action_name = 'createShare') AS shares_created
FROM e GROUP BY event_date
"""


def denied_access(audit: DataFrame) -> DataFrame:
    events = (audit.where(F.col("action_name").isin(*TABLE_ACTIONS) & (F.col("response.status_code") == 403))
                   .select("event_id", "event_time", F.col("user_identity.email").alias("user_email"),
                           table_object().alias("object"))
                   .where(F.col("object").isNotNull())
                   .transform(lambda d: once_per(d, "event_id")))
    return events.groupBy("user_email", "object").agg(F.count("*").alias("denied"),
                                                      F.min("event_time").alias("first_denied"),
                                                      F.max("event_time").alias("last_denied"))


def audit_denied_access(spark: SparkSession, base: str) -> DataFrame:
    return denied_access(_audit(spark, base))


AUDIT_DENIED_ACCESS_SQL = """
SELECT user_email, object, count(*) AS denied, min(event_time) AS first_denied, max(event_time) AS last_denied
FROM (
  SELECT DISTINCT event_id, event_time, user_identity.email AS user_email,
         CASE WHEN action_name = 'getTable' THEN request_params['full_name_arg']
              ELSE request_params['table_full_name'] END AS object
  FROM audit_log WHERE action_name IN ('getTable', 'generateTemporaryTableCredential')
    AND response.status_code = 403)
WHERE object IS NOT NULL GROUP BY user_email, object
"""


def approx_readers(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and an approximate distinct-reader count per table (HyperLogLog++).

    Sketches merge map-side, so the cost per table is a fixed-size register
    array however many reads and readers the table has.
    """
    events = (audit.where((F.col("action_name") == "getTable") & param("full_name_arg").isNotNull()
                          & F.col("user_identity.email").isNotNull())
                   .select("event_id", param("full_name_arg").alias("object"),
                           F.col("user_identity.email").alias("email"))
                   .transform(lambda d: once_per(d, "event_id")))
    return events.groupBy("object").agg(F.count("*").alias("events"),
                                        F.approx_count_distinct("email", rsd).alias("approx_readers"))


def approx_distinct_table_readers(spark: SparkSession, base: str) -> DataFrame:
    return approx_readers(_audit(spark, base))


def sessions(audit: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per user, runs of events separated by more than ``gap_minutes`` of inactivity.

    Session starts are found from each event's predecessor and carried
    forward to the following events; both steps window per (user, hour) so a
    busy service account is spread over many tasks.
    """
    events = (audit.where(F.col("user_identity.email").isNotNull())
                   .select("event_id", "event_time", F.col("user_identity.email").alias("user_email"),
                           F.col("response.status_code").alias("status_code"))
                   .transform(lambda d: once_per(d, "event_id")))
    events = events.withColumn("_hour", time_slice("event_time"))
    prev = with_neighbour(events, ["user_email"], ["event_time", "event_id"], "_hour", [], "prev", "pv")
    gap = micros("event_time") - micros(F.col("pv.event_time"))
    starts = prev.withColumn("_start", F.when(F.col("pv").isNull() | (gap > F.lit(gap_minutes * 60_000_000)),
                                               F.struct("event_time", "event_id")))
    tagged = carry_forward(starts, ["user_email"], ["event_time", "event_id"], "_hour", "_start", "_session")
    return (tagged.groupBy("user_email", "_session")
                  .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                       F.count("*").alias("events"), count_if(F.col("status_code") == 403).alias("denied"))
                  .drop("_session"))


def audit_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions(_audit(spark, base))


AUDIT_USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time, user_identity.email AS user_email,
                  response.status_code AS status_code
           FROM audit_log WHERE user_identity.email IS NOT NULL),
p AS (SELECT *, lag(event_time) OVER (PARTITION BY user_email ORDER BY event_time, event_id) AS prev_time FROM e),
s AS (SELECT *, sum(CASE WHEN prev_time IS NULL OR event_time - prev_time > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_email ORDER BY event_time, event_id) AS sid FROM p)
SELECT user_email, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE status_code = 403) AS denied
FROM s GROUP BY user_email, sid
"""
