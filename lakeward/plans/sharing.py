"""Data sharing: which recipient may read which table, and serving shared tables live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators.grants import grants_in_force
from lakeward.operators.tags import current_tags
from lakeward.plans.orders import ORDER_SUMMARY_SQL, summary_from_tables
from lakeward.plans.policies import DEFAULT_POLICIES
from lakeward.plans.privileges import CURRENT_GRANTS_SQL
from lakeward.sources.tables import FACTORY_TABLES, ORDER_TABLES, read_table


class ShareRefused(PermissionError):
    pass


def share_readers(catalog_objects: DataFrame, grants: DataFrame) -> DataFrame:
    """(recipient, share) for every recipient that a grant in force lets read a share."""
    recipients = (catalog_objects.where(F.col("securable_type") == "RECIPIENT")
                                 .select(F.col("full_name").alias("recipient")).distinct())
    return (grants.where((F.col("securable_type") == "SHARE") & (F.col("privilege") == "SELECT"))
                  .select(F.col("principal").alias("recipient"), F.col("full_name").alias("share"))
                  .join(recipients, "recipient", "left_semi"))


def entitlements(catalog_objects: DataFrame, grants: DataFrame) -> DataFrame:
    """(share, recipient, table_full_name) for every entitled recipient and shared table."""
    shares = (catalog_objects.where(F.col("securable_type") == "SHARE")
                             .select(F.col("full_name").alias("share"),
                                     F.explode(F.coalesce(F.col("shared_objects"),
                                                          F.array().cast("array<string>"))).alias("table_full_name"))
                             .distinct())
    return share_readers(catalog_objects, grants).join(shares, "share").select("share", "recipient", "table_full_name")


def share_entitlements(spark: SparkSession, base: str) -> DataFrame:
    return entitlements(read_table(spark, base, "catalog_objects"), grants_in_force(read_table(spark, base, "grant_log")))


SHARE_ENTITLEMENTS_SQL = f"""
WITH s AS (SELECT DISTINCT full_name AS share, unnest(shared_objects) AS table_full_name
           FROM catalog_objects WHERE securable_type = 'SHARE'),
r AS (SELECT DISTINCT full_name AS recipient FROM catalog_objects WHERE securable_type = 'RECIPIENT'),
g AS (SELECT principal AS recipient, full_name AS share FROM ({CURRENT_GRANTS_SQL})
      WHERE securable_type = 'SHARE' AND privilege = 'SELECT' AND principal IN (SELECT recipient FROM r))
SELECT g.share, g.recipient, s.table_full_name FROM g JOIN s USING (share)
"""


def policy_bound(tags: DataFrame, table_full_name: str, policies=DEFAULT_POLICIES) -> DataFrame:
    """Current column tags of one table that bind a mask or filter policy."""
    cat, sch, tbl = table_full_name.split(".")
    cond = None
    for p in policies:
        if p.scope != f"{cat}.{sch}":
            continue
        c = (F.col("tag_name") == p.tag_name) & (F.col("tag_value") == p.tag_value)
        cond = c if cond is None else cond | c
    mine = tags.where((F.col("catalog_name") == cat) & (F.col("schema_name") == sch) & (F.col("table_name") == tbl)
                      & F.col("column_name").isNotNull())
    return mine.where(cond) if cond is not None else mine.limit(0)


def check_shared_read(spark: SparkSession, catalog_objects: DataFrame, grants: DataFrame, tags: DataFrame,
                      recipient: str, table_full_name: str) -> None:
    """Raise ``ShareRefused`` unless the recipient is entitled and no policy binds the table.

    Both checks reduce to whether a tiny filtered result is empty.
    """
    ent = entitlements(catalog_objects, grants).where(
        (F.col("recipient") == recipient) & (F.col("table_full_name") == table_full_name))
    if ent.isEmpty():
        raise ShareRefused(f"{recipient} is not entitled to {table_full_name}")
    if not policy_bound(tags, table_full_name).isEmpty():
        raise ShareRefused(f"{table_full_name} carries a column mask or row filter and cannot be shared")


SUMMARY = "main.sales.order_analysis_summary"
# Where the live rows of shared tables come from, by schema.
SOURCES = {"main.sales": ORDER_TABLES, "main.factory": FACTORY_TABLES}


def live_table(spark: SparkSession, base: str, table_full_name: str) -> DataFrame:
    """The present rows of a table: computed for the order summary, read for the master and fact tables."""
    if table_full_name == SUMMARY:
        return summary_from_tables(spark, base)
    return read_table(spark, base, table_full_name.rpartition(".")[2])


def shared_read(spark: SparkSession, base: str, recipient: str = "recipient_partner_a", table: str = SUMMARY) -> DataFrame:
    """Serve a shared table live to an entitled recipient; it is never copied.

    Tables that the recipient isn't entitled to, that carry a mask or row filter, or that have no source are refused.
    """
    schema, _, name = table.rpartition(".")
    if table != SUMMARY and name not in SOURCES.get(schema, ()):
        raise ShareRefused(f"{table} has no source to serve it from")
    check_shared_read(spark, read_table(spark, base, "catalog_objects"),
                      grants_in_force(read_table(spark, base, "grant_log")),
                      current_tags(read_table(spark, base, "tag_log")), recipient, table)
    return live_table(spark, base, table)


SHARED_READ_SQL = ORDER_SUMMARY_SQL


def contents(catalog_objects: DataFrame, grants: DataFrame) -> DataFrame:
    """Every share with each table in it and the number of recipients that can read the share.

    A share without tables has one row with a null table.
    """
    shares = catalog_objects.where(F.col("securable_type") == "SHARE")
    tables = (shares.select(F.col("full_name").alias("share"), F.explode("shared_objects").alias("table_full_name"))
                    .where("table_full_name IS NOT NULL").distinct())
    readers = share_readers(catalog_objects, grants).groupBy("share").agg(F.count_distinct("recipient").alias("recipients"))
    return (shares.select(F.col("full_name").alias("share")).distinct().join(tables, "share", "left")
                  .join(readers, "share", "left")
                  .select("share", "table_full_name", F.coalesce("recipients", F.lit(0)).alias("recipients")))


def share_contents(spark: SparkSession, base: str) -> DataFrame:
    return contents(read_table(spark, base, "catalog_objects"), grants_in_force(read_table(spark, base, "grant_log")))


SHARE_CONTENTS_SQL = f"""
WITH s AS (SELECT DISTINCT full_name AS share FROM catalog_objects WHERE securable_type = 'SHARE'),
t AS (SELECT DISTINCT full_name AS share, unnest(shared_objects) AS table_full_name
      FROM catalog_objects WHERE securable_type = 'SHARE')
SELECT s.share, t.table_full_name,
       (SELECT count(DISTINCT principal) FROM ({CURRENT_GRANTS_SQL}) g
        WHERE g.securable_type = 'SHARE' AND g.privilege = 'SELECT' AND g.full_name = s.share
          AND g.principal IN (SELECT full_name FROM catalog_objects WHERE securable_type = 'RECIPIENT')) AS recipients
FROM s LEFT JOIN (SELECT * FROM t WHERE table_full_name IS NOT NULL) t USING (share)
"""
