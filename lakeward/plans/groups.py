"""Groups of users: which ones would save grants, and what deleting one takes away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.identity import ALL_USERS
from lakeward.operators.grants import grants_in_force, grants_in_force_sql
from lakeward.plans.privileges import needs_met, principal_holdings, securables
from lakeward.session import checkpoint_dir
from lakeward.sources.tables import read_table


def shared_grant_sets(grants: DataFrame, min_users: int = 2, min_grants: int = 2) -> DataFrame:
    """Every largest set of grants that the same users all hold themselves: (grants, users, saved).

    A set of grants is as large as it can be if and only if it consists of all grants that some
    set of users share. So the search goes through sets of users: it starts with the
    holders of each grant and narrows each set by every further grant that some of its users hold. A set that
    was met before is not followed again, so the search ends once all are known.
    """
    checkpoint_dir(grants.sparkSession)
    text = F.concat("privilege", F.lit(" ON "), "securable_type", F.lit(" "), "full_name")
    held = grants.where(F.col("principal").contains("@")).select(F.col("principal").alias("user"), text.alias("grant")).dropna().distinct().checkpoint()
    users = lambda rows: rows.agg(F.sort_array(F.collect_list("user")).alias("users")).where(F.size("users") >= min_users)
    new = users(held.groupBy("grant")).select("users").distinct().checkpoint()
    known, suggestions = new, None
    while not new.isEmpty():
        narrowed = users(new.select(F.col("users").alias("within"), F.explode("users").alias("user")).join(held, "user").groupBy("within", "grant")).checkpoint()
        full = (narrowed.where("users = within").groupBy("users").agg(F.sort_array(F.collect_list("grant")).alias("grants"))
                        .where(F.size("grants") >= min_grants).checkpoint())
        suggestions = full if suggestions is None else suggestions.unionByName(full)
        new = narrowed.where("users <> within").select("users").distinct().join(known, "users", "left_anti").checkpoint()
        known = known.unionByName(new)
    if suggestions is None:
        suggestions = new.withColumn("grants", F.col("users"))
    saved = F.size("grants") * F.size("users").cast("long") - F.size("grants")
    return suggestions.select("grants", "users", saved.alias("saved"))


def group_suggestions(spark: SparkSession, base: str, min_users: int = 2, min_grants: int = 2) -> DataFrame:
    """Sets of grants that users hold one by one and a group could hold for them."""
    return shared_grant_sets(grants_in_force(read_table(spark, base, "grant_log")), min_users, min_grants)


def group_losses(grants: DataFrame, memberships: DataFrame, catalog_objects: DataFrame) -> DataFrame:
    """(group_name, table_full_name, losing, remaining): who could no longer read a table without a group.

    Reading takes USE CATALOG, USE SCHEMA and SELECT. A user depends on a group if one of these comes
    from that group alone. Users whose principals hold the same grants are judged once for all of
    them. Tables that ``account users`` can read lose nobody and are left out early.
    """
    checkpoint_dir(grants.sparkSession)
    needs = ["use_catalog", "use_schema", "select"]
    holdings = principal_holdings(grants, catalog_objects).withColumns(dict(zip(needs, needs_met(F.col("level"), F.col("privilege")))))
    tables = catalog_objects.where(F.col("securable_type").isin("TABLE", "VIEW")).select(F.col("full_name").alias("table")).distinct()
    levels = tables.select("table", F.explode(securables("table")).alias("l")).select("table", "l.*")
    held = (holdings.join(levels, ["level", "name"]).groupBy("principal", "table").agg(*[F.max(n).alias(n) for n in needs])
                    .where(" OR ".join(f"`{n}`" for n in needs)).checkpoint())
    everyone = held.where(F.col("principal") == ALL_USERS).select("table", *[F.col(n).alias(f"all_{n}") for n in needs])
    member = memberships.select("user_email", F.col("group_name").alias("principal"), F.lit(True).alias("group")).where("principal <> user_email")
    principals = member.unionByName(memberships.select("user_email", F.col("user_email").alias("principal"), F.lit(False).alias("group"))).where(F.col("principal") != ALL_USERS)
    alike = (principals.distinct().join(held.select("principal").distinct(), "principal", "left_semi")
                       .groupBy("user_email").agg(F.sort_array(F.collect_list(F.struct("principal", "group"))).alias("holders"))
                       .groupBy("holders").agg(F.count("*").alias("users")))
    sources = lambda n: F.count_if(F.col(n)).alias(f"{n}_sources")
    only = lambda n: F.max(F.when(F.col(n) & F.col("group"), F.col("principal"))).alias(f"{n}_from")
    reach = (alike.select("holders", "users", F.explode("holders").alias("h")).select("holders", "users", "h.*").join(held, "principal")
                  .groupBy("holders", "users", "table").agg(*map(sources, needs), *map(only, needs)).join(everyone, "table", "left"))
    given = lambda n: F.coalesce(f"all_{n}", F.lit(False))
    can_read = reduce(lambda a, b: a & b, [given(n) | (F.col(f"{n}_sources") > 0) for n in needs])
    open_to_all = reduce(lambda a, b: a & b, map(given, needs))
    depends = F.array_distinct(F.array_compact(F.array(*[F.when(~given(n) & (F.col(f"{n}_sources") == 1), F.col(f"{n}_from")) for n in needs])))
    readers = reach.where(can_read & ~open_to_all).select("table", "users", depends.alias("groups")).checkpoint()
    losing = readers.select("table", "users", F.explode("groups").alias("group_name")).groupBy("group_name", "table").agg(F.sum("users").alias("losing"))
    return (losing.join(readers.groupBy("table").agg(F.sum("users").alias("readers")), "table")
                  .select("group_name", F.col("table").alias("table_full_name"), "losing", (F.col("readers") - F.col("losing")).alias("remaining")))


def group_removal_impact(spark: SparkSession, base: str) -> DataFrame:
    """For every group, the tables that some members can read only through it."""
    return group_losses(grants_in_force(read_table(spark, base, "grant_log")), read_table(spark, base, "memberships"), read_table(spark, base, "catalog_objects"))


GROUP_REMOVAL_IMPACT_SQL = f"""
WITH g AS ({grants_in_force_sql()}),
o AS (SELECT DISTINCT securable_type, full_name, owner FROM catalog_objects),
h AS (SELECT principal, CASE WHEN securable_type IN ('CATALOG', 'SCHEMA') THEN securable_type ELSE 'OBJECT' END AS level, full_name AS name, privilege FROM g
      UNION SELECT owner, CASE WHEN securable_type IN ('CATALOG', 'SCHEMA') THEN securable_type ELSE 'OBJECT' END, full_name, 'OWNER'
      FROM o WHERE owner IS NOT NULL AND securable_type IN ('CATALOG', 'SCHEMA', 'TABLE', 'VIEW')),
t AS (SELECT DISTINCT full_name AS t, split_part(full_name, '.', 1) AS c, split_part(full_name, '.', 1) || '.' || split_part(full_name, '.', 2) AS s
      FROM o WHERE securable_type IN ('TABLE', 'VIEW')),
l AS (SELECT t, 'CATALOG' AS level, c AS name FROM t UNION ALL SELECT t, 'SCHEMA', s FROM t UNION ALL SELECT t, 'OBJECT', t FROM t),
p AS (SELECT principal, t, bool_or(level = 'CATALOG' AND privilege IN ('USE CATALOG', 'ALL PRIVILEGES', 'OWNER')) AS uc,
             bool_or(level <> 'OBJECT' AND privilege IN ('USE SCHEMA', 'ALL PRIVILEGES', 'OWNER')) AS us,
             bool_or(privilege IN ('SELECT', 'ALL PRIVILEGES', 'OWNER')) AS sel FROM h JOIN l USING (level, name) GROUP BY ALL),
m AS (SELECT DISTINCT user_email AS u, group_name AS principal FROM memberships),
u AS (SELECT u, principal FROM m UNION SELECT u, u FROM m UNION SELECT u, 'account users' FROM m),
r AS (SELECT u, t FROM u JOIN p USING (principal) GROUP BY u, t HAVING bool_or(uc) AND bool_or(us) AND bool_or(sel)),
w AS (SELECT m.principal AS g, u.u, p.t FROM m JOIN u ON u.u = m.u AND (u.principal <> m.principal OR u.principal IN (u.u, 'account users')) JOIN p ON p.principal = u.principal
      GROUP BY ALL HAVING bool_or(uc) AND bool_or(us) AND bool_or(sel)),
x AS (SELECT m.principal AS g, r.t, count(*) AS losing FROM m JOIN r USING (u) WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.g = m.principal AND w.u = r.u AND w.t = r.t) GROUP BY ALL)
SELECT g AS group_name, t AS table_full_name, losing, (SELECT count(*) FROM r WHERE r.t = x.t) - losing AS remaining FROM x
"""
