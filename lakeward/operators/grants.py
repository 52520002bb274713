"""Folding the GRANT / REVOKE / REVOKE ALL log into the grants in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRANT_KEY = ["principal", "privilege", "securable_type", "full_name"]
OBJECT_KEY = ["principal", "securable_type", "full_name"]


def grants_in_force(grant_log: DataFrame, as_of: dt.datetime | str | Column | None = None) -> DataFrame:
    """Grants in force (principal, privilege, securable_type, full_name).

    Events apply in ``seq`` order. A grant holds when its latest GRANT is
    later than every REVOKE of the same four values and every REVOKE ALL of
    the same principal and object. Privileges compare upper-cased; a REVOKE
    of a grant never made does nothing; granting twice yields one row. With
    ``as_of`` only events at or before that time count.

    Two aggregates (per grant, per principal and object) and one join; both
    aggregates combine map-side before their shuffle.
    """
    log = grant_log
    if as_of is not None:
        cut = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
        log = log.where(F.col("event_time") <= cut)
    log = log.select("seq", "op", "principal", F.upper("privilege").alias("privilege"),
                     "securable_type", "full_name")
    per_grant = (log.where(F.col("op").isin("GRANT", "REVOKE"))
                    .groupBy(*GRANT_KEY)
                    .agg(F.max(F.when(F.col("op") == "GRANT", F.col("seq"))).alias("last_grant"),
                         F.max(F.when(F.col("op") == "REVOKE", F.col("seq"))).alias("last_revoke"))
                    .where(F.col("last_grant").isNotNull()
                           & (F.col("last_revoke").isNull() | (F.col("last_grant") > F.col("last_revoke")))))
    revoke_all = (log.where(F.col("op") == "REVOKE ALL")
                     .groupBy(*OBJECT_KEY)
                     .agg(F.max("seq").alias("last_revoke_all")))
    return (per_grant.join(revoke_all, OBJECT_KEY, "left")
                     .where(F.col("last_revoke_all").isNull() | (F.col("last_grant") > F.col("last_revoke_all")))
                     .select(*GRANT_KEY))


# DuckDB text of the same fold over a view named grant_log, usable as a CTE.
GRANTS_IN_FORCE_SQL = """
SELECT principal, privilege, securable_type, full_name FROM (
  SELECT principal, upper(privilege) AS privilege, securable_type, full_name,
         max(CASE WHEN op = 'GRANT' THEN seq END) AS last_grant,
         max(CASE WHEN op = 'REVOKE' THEN seq END) AS last_revoke
  FROM grant_log WHERE op IN ('GRANT', 'REVOKE') {cut}
  GROUP BY ALL
) g
WHERE last_grant IS NOT NULL AND (last_revoke IS NULL OR last_grant > last_revoke)
  AND NOT EXISTS (
    SELECT 1 FROM grant_log r
    WHERE r.op = 'REVOKE ALL' AND r.principal = g.principal AND r.securable_type = g.securable_type
      AND r.full_name = g.full_name AND r.seq > g.last_grant {rcut})
"""


def grants_in_force_sql(as_of: str | None = None) -> str:
    cut = f"AND event_time <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    rcut = f"AND r.event_time <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    return GRANTS_IN_FORCE_SQL.format(cut=cut, rcut=rcut)
