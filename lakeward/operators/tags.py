"""Governed tag definitions and replay of the tag log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Governed tag keys and their allowed values. Other keys accept any value.
GOVERNED_TAGS = {
    "sensitivity": ["confidential", "internal", "public"],
    "domain": ["procurement", "sales"],
    "layer": ["master", "transaction", "analytics"],
}

TAG_OBJECT = ["catalog_name", "schema_name", "table_name", "column_name", "tag_name"]


def tag_value_valid(tag_name: str | Column = "tag_name", tag_value: str | Column = "tag_value",
                    governed: dict[str, list[str]] = GOVERNED_TAGS) -> Column:
    """True when the key is not governed or the value is one of its allowed values.

    Comparison is exact: case and blanks matter. A NULL value of a governed
    key is not allowed.
    """
    name = F.col(tag_name) if isinstance(tag_name, str) else tag_name
    value = F.col(tag_value) if isinstance(tag_value, str) else tag_value
    expr = None
    for key, allowed in governed.items():
        ok = F.coalesce(value.isin(allowed), F.lit(False))
        expr = F.when(name == key, ok) if expr is None else expr.when(name == key, ok)
    return expr.otherwise(F.lit(True))


def accepted_tag_events(tag_log: DataFrame, governed: dict[str, list[str]] = GOVERNED_TAGS) -> DataFrame:
    """Tag events that take effect: every UNSET and every valid SET."""
    return tag_log.where((F.col("op") == "UNSET") | tag_value_valid(governed=governed))


def current_tags(tag_log: DataFrame, governed: dict[str, list[str]] = GOVERNED_TAGS) -> DataFrame:
    """Tags now on each table (column_name NULL) and column.

    Per object and key the accepted event with the highest seq decides: SET
    gives its value, UNSET removes the tag. One aggregate, combined map-side.
    """
    last = (accepted_tag_events(tag_log, governed)
            .groupBy(*TAG_OBJECT)
            .agg(F.max_by(F.struct("op", "tag_value"), F.col("seq")).alias("_last")))
    return (last.where(F.col("_last.op") == "SET")
                .select(*TAG_OBJECT, F.col("_last.tag_value").alias("tag_value")))


def _governed_case_sql(governed: dict[str, list[str]] = GOVERNED_TAGS) -> str:
    parts = []
    for key, allowed in governed.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"WHEN tag_name = '{key}' THEN coalesce(tag_value IN ({values}), false)")
    return "CASE " + " ".join(parts) + " ELSE true END"


TAG_VALID_SQL = _governed_case_sql()

# DuckDB text of the replay over a view named tag_log, usable as a CTE.
CURRENT_TAGS_SQL = f"""
SELECT catalog_name, schema_name, table_name, column_name, tag_name, tag_value FROM (
  SELECT *, row_number() OVER (
      PARTITION BY catalog_name, schema_name, table_name, column_name, tag_name ORDER BY seq DESC) AS rn
  FROM tag_log WHERE op = 'UNSET' OR ({TAG_VALID_SQL})
) WHERE rn = 1 AND op = 'SET'
"""
