"""Tag-driven column masks and row filters, compiled to plain Column expressions.

A policy names a scope (catalog.schema), a tag key and value, and a kind:
a COLUMN MASK nulls every column carrying the tag for non-admins; a ROW
FILTER passes the tagged column to the segment predicate. Policies bind
only through current *column* tags; table tags classify but bind nothing.

``GovernedReader`` applies the row filters on raw values, then the masks,
to any DataFrame; ``plans.tags.governed_table_read`` puts the access check
and the audit record in front of it. None of this is a security boundary:
whoever holds the session or the files can read the raw table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.functions.identity import is_admin, segment_predicate


@dataclass(frozen=True)
class Policy:
    name: str
    kind: str  # "COLUMN MASK" or "ROW FILTER"
    scope: str  # catalog.schema
    tag_name: str
    tag_value: str
    to_principals: tuple[str, ...] = ("account users",)
    except_principals: tuple[str, ...] = ()

    def applies_to(self, groups: set[str]) -> bool:
        """EXCEPT beats TO; an empty TO list means nobody."""
        if groups & set(self.except_principals):
            return False
        return bool(groups & set(self.to_principals))


# The two policies of the sales schema: mask confidential columns, filter rows by the sales domain column.
DEFAULT_POLICIES = (
    Policy("mask_confidential_columns", "COLUMN MASK", "main.sales", "sensitivity", "confidential"),
    Policy("filter_rows_by_domain", "ROW FILTER", "main.sales", "domain", "sales"),
)


def policies_frame(spark: SparkSession, policies=DEFAULT_POLICIES) -> DataFrame:
    rows = [(p.name, p.kind, p.scope, p.tag_name, p.tag_value) for p in policies]
    return spark.createDataFrame(rows, "policy_name string, kind string, scope string, tag_name string, "
                                       "tag_value string")


def bindings(policies: DataFrame, tags: DataFrame) -> DataFrame:
    """(policy_name, kind, table_full_name, column_name) for every bound column.

    ``tags`` are current tags; only column tags with exactly the policy's key
    and value, inside the policy's schema scope, bind.
    """
    cols = (tags.where(F.col("column_name").isNotNull())
                .select(F.concat_ws(".", "catalog_name", "schema_name").alias("scope"),
                        F.concat_ws(".", "catalog_name", "schema_name", "table_name").alias("table_full_name"),
                        "column_name", "tag_name", "tag_value"))
    return (F.broadcast(policies).join(cols, ["scope", "tag_name", "tag_value"])
                                 .select("policy_name", "kind", "table_full_name", "column_name"))


class AccessDenied(PermissionError):
    pass


class AmbiguousFilter(ValueError):
    """A row filter takes one column, but its tag is on several of a table."""


@dataclass
class GovernedReader:
    """Reads tables as a given caller would see them under the policies."""

    tags: DataFrame  # current tags
    policies: tuple[Policy, ...] = DEFAULT_POLICIES
    _bound: dict = field(default_factory=dict)

    def bound_columns(self, table_full_name: str) -> dict[str, list[str]]:
        """Policy name -> columns of one table it binds (a handful of rows, collected)."""
        if table_full_name not in self._bound:
            cat, sch, tbl = table_full_name.split(".")
            mine = (self.tags.where((F.col("catalog_name") == cat) & (F.col("schema_name") == sch)
                                    & (F.col("table_name") == tbl) & F.col("column_name").isNotNull())
                        .select("column_name", "tag_name", "tag_value").collect())
            out: dict[str, list[str]] = {}
            for p in self.policies:
                if p.scope != f"{cat}.{sch}":
                    continue
                out[p.name] = sorted({r.column_name for r in mine
                                      if r.tag_name == p.tag_name and r.tag_value == p.tag_value})
            self._bound[table_full_name] = out
        return self._bound[table_full_name]

    def apply(self, df: DataFrame, table_full_name: str, groups) -> DataFrame:
        """Row filters on raw values first, then column masks; schema and types are kept."""
        groups = set(groups)
        bound = self.bound_columns(table_full_name)
        out = df
        for p in self.policies:
            if p.kind == "ROW FILTER" and len(bound.get(p.name, [])) > 1:
                raise AmbiguousFilter(f"{p.name} matches several columns of {table_full_name}: {', '.join(bound[p.name])}")
            if p.kind == "ROW FILTER" and p.applies_to(groups):
                for col in bound.get(p.name, []):
                    out = out.where(segment_predicate(col, groups))
        masked: set[str] = set()
        for p in self.policies:
            if p.kind == "COLUMN MASK" and p.applies_to(groups):
                masked.update(bound.get(p.name, []))
        if masked and not is_admin(groups):
            out = out.select(*[F.lit(None).cast(f.dataType).alias(f.name) if f.name in masked else F.col(f.name)
                               for f in out.schema.fields])
        return out
