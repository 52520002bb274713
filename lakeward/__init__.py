"""lakeward: governed analytics as plain Spark DataFrame jobs.

The package answers three families of questions over Parquet tables:

* order analytics on a TPC-H style star schema (``plans.orders``),
* machine-health analytics over factory files and warehouse tables
  (``plans.factory``, ``plans.machine_time``, ``plans.loading``,
  ``plans.statistics``, ``plans.models``, ``plans.incremental``,
  ``streaming``),
* data governance: grants, tags, tag-driven masks and row filters, lineage,
  discovery, sharing and audit-log analysis (``plans.privileges``,
  ``plans.policies``, ``plans.tags``, ``plans.audit``, ``plans.discovery``,
  ``plans.lineage``, ``plans.sharing``, ``plans.review``).

Governance state lives in ordinary tables; every governance question is a
DataFrame transform over them, and policies compile to ``Column`` expressions.
There is no server, parser or custom planner rule.
"""

__all__ = ["session"]
