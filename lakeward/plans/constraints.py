"""Checks of declared (unenforced) keys and NOT NULL constraints.

Parquet tables accept the declarations but never enforce them, so these
jobs measure how far the data is from them: NULL counts, duplicated
primary keys and orphaned foreign keys. Each check scans only the columns
it names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.sources.tables import FACTORY_SCHEMAS, read_table

# Declared NOT NULL columns per table, in declaration order.
NOT_NULL = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "machines": [f.name for f in FACTORY_SCHEMAS["machines"].fields],
    "sensors": [f.name for f in FACTORY_SCHEMAS["sensors"].fields],
    "sensor_readings": ["reading_id", "sensor_id", "machine_id", "reading_time", "value", "status"],
    "production_events": ["event_id", "machine_id", "event_type", "event_time"],
    "quality_inspections": ["inspection_id", "machine_id", "inspector_name", "inspection_time", "result",
                            "defect_count"],
}

# Declared primary keys per table.
PRIMARY_KEYS = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
    "machines": ["machine_id"],
    "sensors": ["sensor_id"],
    "sensor_readings": ["reading_id"],
    "production_events": ["event_id"],
    "quality_inspections": ["inspection_id"],
}

# Declared foreign keys as child.column->parent.column.
FOREIGN_KEYS = [
    "nation.n_regionkey->region.r_regionkey",
    "customer.c_nationkey->nation.n_nationkey",
    "supplier.s_nationkey->nation.n_nationkey",
    "orders.o_custkey->customer.c_custkey",
    "lineitem.l_orderkey->orders.o_orderkey",
    "lineitem.l_partkey->part.p_partkey",
    "lineitem.l_suppkey->supplier.s_suppkey",
    "sensor_readings.machine_id->machines.machine_id",
    "sensor_readings.sensor_id->sensors.sensor_id",
    "production_events.machine_id->machines.machine_id",
    "quality_inspections.machine_id->machines.machine_id",
]


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL count of each column in one pass over the table, one row per column."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_count)") \
                 .select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("long"))


def check_not_null(spark: SparkSession, base: str, declared: dict[str, list[str]] = NOT_NULL) -> DataFrame:
    parts = [null_counts(read_table(spark, base, t), t, cols) for t, cols in declared.items()]
    return reduce(DataFrame.unionByName, parts)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in NOT_NULL.items() for c in cols)


def duplicate_keys(df: DataFrame, table_name: str, key: list[str], task_rows: int = 1_000_000) -> DataFrame:
    """Key values held by two or more rows (rows with a NULL key part are skipped).

    Declared keys hardly repeat, so the counts take as much memory as the rows have keys. Rows are
    therefore dealt by key over one task for each ``task_rows`` rows, and a task's memory doesn't
    grow with the table.
    """
    complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])).select(*key)
    dealt = complete.repartition(df.count() // task_rows + 1, *key)
    counted = dealt.groupBy(*key).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)
    return counted.select(F.lit(table_name).alias("table_name"),
                          F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                          "occurrences")


def check_primary_keys(spark: SparkSession, base: str, declared: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    parts = [duplicate_keys(read_table(spark, base, t), t, key) for t, key in declared.items()]
    return reduce(DataFrame.unionByName, parts)


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in key)}) AS key_value, "
    f"count(*) AS occurrences FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in key)} "
    f"GROUP BY {', '.join(key)} HAVING count(*) > 1"
    for t, key in PRIMARY_KEYS.items())


def parse_foreign_key(spec: str) -> tuple[str, str, str, str]:
    child, parent = spec.split("->")
    child_table, child_col = child.split(".")
    parent_table, parent_col = parent.split(".")
    return child_table, child_col, parent_table, parent_col


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, fk_name: str) -> DataFrame:
    """Orphan rows and distinct orphan values of one foreign key (NULL child values pass).

    Child rows are first counted per key value (partial aggregation
    collapses a hot key before any shuffle), so the anti-join compares
    distinct values only and no key can skew it.
    """
    keys = (child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
                 .groupBy("_k").agg(F.count("*").alias("_rows")))
    missing = keys.join(parent.select(F.col(parent_col).alias("_k")), "_k", "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count("*").alias("orphan_keys")) \
                  .select(F.lit(fk_name).alias("fk_name"), "orphan_rows", "orphan_keys")


def check_foreign_keys(spark: SparkSession, base: str, declared: list[str] = FOREIGN_KEYS) -> DataFrame:
    parts = []
    for spec in declared:
        ct, cc, pt, pc = parse_foreign_key(spec)
        parts.append(orphans(read_table(spark, base, ct), cc, read_table(spark, base, pt), pc, spec))
    return reduce(DataFrame.unionByName, parts)


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{spec}' AS fk_name, count(*) AS orphan_rows, count(DISTINCT c.{cc}) AS orphan_keys "
    f"FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for spec in FOREIGN_KEYS for ct, cc, pt, pc in [parse_foreign_key(spec)])
