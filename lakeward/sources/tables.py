"""Reading the input tables by name from a folder of Parquet files.

Every job takes the folder as an argument (``base``) and reads
``<base>/<name>.parquet``. Column pruning and filter pushdown happen in the
Parquet scan because the jobs only ever refer to the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_TABLES = ("region", "nation", "supplier", "part", "customer", "orders", "lineitem")
FACTORY_TABLES = ("machines", "sensors", "sensor_readings", "production_events", "quality_inspections")
GOVERNANCE_TABLES = ("audit_log", "query_log", "lineage_edges", "grant_log", "tag_log",
                     "memberships", "catalog_objects")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Where a stream finds a table's files. As a pattern, it takes a single file as well as a folder of part files."""
    return f"{base.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one table; with ``schema`` the declared types are used, no inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


# Declared schemas of the factory tables as the plant's file catalog and
# warehouse deliver them. Reading with these avoids schema inference and
# fixes the types the summaries depend on (exact decimals, local timestamps).
FACTORY_SCHEMAS: dict[str, T.StructType] = {
    "machines": T.StructType([
        T.StructField("machine_id", T.LongType()),
        T.StructField("machine_name", T.StringType()),
        T.StructField("production_line", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("status", T.StringType()),
    ]),
    "sensors": T.StructType([
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("installed_date", T.StringType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("reading_time", T.TimestampNTZType()),
        T.StructField("value", T.DecimalType(10, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]),
    "production_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("duration_minutes", T.IntegerType()),
        T.StructField("description", T.StringType()),
    ]),
    "quality_inspections": T.StructType([
        T.StructField("inspection_id", T.LongType()),
        T.StructField("machine_id", T.LongType()),
        T.StructField("inspector_name", T.StringType()),
        T.StructField("inspection_time", T.TimestampNTZType()),
        T.StructField("result", T.StringType()),
        T.StructField("defect_count", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]),
}

AUDIT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("user_identity", T.StructType([T.StructField("email", T.StringType())])),
    T.StructField("service_name", T.StringType()),
    T.StructField("action_name", T.StringType()),
    T.StructField("request_params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("response", T.StructType([
        T.StructField("status_code", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ])),
])


def read_factory(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a factory table with its declared schema."""
    return read_table(spark, base, name, FACTORY_SCHEMAS[name])
