"""File and catalog scans: declared-schema Parquet, any format, named and parameterised tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def format_scan(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
                options: Mapping[str, str] | None = None) -> DataFrame:
    """One read call for Parquet, ORC, JSON, CSV, and table formats whose connector is installed."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def parameterized_scan(spark: SparkSession, catalog: str | None, schema: str | None, table: str,
                       where: str | None = None, args: Mapping[str, object] | None = None) -> DataFrame:
    """Resolve a table name from named parts with IDENTIFIER and bind filter values as parameters."""
    parts = [p for p in (catalog, schema, table) if p]
    name = ".".join(f"`{p}`" for p in parts)
    query = "SELECT * FROM IDENTIFIER(:_name)"
    params = {"_name": name}
    if where:
        query += f" WHERE {where}"
        params.update(args or {})
    return spark.sql(query, args=params)


def stored_format(spark: SparkSession, base: str, table: str) -> tuple[str, str]:
    """Path and file format of a table in a folder, told by its ending: customer.parquet, customer.orc, ..."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(base.rstrip("/"), f"{table}.*")
    found = sorted(str(status.getPath()) for status in pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or [])
    if len(found) != 1:
        raise ValueError(f"{len(found)} tables named {table} in {base}")
    return found[0], found[0].rsplit(".", 1)[1]
