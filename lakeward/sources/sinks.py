"""Writing results: documented tables, views, file sinks and lineage records.

Every write of a table goes to a new folder under the session's warehouse
location (shared storage on a cluster), which the session catalog then points
to. So a table can be replaced from any session, also one whose catalog does not
know it yet, and readers of the old version are not disturbed. Old versions stay
until ``delete_replaced_versions`` is called by the process that wrote them. Logs are appended
to one folder for all sessions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.session import OwnFolders, warehouse_dir

LINEAGE_TABLE = "lineage_log"
AUDIT_TRAIL_TABLE = "read_audit_log"

# Versions of each table that this process has written, the current one last.
_folders = OwnFolders()
_versions: dict[str, list[str]] = {}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table(df: DataFrame, name: str, comment: str | None = None,
                column_comments: Mapping[str, str] | None = None, fmt: str = "parquet",
                path: str | None = None, partition_by: Iterable[str] | None = None,
                files: int | None = None) -> DataFrame:
    """Create or replace table ``name`` from ``df`` with optional comments.

    The files go to ``path`` or else to a new folder under the warehouse
    location; dropping the table keeps them. A managed table of that name, whose
    files would be lost, is not replaced but raises. ``files`` coalesces the output to that
    many files; it is for small seed tables only and never the default.
    """
    spark = df.sparkSession
    out = df.coalesce(files) if files else df
    writer = out.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _refuse_managed(spark, name)
    if path is None:
        path = _folders.new(warehouse_dir(spark), name.replace("`", ""))
        _versions.setdefault(name, []).append(path)
    writer.option("path", path).saveAsTable(name)
    document(spark, name, comment, column_comments)
    return spark.table(name)


def delete_replaced_versions(spark: SparkSession, name: str) -> int:
    """Delete the versions of a table that this process wrote and has replaced since; returns how many.

    Call it once nothing reads them any more. The newest version, those of other processes and all
    logs stay.
    """
    replaced = _versions.get(name, [])[:-1]
    for path in replaced:
        _folders.delete(spark, path)
        _versions[name].remove(path)
    return len(replaced)


def _table_folder(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name.replace('`', '')}"


def _refuse_managed(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} exists as a managed table; replacing it would delete its files")


def _append_to_log(rows: DataFrame, name: str) -> None:
    """Append to a log's folder and register the log if this session's catalog lacks it."""
    spark = rows.sparkSession
    path = _table_folder(spark, name)
    rows.write.mode("append").parquet(path)
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=rows.schema)


def document(spark: SparkSession, name: str, comment: str | None = None,
             column_comments: Mapping[str, str] | None = None) -> None:
    """Attach a table comment and column comments to an existing table."""
    if comment is not None:
        spark.sql(f"COMMENT ON TABLE {name} IS {_quote(comment)}")
    for column, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_quote(text)}")


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Carry column comments in the schema metadata so any writer keeps them."""
    cols = []
    for field in df.schema.fields:
        if field.name in comments:
            cols.append(F.col(field.name).alias(field.name, metadata={"comment": comments[field.name]}))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def publish_view(spark: SparkSession, name: str, query: str, comment: str | None = None) -> DataFrame:
    """Create or replace a catalog view over ``query`` with a comment."""
    comment_sql = f" COMMENT {_quote(comment)}" if comment else ""
    spark.sql(f"CREATE OR REPLACE VIEW {name}{comment_sql} AS {query}")
    return spark.table(name)


def parquet_sink(df: DataFrame, path: str, files: int | None = None,
                 partition_by: Iterable[str] | None = None) -> DataFrame:
    """Overwrite a Parquet folder and read it back."""
    out = df.coalesce(files) if files else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def format_sink(df: DataFrame, path: str, fmt: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Overwrite ``path`` in any file format Spark has a writer for."""
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def external_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   fmt: str = "parquet", comment: str | None = None) -> DataFrame:
    """Register existing files as a queryable table without copying them.

    An earlier external registration of the same name is replaced (its files
    stay). A managed table of that name is never dropped: that would delete
    its data, so it raises instead.
    """
    _refuse_managed(spark, name)
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema,
                              description=comment)
    return spark.table(name)


LINEAGE_SCHEMA = T.StructType([
    T.StructField("source_table_full_name", T.StringType()),
    T.StructField("source_column_name", T.StringType()),
    T.StructField("target_table_full_name", T.StringType()),
    T.StructField("target_column_name", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])


def record_lineage(spark: SparkSession, sources: Iterable[str], target: str,
                   table: str = LINEAGE_TABLE) -> DataFrame:
    """Append table-level lineage edges source -> target, as the job declares them."""
    now = dt.datetime.now(dt.timezone.utc)
    rows = [(s, None, target, None, now) for s in sources]
    edges = spark.createDataFrame(rows, LINEAGE_SCHEMA)
    _append_to_log(edges, table)
    return edges


AUDIT_TRAIL_SCHEMA = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("action_name", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("allowed", T.BooleanType()),
    T.StructField("detail", T.StringType()),
])


def record_read(spark: SparkSession, user: str, obj: str, allowed: bool, detail: str = "",
                table: str = AUDIT_TRAIL_TABLE) -> None:
    """Append one governed-read record to the audit trail table."""
    now = dt.datetime.now(dt.timezone.utc)
    row = spark.createDataFrame([(now, user, "governedRead", obj, allowed, detail)], AUDIT_TRAIL_SCHEMA)
    _append_to_log(row, table)


def upsert_partitions(batch: DataFrame, target: str, key: str, order_col: str, partition_col: str) -> DataFrame:
    """Merge ``batch`` into the keyed Parquet table at ``target``, touching only its partitions.

    Keeps, per ``key``, the row with the greatest ``order_col`` among the
    stored and the incoming rows. Only the partitions the batch touches are
    read and rewritten (dynamic partition overwrite), so the cost follows
    the batch, not the table. Replaying a batch gives the same table. Rows
    of one key must always fall in the same partition.
    """
    from pyspark.errors import AnalysisException

    from lakeward.operators.latest import latest_by
    from lakeward.session import checkpoint_dir

    spark = batch.sparkSession
    checkpoint_dir(spark)
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    merged = batch
    try:
        stored = spark.read.parquet(target).where(F.col(partition_col).isin(parts))
        merged = merged.unionByName(stored.select(*batch.columns))
    except AnalysisException:
        pass
    merged = latest_by(merged, key, order_col, [c for c in batch.columns if c != key]).checkpoint()
    overwrite_partitions(merged, target, partition_col)
    return merged


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions that ``df`` has rows for.

    Rows are brought together by partition first, so a partition gets few files; adaptive
    execution splits the large ones over several tasks.
    """
    (df.hint("rebalance", *[F.col(c) for c in columns]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def table_format_sink(df: DataFrame, name: str, fmt: str, properties: Mapping[str, str] | None = None,
                      replace: bool = False) -> DataFrame:
    """Create table ``name`` in ``fmt`` with table properties through the V2 writer.

    ``replace=True`` uses create-or-replace, which table formats with their
    own catalogs (for example Iceberg format-version 2 tables) support; the
    built-in session catalog only supports create, and a replace there is
    refused by Spark rather than emulated by dropping the old table.
    """
    writer = df.writeTo(name).using(fmt)
    for key, value in (properties or {}).items():
        writer = writer.tableProperty(key, value)
    if replace:
        writer.createOrReplace()
    else:
        writer.create()
    return df.sparkSession.table(name)
