"""Session helpers: a well-configured local session and shared storage paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clock (audit dates and as-of cut-offs are
# UTC), adaptive execution (runtime join choice, partition coalescing, skew
# splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", app_name: str = "lakeward",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def on_one_machine(spark: SparkSession) -> bool:
    """Whether all tasks run on this machine, so that local folders serve them all."""
    return spark.sparkContext.master.split("[")[0] == "local"


def warehouse_dir(spark: SparkSession) -> str:
    """The folder of tables, which all executors of a cluster have to share."""
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not on_one_machine(spark) and folder.startswith(("file:", "/")) and not is_shared(spark, folder):
        raise ValueError(f"executors don't share {folder}: set spark.sql.warehouse.dir to a folder that they share")
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage of iterative jobs.

    Uses the cluster's ``spark.checkpoint.dir`` when set. When it is unset
    (a fresh local session), a folder under the session's warehouse directory
    is used.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def new_state_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the state of a job that is not told where to resume.

    Placed in the checkpoint folder so that it is on shared storage.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class OwnFolders:
    """Folders that this process has made, which are the only ones that it may delete."""

    def __init__(self):
        self.paths: set[str] = set()

    def new(self, parent: str, name: str) -> str:
        """The path of a folder that is still to be written."""
        path = f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.paths.add(path)
        return path

    def delete(self, spark: SparkSession, path: str) -> None:
        if path not in self.paths:
            raise ValueError(f"{path} was not made by this process")
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths.remove(path)


# Folders found to be shared, each with the application that asked.
_shared: set[tuple[str, str]] = set()


def is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether rows that the tasks of all cores write to ``folder`` can be read back; tried once for each application."""
    asked = (spark.sparkContext.applicationId, folder)
    if asked not in _shared:
        tasks, trial = spark.sparkContext.defaultParallelism, OwnFolders()
        path = trial.new(folder, "_trial")
        spark.range(0, tasks, 1, tasks).write.parquet(path)
        complete = spark.read.schema("id long").parquet(path).count() == tasks
        trial.delete(spark, path)
        if not complete:
            return False
        _shared.add(asked)
    return True
