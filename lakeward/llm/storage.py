"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakeward.session import OwnFolders, checkpoint_dir

_folders = OwnFolders()


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder of the shared checkpoint folder and return its path."""
    path = _folders.new(checkpoint_dir(df.sparkSession), name)
    df.write.parquet(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete what ``written`` has written."""
    _folders.delete(spark, path)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared checkpoint folder and read it back.

    Later uses read the files instead of repeating the work, and a lost executor
    costs no more than reading them again. The returned frame reads the files lazily, so they stay
    in the checkpoint folder unless ``temporary_tables`` surrounds all uses.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, "stored"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[set[str]]:
    """Delete all that is written inside the block once the block ends, but for paths added to the set it yields."""
    before, kept = set(_folders.paths), set()
    try:
        yield kept
    finally:
        for path in _folders.paths - before - kept:
            _folders.delete(spark, path)
