"""Listing uploaded files with Spark's binary file source."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as the file system names it (scheme included, no trailing '/')."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(conf).makeQualified(path).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files under ``folder`` (all depths) whose name matches ``pattern``,
    one row each: ``path``, ``modificationTime``, ``length``, ``content``."""
    with listing_by_cores(spark):
        return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                     .option("recursiveFileLookup", "true").load(folder))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_by_cores(spark: SparkSession) -> Iterator[None]:
    """Readers made here look their files up in as many tasks as the session has cores.

    By default Spark starts a task for every path or folder, up to 10,000.
    """
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def load_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files at ``paths``, with the columns of ``list_files``."""
    with listing_by_cores(spark):
        return spark.read.format("binaryFile").load(paths)


def relative_key(spark: SparkSession, folder: str, path: Column | None = None) -> Column:
    """A file's path relative to ``folder``: the upload's storage key."""
    path = F.col("path") if path is None else path
    prefix = qualified(spark, folder) + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)
