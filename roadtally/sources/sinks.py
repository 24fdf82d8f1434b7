"""Writers: per-source outputs, the anomaly folder, and the relational table.

A per-source output is a Hive-style partition ``source_key=<file>`` written in
dynamic-overwrite mode: a write replaces exactly the sources it contains and
leaves every other source's files alone, in one job commit. Sources are dealt to as
many tasks as the session shuffles to: opening a file takes longer than filling
it, so adaptive execution, which joins small partitions by their bytes, would
leave all of them to a few writers. A source is one uploaded file, which bounds
what a task writes at once. On a local file system the tasks write the files
without Hadoop (see ``source_files``), to folders of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadtally.sources.files import listing_by_cores
from roadtally.sources.source_files import has_files, local_folder, write_files


def write_by_source(df: DataFrame, path: str, key: str = "source_key") -> None:
    """Write ``df`` under ``path`` as one output per value of ``key``.

    Rerunning with a source's new rows replaces only that source's output;
    a DataFrame without rows writes nothing and removes nothing.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if folder := local_folder(df.sparkSession, path):
        write_files(df, folder, key, tasks)
        return
    (df.repartition(tasks, key).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(key).parquet(path))


def read_by_source(spark: SparkSession, path: str, schema: T.StructType,
                   key: str = "source_key") -> DataFrame:
    """Read per-source outputs back with the declared schema (so a file
    name that looks like a number stays text), columns in schema order."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", has_files(spark, path))
    with listing_by_cores(spark):
        return reader.parquet(path).select(*[f.name for f in schema.fields])


def write_anomalies(flagged: DataFrame, path: str) -> None:
    """Replace the anomaly folder with the flagged vehicles' rows."""
    flagged.write.mode("overwrite").parquet(path)


def write_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the contents of a relational table with ``df``.

    ``truncate`` keeps the table definition where the database allows it.
    """
    props = dict(properties or {})
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=props)


def read_table_jdbc(spark: SparkSession, url: str, table: str,
                    properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def replace_table_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace the contents of a relational table with ``df``, all or nothing.

    Rows are first sent to a table of their own, ``<table>_loading``, by all
    tasks at once. When all have arrived, one transaction empties the table and
    fills it from there. A load that fails raises its error, drops that table
    and leaves the earlier rows as they were. The table is made if it isn't there.
    """
    spark, loading = df.sparkSession, f"{table}_loading"
    manager = spark.sparkContext._jvm.java.sql.DriverManager
    settings = spark.sparkContext._jvm.java.util.Properties()
    for name, value in (properties or {}).items():
        settings.setProperty(name, value)

    def run(*statements: str) -> None:
        connection = manager.getConnection(url, settings)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    options = dict(properties or {})
    df.limit(0).write.mode("append").jdbc(url, table, properties=options)
    df.limit(0).write.mode("overwrite").jdbc(url, loading, properties=options)
    try:
        df.write.mode("append").jdbc(url, loading, properties=options)
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        names = ", ".join(dialect.quoteIdentifier(name) for name in df.columns)
        run(f"DELETE FROM {table}", f"INSERT INTO {table} ({names}) SELECT {names} FROM {loading}")
    finally:
        run(f"DROP TABLE {loading}")
