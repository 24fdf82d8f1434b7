"""Tables in which all rows of some keys can be replaced without rewriting the rest.

Rows lie in folders by a hash of their key. Replacing keys rewrites only the
folders that those keys fall into, in one commit. Every folder written holds
one filler row, so that a folder left without rows is replaced as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.session import checkpoint_root

# Folders of a table. A table keeps the number that it was first written with.
BUCKETS = 64


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, numbers: list[int], path: str, key: str, buckets: int) -> None:
    fillers = rows.sparkSession.createDataFrame([(n,) for n in numbers], "_bucket int").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema], F.lit(True).alias("_filler"), "_bucket")
    stored = rows.withColumn("_filler", F.lit(False)).withColumn("_bucket", _bucket(key, buckets))
    (stored.unionByName(fillers).hint("rebalance", "_bucket").write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy("_bucket").parquet(path))


def write_keyed(rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Write the whole table to ``path``, in place of what it held."""
    _write(rows, list(range(buckets)), path, key, buckets)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows, with the columns of ``schema``."""
    stored = T.StructType([*schema.fields, T.StructField("_filler", T.BooleanType()), T.StructField("_bucket", T.IntegerType())])
    return spark.read.schema(stored).parquet(path).where(~F.col("_filler"))


def replace_keys(keys: DataFrame, rows: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Put ``rows`` in place of all rows whose ``key`` is in ``keys``; null counts as a key.

    ``rows`` must have no other keys. Repeating a call changes nothing.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    keys = keys.select(F.col(key).alias("_key")).distinct()
    # At most one number per folder; as literals they limit the scan to those folders.
    numbers = [r[0] for r in keys.select(_bucket("_key", buckets)).distinct().collect()]
    stored = read_keyed(spark, path, rows.schema).where(F.col("_bucket").isin(numbers)).select(*rows.columns)
    kept = stored.join(keys, stored[key].eqNullSafe(keys["_key"]), "left_anti")
    # The folders are rewritten from what was just read from them.
    _write(kept.unionByName(rows).checkpoint(), numbers, path, key, buckets)
