"""Model replies kept in a table, so that no answered request is ever asked again.

A run asks for what the table lacks, a share of the requests at a time, and
adds the replies of each share before it goes on. A run that dies loses the
share it was at; the next one goes on from there. Failed requests leave no
reply and are asked again by the next run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.operators.inference import ModelFn
from roadtally.session import run_folder
from roadtally.sources.files import path_exists

# Requests that are asked before their replies are stored.
AT_ONCE = 10_000


def request_digest(fields: Sequence[str]) -> Column:
    """A digest of a request's fields; null is a value of its own."""
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def stored_replies(requests: DataFrame, store: str, fields: Sequence[str]) -> DataFrame:
    """All replies in the table ``store``: the ``fields`` of the request, and ``reply``."""
    spark = requests.sparkSession
    schema = T.StructType([*requests.select(*fields).schema, T.StructField("reply", T.StringType()),
                           T.StructField("digest", T.StringType())])
    if not path_exists(spark, store):
        return spark.createDataFrame([], schema)
    # A run that was thought dead may have stored a reply as well; either would do.
    return spark.read.schema(schema).parquet(store).groupBy("digest").agg(
        F.min_by(F.struct(*fields, "reply"), "reply").alias("kept")).select("kept.*", "digest")


def ask_unanswered(requests: DataFrame, model: ModelFn, store: str, fields: Sequence[str], at_once: int = AT_ONCE) -> None:
    """Ask ``model`` each distinct request that ``store`` has no reply to, and store the replies as they come.

    The model gets requests with ``fields`` and returns them with ``reply``;
    requests that it leaves out, or answers with null, have failed.
    """
    spark = requests.sparkSession
    asked = requests.select(*fields).distinct().withColumn("digest", request_digest(fields))
    pending = asked.join(stored_replies(requests, store, fields).select("digest"), "digest", "left_anti")
    waiting = run_folder(spark, "requests")
    # The share of a request must not change while the table grows, so all are written down first.
    count = pending.count()
    if not count:
        return
    shares = -(-count // at_once)
    share = F.pmod(F.xxhash64("digest"), F.lit(shares)).cast("int")
    pending.withColumn("share", share).repartition("share").write.partitionBy("share").parquet(f"{waiting}/pending")
    schema = T.StructType([*pending.schema, T.StructField("share", T.IntegerType())])
    for number in range(shares):
        part = spark.read.schema(schema).parquet(f"{waiting}/pending").where(F.col("share") == number).select(*fields)
        replies = model(part.repartition(spark.sparkContext.defaultParallelism)).where("reply is not null")
        replies.select(*fields, "reply", request_digest(fields).alias("digest")).write.mode("append").parquet(store)


def remembering(model: ModelFn, store: str, fields: Sequence[str], at_once: int = AT_ONCE) -> ModelFn:
    """``model`` with a memory: asks only what ``store`` lacks, and answers from it."""
    def answer(requests: DataFrame) -> DataFrame:
        ask_unanswered(requests, model, store, fields, at_once)
        wanted = requests.select(request_digest(fields).alias("digest")).distinct()
        return stored_replies(requests, store, fields).join(wanted, "digest", "left_semi").drop("digest")

    return answer
