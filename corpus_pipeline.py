"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask and mix.

Each stage takes (spark, docs, folder) with everything that the stage before
it kept, and returns the documents that go on. Between stages the documents
are written as Parquet, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.decontamination import without_leaks
from roadtally.llm.near_duplicates import without_near_duplicates
from roadtally.llm.quality_rules import judge_quality
from roadtally.llm.secrets import mask_live_secrets
from roadtally.llm.source_mix import mix_sources
from roadtally.session import run_folder


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return judge_quality(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark table."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials that look live, and count the characters anew."""
    return mask_live_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_evenly(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and shuffle documents so that every source gives an equal share of the text."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", keep_readable),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_evenly),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; intermediate tables go below the checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shared = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{shared}/{number}")
        docs = spark.read.parquet(f"{shared}/{number}")
    return STAGES[-1][1](spark, docs, folder)
