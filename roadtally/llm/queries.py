"""Ready-made jobs over a folder of tables, with production settings.

Each takes (spark, folder) and reads the whole of ``documents.parquet`` there
(and the tables that its docstring names).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm.decontamination import benchmark_leaks
from roadtally.llm.fingerprints import similar_fingerprints
from roadtally.llm.languages import held_out, identify_languages, language_profiles
from roadtally.llm.licenses import license_notices
from roadtally.llm.near_duplicates import near_duplicates
from roadtally.llm.phrases import strongest_phrases
from roadtally.llm.quality_rules import judge_quality
from roadtally.llm.ranking import best_documents
from roadtally.llm.repeated_passages import remove_repeated_passages
from roadtally.llm.secrets import secret_spans
from roadtally.llm.source_mix import mix_sources
from roadtally.llm.surrogates import replace_personal_data
from roadtally.llm.toxicity import learn, score_toxicity


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their two-word runs."""
    return near_duplicates(_documents(spark, folder), shingle=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a 50-word passage of an earlier one covers, and a digest of the rest."""
    kept = remove_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    judged = judge_quality(_documents(spark, folder).select("doc_id", "text"))
    base_failed = F.exists("failed", lambda name: name.isin("too_short", "repeats_itself"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), "kept", "failed")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, and how many of them look live or are copied examples."""
    found = secret_spans(_documents(spark, folder))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("secrets", test)).cast("long")

    def of_kind(kind):
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    patterned = F.filter("secrets", lambda s: s["kind"] != "opaque")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(listed(patterned), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of ``benchmark.parquet``, word for word or nearly so."""
    return benchmark_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def evenly_mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that every source gives an equal share of the text."""
    return mix_sources(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by letter-group profiles; a third of the documents is held out from learning."""
    docs = _documents(spark, folder)
    profiles = language_profiles(docs.where(~held_out("doc_id")))
    return identify_languages(docs, profiles).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from ``labels.parquet``; a third of the documents is held out from learning."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id"))
    scores = score_toxicity(docs, learn(docs, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(_documents(spark, folder))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced.

    The key comes from the setting ``spark.roadtally.surrogate.key``. Without
    one a key is drawn for this run, so surrogates then differ between runs.
    """
    key = spark.conf.get("spark.roadtally.surrogate.key", None)
    return replace_personal_data(_documents(spark, folder), key.encode() if key else os.urandom(32))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the first document of its group of close ones."""
    return similar_fingerprints(_documents(spark, folder))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each item of ``benchmark.parquet`` best, ranked by their common terms."""
    return best_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two to four words."""
    return strongest_phrases(_documents(spark, folder))
