"""Per-source outputs on a local file system are one file each and replaced as a whole."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.sources.sinks import read_by_source, write_by_source
from roadtally.sources.tables import read_table


def counts(spark, path):
    return {r.source_key: r["count"] for r in read_by_source(spark, path, schemas.TRIPS).groupBy("source_key").count().collect()}


def files(path):
    return sorted(os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if not f.startswith("_"))


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    # Made-up names: one with signs that mean something in paths, one missing.
    return read_table(spark, sf0001, "trips").withColumn("source_key", F.when(F.col("row_index") == 1, "a/b=%2F é*.xlsx").when(
        F.col("row_index") != 2, F.col("source_key"))).cache()


def test_a_source_is_one_file(spark, trips, tmp_path):
    out = str(tmp_path / "out")
    write_by_source(trips, out)
    want = {r.source_key: r["count"] for r in trips.groupBy("source_key").count().collect()}
    assert counts(spark, out) == want and len(files(out)) == len(want)
    write_by_source(trips.where("source_key is null").limit(1), out)
    assert counts(spark, out) == want | {None: 1} and len(files(out)) == len(want)


def test_a_failed_write_changes_nothing(spark, trips, tmp_path):
    out = str(tmp_path / "out")
    write_by_source(trips, out)
    before, held = counts(spark, out), files(out)
    broken = trips.limit(5).withColumn("raw_Notes", F.when(F.col("row_index") >= 0, F.raise_error(F.lit("made to fail"))))
    with pytest.raises(PySparkException):
        write_by_source(broken, out)
    assert counts(spark, out) == before and files(out) == held and not [n for n in os.listdir(out) if "staging" in n]


def test_a_folder_written_by_spark_stays_one(spark, trips, tmp_path):
    out = str(tmp_path / "out")
    trips.write.partitionBy("source_key").parquet(out)
    write_by_source(trips.where("source_key is null").limit(1), out)
    assert counts(spark, out)[None] == 1
