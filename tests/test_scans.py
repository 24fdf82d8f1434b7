"""Trips are read back whole from every layout that ingest runs leave behind."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.plans.fleet_reports import dated_legs
from roadtally.sources.sinks import write_by_source
from roadtally.sources.tables import read_table, scan_fuel, scan_run_date, scan_trips


def rows(df):
    return sorted((tuple(tuple(sorted(v.items())) if isinstance(v, dict) else v for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def trips(spark, sf0001):
    return read_table(spark, sf0001, "trips").cache()


def test_trips_written_by_source(spark, trips, tmp_path):
    # Made-up file names with characters that mean something in paths and patterns.
    key = F.when(F.col("row_index") % 3 == 0, "logs/T 1/week [2] {a}*?%20.xlsx").when(
        F.col("row_index") % 3 == 1, "007").otherwise(F.col("source_key"))
    named = trips.withColumn("source_key", key)
    write_by_source(named, str(tmp_path / "out"))
    assert rows(scan_trips(spark, str(tmp_path / "out"))) == rows(named)


def test_a_run_is_read_from_its_own_folder(spark, trips, tmp_path):
    path = str(tmp_path / "dated")
    trips.write.partitionBy("processed_at").parquet(path)
    date = trips.agg(F.max("processed_at")).first()[0]
    found = scan_run_date(spark, path, date)
    assert rows(found) == rows(trips.where(F.col("processed_at") == date)) and found.count()
    assert {f.split("processed_at=")[1][:10] for f in found.inputFiles()} == {date}
    assert scan_run_date(spark, path, "1999-01-01").count() == 0
    plain = str(tmp_path / "plain")
    trips.write.parquet(plain)
    assert rows(scan_run_date(spark, plain, date)) == rows(found)


def test_splits_whose_provinces_differ_in_case(spark, trips, tmp_path):
    one = trips.limit(1).drop("jurisdiction_breakdown")
    path = str(tmp_path / "mixed")
    for split in ("named_struct('AB', 60.0D, 'ON', 40.0D)", "named_struct('ab', 100.0D)", "named_struct('SK', 1.0D)",
                  "map('Qc', 5.0D)", "cast(null as map<string, double>)"):
        one.withColumn("jurisdiction_breakdown", F.expr(split)).write.mode("append").parquet(path)
    got = [r.jurisdiction_breakdown for r in scan_trips(spark, path).collect()]
    assert sorted(got, key=str) == sorted([{"AB": 60.0, "ON": 40.0}, {"ab": 100.0}, {"SK": 1.0}, {"Qc": 5.0}, None], key=str)


def test_one_file_with_provinces_that_differ_in_case(spark, trips, tmp_path):
    plain = trips.drop("jurisdiction_breakdown").limit(2).toArrow()
    split = pa.array([{"ab": 1.0, "AB": 2.0}, None], pa.struct([("ab", pa.float64()), ("AB", pa.float64())]))
    pq.write_table(plain.append_column("jurisdiction_breakdown", split), str(tmp_path / "one.parquet"))
    got = [r.jurisdiction_breakdown for r in scan_trips(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([{"ab": 1.0, "AB": 2.0}, None], key=str)


def test_empty_folder_and_fuel(spark, sf0001, tmp_path):
    empty = tmp_path / "none"
    empty.mkdir()
    assert scan_trips(spark, str(empty)).schema == schemas.TRIPS and scan_trips(spark, str(empty)).count() == 0
    assert rows(scan_fuel(spark, f"{sf0001}/purchases.parquet")) == rows(read_table(spark, sf0001, "purchases"))


def test_days_that_do_not_exist_have_no_quarter(spark, trips):
    wrong = trips.where("size(jurisdiction_breakdown) > 0").limit(3).withColumn("raw_Date", F.lit("2024-02-30"))
    assert dated_legs(wrong).count() == 0 < dated_legs(wrong.withColumn("raw_Date", F.lit("2024-02-29"))).count()
