"""File list from notifications, publication of the audit, per-source writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import urllib.parse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.sources import sinks
from roadtally.sources.tables import read_table


def expected_files(folder):
    rows = pq.read_table(f"{folder}/notifications.parquet").to_pylist()
    seen, per_file = set(), {}
    for n in rows:
        if n["notification_id"] in seen:
            continue
        seen.add(n["notification_id"])
        for r in n["records"] or []:
            key = urllib.parse.unquote_plus(r["key"])
            removal = not (r["eventName"] or "").startswith("ObjectCreated:")
            order = (r["eventTime"], removal, r["size"])
            f = per_file.setdefault((r["bucket"], key), {"ids": set(), "best": None})
            f["ids"].add(n["notification_id"])
            if f["best"] is None or order > f["best"][0]:
                f["best"] = (order, r)
    out = {}
    for (bucket, key), f in per_file.items():
        r = f["best"][1]
        kind = "log" if key.lower().endswith(".xlsx") else "receipt" if key.lower().endswith(".docx") else None
        if kind and (r["eventName"] or "").startswith("ObjectCreated:"):
            vehicle = key.split("/")[1].upper() if key.count("/") >= 2 else None
            out[(bucket, key)] = (kind, vehicle, r["eventTime"].astimezone(dt.timezone.utc).replace(tzinfo=None),
                                  r["size"], len(f["ids"]))
    return out


def test_write_by_source_replaces_only_its_sources(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="by-source-"), "trips")
    trips = read_table(spark, sf0001, "trips")
    keys = sorted(r.source_key for r in trips.select("source_key").distinct().collect())
    first, second = keys[: len(keys) // 2 + 1], keys[len(keys) // 2:]
    sinks.write_by_source(trips.filter(trips.source_key.isin(first)), out)
    before = {k: n for k, n in _counts(spark, out).items() if k not in second}
    # The second write overlaps the first in one source and must replace only it.
    replacement = trips.filter(trips.source_key.isin(second)).limit(10**9)
    sinks.write_by_source(replacement.filter(replacement.row_index > 0), out)
    after = _counts(spark, out)
    for k, n in before.items():
        assert after[k] == n
    full = trips.filter(trips.source_key.isin(second)).filter(trips.row_index > 0)
    for r in full.groupBy("source_key").count().collect():
        assert after[r.source_key] == r["count"]
    sinks.write_by_source(trips.limit(0), out)
    assert _counts(spark, out) == after


def _counts(spark, path):
    df = sinks.read_by_source(spark, path, schemas.TRIPS)
    return {r.source_key: r["count"] for r in df.groupBy("source_key").count().collect()}


def test_daily_totals_updates_are_exact_and_replay_safe(spark):
    from roadtally.streaming.ingest import read_daily_totals, update_daily_totals

    cols = "vehicle_id string, PurchaseDate string, Jurisdiction string, Quantity double"
    first = spark.createDataFrame([("T1", "2024-01-01", "AB", 100.1), ("T1", "2024-01-01", "AB", 50.0),
                                   ("T2", None, None, 10.0)], cols)
    path = os.path.join(tempfile.mkdtemp(prefix="totals-"), "totals")
    update_daily_totals(None, first, path, batch_id=0)
    update_daily_totals(None, first, path, batch_id=0)  # a replayed batch changes nothing
    got = {(r.vehicle_id, r.fuel_date, r.Jurisdiction): r.total_liters
           for r in read_daily_totals(spark, path).collect()}
    assert got == {("T1", "2024-01-01", "AB"): 100.0999984741211 + 50.0, ("T2", None, None): 10.0}
    # A re-arrival moves one image to another day and drops the null group.
    second = spark.createDataFrame([("T1", "2024-01-02", "AB", 50.0)], cols)
    old = spark.createDataFrame([("T1", "2024-01-01", "AB", 50.0), ("T2", None, None, 10.0)], cols)
    update_daily_totals(old, second, path, batch_id=1)
    got = {(r.vehicle_id, r.fuel_date, r.Jurisdiction): r.total_liters
           for r in read_daily_totals(spark, path).collect()}
    assert got == {("T1", "2024-01-01", "AB"): 100.0999984741211, ("T1", "2024-01-02", "AB"): 50.0}


def test_fuel_stream_keeps_images_in_few_files_and_replaces_documents(spark, tmp_path):
    from roadtally.streaming.ingest import ingest_fuel_stream

    landing, dest, state, ckpt = (str(tmp_path / name) for name in ("landing", "purchases", "images", "checkpoint"))
    # Sixty documents of two images each; later three of them come again with one image.
    for day, count, n in ((1, 120, 60), (2, 3, 3)):
        arrivals = spark.range(count).selectExpr(
            f"concat('fuel-receipts/TRK-1/', id % {n}, '.docx') source_key", f"concat('word/media/', id div {n}) member",
            f"timestamp '2024-01-0{day}' arrived_at")
        arrivals.withColumn("blocks", F.lit(None).cast(schemas.RECEIPT_BLOCKS["blocks"].dataType)).write.parquet(f"{landing}/{day}")
        stream = spark.readStream.schema(schemas.RECEIPT_BLOCKS).parquet(f"{landing}/*")
        ingest_fuel_stream(stream, dest, state, ckpt, available_now=True).awaitTermination()
    assert sinks.read_by_source(spark, dest, schemas.INGESTED_PURCHASES).count() == 57 * 2 + 3
    assert len(list((tmp_path / "images").rglob("*.parquet"))) < 60


def test_quarantine_and_quarter_folders(spark, sf0001):
    from roadtally.operators.purchases import purchase_issues, quarantine
    from roadtally.plans.audit_queries import publish_quarter, quarterly_audit_rows
    from roadtally.plans.log_queries import log_row_issues, quarantine_log_rows

    root = tempfile.mkdtemp(prefix="quarantine-")
    logs = read_table(spark, sf0001, "log_rows")
    passing = quarantine_log_rows(logs, os.path.join(root, "logs"))
    held = spark.read.parquet(os.path.join(root, "logs"))
    assert held.count() == log_row_issues(logs).count()
    assert passing.count() + held.count() == logs.count()
    fuel = read_table(spark, sf0001, "purchases")
    ok = quarantine(purchase_issues(fuel), fuel, ["source_key", "receipt_index"], os.path.join(root, "fuel"))
    assert ok.filter(F.col("PurchaseDate").isNull()).count() == 0

    trips = read_table(spark, sf0001, "trips")
    out = os.path.join(root, "audit")
    publish_quarter(trips, fuel, "2024Q1", out)
    publish_quarter(trips, fuel, "2024Q2", out)
    publish_quarter(trips, fuel, "2024Q1", out)
    written = spark.read.parquet(out)
    assert {r.quarter for r in written.select("quarter").distinct().collect()} == {"2024Q1", "2024Q2"}
    q1 = quarterly_audit_rows(trips, fuel, "2024Q1").filter("vehicle_has_any_anomaly").count()
    assert written.filter("quarter = '2024Q1'").count() == q1
