"""Trucks of driver-log workbooks that were filed without one, found by their odometer readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.config import DEFAULT_AUDIT
from roadtally.functions import text as X


def _bucket(reading: str) -> Column:
    """Readings within the tolerance of each other are in the same or neighbouring buckets."""
    return F.floor(F.col(reading) / (2 * DEFAULT_AUDIT.gap_tolerance))


def find_trucks(trips: DataFrame, unidentified: Column) -> DataFrame:
    """Vehicles whose trips leave a gap that a workbook of an unknown truck fits into.

    ``unidentified`` tells which trips belong to such workbooks; all trips of
    their workbooks do. A vehicle fits if it ended a trip, not after the
    workbook's first date, where the workbook's readings start, and started
    one, not before its last date, where they end. Returns source_key,
    vehicle_id, first_odometer and last_odometer, a row for each vehicle that
    fits. Trips without a date of the calendar don't count.
    """
    dated = trips.where(X.is_calendar_date(F.col("raw_Date"))).select(
        "source_key", "vehicle_id", "raw_Date", "start_odometer", "end_odometer", unidentified.alias("unknown"))

    def read(name: str) -> Column:
        return F.when((F.col(name) > 0) & ~F.isnan(name), F.col(name))

    unknown = dated.groupBy("source_key").agg(
        F.max("unknown").alias("unknown"), F.min(read("start_odometer")).alias("first_odometer"),
        F.max(read("end_odometer")).alias("last_odometer"), F.min("raw_Date").alias("first_date"),
        F.max("raw_Date").alias("last_date")).where("unknown and source_key is not null").drop("unknown")
    # Both ends of a workbook, and of the trips it may lie between, are looked up in one pass: "at_start" tells them apart.
    ends = unknown.where("first_odometer is not null and last_odometer is not null").select("*", F.inline(F.array(
        F.struct(F.lit(True).alias("at_start"), F.col("first_odometer").alias("reading")),
        F.struct(F.lit(False).alias("at_start"), F.col("last_odometer").alias("reading")))))
    near = ends.withColumn("bucket", F.explode(F.sequence(_bucket("reading") - 1, _bucket("reading") + 1)))
    readings = dated.join(unknown, "source_key", "left_anti").select("vehicle_id", "raw_Date", F.inline(F.array(
        F.struct(F.lit(True).alias("at_start"), read("end_odometer").alias("odometer")),
        F.struct(F.lit(False).alias("at_start"), read("start_odometer").alias("odometer"))))).where("odometer is not null")
    readings = readings.groupBy("vehicle_id", "at_start", "odometer").agg(
        F.min("raw_Date").alias("from_date"), F.max("raw_Date").alias("to_date")).withColumn("bucket", _bucket("odometer"))
    close = F.round(F.abs(F.col("reading") - F.col("odometer")), 2) <= DEFAULT_AUDIT.gap_tolerance
    in_time = F.when(F.col("at_start"), F.col("from_date") <= F.col("first_date")).otherwise(F.col("to_date") >= F.col("last_date"))
    found = near.join(readings, ["at_start", "bucket"]).where(close & in_time & F.col("vehicle_id").isNotNull())
    return found.groupBy("source_key", "vehicle_id", "first_odometer", "last_odometer").agg(
        F.min("at_start").alias("after"), F.max("at_start").alias("before")).where("before and not after").select(
        "source_key", "vehicle_id", "first_odometer", "last_odometer")
