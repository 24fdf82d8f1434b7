"""Odometer gaps kept from run to run, and checked again only where trips changed.

Two tables lie side by side, both replaceable by vehicle: the gaps, and for
each vehicle and day the reading its last trip ended with and the reading
before its first. An ingest run changes some days of some vehicles. Only those
days are checked again, and days whose reading before has changed with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.config import DEFAULT_AUDIT
from roadtally.operators.audit import TRIP_ORDER, gap_flag
from roadtally.operators.ordered import previous_row
from roadtally.operators.trips import latest_uploads
from roadtally.session import checkpoint_root
from roadtally.sources.keyed_table import read_keyed, replace_keys, write_keyed

DAY = [T.StructField("vehicle_id", T.StringType()), T.StructField("raw_Date", T.StringType())]
GAPS = T.StructType([*DAY, *(T.StructField(name, T.DoubleType()) for name in ("prev_end_odo", "start_odometer"))])
DAYS = T.StructType([*DAY, *(T.StructField(name, T.DoubleType()) for name in ("last_end", "before")),
                     T.StructField("follows", T.BooleanType())])
TRIP = ("vehicle_id", *TRIP_ORDER)


def _distinguished(trips: DataFrame) -> DataFrame:
    """What the check needs of each trip; ``content`` differs where any other column does, but for the ingest date.

    Rows repeated exactly are one trip, rows that differ in a note are two.
    """
    others = [F.array_sort(F.map_entries(f.name)) if isinstance(f.dataType, T.MapType) else F.col(f.name)
              for f in trips.schema if f.name not in (*TRIP, "processed_at")]
    return trips.select(*TRIP, "processed_at", F.xxhash64(F.to_json(F.struct(*others))).alias("content"))


def _on_days(rows: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join on vehicle and date, where null is a value."""
    return rows.join(days, rows["vehicle_id"].eqNullSafe(days["_vehicle"]) & rows["raw_Date"].eqNullSafe(days["_date"]), how)


def _named(days: DataFrame, *more: str) -> DataFrame:
    return days.select(F.col("vehicle_id").alias("_vehicle"), F.col("raw_Date").alias("_date"), *more)


def _last_readings(trips: DataFrame) -> DataFrame:
    """Per vehicle and day, the reading that its last trip ended with."""
    order = F.struct("start_odometer", "source_key", "row_index", "end_odometer")
    return trips.groupBy("vehicle_id", "raw_Date").agg(F.max_by("end_odometer", order).alias("last_end"))


def _linked(days: DataFrame) -> DataFrame:
    """Days (vehicle_id, raw_Date, last_end) with the reading before each, and whether there is one.

    A vehicle has at most a row for each date here, however many trips it has.
    """
    by_date = Window.partitionBy("vehicle_id").orderBy(F.asc_nulls_first("raw_Date"))
    return days.withColumn("before", F.lag("last_end").over(by_date)).withColumn(
        "follows", F.lag(F.lit(True), 1, False).over(by_date))


def _gaps(trips: DataFrame, days: DataFrame) -> DataFrame:
    """The distinct gaps of these trips, which must hold their days whole; ``days`` has the readings before."""
    within = previous_row(trips.select(*TRIP).withColumn("known", F.lit(True)), ["vehicle_id", "raw_Date"],
                          list(TRIP_ORDER[1:]), ["end_odometer", "known"])
    linked = _on_days(within, _named(days, "before", "follows"), "inner")
    previous = F.when(F.col("prev_known"), F.col("prev_end_odometer")).when(F.col("follows"), F.col("before"))
    return linked.withColumn("prev_end_odo", previous).where(
        gap_flag(F.col("start_odometer"), F.col("prev_end_odo"), DEFAULT_AUDIT.gap_tolerance)).select(*GAPS.names).distinct()


def publish_gaps(trips: DataFrame, path: str) -> None:
    """Check all trips once and lay down the tables that ``update_gaps`` keeps current."""
    checkpoint_root(trips.sparkSession)
    current = latest_uploads(_distinguished(trips), stamp="processed_at")
    days = _linked(_last_readings(current)).checkpoint()
    write_keyed(_gaps(current, days).select(*GAPS.names), f"{path}/gaps", "vehicle_id")
    write_keyed(days.select(*DAYS.names), f"{path}/days", "vehicle_id")


def update_gaps(trips: DataFrame, new_trips: Column, path: str) -> DataFrame:
    """Bring the stored gaps up to date and return those that changed: ``change`` is opened or closed.

    ``new_trips`` tells, never null, which of all ``trips`` came since the
    tables were written. A workbook's later ingest replaces all its earlier trips. A run
    that changes no trip returns nothing. The changes are computed before the
    tables are replaced, so a run that dies before that can be repeated.
    """
    spark = trips.sparkSession
    checkpoint_root(spark)
    stamped = _distinguished(trips.where(new_trips)).withColumn("_new", F.lit(True)).union(
        _distinguished(trips.where(~new_trips)).withColumn("_new", F.lit(False)))
    books = stamped.where("_new").select("source_key").distinct()
    touched = stamped.join(books, "source_key", "left_semi").checkpoint()
    was = latest_uploads(touched.where("not _new").drop("_new"), stamp="processed_at")
    now = latest_uploads(touched.drop("_new"), stamp="processed_at")
    changed = (was.withColumn("_side", F.lit(1)).union(now.withColumn("_side", F.lit(2))).groupBy(*TRIP, "content")
               .agg(F.sum("_side").alias("_sides")).where("_sides < 3").select("vehicle_id", "raw_Date").distinct()).checkpoint()

    # All current trips of the changed days: of workbooks outside this run as well.
    latest = trips.groupBy("source_key").agg(F.max("processed_at").alias("processed_at"))
    current = stamped.drop("_new").join(latest, ["source_key", "processed_at"], "left_semi")
    renewed = _last_readings(_on_days(current, _named(changed), "left_semi"))
    vehicles = changed.select(F.col("vehicle_id").alias("_vehicle")).distinct()

    def of_vehicles(table: str, schema: T.StructType) -> DataFrame:
        rows = read_keyed(spark, f"{path}/{table}", schema).select(*schema.names)
        return rows.join(vehicles, rows["vehicle_id"].eqNullSafe(vehicles["_vehicle"]), "left_semi")

    old_days = of_vehicles("days", DAYS).checkpoint()
    kept = _on_days(old_days, _named(changed), "left_anti")
    days = _linked(kept.select("vehicle_id", "raw_Date", "last_end").union(renewed)).checkpoint()
    moved = _on_days(days, _named(old_days, F.col("before").alias("_before"), F.col("follows").alias("_follows")), "inner").where(
        "not (before <=> _before and follows <=> _follows)").select("vehicle_id", "raw_Date")
    again = changed.union(moved).distinct().checkpoint()
    after = _gaps(_on_days(current, _named(again), "left_semi").distinct(), days).select(*GAPS.names).checkpoint()

    gaps = of_vehicles("gaps", GAPS).checkpoint()
    before = _on_days(gaps, _named(again), "left_semi")
    changes = before.withColumn("_side", F.lit(1)).union(after.withColumn("_side", F.lit(2))).groupBy(*GAPS.names).agg(
        F.sum("_side").alias("_sides")).where("_sides < 3").select(
        *GAPS.names, F.when(F.col("_sides") == 1, "closed").otherwise("opened").alias("change")).checkpoint()
    keys = changed.select("vehicle_id")
    replace_keys(keys, _on_days(gaps, _named(again), "left_anti").union(after), f"{path}/gaps", "vehicle_id")
    replace_keys(keys, days.select(*DAYS.names), f"{path}/days", "vehicle_id")
    return changes
