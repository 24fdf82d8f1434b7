"""Checks of fuel receipts against each other and against the distance between fills."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.functions import text as X
from roadtally.operators.purchases import distinct_rows
from roadtally.plans.fleet_reports import current_trips, economy
from roadtally.sources.tables import read_table


def fills_with_distance(trips: DataFrame, purchases: DataFrame) -> DataFrame:
    """Fuel economy from each fill of a vehicle to its next.

    A fill is all fuel that a vehicle bought on one date. Distance is summed
    over the trips after the previous fill's date, up to and including its own.
    Trips and purchases are reduced to a row for each vehicle and date first,
    so a vehicle that many trucks share is no larger than any other in the
    ordered step. The first fill of a vehicle has no row.
    """
    positive = (F.col("Quantity") > 0) & ~F.isnan("Quantity")
    bought = (purchases.where(X.is_calendar_date(F.col("PurchaseDate")) & positive)
              .groupBy("vehicle_id", F.col("PurchaseDate").alias("date")).agg(F.sum("Quantity").alias("liters")))
    driven = (trips.where(X.is_calendar_date(F.col("raw_Date"))).groupBy("vehicle_id", F.col("raw_Date").alias("date"))
              .agg(F.sum(F.nanvl("Distance_km", F.lit(0.0))).alias("km")))
    days = driven.select("vehicle_id", "date", "km", F.lit(None).cast("double").alias("liters")).union(
        bought.select("vehicle_id", "date", F.lit(None).cast("double"), "liters")).groupBy("vehicle_id", "date").agg(
        F.sum("km").alias("km"), F.sum("liters").alias("liters"))
    by_date = Window.partitionBy("vehicle_id").orderBy("date")
    filled = F.when(F.col("liters").isNotNull(), F.col("date"))
    spans = days.select(
        "vehicle_id", "km", "liters",
        F.first(filled, ignorenulls=True).over(by_date.rowsBetween(0, Window.unboundedFollowing)).alias("fill_date"),
        F.last(filled, ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_fill"))
    fills = spans.where("fill_date is not null and previous_fill is not null").groupBy(
        "vehicle_id", "previous_fill", "fill_date").agg(
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("km"), F.max("liters").alias("liters"))
    return fills.withColumn("mpg", economy(F.col("km"), F.col("liters")))


def fill_to_fill_economy(spark: SparkSession, folder: str) -> DataFrame:
    """Distance, litres and fuel economy between each vehicle's successive fills."""
    return fills_with_distance(current_trips(read_table(spark, folder, "trips")),
                               distinct_rows(read_table(spark, folder, "purchases")))


def similar_receipts(purchases: DataFrame, days: int = 1, percent: float = 1.0) -> DataFrame:
    """Pairs of one vehicle's receipts at most ``days`` and ``percent`` of the larger amount apart.

    Receipts meet by vehicle, date and a bucket of amounts as wide as the
    difference allowed, so one that is looked for in its own and both
    neighbouring buckets, on each date allowed, finds every partner once. A
    vehicle with very many receipts is spread over its dates and amounts.
    """
    receipt = ["source_key", "receipt_index", "PurchaseDate", "TotalAmount"]
    rows = (purchases.where(X.is_calendar_date(F.col("PurchaseDate")) & (F.col("TotalAmount") >= 0.01) & ~F.isnan("TotalAmount"))
            .select("vehicle_id", *receipt).distinct()
            .withColumn("day", F.unix_date(F.try_to_date("PurchaseDate", "yyyy-MM-dd")))
            .withColumn("cents", F.round(F.col("TotalAmount") * 100)))
    # A little wider than the difference, against rounding.
    width = -math.log(1 - percent / 100) * 1.001
    rows = rows.withColumn("bucket", F.floor(F.log("cents") / width))
    near = rows.withColumn("day", F.explode(F.sequence(F.col("day") - days, F.col("day") + days))).withColumn(
        "bucket", F.explode(F.sequence(F.col("bucket") - 1, F.col("bucket") + 1)))
    others = rows.select("vehicle_id", "day", "bucket", F.col("cents").alias("other_cents"),
                         *[F.col(c).alias(f"other_{c}") for c in receipt])
    first = F.struct("source_key", "receipt_index") < F.struct("other_source_key", "other_receipt_index")
    close = 100 * F.abs(F.col("cents") - F.col("other_cents")) <= percent * F.greatest("cents", "other_cents")
    return near.join(others, ["vehicle_id", "day", "bucket"]).where(first & close).select(
        "vehicle_id", *receipt, *[f"other_{c}" for c in receipt])


def near_duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of one vehicle that are probably the same purchase, read differently."""
    return similar_receipts(read_table(spark, folder, "purchases"))


# Distance and litres from fill to fill: each trip belongs to the first fill on or after its date.
FILL_TO_FILL_ECONOMY_SQL = """
WITH latest AS (
  SELECT DISTINCT t.source_key, t.row_index, t.vehicle_id, t.raw_Date, t.start_odometer, t.end_odometer, t.Distance_km,
         t.raw_Origin, t.raw_Destination, t.raw_Distance_km, t.raw_Odometer_Start, t.raw_Odometer_End, t.raw_Driver, t.raw_Notes,
         t.origin_city, t.origin_jurisdiction, t.destination_city, t.destination_jurisdiction, t.jurisdiction_breakdown::VARCHAR
  FROM trips t JOIN (SELECT source_key, max(processed_at) AS m FROM trips GROUP BY source_key) x
    ON t.source_key = x.source_key AND t.processed_at = x.m
), fills AS (
  SELECT vehicle_id, PurchaseDate AS d, sum(Quantity) AS liters,
         lag(PurchaseDate) OVER (PARTITION BY vehicle_id ORDER BY PurchaseDate) AS previous_fill
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE regexp_full_match(PurchaseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(PurchaseDate AS DATE) IS NOT NULL
    AND Quantity > 0 AND NOT isnan(Quantity)
  GROUP BY vehicle_id, PurchaseDate
)
SELECT f.vehicle_id, f.previous_fill, f.d AS fill_date,
       coalesce(sum(CASE WHEN isnan(t.Distance_km) THEN 0 ELSE t.Distance_km END), 0.0) AS km, f.liters,
       coalesce(sum(CASE WHEN isnan(t.Distance_km) THEN 0 ELSE t.Distance_km END), 0.0) * 0.621371 / (f.liters * 0.264172) AS mpg
FROM fills f LEFT JOIN latest t
  ON t.vehicle_id = f.vehicle_id AND t.raw_Date > f.previous_fill AND t.raw_Date <= f.d
 AND regexp_full_match(t.raw_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(t.raw_Date AS DATE) IS NOT NULL
WHERE f.previous_fill IS NOT NULL
GROUP BY f.vehicle_id, f.previous_fill, f.d, f.liters"""

# All pairs of one vehicle's receipts, held against both limits.
NEAR_DUPLICATE_RECEIPTS_SQL = """
WITH r AS (
  SELECT DISTINCT vehicle_id, source_key, receipt_index, PurchaseDate, TotalAmount, round(TotalAmount * 100) AS cents
  FROM purchases
  WHERE regexp_full_match(PurchaseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(PurchaseDate AS DATE) IS NOT NULL
    AND TotalAmount >= 0.01 AND NOT isnan(TotalAmount)
)
SELECT a.vehicle_id, a.source_key, a.receipt_index, a.PurchaseDate, a.TotalAmount, b.source_key AS other_source_key,
       b.receipt_index AS other_receipt_index, b.PurchaseDate AS other_PurchaseDate, b.TotalAmount AS other_TotalAmount
FROM r a JOIN r b ON a.vehicle_id = b.vehicle_id
 AND (a.source_key < b.source_key OR a.source_key = b.source_key AND a.receipt_index < b.receipt_index)
 AND abs(date_diff('day', a.PurchaseDate::DATE, b.PurchaseDate::DATE)) <= 1
 AND 100 * abs(a.cents - b.cents) <= greatest(a.cents, b.cents)"""
