"""Fleet reports: quarterly totals, fuel economy, splits and odometer chains.

Each ``(spark, folder)`` function reads the fleet tables of ``folder`` and
returns a lazy DataFrame. Totals that need distinct vehicles are counted per
vehicle first and then per group, so every step is a plain aggregation that
combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.config import DEFAULT_AUDIT
from roadtally.functions import text as X
from roadtally.operators import audit as A
from roadtally.operators.ordered import segment_numbers
from roadtally.operators.purchases import distinct_rows, usable_fuel
from roadtally.operators.trips import latest_uploads
from roadtally.plans.audit_queries import publish_quarter
from roadtally.session import run_folder
from roadtally.sources.tables import read_table, scan_run_date


def current_trips(trips: DataFrame) -> DataFrame:
    """Only each workbook's latest ingest: rows of its greatest processing
    date replace all earlier ones; exact duplicates once."""
    return latest_uploads(trips, key="source_key", stamp="processed_at")


def dated_legs(trips: DataFrame) -> DataFrame:
    """Legs of trips whose date is an ISO date of the calendar, with the date's quarter."""
    legs = A.trip_legs(trips.where(X.is_calendar_date(F.col("raw_Date"))))
    return legs.withColumn("quarter", X.quarter_label(F.col("raw_Date")))


def dated_fuel(purchases: DataFrame) -> DataFrame:
    """Distinct purchases with a date and a province, with the quarter."""
    fuel = usable_fuel(distinct_rows(purchases))
    return fuel.withColumn("quarter", X.quarter_label(F.col("PurchaseDate")))


def _per_vehicle_quarter(trips: DataFrame, purchases: DataFrame) -> DataFrame:
    legs = dated_legs(current_trips(trips)).select(
        "vehicle_id", "quarter", "Jurisdiction", F.col("jurisdiction_distance").alias("km"),
        F.lit(None).cast("double").alias("liters"))
    fuel = dated_fuel(purchases).select(
        "vehicle_id", "quarter", "Jurisdiction", F.lit(None).cast("double").alias("km"),
        F.col("Quantity").alias("liters"))
    both = legs.unionByName(fuel)
    return both.groupBy("vehicle_id", "quarter", "Jurisdiction").agg(
        F.sum("km").alias("km"), F.sum("liters").alias("liters"))


def economy(km, liters):
    """mpg from kilometres and litres; null when either is missing or no fuel."""
    miles = km * F.lit(DEFAULT_AUDIT.km_to_miles)
    gallons = liters * F.lit(DEFAULT_AUDIT.litres_to_gallons)
    return F.try_divide(miles, gallons)


def vehicle_quarter_table(trips: DataFrame, purchases: DataFrame) -> DataFrame:
    per = _per_vehicle_quarter(trips, purchases)
    return per.withColumn("mpg", economy(F.col("km"), F.col("liters")))


def quarterly_jurisdiction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Fleet distance and fuel per quarter and jurisdiction, from totals."""
    per = _per_vehicle_quarter(read_table(spark, folder, "trips"),
                               read_table(spark, folder, "purchases"))
    return per.groupBy("quarter", "Jurisdiction").agg(
        F.sum("km").alias("km"), F.sum("liters").alias("liters"),
        F.count(F.lit(1)).cast("long").alias("vehicles"))


def vehicle_quarter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vehicle, quarter and jurisdiction: distance, fuel and mpg."""
    return vehicle_quarter_table(read_table(spark, folder, "trips"),
                                 read_table(spark, folder, "purchases"))


def vehicle_fuel_economy(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's overall mpg from total distance and total fuel."""
    trips = current_trips(read_table(spark, folder, "trips")).select(
        "vehicle_id", F.col("Distance_km").alias("km"), F.lit(None).cast("double").alias("liters"))
    fuel = distinct_rows(read_table(spark, folder, "purchases")).select(
        "vehicle_id", F.lit(None).cast("double").alias("km"), F.col("Quantity").alias("liters"))
    per = trips.unionByName(fuel).groupBy("vehicle_id").agg(
        F.sum("km").alias("km"), F.sum("liters").alias("liters"))
    mpg = economy(F.col("km"), F.col("liters"))
    return per.withColumn("mpg", mpg).withColumn(
        "unreasonable", F.coalesce((F.col("mpg") < 5) | (F.col("mpg") > 10), F.lit(False)))


def mpg_quantiles_by_jurisdiction(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of vehicle-quarter mpg per
    jurisdiction (rank error well under 1% of the group size)."""
    table = vehicle_quarter_table(read_table(spark, folder, "trips"),
                                  read_table(spark, folder, "purchases"))
    values = table.filter(F.col("mpg").isNotNull())
    q = F.percentile_approx("mpg", [0.1, 0.5, 0.9], 10000)
    out = values.groupBy("Jurisdiction").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select("Jurisdiction", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_active_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and an estimate of distinct vehicles per quarter and jurisdiction."""
    legs = dated_legs(read_table(spark, folder, "trips"))
    return legs.groupBy("quarter", "Jurisdiction").agg(
        F.count(F.lit(1)).cast("long").alias("legs"),
        F.approx_count_distinct("vehicle_id", 0.01).cast("long").alias("vehicles"))


def unbalanced_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Trips whose split cannot apportion the distance: missing, empty,
    negative or not totalling 100 percent."""
    trips = read_table(spark, folder, "trips")
    split = F.col("jurisdiction_breakdown")
    total = F.aggregate(F.map_values(split), F.lit(0.0), lambda acc, v: acc + v)
    negative = F.exists(F.map_values(split), lambda v: v < 0)
    reason = (F.when(split.isNull(), F.lit("null"))
               .when(F.size(split) == 0, F.lit("empty"))
               .when(negative, F.lit("negative"))
               .when(F.abs(total - F.lit(100.0)) > F.lit(1e-6), F.lit("total")))
    out = trips.select("source_key", "row_index", "vehicle_id",
                       F.when(F.size(split) > 0, total).alias("total_pct"), reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def merge_trip_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of each workbook's latest processing only."""
    return current_trips(read_table(spark, folder, "trips"))


def run_date_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Trips written by the most recent ingest run in the table."""
    trips = read_table(spark, folder, "trips")
    latest_run = trips.select(F.max("processed_at")).scalar()
    return trips.filter(F.col("processed_at") == latest_run)


def trips_of_run(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    """Trips written by the ingest run of ``run_date`` (filter reaches the scan)."""
    return scan_run_date(spark, path, run_date)


CHAIN_ORDER = ["raw_Date", "start_odometer", "source_key", "row_index", "end_odometer",
               "processed_at", "Distance_km"]


def trip_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Each vehicle's history cut into continuous odometer chains: a chain
    starts at the vehicle's first trip and at every gap over 1.0."""
    trips = read_table(spark, folder, "trips").select("vehicle_id", *CHAIN_ORDER)

    def starts(prev):
        gap = F.abs(F.col("start_odometer") - prev["end_odometer"]) > F.lit(1.0)
        return prev["end_odometer"].isNull() | gap

    numbered = segment_numbers(trips, ["vehicle_id"], CHAIN_ORDER, ["end_odometer"], starts,
                               "chain_no")
    order = F.struct(*[F.col(c) for c in CHAIN_ORDER])
    return numbered.groupBy("vehicle_id", F.col("chain_no").cast("int").alias("chain_no")).agg(
        F.min_by(F.col("raw_Date"), order).alias("first_date"),
        F.max_by(F.col("raw_Date"), order).alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.min_by(F.col("start_odometer"), order).alias("start_odometer"),
        F.max_by(F.col("end_odometer"), order).alias("end_odometer"),
        F.sum("Distance_km").alias("total_km"))


QUARTER = "2024Q1"


def quarterly_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit run over the first quarter of 2024 only; its flagged rows go to
    the quarter's anomaly folder below the session's checkpoint folder."""
    return publish_quarter(read_table(spark, folder, "trips"), read_table(spark, folder, "purchases"),
                           QUARTER, run_folder(spark, "anomalies"))


def ifta_net_gallons(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter and jurisdiction, the gallons a fuel-tax return settles.

    The fleet's fuel economy for the quarter is all its miles over all its
    gallons. A jurisdiction's taxable gallons are its miles at that economy;
    the gallons bought there were already taxed at the pump; the difference
    is what the return pays (positive) or claims back (negative). Distance
    and fuel are from current trips and distinct purchases, as in the
    quarterly totals. No tax rates are applied.
    """
    totals = quarterly_jurisdiction_totals(spark, folder)
    miles = F.coalesce(F.col("km"), F.lit(0.0)) * F.lit(DEFAULT_AUDIT.km_to_miles)
    paid = F.coalesce(F.col("liters"), F.lit(0.0)) * F.lit(DEFAULT_AUDIT.litres_to_gallons)
    rows = totals.select("quarter", "Jurisdiction", miles.alias("miles"), paid.alias("paid_gallons"))
    # One row per quarter: small by construction, so it is broadcast.
    fleet = rows.groupBy("quarter").agg(
        F.try_divide(F.sum("miles"), F.sum("paid_gallons")).alias("fleet_mpg"))
    out = rows.join(F.broadcast(fleet), "quarter", "left")
    taxable = F.try_divide(F.col("miles"), F.col("fleet_mpg"))
    return out.select("quarter", "Jurisdiction", "miles", "fleet_mpg",
                      taxable.alias("taxable_gallons"), "paid_gallons",
                      (taxable - F.col("paid_gallons")).alias("net_taxable_gallons"))


def fuel_outside_travel(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel bought in a jurisdiction where the vehicle logged no travel in the
    same quarter: per vehicle, quarter and jurisdiction, the purchases and
    litres. Both sides are reduced to one row per vehicle, quarter and
    jurisdiction before the anti join, so no vehicle's trips meet in one task.
    """
    trips = read_table(spark, folder, "trips")
    purchases = read_table(spark, folder, "purchases")
    travelled = (dated_legs(current_trips(trips))
                 .select("vehicle_id", "quarter", "Jurisdiction").distinct())
    fuel = (dated_fuel(purchases).groupBy("vehicle_id", "quarter", "Jurisdiction")
            .agg(F.count(F.lit(1)).cast("long").alias("purchases"), F.sum("Quantity").alias("liters")))
    return fuel.join(travelled, ["vehicle_id", "quarter", "Jurisdiction"], "left_anti")


def quarter_amendments(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly distances that have changed since their return was filed.

    A return is due on the last day of the month after its quarter. An ingest
    run of a workbook holds until the workbook's next run, so a trip counted
    in the return if the deadline fell into that time, and counts today if no
    later run has replaced it.
    """
    trips = read_table(spark, folder, "trips")
    # A workbook's runs are few, whatever the number of its trips.
    runs = trips.select("source_key", "processed_at").distinct().withColumn(
        "replaced_at", F.lead("processed_at").over(Window.partitionBy("source_key").orderBy("processed_at")))
    dated = distinct_rows(trips.where(X.is_calendar_date(F.col("raw_Date"))))
    legs = A.trip_legs(dated, extra=("processed_at",)).join(runs, ["source_key", "processed_at"])
    deadline = F.date_format(F.last_day(F.add_months(F.trunc(F.try_to_date("raw_Date", "yyyy-MM-dd"), "quarter"), 3)), "yyyy-MM-dd")
    in_return = (F.col("processed_at") <= deadline) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > deadline))
    km = F.col("jurisdiction_distance")
    totals = legs.groupBy(X.quarter_label(F.col("raw_Date")).alias("quarter"), "Jurisdiction").agg(
        F.coalesce(F.sum(F.when(in_return, km)), F.lit(0.0)).alias("filed_km"),
        F.coalesce(F.sum(F.when(F.col("replaced_at").isNull(), km)), F.lit(0.0)).alias("current_km"))
    return totals.where(F.abs(F.col("filed_km") - F.col("current_km")) > 0.01)
