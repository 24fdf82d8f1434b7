"""Audit jobs over a folder holding the ``trips`` and ``purchases`` tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.config import AuditConfig
from roadtally.operators import anomaly_files as files
from roadtally.operators import audit as A
from roadtally.session import checkpoint_root
from roadtally.sources.tables import read_table

SAME_DAY = AuditConfig(match="day")
TRIP_GAPS = AuditConfig(odometer="trip")


def _inputs(spark: SparkSession, folder: str):
    return read_table(spark, folder, "trips"), read_table(spark, folder, "purchases")


def audit_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet audit with the default options (any-date pairing, leg gaps)."""
    return A.audit_fleet(*_inputs(spark, folder))


def audit_fleet_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet audit pairing fuel with distance on the same day only."""
    return A.audit_fleet(*_inputs(spark, folder), config=SAME_DAY)


def audit_fleet_trip_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet audit with odometer gaps checked between whole trips."""
    return A.audit_fleet(*_inputs(spark, folder), config=TRIP_GAPS)


def trip_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip split into one leg per jurisdiction of its breakdown."""
    return A.trip_legs(read_table(spark, folder, "trips"))


def odometer_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Odometer gaps along each vehicle's legs, as the audit checks them."""
    legs = A.odometer_gaps(A.trip_legs(read_table(spark, folder, "trips")))
    return legs.select("vehicle_id", "raw_Date", "source_key", "row_index", "Jurisdiction",
                       "start_odometer", "end_odometer", "prev_end_odo", "anomaly_gap_miles")


def odometer_gaps_by_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Odometer gaps between consecutive whole trips of each vehicle."""
    trips = read_table(spark, folder, "trips").select(
        "vehicle_id", "raw_Date", "source_key", "row_index", "start_odometer", "end_odometer")
    return A.trip_odometer_gaps(trips).select(
        "vehicle_id", "raw_Date", "source_key", "row_index", "start_odometer",
        "end_odometer", "prev_end_odo", "anomaly_gap_miles")


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Daily apportioned distance per vehicle and jurisdiction, with flags."""
    return A.daily_distance(A.gapped_legs(read_table(spark, folder, "trips")))


def daily_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Daily litres per vehicle and jurisdiction."""
    return A.daily_fuel(read_table(spark, folder, "purchases"))


def vehicle_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One line per audited vehicle: its verdict and the anomaly kinds shown.

    Aggregated from the flagged rows directly: the verdict is the OR of the
    kinds, so the per-row verdict join is not needed here."""
    return A.vehicle_flags(A.flagged_rows(*_inputs(spark, folder)))


def flagged_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All audit rows of failing vehicles: the anomaly dataset."""
    return A.audit_fleet(*_inputs(spark, folder), failing=True)


def clean_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All audit rows of passing vehicles, without the verdict column."""
    return A.audit_fleet(*_inputs(spark, folder), failing=False).drop("vehicle_has_any_anomaly")


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and vehicles per anomaly kind, and the number of failing vehicles."""
    return A.anomaly_summary(A.flagged_rows(*_inputs(spark, folder)))


def anomaly_files(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks and receipt documents behind each anomaly, to be checked and corrected."""
    return files.anomaly_files(*_inputs(spark, folder))


def quarter_bounds(quarter: str) -> tuple[str, str]:
    """First and last ISO day of a 'YYYYQn' quarter."""
    year, q = int(quarter[:4]), int(quarter[-1])
    if quarter[4].upper() != "Q" or not 1 <= q <= 4:
        raise ValueError(f"quarter must look like 2024Q3, not {quarter!r}")
    first_month = 3 * (q - 1) + 1
    last_month = first_month + 2
    last_day = {3: 31, 6: 30, 9: 30, 12: 31}[last_month]
    return f"{year:04d}-{first_month:02d}-01", f"{year:04d}-{last_month:02d}-{last_day:02d}"


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def quarter_inputs(trips: DataFrame, purchases: DataFrame, quarter: str):
    """Trips and purchases dated inside one quarter.

    The range conditions on the date text reach the Parquet scans as pushed
    filters, so only row groups that can hold the quarter are read.
    """
    first, last = quarter_bounds(quarter)
    t = trips.filter((F.col("raw_Date") >= first) & (F.col("raw_Date") <= last)
                     & F.col("raw_Date").rlike(ISO_DATE))
    p = purchases.filter((F.col("PurchaseDate") >= first) & (F.col("PurchaseDate") <= last))
    return t, p


def quarterly_audit_rows(trips: DataFrame, purchases: DataFrame, quarter: str,
                         config: AuditConfig | None = None) -> DataFrame:
    """The audit over one quarter's trips and purchases only."""
    t, p = quarter_inputs(trips, purchases, quarter)
    return A.audit_fleet(t, p, config or AuditConfig())


def publish_quarter(trips: DataFrame, purchases: DataFrame, quarter: str, root: str,
                    config: AuditConfig | None = None) -> DataFrame:
    """Audit one quarter and replace ``root``/quarter=<quarter> with its
    flagged vehicles' rows; other quarters' folders are left alone. Returns
    the quarter's audit rows."""
    checkpoint_root(trips.sparkSession)
    rows = quarterly_audit_rows(trips, purchases, quarter, config).checkpoint()
    (A.flagged_vehicles(rows).withColumn("quarter", F.lit(quarter))
      .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
      .partitionBy("quarter").parquet(root))
    return rows
