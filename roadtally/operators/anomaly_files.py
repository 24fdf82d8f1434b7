"""Which uploaded files stand behind the anomalies of the fleet audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.config import DEFAULT_AUDIT, AuditConfig
from roadtally.operators import audit as A

# Flags of a pair of day groups; the others are flags of single legs.
PAIR_FLAGS = ("anomaly_unreasonable_mpg", "anomaly_missing_fuel", "anomaly_logical_mismatch")
LEG_FLAGS = ("anomaly_unknown_jurisdiction", "anomaly_gap_miles")
DAY = ("vehicle_id", "Jurisdiction", "date")


def _flagged_days(days: DataFrame, others: DataFrame, value: str, config: AuditConfig) -> DataFrame:
    """The days that have a pair flag with any day of the other side, and which flags.

    Each day meets only the few days of the other side that decide its flags.
    """
    key = ["vehicle_id", "Jurisdiction"] + ["date"] * (config.match == "day")
    rows = days.join(A.extreme_days(others, key, value), key, "left")
    rows = A.flag_unreasonable_mpg(A.fuel_economy(A.convert_units(rows, config)), config)
    rows = A.flag_logical_mismatch(A.flag_missing_fuel(rows))
    return rows.groupBy(*DAY).agg(*[F.bool_or(flag).alias(flag) for flag in PAIR_FLAGS]).where(" or ".join(PAIR_FLAGS))


def _anomalies(files: DataFrame, flagged: DataFrame, own: tuple[str, ...] = ()) -> DataFrame:
    """One row per file and anomaly: those of the file's day, and the file's ``own``."""
    same_day: Column = F.lit(True)
    for name in DAY:
        same_day = same_day & files[name].eqNullSafe(flagged[name])
    rows = files.join(flagged, same_day, "left" if own else "inner").select(
        *[files[name] for name in DAY], files["source_key"],
        F.array_compact(F.array(*[F.when(F.col(flag), F.lit(flag)) for flag in (*PAIR_FLAGS, *own)])).alias("anomalies"))
    return rows.select("vehicle_id", F.explode("anomalies").alias("anomaly"), "Jurisdiction", "date", "source_key")


def anomaly_files(trips: DataFrame, purchases: DataFrame, config: AuditConfig = DEFAULT_AUDIT) -> DataFrame:
    """One row per vehicle, anomaly, jurisdiction, date and file (``source_key``) that has a part in it.

    An unknown jurisdiction or an odometer gap is traced to the workbooks of the
    legs that show it. The other anomalies belong to pairs of driving and
    fuelling days; every workbook and receipt document of these days counts.
    Dates are the stored texts, and a null date or jurisdiction is a value of
    its own. Days are not paired with each other, so the work grows with their
    number, not with its square.
    """
    legs = A.gapped_legs(trips, config).withColumnRenamed("raw_Date", "date")
    distance = A.daily_distance(legs.withColumnRenamed("date", "raw_Date")).withColumnRenamed("log_date", "date")
    bought = purchases.select("vehicle_id", "Jurisdiction", "PurchaseDate", "Quantity", "source_key")
    fuel = A.daily_fuel(bought).withColumnRenamed("fuel_date", "date")
    workbooks = legs.groupBy(*DAY, "source_key").agg(*[F.bool_or(flag).alias(flag) for flag in LEG_FLAGS])
    documents = bought.withColumnRenamed("PurchaseDate", "date").select(*DAY, "source_key").distinct()
    return (_anomalies(workbooks, _flagged_days(distance, fuel, "total_liters", config), LEG_FLAGS)
            .union(_anomalies(documents, _flagged_days(fuel, distance, "total_km", config))).distinct())
