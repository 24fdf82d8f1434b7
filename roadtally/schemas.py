"""Declared schemas of the fleet tables.

Reading with a declared schema skips footer inference and makes a missing or
renamed column fail loudly instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()
TS = T.TimestampType()

TRIPS = T.StructType([
    T.StructField("source_key", S), T.StructField("row_index", L),
    T.StructField("raw_Date", S), T.StructField("raw_Origin", S),
    T.StructField("raw_Destination", S), T.StructField("raw_Distance_km", D),
    T.StructField("raw_Odometer_Start", D), T.StructField("raw_Odometer_End", D),
    T.StructField("raw_Driver", S), T.StructField("raw_Notes", S),
    T.StructField("vehicle_id", S), T.StructField("origin_city", S),
    T.StructField("origin_jurisdiction", S), T.StructField("destination_city", S),
    T.StructField("destination_jurisdiction", S), T.StructField("Distance_km", D),
    T.StructField("start_odometer", D), T.StructField("end_odometer", D),
    T.StructField("jurisdiction_breakdown", T.MapType(S, D)),
    T.StructField("processed_at", S),
])

PURCHASES = T.StructType([
    T.StructField("source_key", S), T.StructField("receipt_index", L),
    T.StructField("raw_date", S), T.StructField("raw_fuel_type", S),
    T.StructField("raw_volume", S), T.StructField("raw_price", S),
    T.StructField("raw_location", S), T.StructField("vehicle_id", S),
    T.StructField("PurchaseDate", S), T.StructField("Quantity", D),
    T.StructField("TotalAmount", D), T.StructField("FuelType", S),
    T.StructField("StationCity", S), T.StructField("Jurisdiction", S),
])

LOG_ROWS = T.StructType([
    T.StructField("source_key", S), T.StructField("row_index", L),
    T.StructField("arrived_at", TS), T.StructField("raw_Date", S),
    T.StructField("raw_Origin", S), T.StructField("raw_Destination", S),
    T.StructField("raw_Distance_km", S), T.StructField("raw_Odometer_Start", S),
    T.StructField("raw_Odometer_End", S), T.StructField("raw_Driver", S),
    T.StructField("raw_Trailer", S), T.StructField("raw_Notes", S),
])

ROUTE_REPLIES = T.StructType([
    T.StructField("source_key", S), T.StructField("row_index", L),
    T.StructField("requested_at", TS), T.StructField("reply", S),
])

BLOCK = T.StructType([
    T.StructField("Id", S), T.StructField("BlockType", S), T.StructField("Text", S),
    T.StructField("Confidence", D),
    T.StructField("Query", T.StructType([T.StructField("Text", S), T.StructField("Alias", S)])),
    T.StructField("Relationships", T.ArrayType(T.StructType([
        T.StructField("Type", S), T.StructField("Ids", T.ArrayType(S))]))),
])
BLOCKS = T.ArrayType(BLOCK)

RECEIPT_BLOCKS = T.StructType([
    T.StructField("source_key", S), T.StructField("member", S),
    T.StructField("arrived_at", TS), T.StructField("blocks", BLOCKS),
])

NOTIFICATION_RECORD = T.StructType([
    T.StructField("eventName", S), T.StructField("eventTime", TS),
    T.StructField("bucket", S), T.StructField("key", S), T.StructField("size", L),
])

NOTIFICATIONS = T.StructType([
    T.StructField("notification_id", S), T.StructField("received_at", TS),
    T.StructField("records", T.ArrayType(NOTIFICATION_RECORD)),
])

TABLES = {
    "trips": TRIPS,
    "purchases": PURCHASES,
    "log_rows": LOG_ROWS,
    "route_replies": ROUTE_REPLIES,
    "receipt_blocks": RECEIPT_BLOCKS,
    "notifications": NOTIFICATIONS,
}

# Columns of the audit table, in output order.
AUDIT_COLUMNS = (
    "vehicle_id", "Jurisdiction", "log_date", "total_km", "has_unknown_jur",
    "has_odo_gap", "fuel_date", "total_liters", "miles", "gallons", "mpg",
    "anomaly_unreasonable_mpg", "anomaly_missing_fuel", "anomaly_logical_mismatch",
    "anomaly_unknown_jurisdiction", "anomaly_gap_miles", "vehicle_has_any_anomaly",
)

# Trips written by the workbook ingest: sheet cells stay text.
INGESTED_TRIPS = T.StructType(
    [T.StructField("source_key", S), T.StructField("row_index", L)]
    + [T.StructField(c, S) for c in (
        "raw_Date", "raw_Origin", "raw_Destination", "raw_Distance_km", "raw_Odometer_Start",
        "raw_Odometer_End", "raw_Driver", "raw_Trailer", "raw_Notes")]
    + [f for f in TRIPS.fields if f.name in (
        "vehicle_id", "origin_city", "origin_jurisdiction", "destination_city",
        "destination_jurisdiction", "Distance_km", "start_odometer", "end_odometer",
        "jurisdiction_breakdown", "processed_at")]
    + [T.StructField("ingest_error", S)])

# Purchases written by the receipt ingest.
INGESTED_PURCHASES = T.StructType(PURCHASES.fields + [T.StructField("ingest_error", S)])

# Trips ingested from workbooks, with all the sheet's cells by header.
UPLOADED_TRIPS = T.StructType(INGESTED_TRIPS.fields + [T.StructField("raw", T.MapType(S, S))])
