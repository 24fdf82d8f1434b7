"""Reference SQL for the audit queries, for DuckDB over the same tables.

Each constant states, in plain SQL with ordinary per-vehicle windows, what the
Spark job of the same name returns. The tests run both and compare; the SQL is
a specification, not an execution path.
"""

# One row per trip and split entry, with the leg distance and unknown flag.
_LEGS = """
legs AS (
  SELECT t.source_key, t.row_index, t.vehicle_id, t.raw_Date, t.start_odometer,
         t.end_odometer, e.key AS Jurisdiction, e.value AS split_percentage,
         t.Distance_km * (e.value / 100.0) AS jurisdiction_distance,
         coalesce(e.key NOT IN ('AB','ON','MB','SK','BC','QC','NB','NS','PE','NL'), true)
           AS anomaly_unknown_jurisdiction
  FROM trips t, unnest(map_entries(t.jurisdiction_breakdown)) AS u(e)
)"""

# Legs with the previous leg's end reading in the vehicle's leg order.
_LEG_GAPS = """
leg_gaps AS (
  SELECT *,
         coalesce(prev_end_odo IS NOT NULL AND abs(start_odometer - prev_end_odo) > 1.0, false)
           AS anomaly_gap_miles
  FROM (
    SELECT *, lag(end_odometer) OVER (
             PARTITION BY vehicle_id
             ORDER BY raw_Date ASC NULLS FIRST, start_odometer ASC NULLS FIRST,
                      source_key ASC NULLS FIRST, row_index ASC NULLS FIRST,
                      Jurisdiction ASC NULLS FIRST, end_odometer ASC NULLS FIRST) AS prev_end_odo
    FROM legs)
)"""

# Whole trips with the previous trip's end reading.
_TRIP_GAPS = """
trip_gaps AS (
  SELECT *,
         coalesce(prev_end_odo IS NOT NULL AND abs(start_odometer - prev_end_odo) > 1.0, false)
           AS anomaly_gap_miles
  FROM (
    SELECT *, lag(end_odometer) OVER (
             PARTITION BY vehicle_id
             ORDER BY raw_Date ASC NULLS FIRST, start_odometer ASC NULLS FIRST,
                      source_key ASC NULLS FIRST, row_index ASC NULLS FIRST,
                      end_odometer ASC NULLS FIRST) AS prev_end_odo
    FROM trips)
)"""

def _daily_distance(source: str) -> str:
    return f"""
daily_distance AS (
  SELECT vehicle_id, raw_Date AS log_date, Jurisdiction,
         sum(jurisdiction_distance) AS total_km,
         max(CAST(anomaly_unknown_jurisdiction AS INTEGER)) AS has_unknown_jur,
         max(CAST(anomaly_gap_miles AS INTEGER)) AS has_odo_gap
  FROM {source}
  GROUP BY vehicle_id, raw_Date, Jurisdiction
)"""


_DAILY_FUEL = """
daily_fuel AS (
  SELECT vehicle_id, PurchaseDate AS fuel_date, Jurisdiction,
         sum(CAST(CAST(Quantity AS FLOAT) AS DOUBLE)) AS total_liters
  FROM purchases
  GROUP BY vehicle_id, PurchaseDate, Jurisdiction
)"""


def _audit(same_day: bool) -> str:
    date_cond = " AND d.log_date = f.fuel_date" if same_day else ""
    return f"""
joined AS (
  SELECT coalesce(d.vehicle_id, f.vehicle_id) AS vehicle_id,
         coalesce(d.Jurisdiction, f.Jurisdiction) AS Jurisdiction,
         d.log_date, d.total_km, d.has_unknown_jur, d.has_odo_gap, f.fuel_date, f.total_liters,
         d.total_km * CAST(0.621371 AS DOUBLE) AS miles,
         f.total_liters * CAST(0.264172 AS DOUBLE) AS gallons
  FROM daily_distance d FULL OUTER JOIN daily_fuel f
    ON d.vehicle_id = f.vehicle_id AND d.Jurisdiction = f.Jurisdiction{date_cond}
),
flagged AS (
  SELECT *,
         coalesce(mpg < 5 OR mpg > 10, false) AS anomaly_unreasonable_mpg,
         coalesce(miles > 0 AND total_liters IS NULL, false) AS anomaly_missing_fuel,
         coalesce(total_liters > 0 AND (miles IS NULL OR miles = 0), false) AS anomaly_logical_mismatch,
         has_unknown_jur = 1 AS anomaly_unknown_jurisdiction,
         has_odo_gap = 1 AS anomaly_gap_miles
  FROM (SELECT *, miles / nullif(gallons, 0) AS mpg FROM joined)
),
audit AS (
  SELECT vehicle_id, Jurisdiction, log_date, total_km, has_unknown_jur, has_odo_gap,
         fuel_date, total_liters, miles, gallons, mpg, anomaly_unreasonable_mpg,
         anomaly_missing_fuel, anomaly_logical_mismatch, anomaly_unknown_jurisdiction,
         anomaly_gap_miles,
         bool_or(anomaly_unreasonable_mpg OR anomaly_missing_fuel OR anomaly_logical_mismatch
                 OR coalesce(anomaly_unknown_jurisdiction, false)
                 OR coalesce(anomaly_gap_miles, false))
           OVER (PARTITION BY vehicle_id) AS vehicle_has_any_anomaly
  FROM flagged
)"""


# Legs carrying their trip's gap flag.
_TRIP_GAP_LEGS = """
trip_gap_legs AS (
  SELECT t.source_key, t.row_index, t.vehicle_id, t.raw_Date, t.start_odometer,
         t.end_odometer, e.key AS Jurisdiction, e.value AS split_percentage,
         t.Distance_km * (e.value / 100.0) AS jurisdiction_distance,
         coalesce(e.key NOT IN ('AB','ON','MB','SK','BC','QC','NB','NS','PE','NL'), true)
           AS anomaly_unknown_jurisdiction,
         t.anomaly_gap_miles
  FROM trip_gaps t, unnest(map_entries(t.jurisdiction_breakdown)) AS u(e)
)"""

_AUDIT_WITH = ("WITH" + _LEGS + "," + _LEG_GAPS + "," + _daily_distance("leg_gaps") + ","
               + _DAILY_FUEL + "," + _audit(False))
_SAME_DAY_WITH = ("WITH" + _LEGS + "," + _LEG_GAPS + "," + _daily_distance("leg_gaps") + ","
                  + _DAILY_FUEL + "," + _audit(True))
_TRIP_GAPS_WITH = ("WITH" + _TRIP_GAPS + "," + _TRIP_GAP_LEGS + ","
                   + _daily_distance("trip_gap_legs") + "," + _DAILY_FUEL + "," + _audit(False))

TRIP_LEGS_SQL = "WITH" + _LEGS + "\nSELECT * FROM legs"

ODOMETER_GAPS_SQL = ("WITH" + _LEGS + "," + _LEG_GAPS + """
SELECT vehicle_id, raw_Date, source_key, row_index, Jurisdiction, start_odometer,
       end_odometer, prev_end_odo, anomaly_gap_miles
FROM leg_gaps""")

ODOMETER_GAPS_BY_TRIP_SQL = ("WITH" + _TRIP_GAPS + """
SELECT vehicle_id, raw_Date, source_key, row_index, start_odometer, end_odometer,
       prev_end_odo, anomaly_gap_miles
FROM trip_gaps""")

DAILY_DISTANCE_SQL = ("WITH" + _LEGS + "," + _LEG_GAPS + "," + _daily_distance("leg_gaps")
                      + "\nSELECT * FROM daily_distance")

DAILY_FUEL_SQL = "WITH" + _DAILY_FUEL + "\nSELECT * FROM daily_fuel"

AUDIT_FLEET_SQL = _AUDIT_WITH + "\nSELECT * FROM audit"

AUDIT_FLEET_SAME_DAY_SQL = _SAME_DAY_WITH + "\nSELECT * FROM audit"

AUDIT_FLEET_TRIP_GAPS_SQL = _TRIP_GAPS_WITH + "\nSELECT * FROM audit"

FLAGGED_AUDIT_ROWS_SQL = _AUDIT_WITH + "\nSELECT * FROM audit WHERE vehicle_has_any_anomaly"

CLEAN_AUDIT_ROWS_SQL = (_AUDIT_WITH + """
SELECT * EXCLUDE (vehicle_has_any_anomaly) FROM audit WHERE NOT vehicle_has_any_anomaly""")

VEHICLE_VERDICTS_SQL = (_AUDIT_WITH + """
SELECT vehicle_id, count(*) AS audit_rows,
       bool_or(coalesce(anomaly_unreasonable_mpg, false)) AS has_unreasonable_mpg,
       bool_or(coalesce(anomaly_missing_fuel, false)) AS has_missing_fuel,
       bool_or(coalesce(anomaly_logical_mismatch, false)) AS has_logical_mismatch,
       bool_or(coalesce(anomaly_unknown_jurisdiction, false)) AS has_unknown_jurisdiction,
       bool_or(coalesce(anomaly_gap_miles, false)) AS has_gap_miles,
       bool_or(vehicle_has_any_anomaly) AS flagged
FROM audit GROUP BY vehicle_id""")

ANOMALY_SUMMARY_SQL = (_AUDIT_WITH + """,
long_flags AS (
  SELECT vehicle_id, 'anomaly_unreasonable_mpg' AS flag, anomaly_unreasonable_mpg AS v FROM audit
  UNION ALL SELECT vehicle_id, 'anomaly_missing_fuel', anomaly_missing_fuel FROM audit
  UNION ALL SELECT vehicle_id, 'anomaly_logical_mismatch', anomaly_logical_mismatch FROM audit
  UNION ALL SELECT vehicle_id, 'anomaly_unknown_jurisdiction', anomaly_unknown_jurisdiction FROM audit
  UNION ALL SELECT vehicle_id, 'anomaly_gap_miles', anomaly_gap_miles FROM audit
  UNION ALL SELECT vehicle_id, 'vehicle_has_any_anomaly', vehicle_has_any_anomaly FROM audit
),
names AS (
  SELECT * FROM (VALUES ('anomaly_unreasonable_mpg'), ('anomaly_missing_fuel'),
    ('anomaly_logical_mismatch'), ('anomaly_unknown_jurisdiction'), ('anomaly_gap_miles'),
    ('vehicle_has_any_anomaly')) t(flag)
)
SELECT n.flag, CAST(count(l.vehicle_id) AS BIGINT) AS audit_rows,
       CAST(count(DISTINCT l.vehicle_id) AS BIGINT) AS vehicles
FROM names n LEFT JOIN long_flags l ON l.flag = n.flag AND l.v
GROUP BY n.flag""")

# Files of the legs with a flag of their own, and of all legs and purchases on the days that a flagged pair joins.
ANOMALY_FILES_SQL = (_AUDIT_WITH + """,
pairs AS (
  SELECT *, unnest(['anomaly_unreasonable_mpg', 'anomaly_missing_fuel', 'anomaly_logical_mismatch']) AS anomaly,
         unnest([anomaly_unreasonable_mpg, anomaly_missing_fuel, anomaly_logical_mismatch]) AS shown
  FROM audit
)
SELECT vehicle_id, 'anomaly_unknown_jurisdiction' AS anomaly, Jurisdiction, raw_Date AS date, source_key
FROM leg_gaps WHERE anomaly_unknown_jurisdiction
UNION SELECT vehicle_id, 'anomaly_gap_miles', Jurisdiction, raw_Date, source_key FROM leg_gaps WHERE anomaly_gap_miles
UNION SELECT l.vehicle_id, p.anomaly, l.Jurisdiction, l.raw_Date, l.source_key
FROM leg_gaps l JOIN (SELECT DISTINCT vehicle_id, Jurisdiction, log_date, anomaly FROM pairs
                      WHERE shown AND has_odo_gap IS NOT NULL) p
  ON l.vehicle_id = p.vehicle_id AND l.Jurisdiction IS NOT DISTINCT FROM p.Jurisdiction
 AND l.raw_Date IS NOT DISTINCT FROM p.log_date
UNION SELECT f.vehicle_id, p.anomaly, f.Jurisdiction, f.PurchaseDate, f.source_key
FROM purchases f JOIN (SELECT DISTINCT vehicle_id, Jurisdiction, fuel_date, anomaly FROM pairs
                       WHERE shown AND total_liters IS NOT NULL) p
  ON f.vehicle_id = p.vehicle_id AND f.Jurisdiction IS NOT DISTINCT FROM p.Jurisdiction
 AND f.PurchaseDate IS NOT DISTINCT FROM p.fuel_date""")

# The audit over the first quarter of 2024: only trips with an ISO date in the
# quarter and purchases dated in it take part.
QUARTERLY_AUDIT_SQL = ("""WITH
quarter_trips AS (
  SELECT * FROM trips
  WHERE regexp_full_match(raw_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND raw_Date BETWEEN '2024-01-01' AND '2024-03-31'
),
quarter_purchases AS (
  SELECT * FROM purchases WHERE PurchaseDate BETWEEN '2024-01-01' AND '2024-03-31'
),""" + _AUDIT_WITH[len("WITH"):].replace("FROM trips t,", "FROM quarter_trips t,")
                       .replace("FROM purchases\n", "FROM quarter_purchases\n")
    + "\nSELECT * FROM audit")
