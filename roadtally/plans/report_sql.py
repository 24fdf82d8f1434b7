"""Reference SQL for the fleet reports and purchase checks, for DuckDB.

Each constant states what the Spark job of the same name returns; the tests
run both over the same tables and compare.
"""

_CURRENT_TRIPS = """
current_trips AS (
  SELECT DISTINCT t.* FROM trips t
  JOIN (SELECT source_key, max(processed_at) AS latest FROM trips GROUP BY source_key) m
    ON t.source_key = m.source_key AND t.processed_at = m.latest
)"""

_DATED_LEGS = """
dated_legs AS (
  SELECT t.vehicle_id, e.key AS Jurisdiction,
         t.Distance_km * (e.value / 100.0) AS km,
         strftime(CAST(t.raw_Date AS DATE), '%Y') || 'Q' || quarter(CAST(t.raw_Date AS DATE)) AS quarter
  FROM current_trips t, unnest(map_entries(t.jurisdiction_breakdown)) AS u(e)
  WHERE regexp_full_match(t.raw_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
)"""

_DATED_FUEL = """
dated_fuel AS (
  SELECT vehicle_id, Jurisdiction, Quantity AS liters,
         strftime(CAST(PurchaseDate AS DATE), '%Y') || 'Q' || quarter(CAST(PurchaseDate AS DATE)) AS quarter
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE PurchaseDate IS NOT NULL AND Jurisdiction IS NOT NULL
)"""

_PER_VEHICLE_QUARTER = """
per_vehicle AS (
  SELECT vehicle_id, quarter, Jurisdiction, sum(km) AS km, sum(liters) AS liters
  FROM (SELECT vehicle_id, quarter, Jurisdiction, km, CAST(NULL AS DOUBLE) AS liters FROM dated_legs
        UNION ALL
        SELECT vehicle_id, quarter, Jurisdiction, CAST(NULL AS DOUBLE), liters FROM dated_fuel)
  GROUP BY vehicle_id, quarter, Jurisdiction
)"""

_WITH_PER_VEHICLE = ("WITH" + _CURRENT_TRIPS + "," + _DATED_LEGS + "," + _DATED_FUEL + ","
                     + _PER_VEHICLE_QUARTER)

QUARTERLY_JURISDICTION_TOTALS_SQL = _WITH_PER_VEHICLE + """
SELECT quarter, Jurisdiction, sum(km) AS km, sum(liters) AS liters,
       CAST(count(*) AS BIGINT) AS vehicles
FROM per_vehicle GROUP BY quarter, Jurisdiction"""

VEHICLE_QUARTER_REPORT_SQL = _WITH_PER_VEHICLE + """
SELECT vehicle_id, quarter, Jurisdiction, km, liters,
       (km * 0.621371) / nullif(liters * 0.264172, 0) AS mpg
FROM per_vehicle"""

VEHICLE_FUEL_ECONOMY_SQL = "WITH" + _CURRENT_TRIPS + """,
per_vehicle AS (
  SELECT vehicle_id, sum(km) AS km, sum(liters) AS liters
  FROM (SELECT vehicle_id, Distance_km AS km, CAST(NULL AS DOUBLE) AS liters FROM current_trips
        UNION ALL
        SELECT vehicle_id, CAST(NULL AS DOUBLE), Quantity FROM (SELECT DISTINCT * FROM purchases))
  GROUP BY vehicle_id
)
SELECT vehicle_id, km, liters, mpg, coalesce(mpg < 5 OR mpg > 10, false) AS unreasonable
FROM (SELECT *, (km * 0.621371) / nullif(liters * 0.264172, 0) AS mpg FROM per_vehicle)"""

MERGE_TRIP_UPLOADS_SQL = "WITH" + _CURRENT_TRIPS + "\nSELECT * FROM current_trips"

UNBALANCED_SPLITS_SQL = """
SELECT source_key, row_index, vehicle_id, total_pct, reason FROM (
  SELECT source_key, row_index, vehicle_id,
         CASE WHEN cardinality(jurisdiction_breakdown) > 0
              THEN list_sum(map_values(jurisdiction_breakdown)) END AS total_pct,
         CASE WHEN jurisdiction_breakdown IS NULL THEN 'null'
              WHEN cardinality(jurisdiction_breakdown) = 0 THEN 'empty'
              WHEN list_min(map_values(jurisdiction_breakdown)) < 0 THEN 'negative'
              WHEN abs(list_sum(map_values(jurisdiction_breakdown)) - 100) > 1e-6 THEN 'total'
         END AS reason
  FROM trips)
WHERE reason IS NOT NULL"""

TRIP_CHAINS_SQL = """
WITH ordered AS (
  SELECT *, lag(end_odometer) OVER w AS prev_end, row_number() OVER w AS pos
  FROM trips
  WINDOW w AS (PARTITION BY vehicle_id
               ORDER BY raw_Date ASC NULLS FIRST, start_odometer ASC NULLS FIRST,
                        source_key ASC NULLS FIRST, row_index ASC NULLS FIRST,
                        end_odometer ASC NULLS FIRST, processed_at ASC NULLS FIRST,
                        Distance_km ASC NULLS FIRST)
), starts AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR abs(start_odometer - prev_end) > 1.0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY vehicle_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS chain_no
  FROM ordered
)
SELECT vehicle_id, CAST(chain_no AS INTEGER) AS chain_no,
       arg_min(raw_Date, pos) AS first_date, arg_max(raw_Date, pos) AS last_date,
       CAST(count(*) AS BIGINT) AS trips,
       arg_min(start_odometer, pos) AS start_odometer, arg_max(end_odometer, pos) AS end_odometer,
       sum(Distance_km) AS total_km
FROM starts GROUP BY vehicle_id, chain_no"""

VALIDATE_PURCHASES_SQL = """
SELECT source_key, receipt_index, vehicle_id, issues FROM (
  SELECT source_key, receipt_index, vehicle_id,
         list_filter([CASE WHEN PurchaseDate IS NULL THEN 'no_date' END,
                      CASE WHEN Jurisdiction IS NULL OR Jurisdiction = '' THEN 'no_jurisdiction' END,
                      CASE WHEN coalesce(Quantity <= 0, true) THEN 'no_quantity' END,
                      CASE WHEN coalesce(TotalAmount <= 0, true) THEN 'no_amount' END],
                     lambda x: x IS NOT NULL) AS issues
  FROM purchases)
WHERE len(issues) > 0"""

_READABLE = """
readable AS (
  SELECT * FROM purchases
  WHERE PurchaseDate IS NOT NULL AND Jurisdiction IS NOT NULL AND Quantity > 0 AND TotalAmount > 0
)"""

DUPLICATE_RECEIPTS_SQL = "WITH" + _READABLE + """
SELECT vehicle_id, PurchaseDate, Jurisdiction, Quantity, TotalAmount,
       CAST(count(DISTINCT (source_key, receipt_index)) AS BIGINT) AS copies,
       CAST(count(DISTINCT source_key) AS BIGINT) AS documents
FROM readable
GROUP BY vehicle_id, PurchaseDate, Jurisdiction, Quantity, TotalAmount
HAVING count(DISTINCT (source_key, receipt_index)) >= 2"""

FUEL_UNIT_PRICES_SQL = """
SELECT Jurisdiction, substr(PurchaseDate, 1, 7) AS month, CAST(count(*) AS BIGINT) AS receipts,
       sum(Quantity) AS liters, sum(TotalAmount) AS amount,
       sum(TotalAmount) / sum(Quantity) AS price_per_liter
FROM (SELECT DISTINCT * FROM purchases)
WHERE PurchaseDate IS NOT NULL AND Jurisdiction IS NOT NULL AND Quantity > 0 AND TotalAmount > 0
GROUP BY Jurisdiction, substr(PurchaseDate, 1, 7)"""

IFTA_NET_GALLONS_SQL = _WITH_PER_VEHICLE + """,
totals AS (
  SELECT quarter, Jurisdiction, coalesce(sum(km), 0) * 0.621371 AS miles,
         coalesce(sum(liters), 0) * 0.264172 AS paid_gallons
  FROM per_vehicle GROUP BY quarter, Jurisdiction
),
fleet AS (
  SELECT quarter, sum(miles) / nullif(sum(paid_gallons), 0) AS fleet_mpg FROM totals GROUP BY quarter
)
SELECT t.quarter, t.Jurisdiction, t.miles, f.fleet_mpg,
       t.miles / nullif(f.fleet_mpg, 0) AS taxable_gallons, t.paid_gallons,
       t.miles / nullif(f.fleet_mpg, 0) - t.paid_gallons AS net_taxable_gallons
FROM totals t LEFT JOIN fleet f USING (quarter)"""

FUEL_OUTSIDE_TRAVEL_SQL = ("WITH" + _CURRENT_TRIPS + "," + _DATED_LEGS + "," + _DATED_FUEL + """
SELECT f.vehicle_id, f.quarter, f.Jurisdiction, CAST(count(*) AS BIGINT) AS purchases,
       sum(f.liters) AS liters
FROM dated_fuel f
WHERE NOT EXISTS (SELECT 1 FROM dated_legs l WHERE l.vehicle_id = f.vehicle_id
                  AND l.quarter = f.quarter AND l.Jurisdiction = f.Jurisdiction)
GROUP BY f.vehicle_id, f.quarter, f.Jurisdiction""")

# Each document's distinct images numbered by member name (byte order).
NUMBER_RECEIPTS_SQL = """
SELECT source_key, member,
       CAST(row_number() OVER (PARTITION BY source_key ORDER BY member COLLATE "C") AS BIGINT)
         AS receipt_index
FROM (SELECT DISTINCT source_key, member FROM receipt_blocks)"""

# The folder after the first '/', upper-cased, when a key has two or more '/'.
VEHICLE_FROM_PATH_SQL = """
SELECT source_key, kind,
       CASE WHEN length(source_key) - length(replace(source_key, '/', '')) >= 2
            THEN upper(split_part(source_key, '/', 2)) END AS vehicle_id
FROM (SELECT DISTINCT source_key, 'log' AS kind FROM log_rows
      UNION ALL
      SELECT DISTINCT source_key, 'receipt' AS kind FROM receipt_blocks)"""


def _reading(col: str) -> str:
    """A cell as a number: empty is 0.0, a plain decimal its value, else null."""
    t = f"trim({col})"
    return (f"CASE WHEN {col} IS NULL OR {t} = '' THEN 0.0 "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN CAST({t} AS DOUBLE) END")


# Endpoints, numeric readings and the names of unreadable cells of every log row.
CLEAN_TRIP_FIELDS_SQL = f"""
SELECT source_key, row_index, arrived_at,
       CASE WHEN raw_Origin IS NULL OR raw_Origin = '' THEN 'Unknown' ELSE raw_Origin END AS origin,
       CASE WHEN raw_Destination IS NULL OR raw_Destination = '' THEN 'Unknown'
            ELSE raw_Destination END AS destination,
       {_reading("raw_Distance_km")} AS Distance_km,
       {_reading("raw_Odometer_Start")} AS start_odometer,
       {_reading("raw_Odometer_End")} AS end_odometer,
       nullif(concat_ws(',',
         CASE WHEN ({_reading("raw_Distance_km")}) IS NULL THEN 'raw_Distance_km' END,
         CASE WHEN ({_reading("raw_Odometer_Start")}) IS NULL THEN 'raw_Odometer_Start' END,
         CASE WHEN ({_reading("raw_Odometer_End")}) IS NULL THEN 'raw_Odometer_End' END), '')
         AS ingest_error
FROM log_rows"""


_YMD = "([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?"
_SLASH = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_DAY_MON = "([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})"
_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def _part(pattern: str, group: int) -> str:
    return f"CAST(regexp_extract(s, '^{pattern}$', {group}) AS INTEGER)"


def _log_date(s: str = "s") -> str:
    """ISO date of the trimmed date cell ``s``: the first form giving a real day."""
    def part(pattern: str, group: int) -> str:
        return f"CAST(regexp_extract({s}, '^{pattern}$', {group}) AS INTEGER)"
    return f"""strftime(coalesce(
  CASE WHEN regexp_full_match({s}, '{_YMD}')
       THEN try(make_date({part(_YMD, 1)}, {part(_YMD, 2)}, {part(_YMD, 3)})) END,
  CASE WHEN regexp_full_match({s}, '{_SLASH}')
       THEN try(make_date({part(_SLASH, 3)}, {part(_SLASH, 1)}, {part(_SLASH, 2)})) END,
  CASE WHEN regexp_full_match({s}, '{_SLASH}')
       THEN try(make_date({part(_SLASH, 3)}, {part(_SLASH, 2)}, {part(_SLASH, 1)})) END,
  CASE WHEN regexp_full_match({s}, '{_DAY_MON}')
       THEN try(make_date({part(_DAY_MON, 3)},
                          list_position({_MONTHS}, upper(regexp_extract({s}, '^{_DAY_MON}$', 2))),
                          {part(_DAY_MON, 1)})) END,
  CASE WHEN regexp_full_match({s}, '[0-9]{{1,7}}') AND CAST({s} AS INTEGER) BETWEEN 1 AND 2958465
       THEN DATE '1899-12-30' + CAST({s} AS INTEGER) END), '%Y-%m-%d')"""


_TRIMMED_DATE = "regexp_replace(raw_Date, '^\\s+|\\s+$', '', 'g')"

# Every log row's date cell as an ISO trip date.
PARSE_LOG_DATES_SQL = f"""
WITH t AS (SELECT source_key, row_index, arrived_at, raw_Date, {_TRIMMED_DATE} AS s FROM log_rows)
SELECT source_key, row_index, arrived_at, raw_Date, {_log_date()} AS log_date
FROM t"""

# Rows of each workbook's latest upload whose date or numeric cells cannot be read.
VALIDATE_LOG_ROWS_SQL = f"""
WITH latest AS (
  SELECT DISTINCT l.* FROM log_rows l
  JOIN (SELECT source_key, max(arrived_at) AS m FROM log_rows GROUP BY source_key) x
    ON l.source_key = x.source_key AND l.arrived_at = x.m
), t AS (
  SELECT *, {_TRIMMED_DATE} AS s FROM latest
), checked AS (
  SELECT source_key, row_index, arrived_at,
         list_filter([
           CASE WHEN coalesce(s, '') <> '' AND ({_log_date()}) IS NULL THEN 'raw_Date' END,
           CASE WHEN ({_reading("raw_Distance_km")}) IS NULL THEN 'raw_Distance_km' END,
           CASE WHEN ({_reading("raw_Odometer_Start")}) IS NULL THEN 'raw_Odometer_Start' END,
           CASE WHEN ({_reading("raw_Odometer_End")}) IS NULL THEN 'raw_Odometer_End' END],
           lambda x: x IS NOT NULL) AS issues
  FROM t
)
SELECT * FROM checked WHERE len(issues) > 0"""

# Workbooks that arrived after the filing deadline (last day of the month after
# the quarter) of their latest trip's quarter.
LATE_LOG_FILES_SQL = f"""
WITH latest AS (
  SELECT DISTINCT l.* FROM log_rows l
  JOIN (SELECT source_key, max(arrived_at) AS m FROM log_rows GROUP BY source_key) x
    ON l.source_key = x.source_key AND l.arrived_at = x.m
), dated AS (
  SELECT source_key, arrived_at, CAST(({_log_date(_TRIMMED_DATE)}) AS DATE) AS d FROM latest
), per_file AS (
  SELECT source_key, max(arrived_at) AS arrived_at, max(d) AS latest
  FROM dated GROUP BY source_key HAVING max(d) IS NOT NULL
), deadlines AS (
  SELECT *, last_day(date_trunc('quarter', latest) + INTERVAL 3 MONTH) AS deadline FROM per_file
)
SELECT source_key,
       CASE WHEN length(source_key) - length(replace(source_key, '/', '')) >= 2
            THEN upper(split_part(source_key, '/', 2)) END AS vehicle_id,
       arrived_at, strftime(latest, '%Y-%m-%d') AS latest_trip_date,
       CAST(year(latest) AS VARCHAR) || 'Q' || CAST(quarter(latest) AS VARCHAR) AS quarter,
       strftime(deadline, '%Y-%m-%d') AS deadline,
       CAST(date_diff('day', deadline, CAST(arrived_at AS DATE)) AS INTEGER) AS days_late
FROM deadlines
WHERE CAST(arrived_at AS DATE) > deadline"""


def _place(col: str) -> tuple[str, str]:
    """(city, province) SQL for a free-text trip place, from the ordered
    province codes and gazetteer of ``roadtally.config``."""
    from roadtally.config import GAZETTEER, TRIP_PLACE_CODES

    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    code = "CASE " + " ".join(
        f"WHEN regexp_matches({t}, '(?i)\\b{c}\\b') THEN '{c}'" for c in TRIP_PLACE_CODES) + " END"
    city_pos = "CASE " + " ".join(
        f"WHEN contains(lower({t}), '{c.lower()}') THEN {i}" for i, (c, _) in enumerate(GAZETTEER)) + " END"
    cities = "[" + ", ".join(f"'{c}'" for c, _ in GAZETTEER) + "]"
    provinces = "[" + ", ".join(f"'{p}'" for _, p in GAZETTEER) + "]"
    head = f"regexp_replace(split_part({t}, ',', 1), '^\\s+|\\s+$', '', 'g')"
    empty = f"({col} IS NULL OR {col} = '')"
    city = (f"CASE WHEN {empty} THEN 'Unknown' WHEN ({code}) IS NOT NULL THEN {head} "
            f"WHEN ({city_pos}) IS NOT NULL THEN {cities}[({city_pos}) + 1] ELSE {t} END")
    province = (f"CASE WHEN {empty} THEN 'Unknown' WHEN ({code}) IS NOT NULL THEN {code} "
                f"WHEN ({city_pos}) IS NOT NULL THEN {provinces}[({city_pos}) + 1] ELSE 'Unknown' END")
    return city, province


_OC, _OP = _place("raw_Origin")
_DC, _DP = _place("raw_Destination")

# City and province of both ends of every log row.
RESOLVE_TRIP_PLACES_SQL = f"""
SELECT source_key, row_index, arrived_at, {_OC} AS origin_city, {_OP} AS origin_jurisdiction,
       {_DC} AS destination_city, {_DP} AS destination_jurisdiction
FROM log_rows"""

_PLACES = f"""
places AS (
  SELECT *, {_OC} AS origin_city, {_OP} AS origin_jurisdiction,
         {_DC} AS destination_city, {_DP} AS destination_jurisdiction
  FROM log_rows
)"""

# Distinct routes needing a model call (not both ends in one known province).
DISTINCT_ROUTE_REQUESTS_SQL = "WITH" + _PLACES + """
SELECT origin_city, origin_jurisdiction, destination_city, destination_jurisdiction,
       CAST(count(*) AS BIGINT) AS log_rows, CAST(count(DISTINCT source_key) AS BIGINT) AS files
FROM places
WHERE NOT (origin_jurisdiction = destination_jurisdiction AND origin_jurisdiction <> 'Unknown')
GROUP BY origin_city, origin_jurisdiction, destination_city, destination_jurisdiction"""

_UNRESOLVED = """
ends AS (
  SELECT source_key, raw_Origin AS text, origin_jurisdiction AS province FROM places
  UNION ALL
  SELECT source_key, raw_Destination, destination_jurisdiction FROM places
),
unresolved AS (
  SELECT source_key,
         coalesce(regexp_replace(lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')), '\\s+', ' ', 'g'), '')
           AS place
  FROM ends WHERE province = 'Unknown'
)"""

# Place texts resolving to no province, with occurrences and files.
UNRESOLVED_PLACES_SQL = "WITH" + _PLACES + "," + _UNRESOLVED + """
SELECT place, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT source_key) AS BIGINT) AS files
FROM unresolved GROUP BY place"""


def _nearest_city() -> str:
    from roadtally.config import GAZETTEER

    rows = ", ".join(f"({i}, '{c}', '{p}')" for i, (c, p) in enumerate(GAZETTEER))
    return f"gazetteer(pos, city, province) AS (VALUES {rows})"


# For unresolved place texts, the closest gazetteer city when 1 or 2 edits away.
RESOLVE_PLACE_TYPOS_SQL = "WITH" + _PLACES + "," + _UNRESOLVED + ",\n" + _nearest_city() + """,
scored AS (
  SELECT u.place, g.city, g.province, levenshtein(u.place, lower(g.city)) AS distance, g.pos
  FROM (SELECT DISTINCT place FROM unresolved) u, gazetteer g
),
best AS (
  SELECT place, arg_min(city, (distance, pos)) AS city, arg_min(province, (distance, pos)) AS province,
         min(distance) AS distance
  FROM scored GROUP BY place
)
SELECT place, city, province, CAST(distance AS INTEGER) AS distance
FROM best WHERE distance BETWEEN 1 AND 2"""

# Route splits without a model, and whether a model call is needed.
FALLBACK_ROUTE_SPLITS_SQL = f"""
SELECT source_key, row_index, arrived_at,
       CASE WHEN op = dp AND op <> 'Unknown' THEN map([op], [CAST(100.0 AS DOUBLE)])
            WHEN op = dp THEN map([op], [CAST(50.0 AS DOUBLE)])
            ELSE map([op, dp], [CAST(50.0 AS DOUBLE), CAST(50.0 AS DOUBLE)]) END AS split,
       NOT (op = dp AND op <> 'Unknown') AS needs_model
FROM (SELECT *, {_OP} AS op, {_DP} AS dp FROM log_rows)"""


# Each quarter's distances as they stood at its deadline, and as they stand now.
QUARTER_AMENDMENTS_SQL = """
WITH legs AS (
  SELECT source_key, processed_at, e.key AS Jurisdiction, Distance_km * (e.value / 100.0) AS km,
         CAST(date_trunc('quarter', CAST(raw_Date AS DATE)) AS DATE) AS first_day
  FROM (SELECT DISTINCT * FROM trips) t, unnest(map_entries(t.jurisdiction_breakdown)) AS u(e)
  WHERE regexp_full_match(raw_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
deadlines AS (
  SELECT DISTINCT first_day, strftime(last_day(first_day + INTERVAL 3 MONTH), '%Y-%m-%d') AS deadline FROM legs
),
filed_runs AS (
  SELECT first_day, source_key, max(processed_at) AS processed_at
  FROM deadlines JOIN trips ON processed_at <= deadline GROUP BY ALL
),
current_runs AS (SELECT source_key, max(processed_at) AS processed_at FROM trips GROUP BY ALL),
filed AS (
  SELECT first_day, Jurisdiction, sum(km) AS km
  FROM legs JOIN filed_runs USING (first_day, source_key, processed_at) GROUP BY ALL
),
latest AS (
  SELECT first_day, Jurisdiction, sum(km) AS km
  FROM legs JOIN current_runs USING (source_key, processed_at) GROUP BY ALL
)
SELECT strftime(first_day, '%Y') || 'Q' || quarter(first_day) AS quarter, Jurisdiction,
       coalesce(filed.km, 0.0) AS filed_km, coalesce(latest.km, 0.0) AS current_km
FROM filed FULL JOIN latest USING (first_day, Jurisdiction)
WHERE abs(coalesce(filed.km, 0.0) - coalesce(latest.km, 0.0)) > 0.01"""
