"""Fleet reports and purchase checks agree with their reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadtally.plans import audit_sql, fleet_reports as FR, receipt_queries as RQ, report_sql as S
from roadtally.plans import log_queries as LQ
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    (FR.quarterly_jurisdiction_totals, S.QUARTERLY_JURISDICTION_TOTALS_SQL),
    (FR.vehicle_quarter_report, S.VEHICLE_QUARTER_REPORT_SQL),
    (FR.vehicle_fuel_economy, S.VEHICLE_FUEL_ECONOMY_SQL),
    (FR.merge_trip_uploads, S.MERGE_TRIP_UPLOADS_SQL),
    (FR.unbalanced_splits, S.UNBALANCED_SPLITS_SQL),
    (FR.trip_chains, S.TRIP_CHAINS_SQL),
    (FR.quarterly_audit, audit_sql.QUARTERLY_AUDIT_SQL),
    (FR.ifta_net_gallons, S.IFTA_NET_GALLONS_SQL),
    (FR.fuel_outside_travel, S.FUEL_OUTSIDE_TRAVEL_SQL),
    (FR.quarter_amendments, S.QUARTER_AMENDMENTS_SQL),
    (RQ.validate_purchases, S.VALIDATE_PURCHASES_SQL),
    (RQ.duplicate_receipts, S.DUPLICATE_RECEIPTS_SQL),
    (RQ.fuel_unit_prices, S.FUEL_UNIT_PRICES_SQL),
    (RQ.number_receipts, S.NUMBER_RECEIPTS_SQL),
    (LQ.vehicle_from_path, S.VEHICLE_FROM_PATH_SQL),
    (LQ.clean_trip_fields, S.CLEAN_TRIP_FIELDS_SQL),
    (LQ.parse_log_dates, S.PARSE_LOG_DATES_SQL),
    (LQ.validate_log_rows, S.VALIDATE_LOG_ROWS_SQL),
    (LQ.late_log_files, S.LATE_LOG_FILES_SQL),
    (LQ.resolve_trip_places, S.RESOLVE_TRIP_PLACES_SQL),
    (LQ.distinct_route_requests, S.DISTINCT_ROUTE_REQUESTS_SQL),
    (LQ.unresolved_places, S.UNRESOLVED_PLACES_SQL),
    (LQ.resolve_place_typos, S.RESOLVE_PLACE_TYPOS_SQL),
    (LQ.fallback_route_splits, S.FALLBACK_ROUTE_SPLITS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reports_match_sql(spark, sf001, odd, which, query, sql):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(query(spark, folder), folder, sql)


def test_mpg_quantiles_are_within_one_percent_of_rank(spark, sf001):
    _, rows = duck_rows(sf001, S.VEHICLE_QUARTER_REPORT_SQL)
    values = {}
    for r in rows:
        if r[5] is not None:
            values.setdefault(r[2], []).append(r[5])
    got = {r.Jurisdiction: r for r in FR.mpg_quantiles_by_jurisdiction(spark, sf001).collect()}
    assert set(got) == set(values)
    for j, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[j].n == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = math.ceil(q * n)
            v = getattr(got[j], name)
            ranks = [i + 1 for i, x in enumerate(vs) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9, (j, name)


def test_active_vehicles_within_five_percent(spark, sf001):
    _, rows = duck_rows(sf001, """
        SELECT strftime(CAST(raw_Date AS DATE), '%Y') || 'Q' || quarter(CAST(raw_Date AS DATE)) q,
               e.key, count(*), count(DISTINCT vehicle_id)
        FROM trips t, unnest(map_entries(t.jurisdiction_breakdown)) AS u(e)
        WHERE regexp_full_match(raw_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY 1, 2""")
    want = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    got = {(r.quarter, r.Jurisdiction): (r.legs, r.vehicles)
           for r in FR.approx_active_vehicles(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (legs, vehicles) in want.items():
        assert got[k][0] == legs
        assert abs(got[k][1] - vehicles) <= 0.05 * vehicles


def test_run_date_slice_is_one_run(spark, sf001):
    df = FR.run_date_slice(spark, sf001)
    runs = df.select("processed_at").distinct().collect()
    latest = duck_rows(sf001, "SELECT max(processed_at) FROM trips")[1][0][0]
    assert [r.processed_at for r in runs] == [latest]
    assert df.count() == duck_rows(sf001, f"SELECT count(*) FROM trips WHERE processed_at = '{latest}'")[1][0][0]


def test_quarterly_audit_reads_only_the_quarter(spark, sf001):
    dates = FR.quarterly_audit(spark, sf001).select(F.min("log_date"), F.max("log_date")).first()
    assert dates[0] >= "2024-01-01" and dates[1] <= "2024-03-31"


def test_late_log_files_where_some_are_late(spark):
    import os

    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.1")
    assert_same_rows(LQ.late_log_files(spark, folder), folder, S.LATE_LOG_FILES_SQL)
