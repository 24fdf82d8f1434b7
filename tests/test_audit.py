"""The audit jobs agree with their reference SQL on the test tables."""

from __future__ import annotations

import pytest

from roadtally.plans import audit_queries as Q
from roadtally.plans import audit_sql as S
from tests.conftest import assert_same_rows

CASES = [
    (Q.trip_legs, S.TRIP_LEGS_SQL),
    (Q.odometer_gaps, S.ODOMETER_GAPS_SQL),
    (Q.odometer_gaps_by_trip, S.ODOMETER_GAPS_BY_TRIP_SQL),
    (Q.daily_distance, S.DAILY_DISTANCE_SQL),
    (Q.daily_fuel, S.DAILY_FUEL_SQL),
    (Q.audit_fleet, S.AUDIT_FLEET_SQL),
    (Q.audit_fleet_same_day, S.AUDIT_FLEET_SAME_DAY_SQL),
    (Q.audit_fleet_trip_gaps, S.AUDIT_FLEET_TRIP_GAPS_SQL),
    (Q.anomaly_files, S.ANOMALY_FILES_SQL),
    (Q.flagged_audit_rows, S.FLAGGED_AUDIT_ROWS_SQL),
    (Q.clean_audit_rows, S.CLEAN_AUDIT_ROWS_SQL),
    (Q.vehicle_verdicts, S.VEHICLE_VERDICTS_SQL),
    (Q.anomaly_summary, S.ANOMALY_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_audit_queries_match_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_audit_queries_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
