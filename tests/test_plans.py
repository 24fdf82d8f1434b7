"""Plan checks: the core jobs stay in the JVM, prune columns and push filters."""

from __future__ import annotations

import re

import pytest

from roadtally.operators.receipts import build_fuel
from roadtally.operators.trips import build_trips, stored_reply_model
from roadtally.plans import audit_queries as AQ
from roadtally.plans import fleet_reports as FR
from roadtally.plans import log_queries as L
from roadtally.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow",
                "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unwritten_trips(spark, folder):
    model = stored_reply_model(read_table(spark, folder, "route_replies"))
    return build_trips(read_table(spark, folder, "log_rows"), route_model=model)


def unwritten_purchases(spark, folder):
    return build_fuel(read_table(spark, folder, "receipt_blocks"))


@pytest.mark.parametrize("query", [AQ.audit_fleet, AQ.audit_fleet_trip_gaps, unwritten_trips,
                                   unwritten_purchases, FR.quarterly_jurisdiction_totals,
                                   L.route_splits, FR.trip_chains],
                         ids=lambda q: q.__name__)
def test_core_jobs_run_without_python(spark, sf0001, query):
    plan = plan_of(query(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def _read_schemas(plan: str) -> list[str]:
    """Column lists of the Parquet scans in a plan."""
    return re.findall(r"FileScan parquet \[([^\]]*)\]", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    legs = _read_schemas(plan_of(AQ.trip_legs(spark, sf0001)))
    assert legs and all("jurisdiction_breakdown" in s for s in legs)
    for s in legs:
        for unused in ("raw_Origin", "raw_Notes", "raw_Driver", "origin_city", "processed_at"):
            assert unused not in s, s
    fuel = [s for s in _read_schemas(plan_of(AQ.audit_fleet(spark, sf0001))) if "Quantity" in s]
    assert fuel
    for s in fuel:
        for unused in ("raw_location", "TotalAmount", "FuelType", "source_key"):
            assert unused not in s, s


def test_quarter_filters_reach_the_scan(spark, sf0001):
    from roadtally.sources.tables import read_table

    trips, purchases = AQ.quarter_inputs(read_table(spark, sf0001, "trips"),
                                         read_table(spark, sf0001, "purchases"), "2024Q1")
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan_of(trips) + plan_of(purchases))
    assert any("raw_Date" in p and "2024-01-01" in p for p in pushed), pushed
    assert "GreaterThanOrEqual(PurchaseDate,2024-01-01)" in plan_of(purchases)
