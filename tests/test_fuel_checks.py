"""Fills and receipts against reference SQL that compares everything with everything."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from roadtally.plans import fuel_checks as C

PURCHASE = "vehicle_id string, source_key string, receipt_index long, PurchaseDate string, TotalAmount double"


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_checks_equal_reference_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(C.fill_to_fill_economy(spark, path), path, C.FILL_TO_FILL_ECONOMY_SQL)
    assert_same_rows(C.near_duplicate_receipts(spark, path), path, C.NEAR_DUPLICATE_RECEIPTS_SQL)


def test_receipts_at_the_limits(spark):
    # Made-up receipts of one vehicle.
    rows = [("T", "a", 1, "2024-02-29", 99.0), ("T", "b", 1, "2024-03-01", 100.0), ("T", "c", 1, "2024-03-02", 100.01),
            ("T", "d", 1, "2024-03-03", 98.99), ("U", "e", 1, "2024-03-01", 100.0), ("T", "f", 1, "2024-02-30", 100.0),
            ("T", "g", 1, "2024-06-01", 0.01), ("T", "g", 2, "2024-06-01", 0.01), ("T", "g", 2, "2024-06-01", 0.01)]
    got = C.similar_receipts(spark.createDataFrame(rows, PURCHASE))
    assert {(r.source_key, r.other_source_key) for r in got.collect()} == {("a", "b"), ("b", "c"), ("g", "g")}
    assert got.count() == 3
