"""Column helpers on rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math
from roadtally.operators.trips import (format_date_columns, normalize_nulls, stamp_processed_at,
                                       stamp_vehicle)


def test_format_dates_and_nan(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 3, 5), dt.datetime(2024, 3, 5, 10, 11), float("nan"), 1.5, "x"),
         (None, None, None, math.inf, None)],
        "d date, t timestamp, a double, b double, s string")
    out = normalize_nulls(format_date_columns(df)).collect()
    assert (out[0].d, out[0].t, out[0].a, out[0].b, out[0].s) == ("2024-03-05", "2024-03-05", None, 1.5, "x")
    assert (out[1].d, out[1].t, out[1].a, out[1].b) == (None, None, None, math.inf)


def test_stamps(spark):
    df = spark.createDataFrame([("driver-logs/trk-1/w.xlsx",), ("loose.xlsx",)], "source_key string")
    got = stamp_processed_at(stamp_vehicle(df), "2024-05-01").collect()
    assert [(r.vehicle_id, r.processed_at) for r in got] == [("TRK-1", "2024-05-01"), (None, "2024-05-01")]
    fixed = stamp_vehicle(df, "abcd").collect()
    assert {r.vehicle_id for r in fixed} == {"abcd"}
    today = stamp_processed_at(df).first().processed_at
    assert today == dt.datetime.now(dt.timezone.utc).date().isoformat()
