"""Work that is kept from run to run: odometer gaps, model replies and purchases of re-sent documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.operators.stored_replies import ask_unanswered, remembering, stored_replies
from roadtally.operators.trips import one_row_per_key
from roadtally.plans.log_queries import quarantine_log_rows
from roadtally.sources.tables import read_table


def test_answered_requests_are_never_asked_again(spark, tmp_path):
    asked, store, fields = [], str(tmp_path / "replies"), ["place", "km"]
    requests = spark.createDataFrame([(f"p{i % 40}", None if i % 4 else float(i % 40)) for i in range(120)], "place string, km double")

    def model(failing, dies_at=None):
        def answer(part):
            rows = part.collect()
            if dies_at is not None and len(asked) >= dies_at:
                raise ConnectionError
            asked.extend((r.place, r.km) for r in rows)
            return part.withColumn("reply", F.when(~F.col("place").isin(failing), F.concat(F.lit("to "), "place")))
        return answer

    never = ("p3", None)
    with pytest.raises(ConnectionError):
        ask_unanswered(requests, model(["p3"], dies_at=15), store, fields, at_once=10)
    assert stored_replies(requests, store, fields).count() == len(asked) - asked.count(never) >= 14
    ask_unanswered(requests, model(["p3"]), store, fields, at_once=10)
    assert len(set(asked)) == 40 == len(asked) - asked.count(never) + 1
    before = len(asked)
    replies = remembering(model([]), store, fields)(requests.where("place in ('p3', 'p5')"))
    assert {tuple(r) for r in replies.collect()} == {("p3", None, "to p3"), ("p5", None, "to p5")}
    assert asked[before:] == [never]


def test_the_fullest_row_of_a_sheet_row_is_kept(spark):
    rows = spark.createDataFrame([("f", 1, "a", "", ""), ("f", 1, "b", "c", None)], "source_key string, row_index int, raw_A string, raw_B string, raw_C string")
    assert one_row_per_key(rows).first().raw_A == "b"


def test_rows_are_held_back_for_their_own_cells_only(spark, sf0001, tmp_path):
    # Two made-up rows for one row of the sheet, of which one can't be read.
    row = read_table(spark, sf0001, "log_rows").limit(1).select(
        *[F.lit("2024-03-05" if c == "raw_Date" else "12").alias(c) if c in ("raw_Date", "raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End")
          else F.col(c) for c in schemas.LOG_ROWS.names])
    both = row.union(row.withColumn("raw_Distance_km", F.lit("far")))
    assert [r.raw_Distance_km for r in quarantine_log_rows(both, str(tmp_path / "held")).collect()] == ["12"]
    assert [r.issues for r in spark.read.parquet(str(tmp_path / "held")).collect()] == [["raw_Distance_km"]]
