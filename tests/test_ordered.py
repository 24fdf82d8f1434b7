"""The balanced ordered scans equal per-group windows, whatever the layout."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtally.operators.ordered import previous_row, row_number_in_group, running_sum


def _rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One group holds most rows; keys, dates and readings repeat and may be null.
        g = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c", None])
        d = rnd.choice(["2024-01-01", "2024-01-02", None, "1/2/2024"])
        s = rnd.choice([0.0, 10.0, 20.0, None, float(rnd.randint(0, 50))])
        e = rnd.choice([s, None, 5.0]) if s is not None else None
        rows.append((g, d, s, e, rnd.randint(0, 1)))
    return rows


def test_previous_row_equals_window(spark):
    df = spark.createDataFrame(_rows(1), "g string, d string, s double, e double, f int")
    df = df.repartition(7)
    got = previous_row(df, ["g"], ["d", "s"], ["e"])
    w = Window.partitionBy("g").orderBy(F.col("d").asc_nulls_first(), F.col("s").asc_nulls_first(),
                                        F.col("e").asc_nulls_first())
    want = df.withColumn("prev_e", F.lag("e").over(w))
    cols = ["g", "d", "s", "e", "prev_e"]  # tied rows may swap, so f is left out
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)


def test_running_sum_and_row_number_equal_window(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        df = spark.createDataFrame(_rows(2), "g string, d string, s double, e double, f int")
        w = (Window.partitionBy("g").orderBy(F.col("d").asc_nulls_first(), F.col("s").asc_nulls_first(),
                                             F.col("f").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        got = running_sum(df, ["g"], ["d", "s"], "f", "cum").select("g", "d", "s", "f", "cum")
        want = df.withColumn("cum", F.sum("f").over(w)).select("g", "d", "s", "f", "cum")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)

        numbered = row_number_in_group(df, ["g"], ["d", "s", "e", "f"], "rn")
        per_group = numbered.groupBy("g").agg(F.count("*").alias("n"), F.min("rn").alias("lo"),
                                              F.max("rn").alias("hi"),
                                              F.countDistinct("rn").alias("k")).collect()
        for r in per_group:
            assert (r.lo, r.hi, r.k) == (1, r.n, r.n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


ROWS = st.lists(st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "a", "b", None]),
                          st.sampled_from(["2024-01-01", "2024-01-02", None]),
                          st.one_of(st.none(), st.integers(0, 5).map(float)),
                          st.one_of(st.none(), st.integers(0, 5).map(float)),
                          st.integers(0, 1)),
                min_size=1, max_size=60)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 9))
def test_ordered_scans_match_windows_for_any_layout(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, d string, s double, e double, f int").repartition(parts)
    order = [F.col("d").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("e").asc_nulls_first()]
    want_prev = df.withColumn("prev_e", F.lag("e").over(Window.partitionBy("g").orderBy(*order)))
    got_prev = previous_row(df, ["g"], ["d", "s"], ["e"])
    # Rows tied on the whole key may take each other's place, so f is left out.
    cols = ["g", "d", "s", "e", "prev_e"]
    assert sorted(map(tuple, got_prev.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want_prev.select(cols).collect()), key=repr)
    w = (Window.partitionBy("g").orderBy(*order, F.col("f").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    want_sum = df.withColumn("cum", F.sum("f").over(w))
    got_sum = running_sum(df, ["g"], ["d", "s", "e"], "f", "cum")
    cols = ["g", "d", "s", "e", "f", "cum"]
    assert sorted(map(tuple, got_sum.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want_sum.select(cols).collect()), key=repr)


def test_one_hot_group_spreads_over_tasks(spark):
    from roadtally.operators.ordered import _positioned

    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        # Every row belongs to one vehicle, as when trucks cannot be identified.
        df = spark.range(40000).select(F.lit("UNASSIGNED").alias("vehicle_id"),
                                       (F.col("id") % 365).cast("string").alias("day"),
                                       F.col("id").cast("double").alias("odo"))
        sizes = [r["count"] for r in _positioned(df, ["vehicle_id", "day", "odo"])
                 .groupBy("_part").count().collect()]
        assert len(sizes) >= 6
        assert max(sizes) <= 3 * (40000 / len(sizes))
        got = previous_row(df, ["vehicle_id"], ["day", "odo"], ["odo"])
        assert got.filter(F.col("prev_odo").isNull()).count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, parts=st.integers(1, 9))
def test_segment_numbers_match_windows(spark, rows, parts):
    from roadtally.operators.ordered import segment_numbers

    df = spark.createDataFrame(rows, "g string, d string, s double, e double, f int").repartition(parts)
    order = [F.col("d").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("e").asc_nulls_first()]
    w = Window.partitionBy("g").orderBy(*order)
    prev = df.withColumn("prev_e", F.lag("e").over(w))
    start = (F.col("prev_e").isNull() | (F.abs(F.col("s") - F.col("prev_e")) > 1.0)).cast("long")
    want = prev.withColumn("n", F.sum(start).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    def starts(p):
        return p["e"].isNull() | (F.abs(F.col("s") - p["e"]) > F.lit(1.0))

    got = segment_numbers(df, ["g"], ["d", "s"], ["e"], starts, "n")
    cols = ["g", "d", "s", "e", "prev_e", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(cols).collect()), key=repr)
