"""Place names and trucks found by joins, against searches that compare everything."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadtally.plans.fleet_reports import current_trips
from roadtally.plans.log_queries import unresolved_place_ends
from roadtally.plans.place_history import places_from_history
from roadtally.plans.truck_search import find_trucks
from roadtally.sources.tables import read_table


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text.lower())
    return tuple(kept.split())


def test_places_from_history_equal_a_plain_search(spark, odd):
    uses = defaultdict(Counter)
    for r in read_table(spark, odd, "trips").collect():
        for city, province in ((r.origin_city, r.origin_jurisdiction), (r.destination_city, r.destination_jurisdiction)):
            if province != "Unknown" and words(city):
                uses[words(city)][province] += 1
    ranked = []
    for name, provinces in uses.items():
        province, n = provinces.most_common(1)[0]
        if n >= 0.9 * provinces.total():
            ranked.append((-provinces.total(), " ".join(name), province))
    want = {}
    for (place,) in unresolved_place_ends(read_table(spark, odd, "log_rows")).select("place").distinct().collect():
        text = f" {' '.join(words(place or ''))} "
        found = next(((name, province) for _, name, province in sorted(ranked) if f" {name} " in text), None)
        if found:
            want[place] = found
    got = [tuple(r) for r in places_from_history(spark, odd).collect()]
    assert {place: (name, province) for place, name, province in got} == want and len(got) == len(want) > 0


def test_trucks_equal_a_plain_search(spark, sf0001):
    trips = current_trips(read_table(spark, sf0001, "trips"))
    unidentified = (F.col("vehicle_id") == "UNASSIGNED") | (F.crc32("source_key") % 3 == 0)
    rows = [r for r in trips.withColumn("unknown", unidentified).collect() if re.fullmatch(r"\d{4}-\d\d-\d\d", r.raw_Date or "")]
    books = defaultdict(list)
    for r in rows:
        books[r.source_key].append(r)
    known = [r for own in books.values() if not any(r.unknown for r in own) for r in own]
    want = set()
    for key, own in books.items():
        starts, ends = [r.start_odometer for r in own if r.start_odometer > 0], [r.end_odometer for r in own if r.end_odometer > 0]
        if any(r.unknown for r in own) and starts and ends:
            first, last, dates = min(starts), max(ends), [r.raw_Date for r in own]
            before = {r.vehicle_id for r in known if r.raw_Date <= min(dates) and r.end_odometer > 0 and round(abs(r.end_odometer - first), 2) <= 1}
            after = {r.vehicle_id for r in known if r.raw_Date >= max(dates) and r.start_odometer > 0 and round(abs(r.start_odometer - last), 2) <= 1}
            want |= {(key, vehicle, first, last) for vehicle in before & after}
    got = [tuple(r) for r in find_trucks(trips, unidentified).collect()]
    assert set(got) == want and len(got) == len(want) > 0


def test_trips_are_read_few_times_to_find_trucks(spark, sf0001):
    found = find_trucks(read_table(spark, sf0001, "trips"), F.col("vehicle_id") == "UNASSIGNED")
    # Once for the workbooks, and for the vehicles once with the workbooks to leave out.
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
