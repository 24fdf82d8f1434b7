"""Receipt jobs on made-up responses with known answers, and on the test tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.config import RECEIPT_FIELDS
from roadtally.functions.text import parse_purchase_date, station_city, station_province
from roadtally.operators.receipts import answers_by_alias
from roadtally.plans import receipt_queries as Q

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def latest_images(folder):
    rows = pq.read_table(f"{folder}/receipt_blocks.parquet").to_pylist()
    best = {}
    for r in rows:
        k = (r["source_key"], r["member"])
        if k not in best or r["arrived_at"] > best[k]["arrived_at"]:
            best[k] = r
    return best


def iso(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d)).isoformat()
    except ValueError:
        return None


def purchase_date(text):
    if text is None:
        return None
    t = text.strip()
    forms = [
        (r"(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?", lambda g: (g[0], g[1], g[2])),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: (g[2], g[0], g[1])),
        (r"(\d{1,2})/(\d{1,2})/(\d{2})", lambda g: ("20" + g[2], g[0], g[1])),
        (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})",
         lambda g: (g[2], MONTHS.index(g[0].upper()) + 1 if g[0].upper() in MONTHS else 13, g[1])),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: (g[2], g[1], g[0])),
    ]
    for pattern, parts in forms:
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if m:
            got = iso(*parts(m.groups()))
            if got:
                return got
    return None


def number(text):
    if not text:
        return 0.0
    m = re.search(r"([0-9]+\.?[0-9]*)", text)
    return float(m.group(1)) if m else 0.0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def block(name, kind, text=None, alias=None, links=()):
    """A made-up block of an extraction response."""
    return {"Id": name, "BlockType": kind, "Text": text, "Confidence": 90.0,
            "Query": {"Text": "?", "Alias": alias} if alias else None,
            "Relationships": [{"Type": kind_, "Ids": ids} for kind_, ids in links] or None}


# Made-up responses and, worked out by hand, the answer of each question that they hold.
RESPONSES = {
    "one answer": ([block("q", "QUERY", alias="DATE", links=[("ANSWER", ["a"])]),
                    block("a", "QUERY_RESULT", "2024-03-05")], {"DATE": "2024-03-05"}),
    "two answers, the last counts": ([block("q", "QUERY", alias="VOLUME", links=[("ANSWER", ["a", "b"])]),
                                      block("a", "QUERY_RESULT", "10 L"), block("b", "QUERY_RESULT", "12 L")],
                                     {"VOLUME": "12 L"}),
    "the last answer has no text": ([block("q", "QUERY", alias="VOLUME", links=[("ANSWER", ["a", "b"])]),
                                     block("a", "QUERY_RESULT", "10 L"), block("b", "QUERY_RESULT")], {"VOLUME": None}),
    "a link leads nowhere": ([block("q", "QUERY", alias="DATE", links=[("ANSWER", ["a", "gone"])]),
                              block("a", "QUERY_RESULT", "MAR 5, 2024")], {"DATE": "MAR 5, 2024"}),
    "other links don't count": ([block("q", "QUERY", alias="LOCATION", links=[("CHILD", ["a"])]),
                                 block("a", "LINE", "Regina, SK")], {"LOCATION": None}),
    "asked again without an answer": ([block("q", "QUERY", alias="FUEL_TYPE", links=[("ANSWER", ["a"])]),
                                       block("r", "QUERY", alias="FUEL_TYPE"), block("a", "QUERY_RESULT", "DEF")],
                                      {"FUEL_TYPE": None}),
    "no questions": ([block("p", "PAGE")], {}),
    "no blocks": ([], {}),
    "no response": (None, {}),
}


def test_answers_of_made_up_responses(spark, tmp_path):
    blocks = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/receipt_blocks.parquet").schema
    rows = [{"source_key": "fuel-receipts/TRK-1/a.docx", "member": name, "arrived_at": dt.datetime(2024, 1, 1), "blocks": b}
            for name, (b, _) in RESPONSES.items()]
    spark.createDataFrame(rows, blocks).write.parquet(str(tmp_path / "receipt_blocks.parquet"))
    answers = {name: {} for name in RESPONSES}
    for r in Q.resolve_receipt_answers(spark, str(tmp_path)).collect():
        answers[r[1]][r[2]] = r[3]
    assert answers == {name: want for name, (_, want) in RESPONSES.items()}
    columns = dict(RECEIPT_FIELDS)
    fields = {r.member: r for r in Q.receipt_fields(spark, str(tmp_path)).collect()}
    assert [r.member for r in sorted(fields.values(), key=lambda r: r.receipt_index)] == sorted(RESPONSES)
    for name, (_, want) in RESPONSES.items():
        assert {a: fields[name][c] for a, c in columns.items()} == {a: want.get(a) for a in columns}, name


# Addresses with the city and province that the rules give, worked out by hand.
STATIONS = [
    ("123 Main St, Regina, SK S4P 3Y2", "Y", "SK"),
    ("Hwy 1, Brandon, Manitoba", "Brandon", "MB"),
    ("Red Deer, AB", "Deer", "AB"),
    ("Ontario St, Vancouver, BC", "Vancouver", "ON"),
    ("Billings, MT", "Mt", None),
    ("Moncton", "Moncton", None),
    ("12345", None, None),
    ("", None, None),
    (None, None, None),
]


def test_station_places_of_made_up_addresses(spark):
    rows = spark.createDataFrame([(i, a) for i, (a, _, _) in enumerate(STATIONS)], "i int, a string")
    rows = rows.withColumn("province", station_province(F.col("a")))
    got = rows.select("i", station_city(F.col("a"), F.col("province")), "province").orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(city, province) for _, city, province in STATIONS]


def test_cleaned_texts(spark, folder):
    for r in Q.purchase_dates(spark, folder).collect():
        assert r.PurchaseDate == purchase_date(r.raw_date), r
    for r in Q.receipt_amounts(spark, folder).collect():
        assert (r.Quantity, r.TotalAmount) == (number(r.raw_volume), number(r.raw_price)), r
    for r in Q.fuel_type_labels(spark, folder).collect():
        assert r.FuelType == (r.raw_fuel_type.upper() if r.raw_fuel_type is not None else "UNKNOWN")


def test_fractions_of_seconds_are_no_purchase_time(spark):
    rows = spark.createDataFrame([("2024-03-05 10:11:12",), ("2024-03-05 10:11:12.5",)], "t string")
    assert [r[0] for r in rows.select(parse_purchase_date(F.col("t"))).collect()] == ["2024-03-05", None]


def test_build_fuel_keeps_every_image(spark, folder):
    images = latest_images(folder)
    rows = Q.build_fuel(spark, folder).collect()
    assert len(rows) == len(images)
    for r in rows:
        assert r.vehicle_id == (r.source_key.split("/")[1].upper()
                                if r.source_key.count("/") >= 2 else None)
    missing = {k for k, r in images.items() if not r["blocks"]}
    assert len({(r.source_key, r.receipt_index) for r in rows if r.ingest_error}) == len(missing)


def test_extraction_coverage_adds_up(spark, folder):
    images = len(latest_images(folder))
    rows = Q.extraction_coverage(spark, folder).collect()
    assert {r.alias for r in rows} == {alias for alias, _ in RECEIPT_FIELDS}
    for r in rows:
        assert r.images == images == r.answered + r.blank + r.missing


def test_merge_purchase_uploads_replaces_per_document(spark, folder):
    merged = {}
    for r in Q.merge_purchase_uploads(spark, folder).collect():
        merged.setdefault(r.source_key, []).append(tuple(r))
    new = {}
    for r in Q.build_fuel(spark, folder).drop("ingest_error").collect():
        new.setdefault(r.source_key, set()).add(tuple(r))
    old = {}
    for r in pq.read_table(f"{folder}/purchases.parquet").to_pylist():
        old.setdefault(r["source_key"], set()).add(tuple(r.values()))
    assert set(merged) == set(new) | set(old)
    for key, rows in merged.items():
        assert len(rows) == len(set(rows))  # exact duplicates count once
        want = new[key] if key in new else old[key]
        assert set(rows) == want, key


def test_the_questions_of_a_response_are_picked_out_once():
    assert str(answers_by_alias(F.col("blocks"))).count("BlockType") == 1


@pytest.mark.parametrize("query, column, expected", [
    ("station_places", "Jurisdiction", "AB"),
    ("receipt_amounts", "TotalAmount", 99.5),
    ("fuel_type_labels", "FuelType", "DIESEL"),
    ("purchase_dates", "PurchaseDate", "2024-05-06"),
    ("receipt_fields", "raw_volume", "50 L"),
])
def test_answers_at_the_end_of_a_long_response(spark, tmp_path, query, column, expected):
    # A made-up response: many lines of text, then every question with its answer.
    texts = {"LOCATION": "1 Main St, Calgary, Alberta", "TOTAL_PRICE": "$99.50", "VOLUME": "50 L", "DATE": "2024-05-06", "FUEL_TYPE": "diesel"}
    blocks = [{"Id": f"line{i}", "BlockType": "LINE", "Text": "x"} for i in range(500)]
    for alias, text in texts.items():
        blocks += [{"Id": f"q{alias}", "BlockType": "QUERY", "Query": {"Alias": alias}, "Relationships": [{"Type": "ANSWER", "Ids": [f"a{alias}"]}]},
                   {"Id": f"a{alias}", "BlockType": "QUERY_RESULT", "Text": text}]
    old, new = dt.datetime(2024, 5, 7), dt.datetime(2024, 5, 8)
    rows = [{"source_key": "r/T1/a.docx", "member": "m", "arrived_at": old, "blocks": None},
            {"source_key": "r/T1/a.docx", "member": "m", "arrived_at": new, "blocks": blocks}]
    spark.createDataFrame(rows, schemas.RECEIPT_BLOCKS).write.parquet(f"{tmp_path}/receipt_blocks.parquet")
    assert [r[column] for r in getattr(Q, query)(spark, str(tmp_path)).collect()] == [expected]
