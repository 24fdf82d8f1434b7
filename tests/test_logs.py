"""Driver-log jobs against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadtally.config import GAZETTEER
from roadtally.functions.text import parse_split as split_of
from roadtally.functions.text import plain_decimal, resolve_place
from roadtally.plans import log_queries as L

MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def iso(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d)).isoformat()
    except ValueError:
        return None


def log_date(text):
    if text is None:
        return None
    t = text.strip()
    forms = [
        (r"(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?", lambda g: (g[0], g[1], g[2])),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: (g[2], g[0], g[1])),
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: (g[2], g[1], g[0])),
        (r"(\d{1,2})-([A-Za-z]{3})-(\d{4})",
         lambda g: (g[2], MONTHS.index(g[1].upper()) + 1 if g[1].upper() in MONTHS else 13, g[0])),
    ]
    for pattern, parts in forms:
        m = re.fullmatch(pattern, t, flags=re.ASCII)
        if m:
            got = iso(*parts(m.groups()))
            if got:
                return got
    if re.fullmatch(r"\d+", t, flags=re.ASCII) and 1 <= int(t) <= 2958465:
        return (dt.date(1899, 12, 30) + dt.timedelta(days=int(t))).isoformat()
    return None


def decimal(text):
    if text is None or text.strip(" ") == "":
        return 0.0
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", t, flags=re.ASCII):
        return float(t)
    return None


# Places with the city and province that they resolve to, worked out by hand.
PLACES = [
    ("Barrie, ON", "Barrie", "ON"),
    ("  regina, sk  ", "regina", "SK"),
    ("BRANDON YARD", "Brandon", "MB"),
    ("Depot on Main", "Depot on Main", "ON"),
    ("QC border, AB", "QC border", "AB"),
    ("St. John's, NL", "St. John's, NL", "Unknown"),
    ("Nowhere", "Nowhere", "Unknown"),
    ("", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown"),
]


def resolved(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.coalesce(F.when(F.col("t") != "", F.col("t")), F.lit("Unknown")).alias("place"))
    return {r["t"]: (r["p"]["city"], r["p"]["province"])
            for r in rows.select("t", resolve_place(F.col("place")).alias("p")).collect()}


def test_places_worked_out_by_hand(spark):
    assert resolved(spark, [t for t, _, _ in PLACES]) == {t: (city, province) for t, city, province in PLACES}


@pytest.fixture(scope="module")
def place(spark, folder):
    """The city and province of any place text in the log rows; the rules have their own test above."""
    texts = {r[c] for r in rows_of(folder, "log_rows") for c in ("raw_Origin", "raw_Destination")}
    return resolved(spark, texts).__getitem__


def fallback(o, d):
    if o == d and o != "Unknown":
        return {o: 100.0}
    return {o: 50.0, d: 50.0}


def parse_split(reply):
    if not reply:
        return None
    m = re.search(r"\{.*\}", reply)
    if not m:
        return None
    try:
        obj = json.loads(m.group())
    except ValueError:
        return None
    if not isinstance(obj, dict) or not obj:
        return None
    if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in obj.values()):
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in obj.values()):
        return None
    return {k: float(v) for k, v in obj.items()}


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def key(r):
    return (r["source_key"], r["row_index"])


def test_dates_fields_places(spark, folder, place):
    logs = rows_of(folder, "log_rows")
    want_dates = sorted(((r["source_key"], r["row_index"], r["raw_Date"], log_date(r["raw_Date"]))
                         for r in logs), key=repr)
    got_dates = sorted(((r.source_key, r.row_index, r.raw_Date, r.log_date)
                        for r in L.parse_log_dates(spark, folder).collect()), key=repr)
    assert got_dates == want_dates

    want_fields = []
    for r in logs:
        vals = [decimal(r[c]) for c in ("raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End")]
        errors = [c for c, v in zip(("raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End"), vals)
                  if v is None]
        want_fields.append((r["source_key"], r["row_index"], r["raw_Origin"] or "Unknown",
                            r["raw_Destination"] or "Unknown", *vals, ",".join(errors) or None))
    got_fields = [(r.source_key, r.row_index, r.origin, r.destination, r.Distance_km,
                   r.start_odometer, r.end_odometer, r.ingest_error)
                  for r in L.clean_trip_fields(spark, folder).collect()]
    assert sorted(got_fields, key=repr) == sorted(want_fields, key=repr)

    want_places = sorted(((r["source_key"], r["row_index"], *place(r["raw_Origin"]),
                           *place(r["raw_Destination"])) for r in logs), key=repr)
    got_places = sorted(((r.source_key, r.row_index, r.origin_city, r.origin_jurisdiction,
                          r.destination_city, r.destination_jurisdiction)
                         for r in L.resolve_trip_places(spark, folder).collect()), key=repr)
    assert got_places == want_places


def test_replies_and_splits(spark, folder, place):
    replies = rows_of(folder, "route_replies")
    got = {(r.source_key, r.row_index, r.requested_at.replace(tzinfo=None)):
           (dict(r.split) if r.split is not None else None)
           for r in L.parse_route_replies(spark, folder).collect()}
    for r in replies:
        k = (r["source_key"], r["row_index"], r["requested_at"].astimezone(dt.timezone.utc).replace(tzinfo=None))
        assert got[k] == parse_split(r["reply"]), (k, r["reply"])

    latest = {}
    for r in replies:
        if key(r) not in latest or r["requested_at"] > latest[key(r)]["requested_at"]:
            latest[key(r)] = r
    want = []
    for r in rows_of(folder, "log_rows"):
        (_, o), (_, d) = place(r["raw_Origin"]), place(r["raw_Destination"])
        if o == d and o != "Unknown":
            split, source = {o: 100.0}, "same_province"
        else:
            parsed = parse_split(latest[key(r)]["reply"]) if key(r) in latest else None
            split, source = (parsed, "model") if parsed is not None else (fallback(o, d), "fallback")
        want.append((r["source_key"], r["row_index"], tuple(sorted(split.items())), source))
    got_splits = [(r.source_key, r.row_index, tuple(sorted(r.jurisdiction_breakdown.items())), r.source)
                  for r in L.route_splits(spark, folder).collect()]
    assert sorted(got_splits, key=repr) == sorted(want, key=repr)


def latest_upload_rows(folder):
    logs = rows_of(folder, "log_rows")
    newest = {}
    for r in logs:
        if r["source_key"] not in newest or r["arrived_at"] > newest[r["source_key"]]:
            newest[r["source_key"]] = r["arrived_at"]
    seen, out = set(), []
    for r in logs:
        if r["arrived_at"] == newest[r["source_key"]]:
            t = tuple(sorted(r.items(), key=lambda kv: kv[0]))
            if t not in seen:
                seen.add(t)
                out.append(r)
    return out


def one_per_key(rows):
    best = {}
    for r in rows:
        others = [c for c in r if c not in ("source_key", "row_index")]
        rank = (sum(r[c] is not None for c in others), [(r[c] is not None, r[c] or "") for c in others])
        if key(r) not in best or rank > best[key(r)][0]:
            best[key(r)] = (rank, r)
    return [r for _, r in best.values()]


def test_build_trips(spark, folder, place):
    rows = one_per_key(latest_upload_rows(folder))
    got = {(r.source_key, r.row_index): r for r in L.build_trips(spark, folder).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g = got[key(r)]
        parsed = log_date(r["raw_Date"])
        assert g.raw_Date == (parsed or r["raw_Date"])
        errors = ([] if parsed is not None or (r["raw_Date"] or "").strip() == "" else ["raw_Date"])
        nums = [decimal(r[c]) for c in ("raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End")]
        errors += [c for c, v in zip(("raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End"), nums)
                   if v is None]
        assert g.ingest_error == (",".join(errors) or None)
        assert (g.Distance_km, g.start_odometer, g.end_odometer) == tuple(nums)
        assert (g.origin_city, g.origin_jurisdiction) == place(r["raw_Origin"])
        assert g.vehicle_id == (r["source_key"].split("/")[1].upper()
                                if r["source_key"].count("/") >= 2 else None)
        assert g.processed_at == dt.datetime.now(dt.timezone.utc).date().isoformat()


def test_validation_and_place_reports(spark, folder, place):
    want = []
    for r in latest_upload_rows(folder):
        issues = []
        if (r["raw_Date"] or "").strip() != "" and log_date(r["raw_Date"]) is None:
            issues.append("raw_Date")
        issues += [c for c in ("raw_Distance_km", "raw_Odometer_Start", "raw_Odometer_End")
                   if decimal(r[c]) is None]
        if issues:
            want.append((r["source_key"], r["row_index"], tuple(issues)))
    got = [(r.source_key, r.row_index, tuple(r.issues)) for r in L.validate_log_rows(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    counts, files = {}, {}
    for r in rows_of(folder, "log_rows"):
        for text in (r["raw_Origin"], r["raw_Destination"]):
            if place(text)[1] == "Unknown":
                k = re.sub(r"\s+", " ", (text or "").strip().lower())
                counts[k] = counts.get(k, 0) + 1
                files.setdefault(k, set()).add(r["source_key"])
    got = {r.place: (r.occurrences, r.files) for r in L.unresolved_places(spark, folder).collect()}
    assert got == {k: (counts[k], len(files[k])) for k in counts}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    want_typos = {}
    for text in counts:
        best = min(((lev(text, c.lower()), i) for i, (c, _) in enumerate(GAZETTEER)))
        if 1 <= best[0] <= 2:
            city, province = GAZETTEER[best[1]]
            want_typos[text] = (city, province, best[0])
    got_typos = {r.place: (r.city, r.province, r.distance)
                 for r in L.resolve_place_typos(spark, folder).collect()}
    assert got_typos == want_typos


def test_late_files_and_vehicles(spark, folder):
    per_file = {}
    for r in latest_upload_rows(folder):
        d = log_date(r["raw_Date"])
        f = per_file.setdefault(r["source_key"], {"arrived": r["arrived_at"], "latest": None})
        if d and (f["latest"] is None or d > f["latest"]):
            f["latest"] = d
    want = {}
    for sk, f in per_file.items():
        if f["latest"] is None:
            continue
        latest = dt.date.fromisoformat(f["latest"])
        q = (latest.month - 1) // 3 + 1
        after = 3 * q + 1
        year = latest.year + (after > 12)
        month = after - 12 if after > 12 else after
        deadline = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1))
        arrived = f["arrived"].astimezone(dt.timezone.utc).date()
        if arrived > deadline:
            want[sk] = (f["latest"], f"{latest.year}Q{q}", deadline.isoformat(), (arrived - deadline).days)
    got = {r.source_key: (r.latest_trip_date, r.quarter, r.deadline, r.days_late)
           for r in L.late_log_files(spark, folder).collect()}
    assert got == want

    keys = {(r["source_key"], "log") for r in rows_of(folder, "log_rows")}
    keys |= {(r["source_key"], "receipt") for r in rows_of(folder, "receipt_blocks")}
    got = {(r.source_key, r.kind): r.vehicle_id for r in L.vehicle_from_path(spark, folder).collect()}
    assert set(got) == keys
    for (sk, _), v in got.items():
        assert v == (sk.split("/")[1].upper() if sk.count("/") >= 2 else None)


def test_route_requests_and_outcomes(spark, folder, place):
    want = {}
    for r in rows_of(folder, "log_rows"):
        o, d = place(r["raw_Origin"]), place(r["raw_Destination"])
        if not (o[1] == d[1] and o[1] != "Unknown"):
            k = (o[0], o[1], d[0], d[1])
            n, fs = want.get(k, (0, set()))
            want[k] = (n + 1, fs | {r["source_key"]})
    got = {(r.origin_city, r.origin_jurisdiction, r.destination_city, r.destination_jurisdiction):
           (r.log_rows, r.files) for r in L.distinct_route_requests(spark, folder).collect()}
    assert got == {k: (n, len(fs)) for k, (n, fs) in want.items()}

    outcome = {}
    for r in rows_of(folder, "route_replies"):
        s = parse_split(r["reply"])
        name = "unusable" if s is None else ("total_100" if abs(sum(s.values()) - 100) <= 1e-6
                                             else "other_total")
        o = outcome.setdefault(name, [0, set(), None])
        o[0] += 1
        o[1].add(key(r))
        if s is not None:
            o[2] = max(o[2] or 0, len(s))
    got = {r.outcome: (r.replies, r.log_rows, r.provinces_max)
           for r in L.route_reply_outcomes(spark, folder).collect()}
    for name in ("unusable", "total_100", "other_total"):
        n, rows, pmax = outcome.get(name, [0, set(), None])
        assert got[name] == (n, len(rows), pmax)


def test_not_a_number_and_trailing_line_breaks_are_refused(spark):
    rows = spark.createDataFrame([('{"ON": "NaN"}',), ('{"ON": "Infinity"}',), ('{"ON": 80.5}',)], "t string")
    assert [r[0] for r in rows.select(split_of(F.col("t"))).collect()] == [None, None, {"ON": 80.5}]
    rows = spark.createDataFrame([("412",), ("412\n",)], "t string")
    assert [r[0] for r in rows.select(plain_decimal(F.col("t"))).collect()] == [412.0, None]
