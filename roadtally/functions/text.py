"""Column expressions for reading free text: dates, numbers, places, paths.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker. Regular expressions use Java syntax;
``(?U)`` gives Unicode classes where the text may hold accented letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.config import (GAZETTEER, KNOWN_JURISDICTIONS, MONTH_ABBREVIATIONS,
                              PROVINCE_NAMES, TRIP_PLACE_CODES)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


# --- dates -----------------------------------------------------------------

def _iso(year: Column, month: Column, day: Column) -> Column:
    """ISO text of a calendar date, or null when the parts name no real day."""
    text = F.concat_ws("-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.date_format(F.try_to_date(text, "yyyy-MM-dd"), "yyyy-MM-dd")


def _month_number(abbr: Column) -> Column:
    upper = F.upper(abbr)
    out = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(MONTH_ABBREVIATIONS, start=1))):
        out = F.when(upper == F.lit(name), F.lit(str(i))).otherwise(out)
    return out


def _form(text: Column, pattern: str, year: int, month: int | Column, day: int,
          century: str | None = None) -> Column:
    """ISO date read by one pattern; group numbers give the parts."""
    y = F.regexp_extract(text, pattern, year)
    if century:
        y = F.concat(F.lit(century), y)
    m = month if isinstance(month, Column) else F.regexp_extract(text, pattern, month)
    d = F.regexp_extract(text, pattern, day)
    return F.when(text.rlike(pattern), _iso(y, m, d))


YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# The same without fractions of a second, which receipts don't print.
YMD_RECEIPT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
SLASH_4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
SLASH_2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
DAY_MON_YEAR = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
MON_DAY_YEAR = r"^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"
SERIAL = r"^[0-9]{1,7}$"
# Spreadsheet serial days count from 1899-12-30; 2958465 is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MAX = 2958465


def parse_log_date(col: Column) -> Column:
    """ISO date of a driver-log date cell, or null.

    Tried in order, the first valid calendar date wins: year-month-day with an
    optional time; month/day/year; day/month/year; day-Mon-year; a spreadsheet
    serial day number.
    """
    t = strip(col)
    serial = F.when(t.rlike(SERIAL), t.cast("int"))
    from_serial = F.when((serial >= 1) & (serial <= SERIAL_MAX),
                         F.date_format(F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial),
                                       "yyyy-MM-dd"))
    return F.coalesce(
        _form(t, YMD, 1, 2, 3),
        _form(t, SLASH_4, 3, 1, 2),
        _form(t, SLASH_4, 3, 2, 1),
        _form(t, DAY_MON_YEAR, 3, _month_number(F.regexp_extract(t, DAY_MON_YEAR, 2)), 1),
        from_serial,
    )


def parse_purchase_date(col: Column) -> Column:
    """ISO date of a receipt's date text, or null.

    Month-first forms are tried before day-first ones: year-month-day with an
    optional time; month/day/4-digit year; month/day/2-digit year (20yy);
    'Mon d, yyyy'; day/month/4-digit year.
    """
    t = strip(col)
    return F.coalesce(
        _form(t, YMD_RECEIPT, 1, 2, 3),
        _form(t, SLASH_4, 3, 1, 2),
        _form(t, SLASH_2, 3, 1, 2, century="20"),
        _form(t, MON_DAY_YEAR, 3, _month_number(F.regexp_extract(t, MON_DAY_YEAR, 1)), 2),
        _form(t, SLASH_4, 3, 2, 1),
    )


ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_calendar_date(text: Column) -> Column:
    """True for a YYYY-MM-DD text that names a day which exists; never null."""
    return F.coalesce(text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit(False))


def quarter_label(iso_date: Column) -> Column:
    """'YYYYQn' of an ISO date text."""
    d = F.try_to_date(iso_date, "yyyy-MM-dd")
    return F.when(d.isNotNull(),
                  F.concat(F.date_format(d, "yyyy"), F.lit("Q"), F.quarter(d).cast("string")))


# --- numbers ---------------------------------------------------------------

def first_number(col: Column) -> Column:
    """The leftmost run of digits, optionally with one '.' and more digits,
    as a double; 0.0 when there is none. Signs, separators and units are
    ignored, so '1,234.56' reads 1.0 and '30 gal' reads 30.0."""
    found = F.regexp_extract(col, r"([0-9]+\.?[0-9]*)", 1)
    return F.coalesce(F.when(found != "", found.try_cast("double")), F.lit(0.0))


def plain_decimal(col: Column) -> Column:
    """A cell read as a number: empty or null is 0.0, a plain decimal (sign,
    digits, at most one point) its value, anything else null."""
    t = F.trim(col)
    ok = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z")
    return (F.when(col.isNull() | (t == ""), F.lit(0.0))
             .when(ok, t.try_cast("double")))


# --- trip places -----------------------------------------------------------

def _code_in_text(text: Column, code: str) -> Column:
    return text.rlike(rf"(?iU)\b{code}\b")


def resolve_place(col: Column, codes=TRIP_PLACE_CODES, gazetteer=GAZETTEER,
                  stripped: Column | None = None) -> Column:
    """struct<city, province> of a free-text trip place.

    A province code standing as a word (any case) wins first, in list order,
    with the text before the first comma as the city; then the first
    gazetteer city the text contains, with its own spelling; else the text
    itself and 'Unknown'. Empty or missing text is ('Unknown', 'Unknown').
    ``stripped`` may pass the already-trimmed text to save recomputing it.
    """
    t = strip(col) if stripped is None else stripped
    head = strip(F.substring_index(t, ",", 1))
    code = None
    for c in codes:
        code = (F.when(_code_in_text(t, c), F.lit(c)) if code is None
                else code.when(_code_in_text(t, c), F.lit(c)))
    by_code = F.struct(head.alias("city"), code.alias("province"))
    fallback = F.struct(t.alias("city"), F.lit("Unknown").alias("province"))
    unknown = F.struct(F.lit("Unknown").alias("city"), F.lit("Unknown").alias("province"))
    return (F.when(col.isNull() | (col == ""), unknown)
             .when(code.isNotNull(), by_code)
             .otherwise(F.coalesce(gazetteer_match(t, gazetteer), fallback)))


def gazetteer_match(text: Column, gazetteer=GAZETTEER) -> Column:
    """struct<city, province> of the first gazetteer city, in list order,
    whose name ``text`` contains (case-insensitive); null when none does.

    One CASE expression yields the city's position, so generated code stays
    small however long the list.
    """
    entries = F.array(*[F.struct(F.lit(city).alias("city"), F.lit(province).alias("province"))
                        for city, province in gazetteer])
    lowered = F.lower(text)
    pos = None
    for i, (city, _) in enumerate(gazetteer, start=1):
        hit = lowered.contains(city.lower())
        pos = F.when(hit, F.lit(i)) if pos is None else pos.when(hit, F.lit(i))
    return F.when(pos.isNotNull(), F.try_element_at(entries, pos))


def place_key(col: Column) -> Column:
    """A place text normalised for counting: trimmed, lower case, single spaces."""
    return F.coalesce(F.regexp_replace(F.lower(strip(col)), r"(?U)\s+", " "), F.lit(""))


# --- station addresses -----------------------------------------------------

def station_province(col: Column, names=PROVINCE_NAMES,
                     codes=KNOWN_JURISDICTIONS) -> Column:
    """Province code of a station address: the first province name it
    contains (upper-cased, list order), else the leftmost code standing as a
    word, else null."""
    u = F.upper(col)
    by_name = None
    for name, code in reversed(names):
        hit = F.when(u.contains(name), F.lit(code))
        by_name = hit if by_name is None else F.coalesce(hit, by_name)
    code_codes = [code for _, code in names] if names else list(codes)
    pattern = r"(?U)\b(" + "|".join(code_codes) + r")\b"
    found = F.regexp_extract(u, pattern, 1)
    return F.when(col.isNull() | (col == ""), F.lit(None).cast("string")).otherwise(
        F.coalesce(by_name, F.when(found != "", found)))


def station_city(col: Column, province: Column, names=PROVINCE_NAMES) -> Column:
    """City of a station address: digits removed, split on commas, white
    space and hyphens; the last token, capitalised, or the one before it when
    a province was found and the last token is a province name or code."""
    u = F.upper(col)
    tokens = F.array_remove(F.split(F.regexp_replace(u, r"(?U)\d+", ""), r"(?U)[,\s-]+"), "")
    n = F.size(tokens)
    last = F.try_element_at(tokens, F.lit(-1))
    before = F.try_element_at(tokens, n - 1)
    words = [name for name, _ in names] + [code for _, code in names]
    use_before = province.isNotNull() & (n > 1) & last.isin(*words)
    chosen = F.when(use_before, before).otherwise(last)
    city = F.concat(F.upper(F.substring(chosen, 1, 1)), F.lower(F.substring(chosen, 2, 1 << 30)))
    return F.when(col.isNull() | (col == "") | (n == 0), F.lit(None).cast("string")).otherwise(city)


# --- paths -----------------------------------------------------------------

def vehicle_from_key(key: Column) -> Column:
    """Vehicle id from an upload path: the folder after the first '/',
    upper-cased, when the path has at least two '/'; else null."""
    parts = F.split(key, "/")
    return F.when(F.size(parts) >= 3, F.upper(F.element_at(parts, 2)))


# --- model replies ---------------------------------------------------------

SPLIT_TYPE = "map<string,double>"


def last_key_wins(m: Column) -> Column:
    """A map with repeated keys reduced to the last value of each key, as a
    JSON object with repeated names reads in most parsers."""
    entries = F.map_entries(m)
    n = F.size(entries)
    kept = F.filter(entries, lambda e, i: F.forall(
        F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(0))), lambda o: o["key"] != e["key"]))
    return F.when(m.isNotNull(), F.map_from_entries(kept))


def json_object_on_one_line(col: Column) -> Column:
    """Text from the first '{' to the last '}' on the same line, taking the
    first line that has such a pair; empty when there is none."""
    return F.regexp_extract(col, r"(?d)(\{.*\})", 1)


def parse_split(col: Column) -> Column:
    """A route split read from a model reply: the one-line JSON object in the
    reply, when it is non-empty and every value is a number. Keys keep their
    case; values are not checked for sign or total. Otherwise null."""
    candidate = json_object_on_one_line(col)
    # One JSON value and nothing after it: the parser below would stop early.
    single = F.json_array_length(F.concat(F.lit("["), candidate, F.lit("]"))) == 1
    parsed = last_key_wins(F.from_json(candidate, SPLIT_TYPE, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    usable = ((candidate != "") & F.coalesce(single, F.lit(False)) & (F.size(parsed) > 0)
              & F.forall(F.map_values(parsed), lambda v: v.isNotNull()))
    return F.when(usable, parsed)
