"""Driver-log rows to trips: dates, numbers, places, route splits.

Everything but the optional model calls is a column expression, so a whole
fleet's logs are normalised in one pass of generated code. The shuffles are
the choice of each workbook's latest upload and the lookup of stored model
replies, both keyed by workbook (and row), never by vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadtally.config import GAZETTEER
from roadtally.functions import text as X
from roadtally.operators.purchases import distinct_rows

RAW_LOG_COLUMNS = ("raw_Date", "raw_Origin", "raw_Destination", "raw_Distance_km",
                   "raw_Odometer_Start", "raw_Odometer_End", "raw_Driver", "raw_Trailer",
                   "raw_Notes")
MEASURES = (("raw_Distance_km", "Distance_km"), ("raw_Odometer_Start", "start_odometer"),
            ("raw_Odometer_End", "end_odometer"))
SPLIT = T.MapType(T.StringType(), T.DoubleType())

TRIP_COLUMNS = ("source_key", "row_index", *RAW_LOG_COLUMNS, "vehicle_id", "origin_city",
                "origin_jurisdiction", "destination_city", "destination_jurisdiction",
                "Distance_km", "start_odometer", "end_odometer", "jurisdiction_breakdown",
                "processed_at", "ingest_error")


def latest_uploads(rows: DataFrame, key: str = "source_key", stamp: str = "arrived_at",
                   distinct: bool = True) -> DataFrame:
    """Rows of each file's latest upload (a re-upload replaces the whole
    file), exact duplicates once unless ``distinct`` is off.

    The latest stamp per file is an aggregate joined back with a semi join,
    which adaptive execution splits when one file is very large.
    """
    latest = rows.groupBy(F.col(key).alias("_k")).agg(F.max(stamp).alias("_latest"))
    kept = rows.join(latest, F.col(key).eqNullSafe(F.col("_k"))
                     & (F.col(stamp) == F.col("_latest")), "left_semi")
    return distinct_rows(kept) if distinct else kept


def one_row_per_key(rows: DataFrame, keys=("source_key", "row_index")) -> DataFrame:
    """One row per key: where an upload holds different rows for the same
    sheet row, the one with most filled ``raw_`` cells is kept (empty text isn't
    filled), ties going to the greatest values, so the choice never depends on
    row order."""
    keys = list(keys)
    others = [c for c in rows.columns if c not in keys]
    filled = sum((F.when(F.col(c).cast("string") != "", 1).otherwise(0) for c in others if c.startswith("raw_")), F.lit(0))
    row = F.struct(*[F.col(c) for c in others])
    best = F.max_by(row, F.struct(filled.alias("filled"), row.alias("row")))
    return rows.groupBy(*keys).agg(best.alias("_best")).select(
        *keys, *[F.col("_best").getField(c).alias(c) for c in others])


def prefix_raw_columns(df: DataFrame, keep=("source_key", "row_index", "arrived_at"),
                       prefix: str = "raw_") -> DataFrame:
    """Prefix every sheet column, leaving the row's identity columns alone."""
    return df.withColumnsRenamed({c: prefix + c for c in df.columns if c not in keep})


def format_date_columns(df: DataFrame) -> DataFrame:
    """Every date or timestamp column as 'YYYY-MM-DD' text; null stays null."""
    dated = {f.name for f in df.schema.fields
             if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))}
    return df.select(*[F.date_format(F.col(f"`{c}`"), "yyyy-MM-dd").alias(c) if c in dated
                       else F.col(f"`{c}`") for c in df.columns])


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Floating-point NaN as null, so missing numbers read the same everywhere."""
    floating = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(*[F.when(~F.isnan(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) if c in floating
                       else F.col(f"`{c}`") for c in df.columns])


def stamp_vehicle(df: DataFrame, vehicle_id: str | Column | None = None) -> DataFrame:
    """Add ``vehicle_id``: a given id, or the folder name of ``source_key``."""
    if vehicle_id is None:
        value = X.vehicle_from_key(F.col("source_key"))
    elif isinstance(vehicle_id, Column):
        value = vehicle_id
    else:
        value = F.lit(vehicle_id)
    return df.withColumn("vehicle_id", value)


def stamp_processed_at(df: DataFrame, as_of: str | None = None) -> DataFrame:
    """Add ``processed_at``: the run date as ISO text (today in UTC by default)."""
    value = F.lit(as_of) if as_of else F.date_format(
        F.date_from_unix_date(F.floor(F.unix_seconds(F.current_timestamp()) / 86400).cast("int")),
        "yyyy-MM-dd")
    return df.withColumn("processed_at", value)


def date_problem(raw_date: Column) -> Column:
    """True when the date cell holds text that reads as no date."""
    return (F.coalesce(X.strip(raw_date), F.lit("")) != "") & X.parse_log_date(raw_date).isNull()


def measure_failures(prefix_date: bool) -> Column:
    """Names of the raw cells that could not be read, comma-separated."""
    names = []
    if prefix_date:
        names.append(F.when(date_problem(F.col("raw_Date")), F.lit("raw_Date")))
    for raw, _ in MEASURES:
        names.append(F.when(X.plain_decimal(F.col(raw)).isNull(), F.lit(raw)))
    joined = F.concat_ws(",", *names)
    return F.when(joined != "", joined)


def clean_fields(rows: DataFrame) -> DataFrame:
    """Trip endpoints (raw text, or 'Unknown' when missing or empty) and the
    distance and odometer readings as doubles (0.0 when empty, null when the
    text is not a plain number), with the unreadable cells named."""
    out = rows.withColumn("origin", F.when(F.coalesce(F.col("raw_Origin"), F.lit("")) == "",
                                           F.lit("Unknown")).otherwise(F.col("raw_Origin")))
    out = out.withColumn("destination",
                         F.when(F.coalesce(F.col("raw_Destination"), F.lit("")) == "",
                                F.lit("Unknown")).otherwise(F.col("raw_Destination")))
    for raw, name in MEASURES:
        out = out.withColumn(name, X.plain_decimal(F.col(raw)))
    return out.withColumn("ingest_error", measure_failures(prefix_date=False))


def resolve_places(rows: DataFrame) -> DataFrame:
    """City and province of both trip ends.

    The trimmed texts are computed once in their own projection, which the
    many match conditions then read.
    """
    cols = rows.columns
    trimmed = rows.withColumns({"_o_text": X.strip(F.col("raw_Origin")),
                                "_d_text": X.strip(F.col("raw_Destination"))})
    o = X.resolve_place(F.col("raw_Origin"), stripped=F.col("_o_text"))
    d = X.resolve_place(F.col("raw_Destination"), stripped=F.col("_d_text"))
    # Produced by a one-row generator: a later filter on a province (which
    # rows need a model call) then stays above it instead of being rewritten
    # into a second copy of the whole matching expression.
    resolved = trimmed.select("*", F.inline(F.array(F.struct(o.alias("_o"), d.alias("_d")))))
    return resolved.select(*[F.col(f"`{c}`") for c in cols],
                           F.col("_o.city").alias("origin_city"),
                           F.col("_o.province").alias("origin_jurisdiction"),
                           F.col("_d.city").alias("destination_city"),
                           F.col("_d.province").alias("destination_jurisdiction"))


def fallback_split(origin: Column, destination: Column) -> Column:
    """The split without a model: all of it to a shared known province, else
    half to each end (one 50% entry when both ends are the same)."""
    same_known = (origin == destination) & (origin != F.lit("Unknown"))
    return (F.when(same_known, F.create_map(origin, F.lit(100.0)))
             .when(origin == destination, F.create_map(origin, F.lit(50.0)))
             .otherwise(F.create_map(origin, F.lit(50.0), destination, F.lit(50.0)))).cast(SPLIT)


def needs_model(origin: Column, destination: Column) -> Column:
    """True unless both ends lie in the same known province."""
    return ~((origin == destination) & (origin != F.lit("Unknown")))


def latest_replies(replies: DataFrame) -> DataFrame:
    """Each log row's latest stored model reply (source_key, row_index, reply)."""
    newest = F.max_by(F.struct("requested_at", "reply"), "requested_at")
    return (replies.groupBy("source_key", "row_index").agg(newest.alias("_r"))
                   .select("source_key", "row_index", F.col("_r.requested_at").alias("requested_at"),
                           F.col("_r.reply").alias("reply")))


def route_requests(rows: DataFrame) -> DataFrame:
    """The rows that need a route-model call, with what the model is told."""
    distance = (F.col("Distance_km") if "Distance_km" in rows.columns
                else X.plain_decimal(F.col("raw_Distance_km")))
    return rows.filter(needs_model(F.col("origin_jurisdiction"), F.col("destination_jurisdiction"))) \
               .select("source_key", "row_index", "origin_city", "origin_jurisdiction",
                       "destination_city", "destination_jurisdiction", distance.alias("Distance_km"))


def route_splits(rows: DataFrame, model=None) -> DataFrame:
    """Add ``jurisdiction_breakdown`` and ``split_source``.

    Same-province rows get {province: 100} without a call. The others go to
    ``model`` (a function from a DataFrame of requests to one of
    (source_key, row_index, reply)); a usable reply is taken as given, and a
    failed call or unusable reply falls back to half per end. The model
    answers at most once per (source_key, row_index).
    """
    o, d = F.col("origin_jurisdiction"), F.col("destination_jurisdiction")
    rows = rows.withColumn("_fallback", fallback_split(o, d)).withColumn("_needs", needs_model(o, d))
    if model is None:
        with_reply = rows.withColumn("_parsed", F.lit(None).cast(SPLIT))
    else:
        replies = model(route_requests(rows)).select(
            F.col("source_key").alias("_rk"), F.col("row_index").alias("_ri"),
            X.parse_split(F.col("reply")).alias("_parsed"))
        with_reply = rows.join(replies, F.col("source_key").eqNullSafe(F.col("_rk"))
                               & F.col("row_index").eqNullSafe(F.col("_ri")), "left") \
                         .drop("_rk", "_ri")
    source = (F.when(~F.col("_needs"), F.lit("same_province"))
               .when(F.col("_parsed").isNotNull(), F.lit("model"))
               .otherwise(F.lit("fallback")))
    split = F.when(~F.col("_needs") | F.col("_parsed").isNull(), F.col("_fallback")) \
             .otherwise(F.col("_parsed"))
    return (with_reply.withColumn("jurisdiction_breakdown", split)
                      .withColumn("split_source", source)
                      .drop("_fallback", "_needs", "_parsed"))


ROUTE_FIELDS = ("origin_city", "origin_jurisdiction", "destination_city",
                "destination_jurisdiction", "Distance_km")


def route_splits_by_route(rows: DataFrame, model) -> DataFrame:
    """``route_splits`` with one model call per distinct route instead of per
    row: rows that share both places, both provinces and the distance share
    the request and its reply. ``model`` maps a DataFrame of distinct
    requests (the route fields) to one with those fields and ``reply``."""
    o, d = F.col("origin_jurisdiction"), F.col("destination_jurisdiction")
    distance = (F.col("Distance_km") if "Distance_km" in rows.columns
                else X.plain_decimal(F.col("raw_Distance_km")))
    keyed = rows.withColumn("_route_km", distance)
    fields = [f if f != "Distance_km" else "_route_km" for f in ROUTE_FIELDS]
    requests = (keyed.filter(needs_model(o, d)).select(*fields).distinct()
                     .withColumnRenamed("_route_km", "Distance_km"))
    replies = model(requests).select(
        *[F.col(f).alias(f"_r_{i}") for i, f in enumerate(ROUTE_FIELDS)],
        X.parse_split(F.col("reply")).alias("_parsed"))
    cond = F.lit(True)
    for i, f in enumerate(fields):
        cond = cond & F.col(f).eqNullSafe(F.col(f"_r_{i}"))
    with_reply = keyed.join(replies, cond, "left").drop(*[f"_r_{i}" for i in range(len(fields))])
    fallback = fallback_split(o, d)
    needs = needs_model(o, d)
    return (with_reply
            .withColumn("jurisdiction_breakdown",
                        F.when(~needs | F.col("_parsed").isNull(), fallback).otherwise(F.col("_parsed")))
            .withColumn("split_source", F.when(~needs, F.lit("same_province"))
                        .when(F.col("_parsed").isNotNull(), F.lit("model"))
                        .otherwise(F.lit("fallback")))
            .drop("_parsed", "_route_km"))


def stored_reply_model(replies: DataFrame):
    """A route model that answers each request with the log row's latest
    stored reply, and fails (no reply) where there is none."""
    latest = latest_replies(replies).select("source_key", "row_index", "reply")

    def answer(requests: DataFrame) -> DataFrame:
        return requests.select("source_key", "row_index").distinct().join(
            latest, ["source_key", "row_index"], "inner")

    return answer


def build_trips(log_rows: DataFrame, route_model=None, as_of: str | Column | None = None,
                latest_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Audit-ready trips from pending driver-log rows.

    Keeps each workbook's latest upload (one row per sheet row, see
    ``one_row_per_key``), replaces readable dates with ISO
    dates, resolves both places, reads distance and odometers, takes the
    vehicle from the folder name, splits the route (same-province shortcut,
    model, half-and-half fallback) and stamps the run date. Every row is kept;
    unreadable cells are named in ``ingest_error``. Columns of ``log_rows``
    named in ``extra`` are passed through.
    """
    # One row per sheet row also removes exact repeats, so no separate distinct.
    rows = one_row_per_key(latest_uploads(log_rows, distinct=False)) if latest_only else log_rows
    for c in RAW_LOG_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    rows = rows.withColumn("_date", X.parse_log_date(F.col("raw_Date")))
    rows = rows.withColumn("ingest_error", measure_failures(prefix_date=True))
    for raw, name in MEASURES:
        rows = rows.withColumn(name, X.plain_decimal(F.col(raw)))
    rows = resolve_places(rows)
    rows = rows.withColumn("raw_Date", F.coalesce(F.col("_date"), F.col("raw_Date")))
    rows = stamp_vehicle(rows)
    rows = route_splits(rows, route_model)
    if isinstance(as_of, Column):
        rows = rows.withColumn("processed_at", as_of)
    else:
        rows = stamp_processed_at(rows, as_of)
    return rows.select(*TRIP_COLUMNS, *extra)


def nearest_gazetteer_city(text: Column, gazetteer=GAZETTEER) -> Column:
    """struct<distance, pos, city, province>: the gazetteer city closest in
    edit distance to ``text`` (compared lower-case), the earlier city on ties.

    One array expression over the fixed list, no join: the smallest
    (distance, position) struct wins.
    """
    entries = F.array(*[F.struct(F.lit(city.lower()).alias("name"), F.lit(i).alias("pos"),
                                 F.lit(city).alias("city"), F.lit(province).alias("province"))
                        for i, (city, province) in enumerate(gazetteer)])
    scored = F.transform(entries, lambda e: F.struct(
        F.levenshtein(text, e["name"]).alias("distance"), e["pos"].alias("pos"),
        e["city"].alias("city"), e["province"].alias("province")))
    return F.array_min(scored)
