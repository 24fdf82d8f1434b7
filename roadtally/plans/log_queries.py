"""Driver-log jobs over a folder holding ``log_rows`` and ``route_replies``.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that
write do so below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions import text as X
from roadtally.operators import trips as TR
from roadtally.operators.purchases import issues_array
from roadtally.session import run_folder
from roadtally.sources import sinks
from roadtally.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_rows")


def parse_log_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row's date cell read as an ISO trip date."""
    return _logs(spark, folder).select("source_key", "row_index", "arrived_at", "raw_Date",
                                       X.parse_log_date(F.col("raw_Date")).alias("log_date"))


def clean_trip_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Endpoints and numeric readings of every log row, naming unreadable cells."""
    return TR.clean_fields(_logs(spark, folder)).select(
        "source_key", "row_index", "arrived_at", "origin", "destination", "Distance_km",
        "start_odometer", "end_odometer", "ingest_error")


def resolve_trip_places(spark: SparkSession, folder: str) -> DataFrame:
    """City and province of both ends of every log row."""
    return TR.resolve_places(_logs(spark, folder)).select(
        "source_key", "row_index", "arrived_at", "origin_city", "origin_jurisdiction",
        "destination_city", "destination_jurisdiction")


def fallback_route_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Route splits without a model, and whether a model call is needed."""
    rows = TR.resolve_places(_logs(spark, folder))
    o, d = F.col("origin_jurisdiction"), F.col("destination_jurisdiction")
    return rows.select("source_key", "row_index", "arrived_at",
                       TR.fallback_split(o, d).alias("split"), TR.needs_model(o, d).alias("needs_model"))


def parse_route_replies(spark: SparkSession, folder: str) -> DataFrame:
    """The province-percentage object of every stored route-model reply."""
    return read_table(spark, folder, "route_replies").select(
        "source_key", "row_index", "requested_at", X.parse_split(F.col("reply")).alias("split"))


def route_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row's split: shortcut, stored model reply, or fallback."""
    rows = TR.resolve_places(_logs(spark, folder))
    model = TR.stored_reply_model(read_table(spark, folder, "route_replies"))
    out = TR.route_splits(rows, model)
    return out.select("source_key", "row_index", "arrived_at", "jurisdiction_breakdown",
                      F.col("split_source").alias("source"))


def distinct_route_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct routes needing a model call, with their row and file counts."""
    rows = TR.route_requests(TR.resolve_places(_logs(spark, folder)))
    keys = ["origin_city", "origin_jurisdiction", "destination_city", "destination_jurisdiction"]
    per_file = rows.groupBy(*keys, "source_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy(*keys).agg(F.sum("_n").cast("long").alias("log_rows"),
                                       F.count(F.lit(1)).cast("long").alias("files"))


def route_reply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How often stored route replies are usable and total 100 percent."""
    parsed = read_table(spark, folder, "route_replies").select(
        "source_key", "row_index", X.parse_split(F.col("reply")).alias("split"))
    total = F.aggregate(F.map_values(F.col("split")), F.lit(0.0), lambda acc, v: acc + v)
    outcome = (F.when(F.col("split").isNull(), F.lit("unusable"))
                .when(F.abs(total - F.lit(100.0)) <= F.lit(1e-6), F.lit("total_100"))
                .otherwise(F.lit("other_total")))
    labelled = parsed.withColumn("outcome", outcome)
    per_row = labelled.groupBy("outcome", "source_key", "row_index").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.size("split")).alias("_p"))
    counts = per_row.groupBy("outcome").agg(
        F.sum("_n").cast("long").alias("replies"), F.count(F.lit(1)).cast("long").alias("log_rows"),
        F.max(F.when(F.col("outcome") != "unusable", F.col("_p"))).cast("int").alias("provinces_max"))
    names = F.array(*[F.lit(n) for n in ("unusable", "total_100", "other_total")])
    outcomes = counts.sparkSession.range(1).select(F.explode(names).alias("outcome"))
    joined = outcomes.join(F.broadcast(counts), "outcome", "left")
    return joined.select("outcome", F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
                         F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
                         "provinces_max")


def build_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-ready trips from pending log rows, split with stored model replies,
    stamped with today's date as the run date and written as one output per
    workbook."""
    model = TR.stored_reply_model(read_table(spark, folder, "route_replies"))
    dest = run_folder(spark, "trips")
    sinks.write_by_source(TR.build_trips(_logs(spark, folder), route_model=model), dest)
    return sinks.read_by_source(spark, dest, schemas.INGESTED_TRIPS)


def _with_issues(rows: DataFrame) -> DataFrame:
    checks = [("raw_Date", TR.date_problem(F.col("raw_Date")))]
    checks += [(raw, X.plain_decimal(F.col(raw)).isNull()) for raw, _ in TR.MEASURES]
    return rows.withColumn("issues", issues_array(checks))


def log_row_issues(rows: DataFrame) -> DataFrame:
    """Log rows whose date, distance or odometer cells cannot be read, with
    the failed columns in a fixed order."""
    return _with_issues(rows).where(F.size("issues") > 0).select("source_key", "row_index", "arrived_at", "issues")


def validate_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pending log rows whose date, distance or odometer cells cannot be read,
    written to a quarantine folder. The others are ingested as trips."""
    quarantined = run_folder(spark, "unreadable-log-rows")
    readable = quarantine_log_rows(TR.latest_uploads(_logs(spark, folder)), quarantined)
    model = TR.stored_reply_model(read_table(spark, folder, "route_replies"))
    sinks.write_by_source(TR.build_trips(readable, route_model=model), run_folder(spark, "validated-trips"))
    return spark.read.parquet(quarantined)


def quarantine_log_rows(rows: DataFrame, path: str) -> DataFrame:
    """Write unreadable log rows to the quarantine folder ``path``; return
    the others, which continue to ingest. Each row is judged by its own cells,
    also where an upload holds two rows for one row of the sheet."""
    log_row_issues(rows).write.mode("append").parquet(path)
    return _with_issues(rows).where(F.size("issues") == 0).drop("issues")


def unresolved_place_ends(rows: DataFrame) -> DataFrame:
    """Both ends of every row whose place resolves to no province."""
    places = TR.resolve_places(rows)
    ends = places.select("source_key", F.explode(F.array(
        F.struct(F.col("raw_Origin").alias("text"), F.col("origin_jurisdiction").alias("province")),
        F.struct(F.col("raw_Destination").alias("text"),
                 F.col("destination_jurisdiction").alias("province")))).alias("e"))
    return ends.filter(F.col("e.province") == "Unknown").select(
        "source_key", X.place_key(F.col("e.text")).alias("place"))


def unresolved_places(spark: SparkSession, folder: str) -> DataFrame:
    """Place texts resolving to no province, by occurrences and files."""
    ends = unresolved_place_ends(_logs(spark, folder))
    per_file = ends.groupBy("place", "source_key").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("place").agg(F.sum("_n").cast("long").alias("occurrences"),
                                         F.count(F.lit(1)).cast("long").alias("files"))


def resolve_place_typos(spark: SparkSession, folder: str) -> DataFrame:
    """For unresolved place texts, the gazetteer city within two edits."""
    places = unresolved_place_ends(_logs(spark, folder)).select("place").distinct()
    best = places.withColumn("_best", TR.nearest_gazetteer_city(F.col("place")))
    return best.filter(F.col("_best.distance").between(1, 2)).select(
        "place", F.col("_best.city").alias("city"), F.col("_best.province").alias("province"),
        F.col("_best.distance").cast("int").alias("distance"))


def vehicle_from_path(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle id of every uploaded workbook and receipt document."""
    logs = _logs(spark, folder).select("source_key").distinct().withColumn("kind", F.lit("log"))
    docs = read_table(spark, folder, "receipt_blocks").select("source_key").distinct() \
        .withColumn("kind", F.lit("receipt"))
    keys = logs.unionByName(docs)
    return keys.select("source_key", "kind", X.vehicle_from_key(F.col("source_key")).alias("vehicle_id"))


def late_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that arrived after the filing deadline of their latest trip's quarter."""
    rows = TR.latest_uploads(_logs(spark, folder))
    dated = rows.select("source_key", "arrived_at",
                        F.try_to_date(X.parse_log_date(F.col("raw_Date")), "yyyy-MM-dd").alias("d"))
    per_file = dated.groupBy("source_key").agg(F.max("d").alias("latest"),
                                               F.max("arrived_at").alias("arrived_at"))
    per_file = per_file.filter(F.col("latest").isNotNull())
    quarter_end = F.last_day(F.add_months(F.trunc("latest", "quarter"), 2))
    deadline = F.last_day(F.add_months(quarter_end, 1))
    # The UTC calendar day of arrival, whatever the session's time zone.
    arrived_day = F.date_from_unix_date(
        F.floor(F.unix_seconds(F.col("arrived_at")) / F.lit(86400)).cast("int"))
    out = per_file.select(
        "source_key", X.vehicle_from_key(F.col("source_key")).alias("vehicle_id"), "arrived_at",
        F.date_format("latest", "yyyy-MM-dd").alias("latest_trip_date"),
        F.concat(F.year("latest").cast("string"), F.lit("Q"),
                 F.quarter("latest").cast("string")).alias("quarter"),
        F.date_format(deadline, "yyyy-MM-dd").alias("deadline"),
        F.datediff(arrived_day, deadline).alias("days_late"))
    return out.filter(F.col("days_late") > 0)
