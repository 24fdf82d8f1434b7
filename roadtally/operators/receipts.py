"""Receipt extraction responses to fuel purchases.

An extraction response is an array of blocks linked by id. Questions are
resolved to answers with higher-order array functions on each image's own
row, so resolving answers needs no explode, join or shuffle. Only the short
answers go on to the choice of each image's newest response and the numbering
of images within a document, the two shuffles on this path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.config import RECEIPT_FIELDS
from roadtally.functions import text as X
from roadtally.operators.ordered import row_number_in_group

FIELD_ALIASES = tuple(alias for alias, _ in RECEIPT_FIELDS)

PURCHASE_COLUMNS = ("source_key", "receipt_index", "raw_date", "raw_fuel_type", "raw_volume",
                    "raw_price", "raw_location", "vehicle_id", "PurchaseDate", "Quantity",
                    "TotalAmount", "FuelType", "StationCity", "Jurisdiction")


def latest_images(responses: DataFrame, columns: Sequence[str] = ("arrived_at", "blocks")) -> DataFrame:
    """One row per image (source_key, member): ``columns`` of its newest response.

    Exact repeats collapse, and a re-sent image keeps its latest arrival. The
    aggregation combines map-side, so an image delivered many times costs one
    partial row per task.
    """
    newest = F.max_by(F.struct(*columns), "arrived_at")
    return (responses.groupBy("source_key", "member").agg(newest.alias("_n"))
                     .select("source_key", "member", *[F.col("_n")[c].alias(c) for c in columns]))


def number_receipts(images: DataFrame) -> DataFrame:
    """Add ``receipt_index``: the image's 1-based rank among its document's
    members in exact text order (so image10 precedes image2)."""
    return row_number_in_group(images, ["source_key"], ["member"], "receipt_index")


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once, however often ``use`` reads it.

    Inside array functions Spark would otherwise repeat it for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def answers_by_alias(blocks: Column) -> Column:
    """array<struct<alias, answer>>: one entry per distinct question alias.

    Blocks are looked up by Id, a later block winning over an earlier one with
    the same Id. For each alias the last QUERY block counts (a repeated alias
    starts again from null); its ANSWER links are followed in order, ids that
    name no block are skipped, and the last one found gives the text (which
    may itself be null).
    """
    def answer(queries: Column, alias: Column) -> Column:
        last = F.try_element_at(F.filter(queries, lambda q: q["Query"]["Alias"].eqNullSafe(alias)), F.lit(-1))
        links = F.filter(last["Relationships"], lambda r: r["Type"] == F.lit("ANSWER"))
        ids = F.flatten(F.transform(links, lambda r: F.coalesce(r["Ids"], F.array().cast("array<string>"))))
        found = F.filter(ids, lambda i: F.exists(blocks, lambda b: b["Id"] == i))
        return _computed_once(F.try_element_at(found, F.lit(-1)), lambda last_id: F.try_element_at(
            F.filter(blocks, lambda b: b["Id"] == last_id), F.lit(-1))["Text"])

    return _computed_once(F.filter(blocks, lambda b: b["BlockType"] == F.lit("QUERY")), lambda queries: F.transform(
        F.array_distinct(F.transform(queries, lambda q: q["Query"]["Alias"])),
        lambda alias: F.struct(alias.alias("alias"), answer(queries, alias).alias("answer"))))


def resolve_answers(images: DataFrame) -> DataFrame:
    """One row per image and question alias with the resolved answer text."""
    return images.select("source_key", "member",
                         F.inline(answers_by_alias(F.col("blocks"))))


def _answer_for(answers: Column, alias: str) -> Column:
    hit = F.try_element_at(F.filter(answers, lambda x: x["alias"] == F.lit(alias)), F.lit(1))
    return hit["answer"]


def receipt_fields(responses: DataFrame) -> DataFrame:
    """One row per image with its position in the document and the five raw
    answers (date, fuel type, volume, price, location) of its newest response;
    images without answers keep their row with nulls. ``no_response`` marks
    images whose response is missing or empty."""
    # Answers are resolved where the responses are read, so every later step
    # carries five short texts per image instead of the whole response. Resolved
    # once into a column, which the five fields below all read.
    resolved = responses.withColumn("_answers", answers_by_alias(F.col("blocks")))
    columns = [column for _, column in RECEIPT_FIELDS]
    fields = resolved.select(
        "source_key", "member", "arrived_at",
        *[_answer_for(F.col("_answers"), alias).alias(column) for alias, column in RECEIPT_FIELDS],
        (F.col("blocks").isNull() | (F.size(F.col("blocks")) == 0)).alias("no_response"))
    images = latest_images(fields, [*columns, "no_response"])
    numbered = number_receipts(images.withColumn("no_response", F.coalesce("no_response", F.lit(True))))
    return numbered.select("source_key", "member", "receipt_index", *columns, "no_response")


def clean_purchases(fields: DataFrame) -> DataFrame:
    """Audit-ready purchase columns from raw answers: vehicle, ISO date,
    quantity and amount, fuel type, station city and province."""
    province = X.station_province(F.col("raw_location"))
    return (fields
            .withColumn("vehicle_id", X.vehicle_from_key(F.col("source_key")))
            .withColumn("PurchaseDate", X.parse_purchase_date(F.col("raw_date")))
            .withColumn("Quantity", X.first_number(F.col("raw_volume")))
            .withColumn("TotalAmount", X.first_number(F.col("raw_price")))
            .withColumn("FuelType", F.coalesce(F.upper(F.col("raw_fuel_type")), F.lit("UNKNOWN")))
            .withColumn("Jurisdiction", province)
            .withColumn("StationCity", X.station_city(F.col("raw_location"), F.col("Jurisdiction"))))


def build_fuel(responses: DataFrame) -> DataFrame:
    """Fuel purchases from extraction responses, one row per image whatever
    fails; an image without a response is kept with ``ingest_error``."""
    fields = receipt_fields(responses)
    cleaned = clean_purchases(fields)
    cleaned = cleaned.withColumn("ingest_error",
                                 F.when(F.col("no_response"), F.lit("no extraction response")))
    return cleaned.select(*PURCHASE_COLUMNS, "ingest_error")


def extraction_coverage(images: DataFrame, aliases=FIELD_ALIASES) -> DataFrame:
    """Per question alias: images, and how many got a non-blank answer, a
    null or blank answer, or no answer block at all."""
    images = images.withColumn("_answers", answers_by_alias(F.col("blocks")))
    answers = F.col("_answers")
    aggs = [F.count(F.lit(1)).alias("images")]
    for i, alias in enumerate(aliases):
        entry = F.try_element_at(F.filter(answers, lambda x: x["alias"] == F.lit(alias)), F.lit(1))
        present = entry.isNotNull()
        text = X.strip(entry["answer"])
        filled = present & text.isNotNull() & (text != "")
        aggs += [F.count_if(filled).alias(f"a{i}"), F.count_if(present & ~filled).alias(f"b{i}"),
                 F.count_if(~present).alias(f"m{i}")]
    totals = images.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(a).alias("alias"), F.col("images").alias("images"),
                              F.col(f"a{i}").alias("answered"), F.col(f"b{i}").alias("blank"),
                              F.col(f"m{i}").alias("missing"))
                     for i, a in enumerate(aliases)])
    return totals.select(F.inline(rows))
