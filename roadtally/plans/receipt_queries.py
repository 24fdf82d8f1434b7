"""Receipt and purchase jobs over a folder holding the fleet tables.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that
write do so below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.functions import text as X
from roadtally.operators import purchases as P
from roadtally.operators import receipts as R
from roadtally.session import run_folder
from roadtally.sources import sinks
from roadtally.sources.keyed_table import read_keyed, replace_keys, write_keyed
from roadtally.sources.tables import read_table


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return R.latest_images(read_table(spark, folder, "receipt_blocks"))


def _fields(spark: SparkSession, folder: str) -> DataFrame:
    return R.receipt_fields(read_table(spark, folder, "receipt_blocks"))


def number_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's images numbered from 1 in member-name order."""
    images = _images(spark, folder).select("source_key", "member")
    return R.number_receipts(images).select("source_key", "member", "receipt_index")


def resolve_receipt_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The answer text per image and question alias."""
    return R.resolve_answers(_images(spark, folder))


def receipt_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per image: position and the five raw extracted fields."""
    return _fields(spark, folder).drop("no_response")


def purchase_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each receipt's date text read as an ISO purchase date."""
    return _fields(spark, folder).select(
        "source_key", "member", "raw_date",
        X.parse_purchase_date(F.col("raw_date")).alias("PurchaseDate"))


def receipt_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and total price read as the first number in their text."""
    return _fields(spark, folder).select(
        "source_key", "member", "raw_volume", "raw_price",
        X.first_number(F.col("raw_volume")).alias("Quantity"),
        X.first_number(F.col("raw_price")).alias("TotalAmount"))


def fuel_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The extracted fuel type upper-cased, UNKNOWN when missing."""
    return _fields(spark, folder).select(
        "source_key", "member", "raw_fuel_type",
        F.coalesce(F.upper(F.col("raw_fuel_type")), F.lit("UNKNOWN")).alias("FuelType"))


def station_places(spark: SparkSession, folder: str) -> DataFrame:
    """Station province and city found in the extracted address."""
    fields = _fields(spark, folder)
    province = X.station_province(F.col("raw_location"))
    return fields.select("source_key", "member", "raw_location",
                         X.station_city(F.col("raw_location"), province).alias("StationCity"),
                         province.alias("Jurisdiction"))


def build_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-ready fuel purchases from the extraction responses, written as one
    output per document."""
    dest = run_folder(spark, "purchases")
    sinks.write_by_source(R.build_fuel(read_table(spark, folder, "receipt_blocks")), dest)
    return sinks.read_by_source(spark, dest, schemas.INGESTED_PURCHASES)


def extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per question alias: answered, blank and missing answers over images."""
    return R.extraction_coverage(_images(spark, folder))


def merge_purchase_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the purchases table in which newly built purchases have
    replaced their documents' rows. Exact duplicates count once."""
    current = P.distinct_rows(read_table(spark, folder, "purchases"))
    built = R.build_fuel(read_table(spark, folder, "receipt_blocks"))
    incoming = P.distinct_rows(built.select(*current.columns))
    target = run_folder(spark, "merged-purchases")
    write_keyed(current, target, "source_key")
    replace_keys(incoming, incoming, target, "source_key")
    return read_keyed(spark, target, current.schema).select(*current.columns)


def validate_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases the audit cannot use, with the reasons, written to a quarantine folder."""
    quarantined = run_folder(spark, "unusable-purchases")
    issues = P.purchase_issues(read_table(spark, folder, "purchases"))
    issues.select("source_key", "receipt_index", "vehicle_id", "issues").write.mode("append").parquet(quarantined)
    return spark.read.parquet(quarantined)


def duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Fuel receipts submitted more than once."""
    return P.duplicate_receipts(read_table(spark, folder, "purchases"))


def fuel_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per litre by province and month."""
    return P.fuel_unit_prices(read_table(spark, folder, "purchases"))
