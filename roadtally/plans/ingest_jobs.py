"""End-to-end ingest jobs: uploaded files in, per-source tables out.

Driver logs: workbooks are read into sheet rows, optionally repaired by a
language model, normalised into trips with route splits (same-province
shortcut, the route model, the half-and-half fallback) and written as one
output per workbook. Receipts: the images of each Word document are put to
the extraction model, and the answers become purchases written per document.
A rerun replaces a file's own earlier output and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.operators import receipts as R
from roadtally.operators.inference import ModelFn, extract_receipt_blocks, repair_log_rows
from roadtally.operators.trips import build_trips
from roadtally.sources import sinks
from roadtally.sources.documents import document_members
from roadtally.sources.files import list_files, relative_key
from roadtally.sources.workbooks import scan_log_workbooks


def workbook_rows(spark: SparkSession, folder: str, headers: list[str] | None = None) -> DataFrame:
    """Sheet rows of the workbooks under ``folder`` with each file's arrival
    (its modification time)."""
    rows = scan_log_workbooks(spark, folder, headers)
    arrivals = list_files(spark, folder, "*.xlsx").select(
        relative_key(spark, folder).alias("source_key"),
        F.col("modificationTime").alias("arrived_at"))
    return rows.join(arrivals, "source_key", "left")


def trips_from_workbooks(spark: SparkSession, folder: str, route_model: ModelFn | None = None,
                         repair_model: ModelFn | None = None,
                         as_of: str | Column | None = None) -> DataFrame:
    """Trips built from the workbooks under ``folder`` (not yet written)."""
    rows = repair_log_rows(workbook_rows(spark, folder), repair_model)
    return build_trips(rows, route_model=route_model, as_of=as_of)


def ingest_log_workbooks(spark: SparkSession, folder: str, dest: str,
                         route_model: ModelFn | None = None, repair_model: ModelFn | None = None,
                         as_of: str | Column | None = None) -> DataFrame:
    """Ingest every workbook under ``folder`` into ``dest``, one output per
    workbook, and return ``dest`` read back."""
    trips = trips_from_workbooks(spark, folder, route_model, repair_model, as_of)
    sinks.write_by_source(trips, dest)
    return sinks.read_by_source(spark, dest, schemas.INGESTED_TRIPS)


def purchases_from_documents(spark: SparkSession, folder: str, extractor: ModelFn) -> DataFrame:
    """Purchases from the receipt documents under ``folder`` (not yet written).

    One extraction call per image; image bytes go no further than the call.
    """
    images = document_members(spark, folder, with_content=True).filter(F.col("error").isNull())
    responses = extract_receipt_blocks(images, extractor)
    return R.build_fuel(responses)


def ingest_receipt_documents(spark: SparkSession, folder: str, dest: str,
                             extractor: ModelFn) -> DataFrame:
    """Ingest every receipt document under ``folder`` into ``dest``, one
    output per document, and return ``dest`` read back."""
    purchases = purchases_from_documents(spark, folder, extractor)
    sinks.write_by_source(purchases, dest)
    return sinks.read_by_source(spark, dest, schemas.INGESTED_PURCHASES)
