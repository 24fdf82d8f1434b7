"""Structured Streaming ingest: logs, receipts and upload notifications.

Each stream does its work per micro-batch in ``foreachBatch`` with the same
batch operators as the batch jobs, and writes outputs that are idempotent
for a replayed batch (a per-source dynamic overwrite, or a per-batch
partition). Progress lives in the checkpoint folder, so a restart resumes
after the last committed batch without skipping or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadtally import schemas
from roadtally.operators import receipts as R
from roadtally.operators.notifications import current_files, notification_records
from roadtally.operators.trips import build_trips, latest_uploads
from roadtally.sources import sinks
from roadtally.sources.files import path_exists


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def ingest_trips_stream(log_rows: DataFrame, dest: str, checkpoint: str, route_model=None,
                        as_of: str | Column | None = None, available_now: bool = False,
                        interval: str | None = None) -> StreamingQuery:
    """Ingest driver-log rows as they arrive into per-workbook trips.

    ``log_rows`` is a streaming DataFrame of sheet rows (the ``log_rows``
    schema) in arrival order; all rows of one upload arrive together. Each
    micro-batch builds trips for the workbooks it holds and overwrites just
    those workbooks' outputs, so a later upload replaces the earlier one and
    a replayed batch writes the same files again. ``processed_at`` is the
    date the batch ran unless ``as_of`` is given.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_by_source(build_trips(batch, route_model=route_model, as_of=as_of), dest)

    return _start(log_rows, handle, checkpoint, available_now, interval)


IMAGE_SCHEMA = T.StructType([*schemas.RECEIPT_BLOCKS.fields, T.StructField("batch_id", T.LongType())])


def _store_images(batch: DataFrame, state: str, batch_id: int) -> DataFrame:
    """Store the batch's images and return all stored responses of its documents, materialised.

    Each batch adds a folder, which a replay overwrites, so that the state has
    few files however many documents it holds and is never rewritten.
    """
    new = R.latest_images(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id").parquet(state))
    stored = batch.sparkSession.read.schema(IMAGE_SCHEMA).parquet(state)
    touched = stored.where(F.col("batch_id") == batch_id).select(F.col("source_key").alias("_touched")).distinct()
    return stored.join(touched, F.col("source_key").eqNullSafe(F.col("_touched")), "left_semi").checkpoint(eager=True)


def ingest_fuel_stream(receipt_blocks: DataFrame, dest: str, state: str, checkpoint: str,
                       totals: str | None = None, available_now: bool = False,
                       interval: str | None = None) -> StreamingQuery:
    """Ingest extraction responses as they arrive into per-document purchases.

    ``receipt_blocks`` is a streaming DataFrame of responses (the
    ``receipt_blocks`` schema). ``dest`` holds each document's purchases as of
    its latest arrival, which replaces all earlier ones, also those of images
    that the document no longer has. ``state`` keeps the images of every batch.
    With ``totals``, the daily litres per vehicle, date and jurisdiction are kept
    up to date over all images at their newest arrival by applying each batch's
    change (see ``update_daily_totals``). Replaying a batch gives the same state,
    purchases and totals.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        images = _store_images(batch, state, batch_id)
        if totals:
            earlier = images.where(F.col("batch_id") != batch_id)
            update_daily_totals(R.build_fuel(earlier), R.build_fuel(images), totals, batch_id)
        sinks.write_by_source(R.build_fuel(latest_uploads(images, distinct=False)), dest)

    return _start(receipt_blocks, handle, checkpoint, available_now, interval)


TOTALS_SCHEMA = ("vehicle_id string, fuel_date string, Jurisdiction string, total_liters double, "
                 "images long, batch_id long, bucket int")
GROUP = ["vehicle_id", "fuel_date", "Jurisdiction"]


def _contributions(purchases: DataFrame, sign: int) -> DataFrame:
    litres = F.col("Quantity").cast("float").cast("double") * F.lit(float(sign))
    return purchases.select(F.col("vehicle_id"), F.col("PurchaseDate").alias("fuel_date"),
                            F.col("Jurisdiction"), litres.alias("d_liters"),
                            F.lit(sign).cast("long").alias("d_images"))


def update_daily_totals(old_purchases: DataFrame | None, new_purchases: DataFrame, totals: str,
                        batch_id: int, buckets: int = 64) -> None:
    """Apply one batch's change to the daily fuel totals.

    The change is the new purchases of the batch's documents minus their old
    ones, summed per (vehicle, date, jurisdiction); only the hash buckets it
    touches are read and rewritten. Every rewritten bucket carries a marker
    row with the batch id, so a replayed batch leaves buckets it already
    updated alone. Litres pass through a 32-bit float, as in the batch
    totals, so adding and removing them is exact.
    """
    spark = new_purchases.sparkSession
    change = _contributions(new_purchases, 1)
    if old_purchases is not None:
        change = change.unionByName(_contributions(old_purchases, -1))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in GROUP]), F.lit(buckets)).cast("int")
    delta = (change.groupBy(*GROUP).agg(F.sum("d_liters").alias("d_liters"),
                                         F.sum("d_images").alias("d_images"))
                   .withColumn("bucket", bucket))
    touched = delta.select("bucket").distinct()
    if path_exists(spark, totals):
        current = spark.read.schema(TOTALS_SCHEMA).parquet(totals).join(touched, "bucket", "left_semi")
    else:
        current = spark.createDataFrame([], TOTALS_SCHEMA)
    done = (current.filter((F.col("images") < 0) & (F.col("batch_id") == F.lit(batch_id)))
                   .select("bucket").distinct())
    todo = touched.join(done, "bucket", "left_anti")
    rows = current.filter(F.col("images") >= 0).join(todo, "bucket", "left_semi").alias("c")
    d = delta.join(todo, "bucket", "left_semi").alias("d")
    cond = F.lit(True)
    for c in GROUP:
        cond = cond & F.col(f"c.{c}").eqNullSafe(F.col(f"d.{c}"))
    merged = rows.join(d, cond & (F.col("c.bucket") == F.col("d.bucket")), "full").select(
        *[F.coalesce(F.col(f"c.{c}"), F.col(f"d.{c}")).alias(c) for c in GROUP],
        (F.coalesce(F.col("c.total_liters"), F.lit(0.0)) + F.coalesce(F.col("d.d_liters"), F.lit(0.0)))
        .alias("total_liters"),
        (F.coalesce(F.col("c.images"), F.lit(0)) + F.coalesce(F.col("d.d_images"), F.lit(0)))
        .alias("images"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.coalesce(F.col("c.bucket"), F.col("d.bucket")).alias("bucket"))
    kept = merged.filter(F.col("images") > 0)
    markers = todo.select(*[F.lit(None).cast("string").alias(c) for c in GROUP],
                          F.lit(0.0).alias("total_liters"), F.lit(-1).cast("long").alias("images"),
                          F.lit(batch_id).cast("long").alias("batch_id"), "bucket")
    # The buckets are rewritten from what was just read from them.
    out = kept.unionByName(markers).checkpoint(eager=True)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket").parquet(totals))


def read_daily_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The daily fuel totals kept by ``ingest_fuel_stream``."""
    return (spark.read.schema(TOTALS_SCHEMA).parquet(totals).filter(F.col("images") > 0)
                 .select("vehicle_id", "fuel_date", "Jurisdiction", "total_liters"))


def notification_stream(notifications: DataFrame, records: str, checkpoint: str,
                        available_now: bool = False, interval: str | None = None) -> StreamingQuery:
    """Record upload notifications as they arrive.

    Every record is appended to ``records`` in a folder of its batch, which a
    replay overwrites. A notification may be any amount late. One that is
    delivered again is recorded again and counted once by ``current_file_list``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = notification_records(batch).withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(records))

    return _start(notifications, handle, checkpoint, available_now, interval)


RECORD_SCHEMA = ("notification_id string, eventName string, eventTime timestamp, bucket string, "
                 "key string, size long, batch_id long")


def current_file_list(spark: SparkSession, records: str) -> DataFrame:
    """The files to ingest according to every notification recorded so far."""
    return current_files(spark.read.schema(RECORD_SCHEMA).parquet(records))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def upload_stream(spark: SparkSession, folder: str, pattern: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of uploaded files under ``folder`` (all depths) matching
    ``pattern``: path, modificationTime, length, content. Files count however
    old their timestamps are."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                   .option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def ingest_workbook_stream(spark: SparkSession, folder: str, dest: str, checkpoint: str,
                           route_model=None, repair_model=None, as_of: str | Column | None = None,
                           available_now: bool = False, interval: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest driver-log workbooks as they land under ``folder``: each
    micro-batch reads its workbooks, builds their trips and overwrites those
    workbooks' outputs in ``dest``. A workbook already seen is not read again
    (the file source remembers it in the checkpoint); a corrected workbook is
    re-ingested by ``uploads.ingest_new_workbooks``."""
    from roadtally.operators.inference import repair_log_rows
    from roadtally.sources.files import relative_key
    from roadtally.sources.workbooks import rows_of_files, rows_with_columns

    stream = upload_stream(spark, folder, "*.xlsx", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(relative_key(spark, folder).alias("source_key"), "content",
                             F.col("modificationTime").alias("arrived_at")).checkpoint(eager=True)
        rows = rows_with_columns(rows_of_files(files).checkpoint(eager=True))
        rows = rows.join(files.select("source_key", "arrived_at"), "source_key", "left")
        rows = repair_log_rows(rows, repair_model)
        sinks.write_by_source(build_trips(rows, route_model=route_model, as_of=as_of), dest)

    return _start(stream, handle, checkpoint, available_now, interval)


def ingest_document_stream(spark: SparkSession, folder: str, dest: str, checkpoint: str,
                           extractor, available_now: bool = False, interval: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest receipt documents as they land under ``folder``: each
    micro-batch unpacks its documents, calls the extractor once per image and
    overwrites those documents' purchases in ``dest``."""
    from roadtally.operators.inference import extract_receipt_blocks
    from roadtally.sources.documents import members_of_files
    from roadtally.sources.files import relative_key

    stream = upload_stream(spark, folder, "*.docx", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(relative_key(spark, folder).alias("source_key"), "content",
                            "modificationTime")
        images = members_of_files(docs).filter(F.col("error").isNull())
        responses = extract_receipt_blocks(images, extractor)
        sinks.write_by_source(R.build_fuel(responses), dest)

    return _start(stream, handle, checkpoint, available_now, interval)
