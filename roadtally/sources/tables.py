"""Readers of the fleet tables (trips, purchases and the ingest inputs)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally import schemas
from roadtally.session import checkpoint_root, ship_package
from roadtally.sources.files import list_files, qualified
from roadtally.sources.sinks import read_by_source


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the fleet tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


ARROW_TYPES = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(),
               "map<string,double>": pa.map_(pa.string(), pa.float64())}


def _parquet(path: str) -> pq.ParquetFile:
    uri = quote(path, safe="/:")
    fs, name = pafs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "file://", 1))
    return pq.ParquetFile(fs.open_input_file(name))


def _row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's row groups, and whether its split is stored as a map."""
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            with _parquet(path) as file:
                at = file.schema_arrow.get_field_index("jurisdiction_breakdown")
                is_map = at >= 0 and pa.types.is_map(file.schema_arrow.field(at).type)
                found += [(path, group, is_map) for group in range(file.num_row_groups)]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.bool_()))], ["path", "row_group", "is_map"])


def _split_as_map(split: pa.Array) -> pa.Array:
    """The provinces that each row has a share for."""
    if pa.types.is_struct(split.type):
        rows = [None if row is None else [(name, share) for name, share in row.items() if share is not None]
                for row in split.to_pylist()]
        return pa.array(rows, ARROW_TYPES["map<string,double>"])
    return split.cast(ARROW_TYPES["map<string,double>"])


def _trips_of_groups(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    """The trips of row groups; columns that name folders below ``root`` come from there."""
    types = [(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schemas.TRIPS.fields]
    for batch in batches:
        for path, group in zip(batch.column("path").to_pylist(), batch.column("row_group").to_pylist()):
            folders = dict(part.split("=", 1) for part in path.removeprefix(root).split("/")[:-1] if "=" in part)
            with _parquet(path) as file:
                for rows in file.iter_batches(row_groups=[group]):
                    columns = []
                    for name, kind in types:
                        if name in folders:
                            value = None if folders[name] == "__HIVE_DEFAULT_PARTITION__" else unquote(folders[name])
                            columns.append(pa.array([value] * rows.num_rows, pa.string()).cast(kind))
                        elif name not in rows.schema.names:
                            columns.append(pa.nulls(rows.num_rows, kind))
                        else:
                            column = rows.column(name)
                            columns.append(_split_as_map(column) if name == "jurisdiction_breakdown" else column.cast(kind))
                    yield pa.RecordBatch.from_arrays(columns, [name for name, _ in types])


def _map_trips(spark: SparkSession, path: str, run_date: str | None) -> DataFrame:
    """Trips whose files all store the split as a map; with ``run_date``, only that run's folders are read."""
    if run_date is None:
        return read_by_source(spark, path, schemas.TRIPS)
    files = spark.read.schema(schemas.TRIPS).parquet(path).inputFiles()
    dates = {f: re.search(r"/processed_at=([^/]*)/", unquote(f)) for f in files}
    chosen = [f for f in files if not dates[f] or unquote(dates[f][1]) == run_date]
    if not chosen:
        return spark.createDataFrame([], schemas.TRIPS)
    reader = spark.read.schema(schemas.TRIPS)
    if any("=" in f.rsplit("/", 2)[-2] for f in chosen):
        reader = reader.option("basePath", path)
    # Paths are read as patterns, so characters with a meaning there are escaped.
    found = reader.parquet(*[re.sub(r"([{}\[\]*?\\])", r"\\\1", unquote(f)) for f in chosen])
    return found.select(*schemas.TRIPS.names).where(F.col("processed_at") == run_date)


def scan_trips(spark: SparkSession, path: str, run_date: str | None = None) -> DataFrame:
    """Read trips written by any ingest run, whatever form their split has.

    Trip files written by older ingests store ``jurisdiction_breakdown`` as a
    struct holding only that file's provinces; newer ones store a map. Where
    there are older ones, tasks read the files by row groups and turn each
    split into a map, so no file's provinces vanish and no list of files or
    provinces is gathered. Columns that name folders (``source_key=...``,
    ``processed_at=...``) are read as text. The split always comes back as
    ``map<string,double>`` of non-null fields. With ``run_date``, only trips
    with that ``processed_at`` are returned.
    """
    ship_package(spark)
    checkpoint_root(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = list_files(spark, path, "*").select("path")
    groups = files.coalesce(tasks).mapInArrow(_row_groups, "path string, row_group int, is_map boolean").checkpoint()
    if groups.where("not is_map").isEmpty():
        return _map_trips(spark, path, run_date)
    root = qualified(spark, path)
    trips = groups.repartition(tasks).mapInArrow(lambda batches: _trips_of_groups(batches, root), schemas.TRIPS)
    return trips if run_date is None else trips.where(F.col("processed_at") == run_date)


def scan_fuel(spark: SparkSession, path: str) -> DataFrame:
    """Read the fuel purchases table with its declared schema."""
    return spark.read.schema(schemas.PURCHASES).parquet(path)


def scan_run_date(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    """Trips written by one ingest run, picked by its processing date.

    The filter on ``processed_at`` reaches the Parquet scan, so row groups and,
    for a table partitioned by ``processed_at``, whole folders are skipped.
    """
    return scan_trips(spark, path, run_date)
