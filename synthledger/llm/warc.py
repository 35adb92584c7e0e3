"""Write web pages to WARC archives, and read them back through an index.

The index has one row per record: `archive`, `offset`, `length`, `page_id`, `url`, `record_type` and
`payload_digest`. Readers filter it like any table; the selected records are then sorted by archive
and offset, and nearby records are coalesced into one byte-range read. Tasks access the archives
through pyarrow, so they must be stored on a mounted file system, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from synthledger.llm import warc_format
from synthledger.llm.corpus import stored
from synthledger.llm.warc_format import Page
from synthledger.operators.joins import skew_aware_join
from synthledger.session import get_total_cores
from synthledger.sources.folders import HadoopFolder

MAX_ARCHIVE_BYTES = 1 << 30
MAX_GAP_BYTES = 1 << 16
MAX_READ_BYTES = 4 << 20
TASK_BYTES = 64 << 20
INDEX_ROWS_PER_BATCH = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
    }
)
_RECORD_TYPE = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_FETCHED_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "record": _RECORD_TYPE}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) under `folder` and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id
    (then URL) becomes a response record and the others become revisit records. Exact duplicates of
    that row are responses too. A null `html` is written as an empty payload, a null URL as
    `about:blank`, and null ids sort last. Other columns are ignored, and empty input gives an empty
    index. `captured_at` is in UTC. Each page is written whole and must fit in a task's memory.

    The index is written to `folder/index`, which must not already exist. Each task attempt uses new
    archive names, so archives left by a lost executor are never referenced by the index.
    """
    spark = pages.sparkSession
    target = HadoopFolder(spark, folder)
    target.make("archives")
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        struct(col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    canonical_page = min_by("page", struct(isnull("page.page_id"), "page"))
    originals = stored(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(canonical_page.alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
        .drop("copies")
    )
    records = skew_aware_join(hashed_pages, originals, ["content"], "left").select(
        "page", "payload", nullif("original", "page").alias("original")
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write, f"{target.path}/archives", date, max_archive_bytes
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{target.path}/index"
    )
    return read_index(spark, target.path)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archives` wrote under `folder`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Index the `.warc.gz` files at `path`, including third-party ones, streaming each file once."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return files.select("path").mapInArrow(_index, from_arrow_schema(_INDEX_SCHEMA))


def read_records(selection: DataFrame) -> DataFrame:
    """Read the record for each selected index row, with the fields of `warc_format.Record`.

    Payloads are verified against their digests, and a corrupt record fails the job.
    """
    return _fetch_records(selection).select("record.*")


def read_pages(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and `payload` for the selected response and revisit records.

    A revisit resolves to the payload of a response in `index` with the same digest, or to null if
    there is none.
    """
    location = struct("archive", "offset", "length")
    is_response = col("record_type") == "response"
    originals = (
        index.where(is_response)
        .groupBy("payload_digest")
        .agg(F.min(location).alias("place"))
    )
    revisits = selection.where(col("record_type") == "revisit")
    resolved = skew_aware_join(
        revisits.select(*_INDEX_SCHEMA.names), originals, ["payload_digest"], "left"
    )
    locations = stored(
        selection.where(is_response)
        .select("page_id", "url", "archive", "offset", "length")
        .union(resolved.select("page_id", "url", "place.*"))
    )
    fetched = _fetch_records(locations.where(isnotnull("archive"))).select(
        "page_id", "url", "record.payload"
    )
    return fetched.union(
        locations.where(isnull("archive")).select("page_id", "url", lit(None))
    )


def coalesce_reads(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group the index entries of one archive, sorted by offset, into range reads of bounded size."""
    group, end, size = [], 0, 0
    for entry in entries:
        gap = max(entry["offset"] - end, 0) if group else 0
        if group and (
            gap > MAX_GAP_BYTES or size + gap + entry["length"] > MAX_READ_BYTES
        ):
            yield group
            group, size, gap = [], 0, 0
        group.append(entry)
        end = entry["offset"] + entry["length"]
        size = size + gap + entry["length"]
    if group:
        yield group


def _fetch_records(selection: DataFrame) -> DataFrame:
    """Range-partition and sort the index entries, then read their records.

    Entries that point to the same record may span several partitions.
    """
    sort_cols = ["archive", "offset", "page_id", "url"]
    total_bytes = selection.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        get_total_cores(selection.sparkSession), math.ceil(total_bytes / TASK_BYTES)
    )
    return (
        selection.select(*sort_cols, "length")
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_read_record_batches, from_arrow_schema(_FETCHED_SCHEMA))
    )


def _write(
    folder: str, date: str, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = _rows(batches)
    for first_row in rows:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        yield from _iter_index_batches(
            _write_archive(archive, date, max_bytes, chain([first_row], rows))
        )


def _write_archive(
    archive: str, date: str, max_bytes: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    """Write rows until the archive reaches `max_bytes`, and yield their index entries."""
    fs, path = _resolve_filesystem(archive)
    with fs.open_output_stream(
        path, compression=None, buffer_size=MAX_READ_BYTES
    ) as stream:
        offset = 0
        for row in rows:
            page, original = Page(**row["page"]), row["original"] and Page(
                **row["original"]
            )
            digest = warc_format.compute_payload_digest(row["payload"])
            length = stream.write(
                warc_format.encode(page, row["payload"], digest, date, original)
            )
            record_type = "revisit" if original else "response"
            yield archive, offset, length, page.page_id, warc_format.build_target_uri(
                page
            ), record_type, digest
            offset += length
            if offset >= max_bytes:
                return


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        yield from _iter_index_batches(_index_archive(row["path"]))


def _index_archive(archive: str) -> Iterator[tuple]:
    fs, path = _resolve_filesystem(archive)
    with fs.open_input_stream(
        path, compression=None, buffer_size=MAX_READ_BYTES
    ) as stream:
        for offset, length, data in warc_format.members(stream):
            record = warc_format.parse(data)
            metadata = (
                record.page_id,
                record.url,
                record.record_type,
                record.payload_digest,
            )
            yield archive, offset, length, *metadata


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, entries in groupby(_rows(batches), itemgetter("archive")):
        fs, path = _resolve_filesystem(archive)
        with fs.open_input_file(path) as file:
            for group in coalesce_reads(entries):
                start = group[0]["offset"]
                data = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                rows = []
                for entry in group:
                    relative_offset = entry["offset"] - start
                    record = warc_format.decode(
                        data[relative_offset : relative_offset + entry["length"]]
                    )
                    rows.append((entry["page_id"], entry["url"], record))
                yield pa.record_batch(list(zip(*rows)), _FETCHED_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _iter_index_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(entries, INDEX_ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), _INDEX_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return LocalFileSystem(), rest
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else location)
