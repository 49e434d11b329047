"""Store web pages as WARC records in seekable Zstandard bundles, indexed by record ID."""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludolake.frames import get_shuffle_partitions
from ludolake.llm import shared_files
from ludolake.llm.corpus import broadcast_if_small, deduplicate_by_key
from ludolake.llm.seekable_zstd import SeekableReader, SeekableWriter
from ludolake.llm.warc_records import format_record, parse_record, format_record_id
from ludolake.operators.salting import salted_join
from ludolake.storage.files import Location
from ludolake.storage.scratch import Scratch

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_FRAMES_PER_RUN = 4


def write_bundles(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 2**17,
    bundle_records: int = 50_000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to the new directory ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is stored as a response and the rest as revisits of it. Smaller frames give cheaper lookups
    but worse compression; a large page gets its own frame. ``captured_at`` defaults to now.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Whitespace and
    non-ASCII characters in URLs are percent-encoded. Rows with a null ID are dropped, and rows are
    deduplicated by ID, keeping the maximum HTML value. Other columns are ignored. Empty input
    produces no bundles.
    """
    spark = pages.sparkSession
    bundle_dir = (Location(spark, path) / "bundles").qualified()
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bundle_rows in groupby(
            enumerate(_iter_rows(batches)), lambda row: row[0] // bundle_records
        ):
            file_name = shared_files.generate_file_name(".warc.zst")
            entries = []
            with shared_files.create(bundle_dir, file_name) as sink:
                writer = SeekableWriter(sink, frame_bytes, level)
                for _, page in bundle_rows:
                    record = format_record(**page, date=date)
                    frame, offset = writer.append(record)
                    entry = {
                        "record_id": format_record_id(page["page_id"]),
                        "page_id": page["page_id"],
                    }
                    location = {"bundle": file_name, "frame": frame, "offset": offset}
                    entries.append({**entry, **location, "length": len(record)})
                writer.finish()
            yield pa.RecordBatch.from_pylist(entries)

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    pages = deduplicate_by_key(pages, "page_id", "payload")
    with Scratch(spark) as scratch:
        revisits = _find_revisits(
            pages.where(F.length("payload") >= min_revisit_bytes), scratch
        )
        pages_with_refs = pages.join(broadcast_if_small(revisits), "page_id", "left")
        pages_with_refs.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{path}/index"
        )


def read_bundle_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index that maps record and page IDs to their bundle, frame, offset and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(entries: DataFrame, path: str) -> DataFrame:
    """Read and verify the records for any subset of rows from :func:`read_bundle_index`.

    Only the frames containing those records are read. A revisit has a null ``payload``, the size
    and digest of the original payload, and the ID of the page that stores it in ``refers_to``.
    """
    spark = entries.sparkSession
    bundle_dir = (Location(spark, path) / "bundles").qualified()
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_location = itemgetter("frame", "offset", "length")
        for (file_name, _), run_entries in groupby(
            _iter_rows(batches), itemgetter("bundle", "run")
        ):
            with shared_files.open_seekable(bundle_dir, file_name) as source:
                reader = SeekableReader(source)
                records = [
                    parse_record(reader.read(*get_location(entry)))
                    for entry in run_entries
                ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return (
        entries.withColumn("run", F.floor(F.col("frame") / _FRAMES_PER_RUN))
        .select("bundle", "run", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "bundle", "run")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def _find_revisits(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each duplicate's ``page_id`` to the lowest ID with the same payload (``refers_to``).

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    digests = scratch.keep(
        pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("count")
    )
    duplicates = scratch.keep(groups.where(F.col("count") > 1))
    joined = salted_join(
        digests, duplicates, ["digest"], spread_by="page_id", counts=duplicates
    )
    return scratch.keep(
        joined.where("page_id != refers_to").select("page_id", "refers_to")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()
