"""Archive web pages as WARC records in seekable Zstandard bundles, deduplicating identical payloads.

An archive is a directory containing ``bundles``, with files in the format described in :mod:`claimhouse.llm.seekable`,
and ``index``, a Parquet table mapping record ids to frames and offsets. Both use Spark's built-in readers and writers,
so they work on any file system Spark supports, and a failed task leaves no partially written bundle.
"""

import io
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    sha2,
    struct,
    substring_index,
    when,
)

from claimhouse.llm.exchange import Batches
from claimhouse.llm.rows import map_rows
from claimhouse.llm.seekable import (
    FOOTER_MAGIC,
    BundleReader,
    RecordLocation,
    pack_bundles,
)
from claimhouse.llm.warc_records import decode, encode, record_id
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise, drop_scratch_tables

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, declared_digest string, refers_to string, "
    "payload binary"
)
INDEX_SCHEMA = "record_id string, frame int, offset long, length long, bundle string"
# Spark's text writer appends a line separator to every value. The last three bytes of every bundle happen to form one
# UTF-8 character, so using them as the separator makes a single-value file exactly one bundle.
BUNDLE_ENDING = FOOTER_MAGIC.to_bytes(4, "little")[1:]


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 16 << 20,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a directory with no existing archive.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the lowest id (then URL; null ids last) is written as a response and the rest
    as revisits. Identical rows produce identical records. A missing URL is written as 'about:blank', and spaces and
    control characters in URLs are percent-encoded. A record larger than a frame or bundle is not split. Other columns
    are ignored, and empty input gives an empty archive. ``captured_at`` defaults to the current time.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").isNull().alias("unnamed"),
        col("page_id").cast("long").alias("id"),
        "url",
    )
    rows = pages.select(
        page.alias("page"), sha2(payload, 256).alias("digest"), payload.alias("payload")
    )
    by_digest = rows.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = materialise(
        by_digest.agg(F.min("page").alias("original"), count("*").alias("n")).filter(
            "n > 1"
        )
    )
    revisit_target = nullif("original", "page")
    deduped = join_lookup(rows, originals, ["digest"], "left").select(
        "page",
        "digest",
        length("payload").alias("size"),
        revisit_target.alias("original"),
        when(revisit_target.isNull(), col("payload")).alias("payload"),
    )

    def encode_records(batches: Batches) -> Iterable[tuple[str, bytes]]:
        for batch in batches:
            for row in zip(*batch.columns):
                page, digest, size, original, payload = (value.as_py() for value in row)
                content = (
                    record_id(original["id"], original["url"], digest)
                    if original
                    else payload
                )
                record_key = page["id"], page["url"], digest
                yield record_id(*record_key), encode(
                    *record_key, size, content, warc_date
                )

    def compress_bundles(batches: Batches) -> Batches:
        for bundle in pack_bundles(encode_records(batches), frame_bytes, bundle_bytes):
            yield pa.record_batch({"bundle": [bundle.removesuffix(BUNDLE_ENDING)]})

    bundles = deduped.mapInArrow(compress_bundles, "bundle binary").select(
        col("bundle").cast("string")
    )
    bundles.write.option("maxRecordsPerFile", 1).text(
        f"{archive_dir}/bundles", "none", lineSep=BUNDLE_ENDING.decode()
    )
    drop_scratch_tables(originals)
    files = _read_bundle_files(pages.sparkSession, [f"{archive_dir}/bundles"])
    index = _flat_map_bundles(
        files,
        lambda name, reader: [(*location, name) for location in reader.index()],
        INDEX_SCHEMA,
    )
    index.write.parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records of an archive, with the fields of :class:`warc_records.Record`. Corrupt data raises an error."""
    files = _read_bundle_files(spark, [f"{archive_dir}/bundles"])
    return _flat_map_bundles(
        files, lambda _, reader: map(decode, reader.read(reader.index())), RECORD_SCHEMA
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index mapping each ``record_id`` to its ``bundle``, ``frame`` and in-frame ``offset`` and ``length``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def fetch_records(
    spark: SparkSession, archive_dir: str, record_ids: Sequence[str]
) -> DataFrame:
    """Fetch records by id, opening only the bundles and decompressing only the frames that contain them."""
    locations = (
        read_index(spark, archive_dir)
        .filter(col("record_id").isin(list(record_ids)))
        .dropDuplicates(["record_id"])
    )
    locations_by_bundle: dict[str, list[RecordLocation]] = {}
    for *location, name in locations.orderBy("frame").collect():
        locations_by_bundle.setdefault(name, []).append(RecordLocation(*location))
    if not locations_by_bundle:
        return spark.createDataFrame([], RECORD_SCHEMA)
    files = _read_bundle_files(
        spark, [f"{archive_dir}/bundles/{name}" for name in locations_by_bundle]
    )
    return _flat_map_bundles(
        files,
        lambda name, reader: map(decode, reader.read(locations_by_bundle[name])),
        RECORD_SCHEMA,
    )


def resolve_payloads(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, full payload size and SHA-256, record type and the page it ``refers_to``.

    The size and digest are computed from the stored bytes; a revisit uses those of the response it references.
    """
    size = length("payload").cast("long").alias("size")
    digest = sha2("payload", 256).alias("digest")
    metadata = materialise(
        records.select("record_id", "record_type", "page_id", "refers_to", size, digest)
    )
    responses = metadata.filter(col("refers_to").isNull()).dropDuplicates(["record_id"])
    lookup = responses.select(
        col("record_id").alias("holder"),
        col("page_id").alias("original"),
        "size",
        "digest",
    )
    payload_refs = metadata.select(
        coalesce("refers_to", "record_id").alias("holder"), "page_id", "record_type"
    )
    return join_lookup(payload_refs, lookup, ["holder"], "left").select(
        "page_id",
        col("size").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original")).alias("refers_to"),
    )


def _read_bundle_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths).filter(col("length") > 0)
    return files.select(substring_index("path", "/", -1).alias("name"), "content")


def _flat_map_bundles(
    files: DataFrame, func: Callable[[str, BundleReader], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each bundle's name and reader, and flatten the resulting rows into a DataFrame."""

    def read_bundles(bundles: Iterable[tuple[str, bytes]]) -> Iterable[tuple]:
        for name, content in bundles:
            yield from func(name, BundleReader(io.BytesIO(content)))

    return map_rows(files, read_bundles, schema)
