"""The landing folder for inbound JSON files. All files are read with Spark's built-in file sources."""

from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    url_decode,
    url_encode,
    when,
)

from claimhouse.functions.encodings import decoded, gunzipped
from claimhouse.functions.json_text import is_blank
from claimhouse.session import unless_configured
from claimhouse.sources.json_records import check_files
from claimhouse.sources.listing import list_files, name_below
from claimhouse.storage import GLOB_CHARACTER, arrow_location, glob_pattern

# A Python worker holds several copies of each batch of whole files, and gzipped files expand tenfold in memory.
FILE_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
# By default Spark counts each file as at least 4 MB, which would create a task and an output file per 32 small files.
SMALL_FILE_OPTIONS = {"spark.sql.files.openCostInBytes": "8k", **FILE_BATCH_OPTIONS}

# File name patterns for hidden files (markers and in-progress uploads) and for compressed files.
HIDDEN_FILE_PATTERN = r"(^|/)[._]|\._COPYING_$"
COMPRESSED_FILE_PATTERN = r"\.gz$"


class InboundFolder:
    """The files in ``folder`` and its subfolders, each identified by its relative path, ``file_name``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @cached_property
    def files(self) -> DataFrame:
        """The file listing from :func:`list_files`, computed on first access."""
        return list_files(self.spark, self.folder)

    def arrivals(self) -> DataFrame:
        """Return the file listing with ``sent_as``, the sender's original file name."""
        return self.files.withColumn("sent_as", col("file_name"))

    def documents(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Return ``file_name``, ``content`` and ``readable`` for all ``files``, or for the subset in ``selected_df``.

        Each file becomes one row and is read once, by one task; Spark raises an error above the 2 GiB row size limit.
        Hidden and empty files are skipped.
        """
        visible_df = (self.files if selected_df is None else selected_df).filter(
            ~col("file_name").rlike(HIDDEN_FILE_PATTERN)
        )
        reader = self.spark.read.format("binaryFile")
        raw_df = (
            self._whole_folder(reader)
            if selected_df is None
            else self._only(visible_df, reader)
        )
        # Spark pushes file name filters down to the listing, so each of the two branches opens only its own files.
        is_compressed = col("_metadata.file_name").rlike(COMPRESSED_FILE_PATTERN)
        contents_df = raw_df.filter(~is_compressed).select(self._file_name(), "content")
        if not visible_df.filter(
            col("file_name").rlike(COMPRESSED_FILE_PATTERN)
        ).isEmpty():
            contents_df = contents_df.union(
                raw_df.filter(is_compressed).select(
                    self._file_name(), gunzipped(col("content"))
                )
            )
        return check_files(contents_df.withColumn("content", decoded(col("content"))))

    def lines(self) -> DataFrame:
        """Return ``file_name``, ``content`` and ``readable`` for each non-blank UTF-8 line.

        Large files are split across tasks.
        """
        lines_df = self._whole_folder(self.spark.read.format("text")).filter(
            ~is_blank(col("value"))
        )
        return check_files(
            lines_df.select(self._file_name(), col("value").alias("content"))
        )

    def _whole_folder(self, reader: DataFrameReader) -> DataFrame:
        raw_df = reader.load(glob_pattern(self.folder), recursiveFileLookup=True)
        # Spark's own hidden file filter misses some names with a leading underscore.
        return raw_df.filter(~self._file_name().rlike(HIDDEN_FILE_PATTERN))

    def _only(self, files_df: DataFrame, reader: DataFrameReader) -> DataFrame:
        """Scan only the given files. Their paths are collected and passed to the reader without leaving the JVM."""
        patterns_df = files_df.select(regexp_replace("path", GLOB_CHARACTER, r"\\$0"))
        paths = getattr(patterns_df._jdf, "as")(
            self.spark._jvm.Encoders.STRING()
        ).collect()
        listing_options = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.sparkContext.defaultParallelism
        }
        with unless_configured(self.spark, listing_options):
            return DataFrame(reader._jreader.load(paths), self.spark)

    def _file_name(self) -> Column:
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        return name_below(self.spark, self.folder, path)


class RestoredFolder(InboundFolder):
    """A folder populated by :func:`restore_inbound`, with original file names and landing times from the archive."""

    def __init__(self, archive_df: DataFrame, folder: str):
        super().__init__(archive_df.sparkSession, folder)
        self.archive = archive_df

    def arrivals(self) -> DataFrame:
        metadata_df = self.archive.select(
            _restored_name().alias("restored"), "file_name", "landed_at"
        )
        return self.files.drop("landed_at").join(
            metadata_df.toDF("file_name", "sent_as", "landed_at"), "file_name"
        )


def file_status() -> Column:
    """Return 'skipped' for a hidden ``file_name``, 'loaded' for a ``readable`` file, and 'unreadable' otherwise."""
    return (
        when(col("file_name").rlike(HIDDEN_FILE_PATTERN), "skipped")
        .when(col("readable"), "loaded")
        .otherwise("unreadable")
    )


def restore_inbound(archive_df: DataFrame, folder: str) -> None:
    """Write each row of an archive table (``file_name``, ``content``) back into ``folder`` as a file."""
    write_files(archive_df.select(_restored_name(), "content"), folder)


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row (relative path, string or binary content) as a file under ``folder``, from the executors."""
    fs, root = arrow_location(files_df.sparkSession, folder)
    fs.create_dir(root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                if ".." in name.split("/"):
                    raise ValueError(f"{name} would lie outside the folder.")
                if "/" in name:
                    fs.create_dir(f"{root}/{name.rpartition('/')[0]}")
                with fs.open_output_stream(f"{root}/{name}", compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["name"])

    written_df = files_df.toDF("name", "content").mapInArrow(
        write_partition, "name string"
    )
    with unless_configured(files_df.sparkSession, FILE_BATCH_OPTIONS):
        written_df.write.format("noop").mode("append").save()


def _restored_name() -> Column:
    """Escape ``file_name`` to prevent path traversal or being treated as hidden or compressed. Hash it if too long."""
    escaped = regexp_replace(url_encode("file_name"), r"^(?=[._]|$)|(?<=_)$", "%")
    escaped = regexp_replace(escaped, COMPRESSED_FILE_PATTERN, "%2Egz")
    # File names are limited to 255 bytes, of which Hadoop needs a few for the checksum file's name.
    return when(length(escaped) <= 240, escaped).otherwise(
        concat(lit("%%"), sha2(escaped, 256))
    )
