"""Streaming readers for tailing a growing table or replaying a static one."""

import math

from pyspark.sql import DataFrame, SparkSession

from claimhouse.sources.tables import TABLE_SCHEMAS, read_table, table_path
from claimhouse.storage import create_scratch_folder

MAX_FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's folder as a stream, including files that are added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(table_path(data_dir, table_name))


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` micro-batches, or more if the table is very large.

    A file cannot be split across micro-batches. A table with enough files is streamed in place; one with too few
    is first copied to scratch space as smaller files. A job would treat the files of a second copy as new data, so
    each replay needs a new job folder.
    """
    df = read_table(spark, data_dir, table_name)
    if _file_count(df) < num_batches:
        data_dir = create_scratch_folder(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(table_path(data_dir, table_name))
        df = read_table(spark, data_dir, table_name)
    return read_table_stream(
        spark,
        data_dir,
        table_name,
        min(math.ceil(_file_count(df) / num_batches), MAX_FILES_PER_BATCH),
    )


def _file_count(df: DataFrame) -> int:
    """Count the input files in the JVM, without transferring their names to Python."""
    return len(df._jdf.inputFiles())
