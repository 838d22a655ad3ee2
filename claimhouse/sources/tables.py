"""The insurer's Parquet tables, each stored as ``<data_dir>/<table_name>.parquet``."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc
from pyspark.sql.types import DateType, StructType

from claimhouse.schema import (
    DELIVERY_SCHEMA,
    ID,
    TIMESTAMP,
    RECORD_SCHEMA,
    TEXT,
    struct_of,
)
from claimhouse.sizes import repartition_if_small

TABLE_SCHEMAS = {
    "policy_records": RECORD_SCHEMA,
    "policy_feed": StructType([*DELIVERY_SCHEMA, *RECORD_SCHEMA]),
    "policy_lines": struct_of(line_id=ID, received_at=TIMESTAMP, body=TEXT),
    "policy_files": struct_of(file_name=TEXT, landed_at=TIMESTAMP, content=TEXT),
    "erasure_requests": struct_of(
        request_id=ID, requested_at=TIMESTAMP, pan_number=TEXT, aadhaar_number=TEXT
    ),
    "sale_covers": struct_of(sale_id=ID, cover_end=DateType()),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested policy records."""
    return read_table(spark, data_dir, "policy_records")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new and corrected records."""
    return read_table(spark, data_dir, "policy_feed")


def read_records_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the policy records and every version in the feed, including redeliveries."""
    return read_records(spark, data_dir).union(
        read_feed(spark, data_dir).select(*RECORD_SCHEMA.names)
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON lines, partitioned for parsing on all cores."""
    return repartition_if_small(read_table(spark, data_dir, "policy_lines"), "line_id")


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of inbound JSON files, partitioned for parsing on all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "policy_files"), "file_name"
    )


def read_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the personal data erasure requests, which contain plaintext identifiers."""
    return read_table(spark, data_dir, "erasure_requests")


def monthly_batches(feed_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield a batch ID such as 202401 and the deliveries for each calendar month of arrival, oldest first."""
    received_at = col("received_at")
    for (month_start,) in sorted(
        feed_df.select(trunc(received_at.cast("date"), "month")).distinct().collect()
    ):
        in_month = (received_at >= month_start) & (
            received_at < add_months(lit(month_start), 1)
        )
        yield month_start.year * 100 + month_start.month, feed_df.filter(in_month)
