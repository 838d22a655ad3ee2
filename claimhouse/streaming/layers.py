"""Streaming bronze and silver layers, built with the same operators as the batch pipeline."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from claimhouse.operators.bronze import build_bronze
from claimhouse.operators.silver import build_silver
from claimhouse.schema import BRONZE_SCHEMA
from claimhouse.sources.json_records import REJECTED, parse_lines
from claimhouse.streaming.job import StreamJob


class BronzeStream(StreamJob):
    """Appends claim rows parsed from incoming JSON lines and quarantines lines that are not JSON objects.

    One file sink writes both the ``area=bronze`` and ``area=quarantine`` partitions, so they commit atomically.
    Quarantined lines retain their raw text and need the same protection as the source data.
    """

    def __init__(self, lines: DataFrame, folder: str, salt: str = ""):
        bronze = build_bronze(
            parse_lines(lines), salt=salt, keep_claimless=True, numbered=True
        )
        is_rejected = col("status") == REJECTED
        area = when(is_rejected, "quarantine").otherwise("bronze").alias("area")
        output = bronze.filter(col("claim_no").isNotNull() | is_rejected)
        super().__init__(
            output.select("line_id", "claim_no", *BRONZE_SCHEMA.names, "body", area),
            folder,
        )

    def writer(self) -> DataStreamWriter:
        return (
            self.stream.writeStream.format("parquet")
            .partitionBy("area")
            .option("path", f"{self.folder}/table")
        )

    def result(self) -> DataFrame:
        return self._area("bronze").drop("body", "area")

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their raw text."""
        return self._area("quarantine").select("line_id", "body")

    def _area(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(self.stream.schema)
            .parquet(f"{self.folder}/table")
            .filter(col("area") == name)
        )


class SilverStream(StreamJob):
    """Appends silver rows from the feed, deduplicated against all earlier rows with no watermark."""

    def __init__(
        self, feed: DataFrame, folder: str, run_date: date | None = None, salt: str = ""
    ):
        super().__init__(build_silver(build_bronze(feed, salt=salt), run_date), folder)

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(
            f"{self.folder}/table"
        )
