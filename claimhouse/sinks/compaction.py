"""A bronze table with daily appends and per-month file compaction.

Each append is stored in ``append-N``, partitioned by arrival month and day. A compacted month is stored in
``months/<month>/through-N`` and supersedes that month's rows in all appends through N. Both become visible only once
marked complete, so a single marker switches readers from the old files to the new, and an interrupted write never
loses or duplicates rows.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr
from pyspark.sql.types import StructType

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import month_label
from claimhouse.schema import BRONZE_SCHEMA, TIMESTAMP, struct_of
from claimhouse.session import run_concurrently
from claimhouse.storage import (
    list_completed_numbers,
    glob_pattern,
    hadoop_location,
    mark_complete,
    latest_completed_number,
)


class ArrivalBronze:
    """A table of bronze rows with their ``received_at`` timestamps. Supports one writer at a time."""

    SCHEMA = StructType([*struct_of(received_at=TIMESTAMP), *BRONZE_SCHEMA])

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._written_here: set[str] = set()

    def append(self, append_id: int, bronze_df: DataFrame) -> None:
        """Write append ``append_id``, partitioned by day, unless it or a later append is already committed."""
        last_append_id = latest_completed_number(self.spark, f"{self.folder}/append-")
        if last_append_id is None or append_id > last_append_id:
            received_at = col("received_at")
            folder = f"{self.folder}/append-{append_id}"
            partition_cols = {
                "arrival_month": month_label(received_at),
                "arrival_day": received_at.cast("date"),
            }
            bronze_df.select(*self.SCHEMA.names).withColumns(
                partition_cols
            ).write.parquet(folder, "overwrite", list(partition_cols))
            self._complete(folder)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(
            [
                folder
                for folders in self._live_folders().values()
                for folder in folders.values()
            ]
        )

    def compact(self, rows_per_file: int = 1_000_000) -> list[str]:
        """Compact each month that has a file exceeding ``rows_per_file``, or more than twice the files it needs.

        Superseded files are deleted if this instance wrote them. Those from other runs are no longer read either;
        their folders are returned so that their owner can expire them.
        """
        active_folders, jobs = self._live_folders(), []
        for stats in self.summary().collect():
            month = stats.arrival_month
            num_files = math.ceil(stats.row_count / rows_per_file)
            if stats.files > 2 * num_files or stats.largest_file > rows_per_file:
                jobs.append(
                    partial(
                        self._rewrite,
                        month,
                        active_folders[month],
                        num_files,
                        rows_per_file,
                    )
                )
        return [
            folder
            for stale_folders in run_concurrently(self.spark, jobs)
            for folder in stale_folders
        ]

    def summary(self) -> DataFrame:
        """Return each arrival month's row count, claim total, day count, file count and maximum rows per file."""
        received_at = col("received_at")
        return (
            self.read()
            .groupBy(
                month_label(received_at).alias("arrival_month"), "_metadata.file_path"
            )
            .agg(
                count("*").alias("rows"),
                total("claim_amount").alias("claimed"),
                bit_or(expr("shiftleft(1L, day(received_at))")).alias("day_bits"),
            )
            .groupBy("arrival_month")
            .agg(
                F.sum("rows").alias("row_count"),
                F.sum("claimed").alias("claim_total"),
                bit_count(bit_or("day_bits")).cast("long").alias("arrival_days"),
                count("*").alias("files"),
                F.max("rows").alias("largest_file"),
            )
        )

    def _rewrite(
        self,
        month: str,
        source_folders: dict[int, str],
        num_files: int,
        rows_per_file: int,
    ) -> list[str]:
        # Rewrites are numbered too, because recompacting a month with no new appends still needs a new folder.
        prefix = f"{self.folder}/months/{month}/through-{max(source_folders)}"
        target_folder = f"{prefix}/rewrite-{(latest_completed_number(self.spark, f'{prefix}/rewrite-') or 0) + 1}"
        writer = (
            self._read(list(source_folders.values()))
            .repartition(num_files)
            .write.option("maxRecordsPerFile", rows_per_file)
        )
        writer.parquet(target_folder, mode="overwrite")
        self._complete(target_folder)
        mark_complete(self.spark, prefix)
        return [
            folder
            for folder in source_folders.values()
            if not self._remove_if_own(folder)
        ]

    def _live_folders(self) -> dict[str, dict[int, str]]:
        """Return each month's active folders, keyed by the ID of the last append that each folder covers."""
        active_folders: dict[str, dict[int, str]] = {}
        for month in self._names_after(f"{self.folder}/months/"):
            prefix = f"{self.folder}/months/{month}/through-"
            if (
                compacted_through := latest_completed_number(self.spark, prefix)
            ) is not None:
                rewrite_id = latest_completed_number(
                    self.spark, f"{prefix}{compacted_through}/rewrite-"
                )
                active_folders[month] = {
                    compacted_through: f"{prefix}{compacted_through}/rewrite-{rewrite_id}"
                }
        for append_id in list_completed_numbers(self.spark, f"{self.folder}/append-"):
            prefix = f"{self.folder}/append-{append_id}/arrival_month="
            for month in self._names_after(prefix):
                if all(
                    append_id > covered_id
                    for covered_id in active_folders.setdefault(month, {})
                ):
                    active_folders[month][append_id] = prefix + month
        return active_folders

    def _names_after(self, prefix: str) -> list[str]:
        fs, pattern = hadoop_location(self.spark, f"{glob_pattern(prefix)}*")
        name_prefix = prefix.rpartition("/")[2]
        return [
            entry.getPath().getName().removeprefix(name_prefix)
            for entry in fs.globStatus(pattern) or ()
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(
            *folders, recursiveFileLookup=True
        )

    def _complete(self, folder: str) -> None:
        mark_complete(self.spark, folder)
        self._written_here.add(folder)

    def _remove_if_own(self, folder: str) -> bool:
        fs, path = hadoop_location(self.spark, folder)
        return not self._written_here.isdisjoint(
            [folder, folder.rpartition("/")[0]]
        ) and fs.delete(path, True)
