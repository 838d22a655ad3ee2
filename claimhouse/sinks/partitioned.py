"""Parquet tables partitioned by a column, so that each partition can be read or overwritten independently."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import month_label, parse_date
from claimhouse.schema import BRONZE_SCHEMA, NUMBER, TEXT, struct_of
from claimhouse.storage import glob_pattern, hadoop_location


def write_partitioned(df: DataFrame, folder: str, partition_col: str) -> DataFrame:
    """Overwrite ``folder`` with ``df``, partitioned by ``partition_col``, and return the written table.

    Rows are not repartitioned first, so a skewed partition value does not end up in a single task.
    """
    df.write.option("partitionOverwriteMode", "static").parquet(
        folder, mode="overwrite", partitionBy=partition_col
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class MonthlyBronze:
    """Bronze rows partitioned by ``sale_month`` (``yyyy-MM`` or ``unknown``), tagged with the run that wrote them."""

    SCHEMA = StructType(
        [*BRONZE_SCHEMA, *struct_of(written_by_run=NUMBER, sale_month=TEXT)]
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``sale_month`` enables partition pruning."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.folder)

    def store(self, bronze_df: DataFrame, run: int) -> None:
        """Overwrite the entire table."""
        write_partitioned(_add_run_and_month(bronze_df, run), self.folder, "sale_month")

    def rebuild_month(self, bronze_df: DataFrame, month: str, run: int) -> None:
        """Overwrite the partition for ``month`` (``yyyy-MM``) with the matching rows of ``bronze_df``."""
        self.replace_months(_add_run_and_month(bronze_df, run), [month])

    def replace_months(self, df: DataFrame, months: Collection[str]) -> None:
        """Overwrite only the ``months`` partitions with the matching rows of ``df``, which may derive from this table.

        Dynamic partition overwrite stages the new files and swaps the partitions in at job commit. It skips
        partitions with no input rows, so those are detected by checking for a surviving old file and then emptied.
        """
        old_file_by_partition = {}
        for partition_path in (f"{self.folder}/sale_month={month}" for month in months):
            fs, pattern = hadoop_location(
                self.spark, f"{glob_pattern(partition_path)}/part-*"
            )
            if old_files := fs.globStatus(pattern):
                old_file_by_partition[partition_path] = old_files[0].getPath()
        df = df.filter(col("sale_month").isin(*months)).select(*self.SCHEMA.names)
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder, mode="overwrite", partitionBy="sale_month")
        for partition_path, old_file in old_file_by_partition.items():
            if fs.exists(old_file):
                df.limit(0).drop("sale_month").write.parquet(
                    partition_path, mode="overwrite"
                )

    def summary(self) -> DataFrame:
        """Return each stored month's row count, claim total and the run that wrote it."""
        return (
            self.read()
            .groupBy("sale_month")
            .agg(
                count("*").alias("row_count"),
                total("claim_amount").alias("claim_total"),
                F.max("written_by_run").alias("written_by_run"),
            )
        )


def sale_month() -> Column:
    """Return the expression for a bronze row's ``sale_month`` partition value."""
    return month_label(parse_date("sale_date"))


def _add_run_and_month(bronze_df: DataFrame, run: int) -> DataFrame:
    return bronze_df.withColumns(
        {"written_by_run": lit(run), "sale_month": sale_month()}
    )
