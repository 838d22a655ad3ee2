"""Batch jobs exposed as named queries over a directory of tables.

Each call runs its job and returns the result, using a new scratch directory unless a root is configured.
The input tables are assumed to be complete; use :mod:`claimhouse.cli` for tables that are still receiving data.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from claimhouse.operators.bronze import build_bronze
from claimhouse.plans.erasure import erase
from claimhouse.plans.file_ledger import IncrementalBronze
from claimhouse.plans.star import StarSchema
from claimhouse.plans.upsert import IncrementalClaimKpis, RecordStore, merge_feed
from claimhouse.schema import RECORD_SCHEMA
from claimhouse.settings import Settings, query_settings
from claimhouse.sinks.compaction import ArrivalBronze
from claimhouse.sinks.database import Database
from claimhouse.sinks.partitioned import MonthlyBronze
from claimhouse.sources.inbound import RestoredFolder, restore_inbound
from claimhouse.sources.tables import (
    read_feed,
    read_records,
    read_records_and_feed,
    read_erasure_requests,
    read_table,
)
from claimhouse.storage import materialise, drop_scratch_tables


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records and then the feed into a star schema, and return each sale with its dimensions and claims."""
    star = StarSchema(spark, f"{query_settings(spark).root}/star")
    for load_no, records in _read_records_by_run(spark, data_dir).items():
        star.load(load_no, records)
    return star.sales_report()


def bronze_compaction(
    spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Write the feed's claims to daily files, compact them, and summarise each month with before/after file counts."""
    settings = query_settings(spark)
    store = ArrivalBronze(spark, f"{settings.root}/bronze_by_arrival")
    store.append(1, build_bronze(read_feed(spark, data_dir), salt=settings.salt))
    file_counts_before = materialise(
        store.summary().select("arrival_month", col("files").alias("files_before"))
    )
    store.compact(rows_per_file)
    summary = store.summary().join(file_counts_before, "arrival_month")
    return summary.withColumn("files_after", col("files")).drop("files", "largest_file")


def inbound_files_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and ingest the archived files in two batches, and return the ledger."""
    settings = query_settings(spark)
    archive = read_table(spark, data_dir, "policy_files")
    median_landed_at = archive.select(percentile_approx("landed_at", 0.5)).scalar()
    store = IncrementalBronze(spark, settings.incremental_bronze, settings.salt)
    for batch_filter in (
        col("landed_at") <= median_landed_at,
        col("landed_at") > median_landed_at,
    ):
        restore_inbound(archive.filter(batch_filter), settings.inbound)
        store.ingest(RestoredFolder(archive, settings.inbound))
    return store.ledger()


def bronze_month_backfill(
    spark: SparkSession, data_dir: str, month: str = "2023-03"
) -> DataFrame:
    """Write bronze by sale month, backfill ``month`` with the feed's late deliveries, and summarise each month."""
    settings = query_settings(spark)
    layer = MonthlyBronze(spark, settings.monthly_bronze)
    layer.store(_build_bronze_from_records(spark, data_dir, settings), run=1)
    layer.rebuild_month(
        build_bronze(read_records_and_feed(spark, data_dir), salt=settings.salt),
        month,
        run=2,
    )
    return layer.summary()


def records_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the records in monthly batches, and return the main columns of the resulting store."""
    settings = query_settings(spark)
    store = RecordStore(spark, settings.record_store, settings.salt)
    return merge_feed(
        store, read_records(spark, data_dir), read_feed(spark, data_dir)
    ).select(
        "sale_id",
        "delivery_id",
        "customer_code",
        "policy_id",
        "city",
        "sale_date",
        "final_premium_amt",
        "revenue_amt",
        "claims",
    )


def claim_kpis_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-policy claim KPIs from the records, then update them incrementally with monthly feed batches."""
    kpis = IncrementalClaimKpis(spark, query_settings(spark).claim_figures)
    return merge_feed(kpis, read_records(spark, data_dir), read_feed(spark, data_dir))


def identity_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze layer, apply all erasure requests, and return the receipts."""
    settings = query_settings(spark)
    layer = MonthlyBronze(spark, settings.monthly_bronze)
    layer.store(_build_bronze_from_records(spark, data_dir, settings), run=1)
    return erase(layer, read_erasure_requests(spark, data_dir), settings.salt)


def _read_records_by_run(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {
        1: read_records(spark, data_dir),
        2: read_feed(spark, data_dir).select(*RECORD_SCHEMA.names),
    }


def _prepare_inbound_settings(spark: SparkSession, data_dir: str) -> Settings:
    settings = query_settings(spark)
    restore_inbound(read_table(spark, data_dir, "policy_files"), settings.inbound)
    return settings


def _build_bronze_from_records(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return build_bronze(read_records(spark, data_dir), salt=settings.salt)
