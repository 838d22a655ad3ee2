"""The streaming jobs as named queries.

Each query replays a table as a stream, runs its job in a new scratch directory and returns the final output.
"""

from pyspark.sql import DataFrame, SparkSession

from claimhouse.settings import query_settings
from claimhouse.sources.streams import replay_table
from claimhouse.sources.tables import read_records
from claimhouse.storage import create_scratch_folder
from claimhouse.streaming.alerts import ClaimAlertStream
from claimhouse.streaming.figures import (
    ClaimKpiStream,
    CustomerDistributionStream,
    DailyRevenueStream,
)
from claimhouse.streaming.layers import BronzeStream, SilverStream


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON lines into bronze, processing each line exactly once."""
    lines = replay_table(spark, data_dir, "policy_lines")
    return BronzeStream(
        lines, create_scratch_folder(spark, "stream"), query_settings(spark).salt
    ).catch_up()


def stream_silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the feed, deduplicating redelivered rows."""
    settings = query_settings(spark)
    feed = replay_table(spark, data_dir, "policy_feed")
    return SilverStream(
        feed, create_scratch_folder(spark, "stream"), settings.run_date, settings.salt
    ).catch_up()


def stream_claim_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute claim count, total and average per policy over all deliveries."""
    feed = replay_table(spark, data_dir, "policy_feed")
    return ClaimKpiStream(feed, create_scratch_folder(spark, "stream")).catch_up()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and late revenue per sale day, counting duplicate deliveries once."""
    feed = replay_table(spark, data_dir, "policy_feed")
    return DailyRevenueStream(feed, create_scratch_folder(spark, "stream")).catch_up()


def stream_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming claims that exceed five times their policy's historical average."""
    feed = replay_table(spark, data_dir, "policy_feed")
    return ClaimAlertStream(
        feed, read_records(spark, data_dir), create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_customer_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per age group, channel and city, using each customer's latest record."""
    feed = replay_table(spark, data_dir, "policy_feed")
    return CustomerDistributionStream(
        feed, create_scratch_folder(spark, "stream")
    ).catch_up()
