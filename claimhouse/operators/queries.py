"""Named queries that run the layer operators and their variants on a data directory without exporting results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimhouse.functions.amounts import claim_count, has_claim
from claimhouse.operators.bronze import build_bronze, flatten, hash_identifiers
from claimhouse.operators.history import build_change_history
from claimhouse.operators.skew import split_hot_keys
from claimhouse.schema import IDENTIFIERS
from claimhouse.settings import QUERY_RUN_DATE
from claimhouse.sizes import is_broadcastable, shuffle_partitions
from claimhouse.sources.tables import read_feed, read_files, read_records
from claimhouse.storage import checkpoint_reliably


def bronze_keep_claimless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze rows, retaining sales without claims and each claim's array position."""
    return build_bronze(
        read_records(spark, data_dir), keep_claimless=True, numbered=True
    )


def pii_salted_hash(
    spark: SparkSession,
    data_dir: str,
    salt: str = "example-salt",
    fields: Sequence[str] = IDENTIFIERS,
) -> DataFrame:
    """Return each record's sale id and customer code with salted hashes of its PII fields.

    The default salt is public and offers no protection; pass a secret salt for real data.
    """
    df = flatten(read_records(spark, data_dir)).select(
        *dict.fromkeys(["sale_id", "customer_code", *fields])
    )
    return hash_identifiers(df, fields, salt)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's city, age group and acquisition channel from the feed."""
    return build_change_history(
        read_feed(spark, data_dir),
        "customer_code",
        ("city", "age_group", "acquisition_channel"),
    )
