"""Data quality checks exposed as named queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from claimhouse.quality.drift import compute_monthly_psi
from claimhouse.quality.feed import compute_delivery_health, compute_restatements
from claimhouse.quality.inbound import (
    audit_fields,
    audit_files,
    ingest_lines,
    unknown_fields,
)
from claimhouse.quality.layers import reconcile_layers
from claimhouse.quality.privacy import anonymise_claims, profile_k_anonymity
from claimhouse.quality.records import (
    canonicalise_spellings,
    normalise_dates,
    profile_columns,
    find_duplicate_sales,
    validate,
)
from claimhouse.settings import query_settings
from claimhouse.sources.tables import read_feed, read_files, read_lines, read_records


def json_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON lines, quarantining rejected ones, and return each line's status and main fields."""
    settings = query_settings(spark)
    return ingest_lines(
        read_lines(spark, data_dir), f"{settings.root}/lines", settings.salt
    ).select(
        "line_id",
        "status",
        "customer_code",
        "age",
        "city",
        "policy_id",
        "sale_id",
        "sale_date",
        "final_premium_amt",
        "revenue_amt",
        "claims",
    )


def inbound_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inbound file's layout, record count and size, and whether it duplicates an earlier file."""
    return audit_files(read_files(spark, data_dir))


def json_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null, wrongly typed and valid values in the JSON lines, per schema field."""
    return audit_fields(read_lines(spark, data_dir))


def json_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the keys in the JSON lines that are not in the schema."""
    return unknown_fields(read_lines(spark, data_dir))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid records to separate partitions, and return the invalid ones with failure reasons."""
    settings = query_settings(spark)
    quarantined = validate(
        read_records(spark, data_dir), f"{settings.root}/validated", settings.salt
    )
    return quarantined.select("sale_id", "customer_code", "policy_id", "reasons")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scalar field: null, placeholder and distinct counts, numeric range and maximum length."""
    return profile_columns(read_records(spark, data_dir))


def dates_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's three free-text dates into date columns."""
    return normalise_dates(read_records(spark, data_dir))


def sale_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales recorded more than once, as exact duplicates or as conflicting versions."""
    return find_duplicate_sales(read_records(spark, data_dir))


def city_spellings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a city to its most frequent variant."""
    return canonicalise_spellings(read_records(spark, data_dir), "city")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and claim totals across source, bronze and silver, per sale month."""
    return reconcile_layers(read_records(spark, data_dir))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk of re-identifying customers in the exported layers by age, city and channel."""
    return profile_k_anonymity(read_records(spark, data_dir))


def anonymised_claims(
    spark: SparkSession, data_dir: str, min_customers: int = 5
) -> DataFrame:
    """Return all claims for external analysts, with quasi-identifiers generalised for k-anonymity."""
    return anonymise_claims(read_records(spark, data_dir), min_customers)


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's duplicate, late and out-of-order deliveries per arrival day."""
    return compute_delivery_health(read_feed(spark, data_dir))


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how merging the feed would change reported sales, premiums and claims, per sale month."""
    return compute_restatements(
        read_records(spark, data_dir), read_feed(spark, data_dir)
    )


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in customer, premium and claim distributions against the records, per arrival month."""
    return compute_monthly_psi(
        read_records(spark, data_dir), read_feed(spark, data_dir)
    )
