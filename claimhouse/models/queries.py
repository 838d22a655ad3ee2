"""Named model queries over a data directory. Each call fits its model and returns the scored rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimhouse.models.anomalies import rank_customers
from claimhouse.models.forecast import forecast_month
from claimhouse.models.rating import fit_rate_factors
from claimhouse.models.returning import score_return
from claimhouse.models.sales import (
    impute_premiums,
    score_claim_propensity,
    score_claim_severity,
)
from claimhouse.models.segments import segment_customers
from claimhouse.sources.tables import read_records


def claim_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multiplicative claim-frequency factors for age group, channel and city."""
    return fit_rate_factors(read_records(spark, data_dir))


def claim_propensity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the claim probability of each sale on or after the cutoff."""
    return score_claim_propensity(read_records(spark, data_dir), cutoff)


def claim_severity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict claim amounts for sales on or after the cutoff."""
    return score_claim_severity(read_records(spark, data_dir), cutoff)


def premium_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing final premiums and score a holdout set for validation."""
    return impute_premiums(read_records(spark, data_dir))


def customer_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict each existing customer's repeat-purchase probability for the quarter starting at the cutoff."""
    return score_return(read_records(spark, data_dir), cutoff)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchase and claim behaviour."""
    return segment_customers(read_records(spark, data_dir))


def revenue_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2023, 12, 1)
) -> DataFrame:
    """Return a month's forecast and actual daily revenue per acquisition channel."""
    return forecast_month(read_records(spark, data_dir), month)


def claim_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by a combined anomaly score for claims, premiums and shared identifiers."""
    return rank_customers(read_records(spark, data_dir))
