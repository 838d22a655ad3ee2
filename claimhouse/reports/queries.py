"""Named queries that run the reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from claimhouse.reports import claims, cover, customers, estimates, revenue
from claimhouse.settings import query_settings
from claimhouse.sources.tables import read_records, read_table


def distinct_customer_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per age group, channel and city, including those with no claims."""
    return customers.count_customers_by_dimension(read_records(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with policies, premiums, claims, purchase dates and latest city."""
    return customers.summarise_customers(read_records(spark, data_dir))


def segment_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, revenue and claims by age group, channel and city, with all subtotals."""
    return customers.build_segment_cube(read_records(spark, data_dir))


def retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention: the share of the previous month's customers who purchased again."""
    return customers.compute_monthly_retention(read_records(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active customers for each first-purchase cohort."""
    return customers.compute_cohort_retention(read_records(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer codes that are transitively linked by shared PAN or Aadhaar numbers."""
    return customers.link_customers(read_records(spark, data_dir))


def monthly_revenue_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, counting each booking once regardless of its claims or duplicate records."""
    return revenue.compute_monthly_bookings(read_records(spark, data_dir))


def sales_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales and premiums by sales mode."""
    return revenue.compute_sales_mode_mix(read_records(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily booked revenue, with rolling seven-day and month-to-date totals."""
    return revenue.compute_daily_trend(read_records(spark, data_dir))


def revenue_booking_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale-to-booking lag and unbooked premium per sale month."""
    return revenue.compute_booking_lag(read_records(spark, data_dir))


def earned_premium_by_month(
    spark: SparkSession, data_dir: str, term_days: int = 365
) -> DataFrame:
    """Compute written premium, earned premium and the unearned premium reserve per month."""
    return revenue.compute_earned_premiums(read_records(spark, data_dir), term_days)


def cover_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily in-force sales, their sum insured, and the customers covered, gained and lost."""
    return cover.compute_book_in_force(
        read_records(spark, data_dir), read_table(spark, data_dir, "sale_covers")
    )


def policy_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each policy's loss ratio (total claims divided by total premiums)."""
    return claims.compute_loss_ratios(read_records(spark, data_dir))


def top_policies_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five policies with the highest claim totals in each city."""
    return claims.rank_top_policies(read_records(spark, data_dir))


def coverage_exhaustion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose cumulative claims on a policy exceeded its sum insured within a year."""
    return claims.find_exhausted_coverage(read_records(spark, data_dir))


def claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims whose amounts are high outliers for their policy."""
    return claims.find_claim_outliers(read_records(spark, data_dir))


def claim_audit_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a deterministic sample of 50 claims per acquisition channel for manual audit."""
    return claims.sample_claims_for_audit(read_records(spark, data_dir), seed=seed)


def approx_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, overall and per policy."""
    return estimates.estimate_customers(read_records(spark, data_dir))


def approx_customers_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and trailing twelve-month distinct customers per channel from stored sketches."""
    sketch_path = f"{query_settings(spark).root}/customer_sketches"
    return estimates.estimate_trailing_customers(
        estimates.store_customer_sketches(read_records(spark, data_dir), sketch_path)
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 claim amounts per age group and channel."""
    return estimates.estimate_claim_quantiles(read_records(spark, data_dir))


def approx_heavy_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter policies that account for a large share of all claims."""
    return estimates.find_heavy_hitter_policies(read_records(spark, data_dir))
