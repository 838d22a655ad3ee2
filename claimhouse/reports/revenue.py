"""Revenue and premium time series reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    posexplode,
    sequence,
    trunc,
    when,
    year,
)

from claimhouse.functions.amounts import safe_divide, total
from claimhouse.functions.dates import (
    month_label,
    parse_date,
    sale_day,
    sale_month_start,
)
from claimhouse.functions.text import normalize_category
from claimhouse.operators.ordering import histogram_percentile
from claimhouse.operators.records import select_deduplicated
from claimhouse.operators.skew import join_lookup


def compute_monthly_bookings(records: DataFrame) -> DataFrame:
    """Compute bookings, revenue and distinct customers per month, deduplicated by revenue ID.

    Each booking takes the earliest sale date and the maximum amount across its records, and includes all their
    customers.
    """
    booking_customers = (
        records.select(
            "revenue.revenue_id", "customer_code", sale_day(), "revenue.revenue_amt"
        )
        .dropna(subset="revenue_id")
        .groupBy("revenue_id", "customer_code")
        .agg(
            F.min("sale_day").alias("sale_day"),
            F.max("revenue_amt").alias("revenue_amt"),
        )
    )
    bookings = booking_customers.groupBy("revenue_id").agg(
        F.min("sale_day").alias("booked"),
        F.max("revenue_amt").alias("amount"),
        F.min("customer_code").alias("first"),
        count("*").alias("parties"),
    )
    is_first_customer = col("customer_code").eqNullSafe(col("first"))
    return (
        join_lookup(booking_customers, bookings, ["revenue_id"], rows_per_key="parties")
        .groupBy(year("booked").alias("year"), F.month("booked").alias("month"))
        .agg(
            count_if(is_first_customer).alias("bookings"),
            total(when(is_first_customer, col("amount"))).alias("total_revenue"),
            count_distinct("customer_code").alias("customers"),
        )
    )


def compute_sales_mode_mix(records: DataFrame) -> DataFrame:
    """Compute sales, premiums, and the current and previous month's share of sales per month and sales mode."""
    mode = normalize_category("sale.sales_mode").alias("sales_mode")
    sales = select_deduplicated(
        records, sale_month_start(), mode, "sale.final_premium_amt"
    ).dropna(subset="month_start")
    month = col("month_start")
    mode_window = Window.partitionBy("sales_mode").orderBy("month_start")
    is_consecutive = F.lag(month).over(mode_window) == add_months(month, -1)
    mix = (
        sales.groupBy(month, "sales_mode")
        .agg(
            count("*").alias("record_count"),
            total("final_premium_amt").alias("premium_total"),
        )
        .withColumn(
            "record_share",
            col("record_count") / F.sum("record_count").over(Window.partitionBy(month)),
        )
        .withColumn(
            "previous_share",
            when(is_consecutive, F.lag("record_share").over(mode_window)),
        )
    )
    return mix.select(month_label(month).alias("sale_month"), "*").drop("month_start")


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Compute daily booked revenue with rolling seven-day and month-to-date totals, filling date gaps with zero.

    The windows run after the aggregation, over one row per calendar day.
    """
    day = col("revenue_day")
    bookings = select_deduplicated(
        records,
        parse_date("revenue.revenue_date").alias("revenue_day"),
        "revenue.revenue_amt",
    )
    daily_totals = (
        bookings.filter(day.isNotNull())
        .groupBy(day)
        .agg(total("revenue_amt").alias("amount"))
    )
    date_window = Window.orderBy(day)
    fill_end = coalesce(lead(day).over(date_window) - 1, day)
    gap_filled = (
        daily_totals.select("amount", sequence(day, fill_end).alias("days"))
        .select("amount", posexplode("days").alias("days_after", "revenue_day"))
        .select(
            day,
            when(col("days_after") == 0, col("amount"))
            .otherwise(0)
            .alias("revenue_total"),
        )
    )
    month_window = Window.partitionBy(trunc(day, "month")).orderBy(day)
    return (
        gap_filled.withColumn(
            "revenue_7d", F.sum("revenue_total").over(date_window.rowsBetween(-6, 0))
        )
        .withColumn("month_to_date", F.sum("revenue_total").over(month_window))
        .withColumn(
            "week_ratio",
            safe_divide(col("revenue_7d"), F.lag("revenue_7d", 7).over(date_window)),
        )
    )


def compute_booking_lag(records: DataFrame) -> DataFrame:
    """Compute the sale-to-booking lag in days and the unbooked premium per sale month.

    Exact percentiles are computed from a histogram with one row per month and lag value.
    """
    lag_days = datediff(parse_date("revenue.revenue_date"), sale_day()).alias("lag")
    sales = select_deduplicated(
        records,
        sale_month_start(),
        lag_days,
        "sale.final_premium_amt",
        "revenue.revenue_amt",
    )
    month = col("month_start")
    lag = col("lag")
    booked_count = col("booked")
    unbooked_premium = total("final_premium_amt") - total(
        when(lag.isNotNull(), col("revenue_amt"))
    )
    month_window = Window.partitionBy(month)
    histogram = (
        sales.filter(month.isNotNull())
        .groupBy(month, lag)
        .agg(
            count("*").alias("records"),
            count(lag).alias("booked"),
            unbooked_premium.alias("unbooked"),
        )
        .withColumns(
            {
                "through": F.sum(booked_count).over(month_window.orderBy(lag)),
                "size": F.sum(booked_count).over(month_window),
            }
        )
    )
    monthly_stats = histogram.groupBy(month).agg(
        month_label(month).alias("sale_month"),
        F.sum("records").alias("record_count"),
        F.sum(booked_count).alias("booked_count"),
        safe_divide(F.sum(lag * booked_count), F.sum(booked_count)).alias("mean_lag"),
        histogram_percentile("lag", col("through"), col("size"), 50).alias(
            "median_lag"
        ),
        histogram_percentile("lag", col("through"), col("size"), 95).alias("p95_lag"),
        F.sum("unbooked").alias("open_premium"),
    )
    return monthly_stats.drop("month_start")


def compute_earned_premiums(records: DataFrame, term_days: int = 365) -> DataFrame:
    """Compute written premium, earned premium and the month-end unearned premium reserve per month.

    A premium is written on the sale date and earned pro rata over ``term_days`` days starting on that date. Premiums
    are pre-aggregated by sale date, so only the daily totals are exploded across months.
    """
    sales = select_deduplicated(records, sale_day(), "sale.final_premium_amt").dropna()
    start = col("sale_day")
    month = col("month_start")
    written_premium = col("written")
    expiry = start + term_days
    coverage_months = sequence(
        trunc(start, "month"), expiry - 1, expr("INTERVAL 1 MONTH")
    )
    period_end = least(expiry, add_months(month, 1))

    def prorate_premium(days: Column) -> Column:
        return (
            F.sum(written_premium.cast("decimal(20)") * days).cast("double") / term_days
        )

    return (
        sales.groupBy(start)
        .agg(F.sum("final_premium_amt").alias("written"))
        .withColumn("month_start", explode(coverage_months))
        .groupBy(month_label(month).alias("cover_month"))
        .agg(
            total(when(start >= month, written_premium)).alias("written_premium"),
            prorate_premium(datediff(period_end, greatest(start, month))).alias(
                "earned_premium"
            ),
            prorate_premium(datediff(expiry, period_end)).alias("unearned_reserve"),
        )
    )
