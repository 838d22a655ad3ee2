"""Forecast a month's daily revenue per acquisition channel from historical sales."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    last_day,
    lit,
    sequence,
    when,
    zeroifnull,
)

from claimhouse.functions.amounts import safe_divide, total
from claimhouse.functions.dates import sale_day
from claimhouse.operators.records import select_deduplicated
from claimhouse.storage import materialise

# Both lookback windows are whole weeks, so every weekday is weighted equally.
LEVEL_DAYS = 28
PROFILE_DAYS = 364

# Pseudocount for additive smoothing, which shrinks ratios of sale counts towards 1.
PRIOR_SALES = 100


def forecast_month(records: DataFrame, month: date) -> DataFrame:
    """Return forecast and actual revenue for each channel and day of ``month``.

    The forecast is the channel's daily mean over the preceding four weeks, multiplied by a weekday weight and by a
    seasonal factor from the same month a year earlier. Both multipliers are pooled across channels and computed from
    sale counts, which are much less noisy than amounts.
    """
    month_start = lit(month.replace(day=1))
    day = col("sale_day")
    sales = select_deduplicated(
        records, "acquisition_channel", sale_day(), "revenue.revenue_amt"
    ).dropna()
    daily = sales.groupBy("acquisition_channel", day)
    daily = materialise(
        daily.agg(F.sum("revenue_amt").alias("revenue"), count("*").alias("sales"))
    )
    history = daily.filter(day < month_start)

    level = total(when(day >= month_start - LEVEL_DAYS, col("revenue"))) / LEVEL_DAYS
    multipliers = history.agg(
        array(
            *[
                _weekday_weight(weekday, month_start) * _seasonal_factor(month_start)
                for weekday in range(7)
            ]
        )
    ).scalar()
    return (
        history.groupBy("acquisition_channel")
        .agg(level.alias("level"))
        .withColumn("sale_day", explode(sequence(month_start, last_day(month_start))))
        .join(
            daily.filter(day.between(month_start, last_day(month_start))),
            ["acquisition_channel", "sale_day"],
            "left",
        )
        .select(
            "acquisition_channel",
            day,
            zeroifnull("revenue").alias("actual_revenue"),
            (col("level") * multipliers[F.weekday(day)]).alias("forecast_revenue"),
        )
    )


def _sum_sales_where(condition: Column) -> Column:
    return total(when(condition, col("sales")))


def _weekday_weight(weekday: int, month_start: Column) -> Column:
    """Return an aggregate for the ratio of a weekday's sales to the daily average in the year before ``month_start``."""
    in_window = col("sale_day") >= month_start - PROFILE_DAYS
    weekday_sales = _sum_sales_where(in_window & (F.weekday("sale_day") == weekday))
    return (7 * weekday_sales + PRIOR_SALES) / (
        _sum_sales_where(in_window) + PRIOR_SALES
    )


def _seasonal_factor(month_start: Column) -> Column:
    """Return an aggregate for last year's ratio of sales in the four weeks from ``month_start`` to the four before.

    Defaults to 1 if there is not enough history.
    """
    day = col("sale_day")
    year_ago = add_months(month_start, -12)
    sales_after = _sum_sales_where(day.between(year_ago, year_ago + (LEVEL_DAYS - 1)))
    sales_before = _sum_sales_where(day.between(year_ago - LEVEL_DAYS, year_ago - 1))
    return when(
        F.min(day) <= year_ago - LEVEL_DAYS,
        safe_divide(sales_after + PRIOR_SALES, sales_before + PRIOR_SALES),
    ).otherwise(1.0)
