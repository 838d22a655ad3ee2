"""Repeat-purchase propensity model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    bround,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from claimhouse.functions.amounts import has_claim
from claimhouse.functions.dates import sale_day
from claimhouse.functions.text import normalize_category
from claimhouse.models.linear import predict_probability
from claimhouse.operators.records import select_deduplicated
from claimhouse.storage import materialise

FEATURES = (
    "frequency",
    "recent_frequency",
    "anniversaries",
    "recency",
    "tenure",
    "claim_share",
    "renewal_share",
)


def score_return(
    records: DataFrame, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` buys in the next ``horizon_months``.

    The model is trained on a snapshot taken one horizon earlier, whose labels are fully observed by the cutoff.
    The returned ``bought_again`` is the actual outcome and is not used for training or scoring.
    """
    renewed = (normalize_category("sale.sales_mode") == "auto renewal").alias("renewed")
    sales = materialise(
        select_deduplicated(
            records, "customer_code", sale_day(), has_claim(), renewed
        ).dropna()
    )
    train_df = _customers_as_of(
        sales, add_months(lit(cutoff), -horizon_months), horizon_months
    )
    scored_df = predict_probability(
        train_df,
        _customers_as_of(sales, lit(cutoff), horizon_months),
        FEATURES,
        "bought_again",
    )
    return scored_df.select("customer_code", "last_sale", "bought_again", "probability")


def _customers_as_of(
    sales: DataFrame, cutoff: Column, horizon_months: int
) -> DataFrame:
    """Build per-customer features from purchases before ``cutoff`` and a repeat-purchase label for the horizon."""
    day = col("sale_day")
    before_cutoff = day < cutoff

    def in_month_range(start_offset: int, end_offset: int) -> Column:
        return (day >= add_months(cutoff, start_offset)) & (
            day < add_months(cutoff, end_offset)
        )

    last_sale = F.max(when(before_cutoff, day))
    features = (
        log1p(count_if(before_cutoff)),
        log1p(count_if(in_month_range(-6, 0))),
        log1p(count_if(before_cutoff & in_month_range(-12, horizon_months - 12))),
        log(datediff(cutoff, last_sale)),
        log(datediff(cutoff, F.min(day))),
        avg(when(before_cutoff, col("has_claim").cast("int"))),
        avg(when(before_cutoff, col("renewed").cast("int"))),
    )
    # One decimal place is precise enough for the model and lets many customers share a weighted training row.
    customers = sales.groupBy("customer_code").agg(
        last_sale.alias("last_sale"),
        bool_or(in_month_range(0, horizon_months)).alias("bought_again"),
        *[bround(expr, 1).alias(name) for name, expr in zip(FEATURES, features)],
    )
    return customers.dropna(subset="last_sale")
