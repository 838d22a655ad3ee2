"""Sale-level models: claim propensity, claim severity and premium imputation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    exp,
    log,
    regexp_extract,
    when,
)

from claimhouse.functions.amounts import has_claim
from claimhouse.functions.dates import sale_day
from claimhouse.functions.text import normalize_category
from claimhouse.models.linear import predict_probability, predict_value
from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.records import select_deduplicated
from claimhouse.storage import materialise

# Numeric features are centred on these values, so a missing value is treated as typical.
TYPICAL_AGE = 45
TYPICAL_COVERAGE = 500_000

# Hold out one in every N sales to validate the imputed premiums.
HOLD_OUT_EVERY = 5


def rating_features() -> dict[str, Column]:
    """Return customer and policy features known at sale time. Invalid ages fall back to the age band's midpoint."""
    band_midpoint = regexp_extract("age_group", r"^\d\d", 0).try_cast("int") + 5
    age = coalesce(when(col("age").between(16, 110), col("age")), band_midpoint)
    scaled_age = (age - TYPICAL_AGE) / 10
    return {
        "decades": scaled_age,
        "decades_squared": scaled_age * scaled_age,
        "log_coverage": log(col("base_coverage_amt") / TYPICAL_COVERAGE),
        "channel": normalize_category("acquisition_channel"),
        "town": normalize_category("city"),
        "mode": normalize_category("sale.sales_mode"),
    }


def score_claim_propensity(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict claim probability for sales on or after ``cutoff`` by logistic regression trained on earlier sales."""
    sales, features = _with_features(
        records, "sale.sale_id", "customer_code", sale_day(), has_claim()
    )
    before_cutoff = col("sale_day") < cutoff
    scored_df = predict_probability(
        sales.filter(before_cutoff), sales.filter(~before_cutoff), features, "has_claim"
    )
    return scored_df.select("sale_id", "customer_code", "has_claim", "probability")


def score_claim_severity(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict the amount of each positive claim for sales on or after ``cutoff``, training on earlier sales.

    The target is log-transformed, so effects are multiplicative and 100x data-entry errors have little influence.
    """
    sales, features = _with_features(
        records.filter(array_max("claims") > 0), "sale.sale_id", sale_day(), "claims"
    )
    claims = explode_claims(sales).filter(col("claim_amount") > 0)
    before_cutoff = col("sale_day") < cutoff
    scored_df = predict_value(
        claims.filter(before_cutoff),
        claims.filter(~before_cutoff),
        features,
        log("claim_amount"),
    )
    return scored_df.select(
        "sale_id",
        "claim_no",
        "claim_amount",
        exp("prediction").alias("predicted_amount"),
    )


def impute_premiums(records: DataFrame) -> DataFrame:
    """Predict final premiums for sales that lack one ('missing') and for a holdout set ('held_out').

    The model fits the log of the premium loading, the ratio of final premium to base premium.
    """
    base = col("base_premium_amt")
    final = col("final_premium_amt")
    valid_df = records.filter(col("sale.sale_id").isNotNull() & (base > 0))
    sales, features = _with_features(
        valid_df, "sale.sale_id", base, "sale.final_premium_amt"
    )
    is_holdout = col("sale_id") % HOLD_OUT_EVERY == 0
    row_kind = when(final.isNull(), "missing").when(
        (final > 0) & is_holdout, "held_out"
    )
    scoring_df = sales.withColumn("row_kind", row_kind).dropna(subset="row_kind")
    scored_df = predict_value(
        sales.filter((final > 0) & ~is_holdout), scoring_df, features, log(final / base)
    )
    return scored_df.select(
        "sale_id",
        "row_kind",
        base,
        final,
        (base * exp("prediction")).alias("predicted_premium"),
    )


def _with_features(
    records: DataFrame, *columns: Column | str
) -> tuple[DataFrame, list[str]]:
    """Deduplicate records and materialise ``columns`` and rating features for reuse in training and scoring."""
    features = rating_features()
    sales = select_deduplicated(
        records, *columns, *[expr.alias(name) for name, expr in features.items()]
    )
    return materialise(sales), list(features)
