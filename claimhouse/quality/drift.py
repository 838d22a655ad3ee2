"""Measure monthly data drift in the feed against the historical baseline used by the gold metrics and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    struct,
    transform,
    when,
)

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import month_label
from claimhouse.operators.ordering import exact_percentiles
from claimhouse.schema import DIMENSIONS
from claimhouse.storage import materialise

DECILES = {f"cut_{percent}": percent for percent in range(10, 100, 10)}
# Lower bound on bucket shares, including those of empty buckets, to keep the logarithm finite.
MIN_BUCKET_SHARE = 0.0001


def compute_monthly_psi(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the value count and population stability index (PSI) against ``history`` per arrival month and field.

    Categorical fields are bucketed by value and amounts by historical decile; nulls get their own bucket. A PSI
    below 0.1 is usually considered stable, while one above 0.25 suggests retraining the models.
    """
    baseline_values = _unpivot_fields(history)
    deciles = exact_percentiles(
        baseline_values.dropna(subset="amount"), "field", "amount", DECILES
    )
    bucket = _bucket(
        {row.field: [row[name] for name in DECILES] for row in deciles.collect()}
    )
    baseline_counts = materialise(baseline_values.groupBy("field", bucket).count())
    feed_values = _unpivot_fields(
        feed, month_label(col("received_at")).alias("arrival_month")
    )
    monthly_counts = materialise(
        feed_values.groupBy("arrival_month", "field", bucket).count()
    )

    # Always small enough to broadcast: five rows for the baseline, and five per calendar month for the feed.
    baseline_totals = broadcast(
        baseline_counts.groupBy("field").agg(F.sum("count").alias("history_count"))
    )
    monthly_totals = broadcast(
        monthly_counts.groupBy("arrival_month", "field").agg(
            F.sum("count").alias("value_count")
        )
    )
    monthly_shares = monthly_counts.join(
        monthly_totals, ["arrival_month", "field"]
    ).withColumn("now", col("count") / col("value_count"))
    baseline_shares = baseline_counts.join(baseline_totals, "field").withColumn(
        "before", col("count") / col("history_count")
    )
    clipped_shares = [
        greatest(total(name), lit(MIN_BUCKET_SHARE)).alias(name)
        for name in ("now", "before")
    ]
    return (
        monthly_shares.unionByName(
            baseline_shares.join(monthly_totals, "field"), allowMissingColumns=True
        )
        .groupBy(*monthly_totals.columns, "bucket")
        .agg(*clipped_shares)
        .groupBy(*monthly_totals.columns)
        .agg(F.sum(expr("(now - before) * ln(now / before)")).alias("stability_index"))
    )


def _unpivot_fields(records: DataFrame, *extra_columns: Column) -> DataFrame:
    """Unpivot each record to one row per monitored ``field`` and per claim, with values in ``text`` or ``amount``."""

    def build_field_struct(
        field: str, text: Column | None = None, amount: Column | None = None
    ) -> Column:
        values = lit(text).cast("string").alias("text"), lit(amount).cast("int").alias(
            "amount"
        )
        return struct(lit(field).alias("field"), *values)

    dimensions = [build_field_struct(name, text=col(name)) for name in DIMENSIONS]
    premium = build_field_struct(
        "final_premium_amt", amount=col("sale.final_premium_amt")
    )
    claims = transform(
        coalesce("claims", array()),
        lambda claim: build_field_struct("claim_amount", amount=claim),
    )
    return records.select(
        *extra_columns, inline(concat(array(*dimensions, premium), claims))
    )


def _bucket(edges_by_field: dict[str, list[int]]) -> Column:
    """Return the bucket label: the value itself for text, or the number of the field's bin edges below an amount."""
    field, amount = col("field"), col("amount")
    bucket_indices = [
        when(field == name, sum((amount > edge).cast("int") for edge in edges))
        for name, edges in edges_by_field.items()
    ]
    return (
        when(amount.isNull(), col("text"))
        .otherwise(coalesce(*bucket_indices, lit(0)).cast("string"))
        .alias("bucket")
    )
