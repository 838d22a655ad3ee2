"""Approximate aggregations based on mergeable sketches, for frequently refreshed metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from claimhouse.functions.amounts import total
from claimhouse.functions.dates import month_label, sale_month_start
from claimhouse.operators.bronze import explode_claims
from claimhouse.storage import checkpoint_reliably

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in at most 16 KB; small sets take a few bytes.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# This sketch size and per-group top-k limit keep the error of each count under 0.1 percent of all claims.
FREQUENCY_COUNTERS = 4_096
CANDIDATES_PER_GROUP = 2_048
MERGE_GROUPS = 512

# Midpoint between the claim share at which a policy must be reported (1%) and below which it must be excluded (0.5%).
HEAVY_HITTER_THRESHOLD = 0.0075


def estimate_customers(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct customers per policy (scope 'policy') and overall (scope 'all')."""
    sketch = hll_sketch_agg("customer_code", HLL_LG_CONFIG_K).alias("sketch")
    per_policy = (
        records.dropna(subset="customer_code")
        .groupBy("policy_id")
        .agg(count("*").alias("rows"), sketch)
    )
    overall = per_policy.agg(
        total("rows").alias("rows"), hll_union_agg("sketch", True).alias("sketch")
    )
    return (
        per_policy.withColumn("scope", lit("policy"))
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .select(
            "scope",
            "policy_id",
            "rows",
            hll_sketch_estimate("sketch").alias("approx_customers"),
        )
        .withColumnRenamed("rows", "record_count")
    )


def store_customer_sketches(records: DataFrame, output_path: str) -> DataFrame:
    """Write one HyperLogLog sketch of customers per channel and month, and return the stored sketches."""
    sketches = (
        records.select("acquisition_channel", sale_month_start(), "customer_code")
        .dropna(subset=["month_start", "customer_code"])
        .groupBy("acquisition_channel", "month_start")
        .agg(hll_sketch_agg("customer_code", HLL_LG_CONFIG_K).alias("sketch"))
    )
    sketches.write.parquet(output_path, mode="overwrite")
    return records.sparkSession.read.schema(sketches.schema).parquet(output_path)


def estimate_trailing_customers(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate monthly and trailing distinct customers per channel using only the sketches.

    The trailing window spans ``window_months`` months, ending with the reported month.
    """
    monthly_estimate = when(col("ahead") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("ahead", explode(sequence(lit(0), lit(window_months - 1))))
        .groupBy(
            "acquisition_channel",
            month_label(add_months("month_start", "ahead")).alias("sale_month"),
        )
        .agg(
            F.max(monthly_estimate).alias("month_customers"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_customers"),
        )
        .dropna(subset="month_customers")
    )


def estimate_claim_quantiles(records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 claim amounts per age group and channel."""
    quantiles = percentile_approx("claim_amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        explode_claims(records)
        .dropna(subset="claim_amount")
        .groupBy("age_group", "acquisition_channel")
        .agg(
            count("*").alias("claim_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("claim_amount").alias("max_amount"),
        )
    )


def find_heavy_hitter_policies(records: DataFrame) -> DataFrame:
    """Return heavy-hitter policies with their estimated claim counts.

    Includes every policy with at least 1 percent of all claims and none with under 0.5 percent.

    Each task shuffles one frequent-items sketch instead of a count per policy. The sketches are merged in groups
    so that no single task has to merge them all, and the top-k counts are then summed across groups.
    """
    claims = explode_claims(records.select("policy_id", "claims").dropna())
    top_k = expr(
        f"approx_top_k(policy_id, {CANDIDATES_PER_GROUP}, {FREQUENCY_COUNTERS})"
    ).alias("leaders")
    merge_groups = claims.withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("group")
    merge_groups = checkpoint_reliably(
        merge_groups.agg(top_k, count("*").alias("claims"))
    )
    return (
        merge_groups.select(inline("leaders").alias("policy_id", "claims"))
        .groupBy("policy_id")
        .agg(F.sum("claims").alias("approx_claims"))
        .withColumn("all_claims", merge_groups.agg(F.sum("claims")).scalar())
        .filter(col("approx_claims") >= HEAVY_HITTER_THRESHOLD * col("all_claims"))
    )
