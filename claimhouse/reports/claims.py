"""Claims reports: loss ratios, top policies, coverage exhaustion, outliers and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    desc,
    first,
    lit,
    min_by,
    pmod,
    row_number,
    sha2,
    substring,
    year,
)

from claimhouse.functions.amounts import claim_count, claim_total, safe_divide, total
from claimhouse.functions.dates import sale_day
from claimhouse.functions.text import has_text
from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.ordering import exact_percentiles
from claimhouse.operators.records import select_deduplicated
from claimhouse.operators.skew import join_lookup
from claimhouse.sizes import with_size_stats

OVERSAMPLING_FACTOR = 4


def compute_loss_ratios(records: DataFrame) -> DataFrame:
    """Compute the ratio of claims to premiums per policy, including sales without claims."""
    sales = select_deduplicated(
        records, "policy_id", "sale.final_premium_amt", claim_count(), claim_total()
    )
    return (
        sales.groupBy("policy_id")
        .agg(
            count("*").alias("record_count"),
            total("final_premium_amt").alias("premium_total"),
            total("claim_count").alias("claim_count"),
            total("claim_total").alias("claim_total"),
        )
        .withColumn("claims_per_record", col("claim_count") / col("record_count"))
        .withColumn("loss_ratio", safe_divide(col("claim_total"), col("premium_total")))
    )


def rank_top_policies(records: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` policies by claim total in each city, with their share of the city's total.

    The city subtotal is included as rank 0. Spark applies the window limit in each task before the final shuffle, so
    no single partition receives all of a large city's policies.
    """
    valid = records.filter(has_text("city") & has_text("policy_id"))
    claims = explode_claims(
        select_deduplicated(valid, "city", "policy_id", "claims")
    ).dropna(subset="claim_amount")
    totals = claims.groupingSets(
        [["city", "policy_id"], ["city"]], "city", "policy_id"
    ).agg(count("*").alias("claim_count"), F.sum("claim_amount").alias("claim_total"))
    city_window = Window.partitionBy("city").orderBy(
        col("policy_id").isNotNull(), desc("claim_total"), "policy_id"
    )
    share = safe_divide(
        col("claim_total"),
        first("claim_total").over(Window.partitionBy("city").orderBy("row")),
    )
    return (
        totals.withColumn("row", row_number().over(city_window))
        .filter(col("row") <= places + 1)
        .withColumns({"place": col("row") - 1, "city_share": share})
        .filter(col("place") > 0)
        .select(
            "city", "place", "policy_id", "claim_count", "claim_total", "city_share"
        )
    )


def find_exhausted_coverage(records: DataFrame) -> DataFrame:
    """Find customers whose claims on a policy exceeded its sum insured within a year, and the first day they did.

    Claims are pre-aggregated by day, so a running total never spans more than 366 rows.
    """
    valid = records.filter(col("customer_code").isNotNull() & has_text("policy_id"))
    sales = select_deduplicated(
        valid,
        "customer_code",
        "policy_id",
        sale_day(),
        "base_coverage_amt",
        claim_total(),
    )
    keys = ["customer_code", "policy_id", "sale_year"]
    year_window = Window.partitionBy(*keys)
    return (
        sales.dropna(subset="sale_day")
        .withColumn("sale_year", year("sale_day"))
        .groupBy(*keys, "sale_day")
        .agg(
            F.max("base_coverage_amt").alias("insured"),
            F.sum("claim_total").alias("claimed"),
        )
        .withColumns(
            {
                "running": F.sum("claimed").over(year_window.orderBy("sale_day")),
                "coverage": F.max("insured").over(year_window),
                "year_total": F.sum("claimed").over(year_window),
            }
        )
        .filter((col("coverage") > 0) & (col("running") > col("coverage")))
        .groupBy(*keys, "coverage")
        .agg(
            F.min("sale_day").alias("exhausted_on"),
            min_by("running", "sale_day").alias("total_then"),
            F.max("year_total").alias("year_total"),
        )
    )


def find_claim_outliers(
    records: DataFrame, min_claims: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Find claims above their policy's upper Tukey fence, ``q3 + iqr_multiplier * (q3 - q1)``.

    Only positive claims are considered, and policies with fewer than ``min_claims`` of them are skipped.
    """
    valid = records.filter(has_text("policy_id"))
    sales = select_deduplicated(
        valid, "policy_id", "sale.sale_id", "customer_code", "claims"
    )
    claims = explode_claims(sales).filter(col("claim_amount") > 0)
    quartiles = exact_percentiles(
        claims, "policy_id", "claim_amount", {"q1": 25, "q3": 75}
    )
    fence = col("q3") + iqr_multiplier * (col("q3") - col("q1")).cast("long")
    fences = quartiles.filter(col("value_count") >= min_claims).withColumn(
        "fence", fence
    )
    with_fences = join_lookup(
        claims, fences, ["policy_id"], rows_per_key="value_count"
    ).drop("value_count")
    return with_fences.filter(col("claim_amount") > col("fence"))


def sample_claims_for_audit(
    records: DataFrame, size: int = 50, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of the ``size`` claims with the smallest seeded hashes per acquisition channel.

    Duplicate claims count once. To avoid shuffling all claims to deduplicate them, a first pass buckets each
    channel's hashes and keeps the minimum per bucket. The ``size`` smallest minima are distinct hashes, so they give
    an upper bound for the sample, and only the few claims within that bound are shuffled.
    """
    claim_key = ["sale_id", "claim_no", "claim_amount"]
    channel = "acquisition_channel"
    candidates = explode_claims(
        records.select(channel, "sale.sale_id", "claims")
    ).dropna(subset=claim_key)
    hashed = candidates.withColumn(
        "draw", sha2(concat_ws(":", lit(seed), *claim_key), 256)
    )
    channel_window = Window.partitionBy(channel)

    hash_prefix = conv(substring("draw", 1, 15), 16, 10).cast("long")
    buckets = hashed.groupBy(
        channel, pmod(F.hash("draw"), OVERSAMPLING_FACTOR * size)
    ).agg(F.min(hash_prefix).alias("bound"))
    bounds = buckets.withColumn(
        "place", row_number().over(channel_window.orderBy("bound"))
    ).filter(col("place") == size)
    return (
        join_lookup(
            hashed, with_size_stats(bounds.select(channel, "bound")), [channel], "left"
        )
        .filter(col("bound").isNull() | (hash_prefix <= col("bound")))
        .distinct()
        .withColumn("place", row_number().over(channel_window.orderBy("draw")))
        .filter(col("place") <= size)
        .select(channel, "place", *claim_key, "draw")
    )
