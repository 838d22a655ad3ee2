"""Customer segmentation, retention and identity resolution reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lag,
    lit,
    months_between,
    nullif,
    struct,
    when,
)

from claimhouse.functions.amounts import (
    claim_count,
    claim_total,
    has_claim,
    safe_divide,
    total,
)
from claimhouse.functions.dates import month_label, sale_day, sale_month_start
from claimhouse.functions.text import has_text, nullify_placeholder
from claimhouse.operators.components import connected_components
from claimhouse.operators.records import unpivot_dimensions, select_deduplicated
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import DIMENSIONS, IDENTIFIERS

IDENTIFIER_KEY = ["kind", "identifier"]


def count_customers_by_dimension(records: DataFrame) -> DataFrame:
    """Count distinct customers, and those with a claim, for each age group, channel and city."""
    return (
        unpivot_dimensions(
            records.dropna(subset="customer_code"), "customer_code", has_claim()
        )
        .groupBy("dimension", "dimension_value", "customer_code")
        .agg(bool_or("has_claim").alias("has_claim"))
        .groupBy("dimension", "dimension_value")
        .agg(
            count("*").alias("customers"),
            count_if("has_claim").alias("claiming_customers"),
        )
    )


def summarise_customers(records: DataFrame) -> DataFrame:
    """Summarise each customer's records, policies, premiums, claims, first and last sale and latest known city."""
    sales = select_deduplicated(
        records.dropna(subset="customer_code"),
        "customer_code",
        "policy_id",
        "city",
        "sale.final_premium_amt",
        sale_day(),
        claim_count(),
        claim_total(),
    )
    dated_city = when(
        has_text("city") & col("sale_day").isNotNull(), struct("sale_day", "city")
    )
    return sales.groupBy("customer_code").agg(
        count("*").alias("record_count"),
        count_distinct(nullif("policy_id", lit(""))).alias("policy_count"),
        total("final_premium_amt").alias("premium_total"),
        total("claim_count").alias("claim_count"),
        total("claim_total").alias("claim_total"),
        F.min("sale_day").alias("first_sale"),
        F.max("sale_day").alias("last_sale"),
        F.max(dated_city)["city"].alias("latest_city"),
    )


def build_segment_cube(records: DataFrame) -> DataFrame:
    """Build a cube of customers, revenue and claims over age group, channel and city.

    ``grouped_by`` identifies each row's grouping set. Records are pre-aggregated by customer and dimensions so that
    the cube expands the partial aggregates instead of the raw records.
    """
    sales = select_deduplicated(
        records,
        *DIMENSIONS,
        "customer_code",
        "revenue.revenue_amt",
        claim_count(),
        claim_total(),
    )
    sum_exprs = [
        total(name).alias(name)
        for name in ("revenue_total", "claim_count", "claim_total")
    ]
    grouped_sales = sales.withColumnRenamed("revenue_amt", "revenue_total").groupBy(
        *DIMENSIONS, "customer_code"
    )
    grouping_set = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in DIMENSIONS]
    )
    return (
        grouped_sales.agg(count("*").alias("record_count"), *sum_exprs)
        .cube(*DIMENSIONS)
        .agg(
            when(grouping_set == "", "total")
            .otherwise(grouping_set)
            .alias("grouped_by"),
            F.sum("record_count").alias("record_count"),
            count_distinct("customer_code").alias("customers"),
            *sum_exprs,
        )
        .select(
            "grouped_by",
            *DIMENSIONS,
            "record_count",
            "customers",
            "revenue_total",
            "claim_count",
            "claim_total",
        )
    )


def compute_monthly_retention(records: DataFrame) -> DataFrame:
    """Compute each month's retained and active customers as percentages of the previous month's customers."""
    month = col("month_start")
    is_retained = lag(month).over(
        Window.partitionBy("customer_code").orderBy(month)
    ) == add_months(month, -1)
    monthly = _active_months(records).withColumn("stayed", is_retained).groupBy(month)
    monthly = monthly.agg(
        count("*").alias("active"), count_if("stayed").alias("retained")
    )
    # Emit each month's counts twice: once for that month and once as the denominator of the next month's rates.
    is_current = col("ahead") == 0
    active = col("active_customers")
    previous = col("previous_customers")
    return (
        monthly.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(month_label(add_months(month, "ahead")).alias("sale_month"))
        .agg(
            total(when(is_current, col("active"))).alias("active_customers"),
            total(when(~is_current, col("active"))).alias("previous_customers"),
            total(when(is_current, col("retained"))).alias("retained_customers"),
        )
        .filter(active > 0)
        .withColumn(
            "retention_pct", safe_divide(100 * col("retained_customers"), previous)
        )
        .withColumn("volume_pct", safe_divide(100 * active, previous))
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Count active customers by cohort (month of first purchase) and months since that purchase."""
    cohort_start = F.min("month_start").over(Window.partitionBy("customer_code"))
    month_offset = months_between("month_start", "first").cast("int")
    return (
        _active_months(records)
        .withColumn("first", cohort_start)
        .groupBy("first", "month_start")
        .agg(count("*").alias("active_customers"))
        .select(
            month_label(col("first")).alias("cohort_month"),
            month_offset.alias("months_since"),
            "active_customers",
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("active_share", col("active_customers") / col("cohort_size"))
    )


def get_customer_identifiers(records: DataFrame) -> DataFrame:
    """Return distinct pairs of customer code and PAN or Aadhaar number, excluding placeholders.

    The result contains plaintext PII and must not be stored.
    """
    id_structs = [
        struct(lit(name), nullify_placeholder(f"pii_fields.{name}"))
        for name in IDENTIFIERS
    ]
    return (
        records.select(
            "customer_code", inline(array(*id_structs)).alias(*IDENTIFIER_KEY)
        )
        .dropna()
        .distinct()
    )


def link_customers(records: DataFrame) -> DataFrame:
    """Cluster customers connected by shared identifiers and return each customer's cluster ID and size.

    The cluster ID is the minimum customer code in the connected component. Customers sharing an identifier are linked
    to their minimum code rather than pairwise, so an identifier never has more edges than customers. Only customer
    codes are written to scratch space.
    """
    identifiers = get_customer_identifiers(records)
    id_stats = identifiers.groupBy(*IDENTIFIER_KEY).agg(
        F.min("customer_code").alias("least"), count("*").alias("holders")
    )
    edges = join_lookup(
        identifiers,
        id_stats.filter(col("holders") > 1),
        IDENTIFIER_KEY,
        rows_per_key="holders",
    )
    components = connected_components(edges.select("customer_code", "least")).toDF(
        "customer_code", "cluster_id"
    )

    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = join_lookup(
        components, cluster_sizes, ["cluster_id"], rows_per_key="cluster_size"
    )
    members = members.unionByName(
        cluster_sizes.withColumn("customer_code", col("cluster_id"))
    )
    customers = records.select("customer_code").dropna().distinct()
    return customers.join(members, "customer_code", "left").select(
        "customer_code",
        coalesce("cluster_id", "customer_code").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _active_months(records: DataFrame) -> DataFrame:
    """Return one row per customer and purchase month, which limits skew from high-volume customers."""
    return records.select("customer_code", sale_month_start()).dropna().distinct()
