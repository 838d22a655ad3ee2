"""Re-identification risk from age, city and channel after identifiers are hashed, and a k-anonymised export."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    year,
)

from claimhouse.functions.amounts import has_claim
from claimhouse.functions.dates import sale_day
from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.skew import join_lookup
from claimhouse.sizes import with_size_stats
from claimhouse.storage import materialise

QUASI_IDENTIFIERS = ("age", "city", "acquisition_channel")

# Generalisation levels for the quasi-identifiers; each level includes the previous ones.
EXACT, AGE_IN_DECADES, WITHOUT_CITY, WITHOUT_DETAILS = range(4)


def profile_k_anonymity(records: DataFrame) -> DataFrame:
    """Count exported customers by the size of their quasi-identifier group (age, city and channel).

    A customer's risk is determined by their smallest group. This is the distribution of k in k-anonymity.
    """
    exported = records.filter(has_claim() & col("customer_code").isNotNull())
    members = exported.select(*QUASI_IDENTIFIERS, "customer_code").distinct()
    groups = members.groupBy(*QUASI_IDENTIFIERS).agg(count("*").alias("group_size"))
    per_customer = join_lookup(
        members, groups, QUASI_IDENTIFIERS, rows_per_key="group_size"
    ).groupBy("customer_code")
    per_customer = per_customer.agg(F.min("group_size").alias("group_size"))
    sizes = (
        per_customer.unionByName(groups.select("group_size"), allowMissingColumns=True)
        .groupBy("group_size")
        .agg(
            count_if(isnull("customer_code")).alias("group_count"),
            count("customer_code").alias("customers"),
        )
    )
    # N members yield fewer than sqrt(2N) distinct group sizes, so an unpartitioned window is safe.
    running_window = Window.orderBy("group_size")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sizes.withColumn(
        "cumulative_share",
        F.sum("customers").over(running_window) / F.sum("customers").over(full_window),
    )


def anonymise_claims(records: DataFrame, min_customers: int = 5) -> DataFrame:
    """Return each claim with its sale year and only quasi-identifiers shared by ``min_customers`` distinct customers.

    Rarer combinations are generalised in steps, and ``coarsening`` records the level: age is rounded down to its
    decade, then city is suppressed, then all three quasi-identifiers. All claims are kept and all IDs are removed.
    The k-anonymity covers only these columns; it does not protect a person whose claim amounts are known.
    """
    with_claims = records.filter(has_claim())
    at_risk = with_claims.select(*QUASI_IDENTIFIERS, "customer_code")
    at_risk_by_level = []
    for level in (EXACT, AGE_IN_DECADES, WITHOUT_CITY):
        generalised = at_risk.withColumn("coarsening", lit(level)).withColumn(
            "shown", struct(*_generalised_columns())
        )
        groups = generalised.groupBy("shown").agg(
            count_distinct("customer_code").alias("customers")
        )
        small_groups = with_size_stats(groups.filter(col("customers") < min_customers))
        at_risk = materialise(
            join_lookup(generalised, small_groups, ["shown"], "semi")
            .drop("shown")
            .distinct()
        )
        at_risk_by_level.append(at_risk)
    violations = reduce(DataFrame.union, at_risk_by_level).groupBy(*QUASI_IDENTIFIERS)
    required_levels = violations.agg((F.max("coarsening") + 1).alias("coarsening"))

    sales = with_claims.select(
        *QUASI_IDENTIFIERS, year(sale_day()).alias("sale_year"), "claims"
    )
    with_levels = join_lookup(sales, required_levels, QUASI_IDENTIFIERS, "left").fillna(
        {"coarsening": EXACT}
    )
    return explode_claims(with_levels).select(
        *_generalised_columns(), "sale_year", "claim_amount"
    )


def _generalised_columns() -> list[Column]:
    age = col("age").cast("long")
    level = col("coarsening")
    return [
        when(level < AGE_IN_DECADES, age)
        .when(level < WITHOUT_DETAILS, age - pmod(age, 10))
        .alias("age"),
        when(level < WITHOUT_CITY, col("city")).alias("city"),
        when(level < WITHOUT_DETAILS, col("acquisition_channel")).alias(
            "acquisition_channel"
        ),
        level,
    ]
