"""Rank customers by anomaly score for fraud review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_size,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    greatest,
    lit,
    log10,
    log1p,
    struct,
    when,
    zeroifnull,
)

from claimhouse.functions.amounts import claim_count, claim_total, safe_divide, total
from claimhouse.operators.ordering import number_rows
from claimhouse.operators.records import select_deduplicated
from claimhouse.operators.skew import join_lookup
from claimhouse.reports.customers import IDENTIFIER_KEY, get_customer_identifiers
from claimhouse.storage import checkpoint_reliably, materialise

SIGNALS = (
    "claims_per_record",
    "loss_ratio",
    "coverage_used",
    "repeated_amounts",
    "unpaid_claims",
    "linked_codes",
)

# Signals are binned into log-scale levels about 5 percent apart, so all 64-bit values fit in fewer than 900 levels.
LEVELS_PER_LOG_UNIT = 20


def rank_customers(records: DataFrame) -> DataFrame:
    """Return each customer's 1-based ``review_rank``, ``anomaly_score``, ``main_signal`` and all signal values.

    The signals are claims per record; the ratio of claims to premiums; the highest ratio of a claim to its sum
    insured; duplicate claim amounts within a sale; claims on sales with no premium charged; and the maximum number of
    other customer codes sharing one identifier. The score is the sum of the signals' rarities: 1 if a tenth of all
    customers reach the same level, 2 if a hundredth do, and so on (Li et al., "ECOD", 2022). Several unusual signals
    therefore outweigh a single outlier, which is often just a data entry error. A high rank is a reason for review,
    not evidence of fraud.
    """
    customers = materialise(customer_signals(records))
    rarities = checkpoint_reliably(_rarity_scores(customers))
    for name in SIGNALS:
        rarity_lookup = rarities.filter(col("signal") == name).select(
            "level", col("rarity").alias(f"{name}_rarity")
        )
        customers = customers.withColumn("level", _signal_level(name)).join(
            broadcast(rarity_lookup), "level"
        )

    score = sum(col(f"{name}_rarity") for name in SIGNALS)
    rarity_structs = [
        struct(col(f"{name}_rarity").alias("rarity"), lit(name).alias("signal"))
        for name in SIGNALS
    ]
    main_signal = when(score > 0, greatest(*rarity_structs)["signal"]).alias(
        "main_signal"
    )
    scored = customers.select(
        "customer_code", score.alias("anomaly_score"), main_signal, *SIGNALS
    )
    ranked = number_rows(scored, "review_rank", desc("anomaly_score"), "customer_code")
    return ranked.select("review_rank", *scored.columns)


def customer_signals(records: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each customer. Values are never null or negative."""
    claim_amounts = array_compact("claims")
    sales = select_deduplicated(
        records.dropna(subset="customer_code"),
        "customer_code",
        claim_count(),
        claim_total(),
        greatest("sale.final_premium_amt", "base_premium_amt", lit(0)).alias("premium"),
        (col("sale.final_premium_amt") <= 0).alias("unpaid"),
        safe_divide(array_max("claims"), col("base_coverage_amt")).alias(
            "coverage_used"
        ),
        (array_size(claim_amounts) - array_size(array_distinct(claim_amounts))).alias(
            "repeated_amounts"
        ),
    )
    claim_signals = sales.groupBy("customer_code").agg(
        avg("claim_count").alias("claims_per_record"),
        safe_divide(F.sum("claim_total"), F.sum("premium")).alias("loss_ratio"),
        F.max("coverage_used").alias("coverage_used"),
        avg(zeroifnull("repeated_amounts")).alias("repeated_amounts"),
        (total(when(col("unpaid"), col("claim_count"))) / count("*")).alias(
            "unpaid_claims"
        ),
    )
    identifiers = get_customer_identifiers(records)
    shared_identifiers = (
        identifiers.groupBy(*IDENTIFIER_KEY).count().filter(col("count") > 1)
    )
    links = join_lookup(
        identifiers, shared_identifiers, IDENTIFIER_KEY, rows_per_key="count"
    ).groupBy("customer_code")
    signals = claim_signals.join(
        links.agg((F.max("count") - 1).alias("linked_codes")), "customer_code", "left"
    )
    return signals.withColumns({name: greatest(name, lit(0)) for name in SIGNALS})


def _signal_level(signal: str) -> Column:
    return ceil(log1p(signal) * LEVELS_PER_LOG_UNIT)


def _rarity_scores(customers: DataFrame) -> DataFrame:
    """Compute the rarity of each signal and level: -log10 of the fraction of customers at or above that level."""
    values = customers.unpivot([], list(SIGNALS), "signal", "value")
    counts = values.groupBy("signal", _signal_level("value").alias("level")).count()
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(desc("level")))
    return counts.select(
        "signal",
        "level",
        log10(F.sum("count").over(signal_window) / tail_count).alias("rarity"),
    )
