"""Monetary sums and ratios, and metrics computed from a record's claims array without exploding it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, when


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)


def claim_count() -> Column:
    """Return the size of the claims array, including null amounts, or 0 for a null array."""
    return coalesce(array_size("claims"), lit(0)).alias("claim_count")


def has_claim() -> Column:
    """Return whether the claims array has at least one element."""
    return (claim_count() > 0).alias("has_claim")


def claim_total() -> Column:
    """Return the 64-bit sum of the record's non-null claim amounts, or 0 if there are none."""
    zero = lit(0).cast("long")
    claim_sum = aggregate(
        "claims", zero, lambda acc, amount: acc + coalesce(amount, zero)
    )
    return coalesce(claim_sum, zero).alias("claim_total")
