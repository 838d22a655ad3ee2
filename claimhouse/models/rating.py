"""Multiplicative claim-frequency factors by the method of marginal totals (Bailey's minimum bias)."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, zeroifnull

from claimhouse.functions.amounts import claim_count
from claimhouse.functions.text import has_text
from claimhouse.operators.records import unpivot_dimensions, select_deduplicated
from claimhouse.schema import DIMENSIONS
from claimhouse.storage import materialise, drop_scratch_tables

FACTORS = dict(zip(DIMENSIONS, ("age_factor", "channel_factor", "city_factor")))

# A dimension value has converged when its fitted and actual claim counts agree within either tolerance.
RELATIVE_TOLERANCE = 0.0005
ABSOLUTE_TOLERANCE = 0.025
MAX_ITERATIONS = 10_000


def fit_rate_factors(records: DataFrame) -> DataFrame:
    """Return record and claim counts, factors and fitted claims per rating cell (age group, channel and city).

    Dimensions are rescaled in turn until fitted and actual claims agree for every dimension value. Fitting runs on
    the aggregated cells rather than on the records. City is free text, so the cell table can be large; it stays
    distributed and is materialised once per iteration over the three dimensions.
    """
    for dimension in DIMENSIONS:
        records = records.filter(has_text(dimension))
    cells = materialise(
        select_deduplicated(records, *DIMENSIONS, claim_count())
        .groupBy(*DIMENSIONS)
        .agg(
            count("*").alias("record_count"), F.sum("claim_count").alias("claim_count")
        )
        .withColumns(dict.fromkeys(FACTORS.values(), lit(1.0)))
    )
    for _ in range(MAX_ITERATIONS):
        rescaled_cells = materialise(reduce(_rescale_factors, DIMENSIONS, cells))
        drop_scratch_tables(cells)
        cells = rescaled_cells
        if _is_balanced(cells):
            return cells.withColumn("fitted_claims", _fitted_claims())
    raise RuntimeError(f"The rate factors did not balance in {MAX_ITERATIONS} sweeps.")


def _fitted_claims() -> Column:
    return math.prod(map(col, FACTORS.values()), start=col("record_count"))


def _rescale_factors(cells: DataFrame, dimension: str) -> DataFrame:
    """Rescale one dimension's factors so that its fitted and actual marginal totals match.

    Adaptive query execution broadcasts the adjustment table if it is small, and otherwise splits skewed partitions.
    """
    adjustment = zeroifnull(
        try_divide(F.sum("claim_count"), F.sum(_fitted_claims()))
    ).alias("step")
    joined_df = cells.join(cells.groupBy(dimension).agg(adjustment), dimension, "left")
    return joined_df.withColumn(
        FACTORS[dimension], col(FACTORS[dimension]) * col("step")
    ).select(cells.columns)


def _is_balanced(cells: DataFrame) -> bool:
    actual = F.sum("claim_count")
    fitted = F.sum(_fitted_claims())
    exceeds_tolerance = F.abs(fitted - actual) > greatest(
        RELATIVE_TOLERANCE * actual, lit(ABSOLUTE_TOLERANCE)
    )
    unpivoted_df = unpivot_dimensions(
        cells, "record_count", "claim_count", *FACTORS.values()
    )
    return (
        unpivoted_df.groupBy("dimension", "dimension_value")
        .agg(exceeds_tolerance.alias("off"))
        .filter("off")
        .isEmpty()
    )
