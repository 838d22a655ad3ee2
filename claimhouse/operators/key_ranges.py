"""Look up a batch's keys in a large table, using predicate pushdown to avoid a full scan."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, spark_partition_id, struct

from claimhouse.sizes import is_broadcastable

MAX_RANGES = 32


def filter_by_batch_keys(
    table_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a Parquet table whose keys occur in ``batch_df``, using a null-safe semi join.

    The batch's keys are summarised as at most MAX_RANGES range predicates, which are pushed down to the scan. If the
    files are sorted by those keys, Parquet statistics let the reader skip row groups and pages outside the ranges.
    """
    batch_keys = batch_df.select(*keys)
    if not is_broadcastable(table_df):
        bounds_exprs = [
            struct(F.min(key), F.max(key), bool_or(isnull(key))).alias(key)
            for key in keys
        ]
        partitioned_df = batch_keys.repartitionByRange(MAX_RANGES, *keys).withColumn(
            "_range", spark_partition_id()
        )
        range_bounds = partitioned_df.groupBy("_range").agg(*bounds_exprs).collect()
        predicates = [
            reduce(
                operator.and_, [_in_key_range(col(key), bounds[key]) for key in keys]
            )
            for bounds in range_bounds
        ]
        table_df = table_df.filter(reduce(operator.or_, predicates, lit(False)))
    aliased_keys = batch_keys.toDF(*[f"_wanted_{key}" for key in keys])
    join_condition = reduce(
        operator.and_, [col(key).eqNullSafe(col(f"_wanted_{key}")) for key in keys]
    )
    return table_df.join(aliased_keys, join_condition, "semi")


def _in_key_range(key: Column, bounds: Row) -> Column:
    lower, upper, has_null = bounds
    return key.between(lower, upper) | (key.isNull() & lit(has_null))
