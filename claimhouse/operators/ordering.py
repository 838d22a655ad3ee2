"""Compute exact quantiles and ranks without sorting a whole table or group in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from claimhouse.storage import materialise

BAND_BITS = 16


def histogram_percentile(
    value_col: str, cumulative_count: Column, total_count: Column, percent: int
) -> Column:
    """Return an aggregate for the smallest histogram value whose cumulative count reaches ``percent`` of the total."""
    return F.min(when(cumulative_count * 100 >= total_count * percent, col(value_col)))


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``value_count`` and the named percentiles of a non-null 32-bit integer column per non-null key.

    Uses the nearest-rank method: the value at rank ``ceil(percent * n / 100)``. Value counts are accumulated
    within buckets of 65,536 values and then across buckets, so no window partition exceeds 65,536 rows.
    """
    counts = (
        df.groupBy(key, value_col)
        .count()
        .withColumn("band", shiftright(value_col, BAND_BITS))
    )
    key_window = Window.partitionBy(key)
    buckets = (
        counts.groupBy(key, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumn(
            "below_band",
            F.sum("in_band").over(key_window.orderBy("band")) - col("in_band"),
        )
        .withColumn("value_count", F.sum("in_band").over(key_window))
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    histogram = counts.join(buckets, [key, "band"]).withColumn(
        "through", col("below_band") + bucket_running_count
    )
    return histogram.groupBy(key, "value_count").agg(
        *[
            histogram_percentile(
                value_col, col("through"), col("value_count"), percent
            ).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def number_rows(df: DataFrame, output_col: str, *order_by: Column | str) -> DataFrame:
    """Add ``output_col``, a global 1-based row number in the given order.

    Rows are range-partitioned, numbered within each partition and offset by the sizes of preceding partitions.
    The partitions are materialised first, because Spark may choose different boundaries on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Ids are consecutive within a partition, so each partition only needs a constant offset.
    partitioned_df = materialise(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats = partitioned_df.groupBy("_range").agg(
        count("*").alias("count"), F.max(output_col).alias("last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - col("last")).alias("_offset"),
    )
    row_number = col(output_col) + col("_offset")
    return (
        partitioned_df.join(broadcast(offsets), "_range")
        .withColumn(output_col, row_number)
        .drop(*offsets.columns)
    )
