"""DataFrame size estimation, for choosing between query plans for small and large data."""

from pyspark.sql import DataFrame, SparkSession

from claimhouse.storage import materialise


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate for ``df`` is within the broadcast threshold. Reads no data."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def with_size_stats(aggregated_df: DataFrame) -> DataFrame:
    """Return an aggregate with accurate size statistics, so that a join broadcasts it if and only if it is small.

    The optimiser estimates an aggregate to be about as large as its input, and would shuffle the other side of the
    join before learning the actual size. Materialising the aggregate first is cheap by comparison.
    """
    return (
        aggregated_df if is_broadcastable(aggregated_df) else materialise(aggregated_df)
    )


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are split on read."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, unique_key)
        if is_broadcastable(df)
        else df
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()
