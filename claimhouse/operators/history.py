"""Build slowly changing dimension (SCD Type 2) histories from a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hour,
    lag,
    last,
    lead,
    row_number,
    struct,
    unix_date,
    when,
)

from claimhouse.operators.records import get_latest_records


def build_change_history(
    feed: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per contiguous period in which a key's ``tracked_cols`` are unchanged.

    Periods are numbered by ``version_no`` and run from ``valid_from`` to ``valid_to``, which is null for the
    current version. Deliveries with a null key or ``changed_at`` are dropped; timestamp ties are broken by the
    highest ``delivery_id``.

    A corporate customer can have too many deliveries for one task. To limit this skew, changes are detected within
    each hour, and the window over a key's full history processes only one summary row per hour.
    """
    valid_df = feed.dropna(subset=[key, "changed_at"])
    states = valid_df.select(
        key, "changed_at", "delivery_id", struct(*tracked_cols).alias("state")
    )
    periods = _periods_within_hours(
        get_latest_records(states, [key, "changed_at"], ["delivery_id"]), key
    )
    return (
        periods.join(_stitch_hourly_periods(periods, key), [key, "hour"])
        .filter(col("place") > col("carried_over"))
        .select(
            key,
            (col("versions_before") + col("place") - col("carried_over"))
            .cast("int")
            .alias("version_no"),
            "state.*",
            col("changed_at").alias("valid_from"),
            coalesce("next_in_hour", "next_after_hour").alias("valid_to"),
        )
    )


def _periods_within_hours(states: DataFrame, key: str) -> DataFrame:
    """Return the first state and subsequent changes per key and hour, with ``place`` as the row number."""
    hour_window = Window.partitionBy(key, "hour").orderBy("changed_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        states.withColumn(
            "hour", unix_date(col("changed_at").cast("date")) * 24 + hour("changed_at")
        )
        .withColumn(
            "unchanged", lag("state").over(hour_window).eqNullSafe(col("state"))
        )
        .filter(~col("unchanged"))
        .select(
            key,
            "hour",
            "changed_at",
            "state",
            row_number().over(hour_window).alias("place"),
            lead("changed_at").over(hour_window).alias("next_in_hour"),
            count("*").over(full_hour_window).alias("places"),
            last("state").over(full_hour_window).alias("closing_state"),
        )
    )


def _stitch_hourly_periods(periods: DataFrame, key: str) -> DataFrame:
    """Per key and hour, return whether it continues an earlier period, its version offset and the next change after it."""
    key_window = Window.partitionBy(key).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(key)
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_over = (
        lag("closing_state").over(key_window).eqNullSafe(col("state")).cast("int")
    )
    num_new_versions = col("places") - col("carried_over")
    first_change_at = when(col("carried_over") == 1, col("next_in_hour")).otherwise(
        col("changed_at")
    )
    return (
        periods.filter(col("place") == 1)
        .withColumn("carried_over", carried_over)
        .select(
            key,
            "hour",
            "carried_over",
            (F.sum(num_new_versions).over(key_window) - num_new_versions).alias(
                "versions_before"
            ),
            F.min(first_change_at).over(later_hours_window).alias("next_after_hour"),
        )
    )
