"""Feed quality checks: delivery timeliness and restatements of previously reported metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, least, when

from claimhouse.functions.amounts import claim_total, total
from claimhouse.functions.dates import month_label, sale_day
from claimhouse.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from claimhouse.operators.records import DELIVERY_ORDER, get_latest_records
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import RECORD_SCHEMA


def compute_delivery_health(feed: DataFrame, grace_days: int = 3) -> DataFrame:
    """Count deliveries, resends, and late and out-of-order versions per arrival day, and report the longest delay.

    A version is a record plus its change time, and every delivery after its first is a resend. A version is late if
    it first arrives more than ``grace_days`` calendar days after the change. It is out of order (overtaken) if a newer
    version of the sale arrived earlier, so later deliveries never change a past day's results. Deliveries are
    pre-aggregated by version and day, which limits each version's window partition to one row per calendar day.
    """
    received_day = col("received_day")
    received_at = col("received_at")
    changed_at = col("changed_at")
    deliveries = feed.select(
        "sale.sale_id", changed_at, received_at, *fingerprint(RECORD_SCHEMA)
    )
    daily_versions = (
        deliveries.groupBy(
            "sale_id",
            changed_at,
            *FINGERPRINT_COLUMNS,
            received_at.cast("date").alias("received_day"),
        )
        .agg(count("*").alias("deliveries"), F.min(received_at).alias("received_at"))
        .withColumn(
            "is_first",
            received_day
            == F.min(received_day).over(
                Window.partitionBy(changed_at, *FINGERPRINT_COLUMNS)
            ),
        )
    )
    is_first = col("is_first")
    delay_days = datediff(received_day, changed_at.cast("date"))
    is_out_of_order = (
        col("sale_id").isNotNull()
        & changed_at.isNotNull()
        & (col("newer_since") < received_at)
    )
    return (
        join_lookup(
            daily_versions,
            _find_newer_version_arrivals(feed),
            ["sale_id", "changed_at"],
            rows_per_key="rows",
        )
        .groupBy(received_day)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            (F.sum("deliveries") - count_if(is_first)).alias("resends"),
            count_if(is_first & (delay_days > grace_days)).alias("late_versions"),
            count_if(is_first & is_out_of_order).alias("overtaken_versions"),
            F.max(when(is_first, delay_days)).alias("longest_delay_days"),
        )
    )


def _find_newer_version_arrivals(feed: DataFrame) -> DataFrame:
    """Return the ``rows`` count and earliest arrival of any newer version (``newer_since``) per sale and change time.

    The running minimum is computed within each change date and then across dates to spread a hot key over tasks.
    """
    changes = feed.groupBy(
        "sale.sale_id", "changed_at", col("changed_at").cast("date").alias("day")
    ).agg(F.min("received_at").alias("arrival"), count("*").alias("rows"))

    def get_earliest_newer_arrival(order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(desc(order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min("arrival").over(window)

    daily_arrivals = changes.groupBy("sale_id", "day").agg(
        F.min("arrival").alias("arrival")
    )
    later_day_arrivals = daily_arrivals.select(
        "sale_id",
        "day",
        get_earliest_newer_arrival("day", "sale_id").alias("on_later_days"),
    )
    newer_since = least(
        get_earliest_newer_arrival("changed_at", "sale_id", "day"), "on_later_days"
    ).alias("newer_since")
    return changes.join(later_day_arrivals, ["sale_id", "day"], "left").select(
        "sale_id", "changed_at", "rows", newer_since
    )


def compute_restatements(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the changes per sale month that would result from merging the feed into the records.

    A sale's latest delivery supersedes all its stored records, which are retracted from their sale months. The delivery
    counts in its own sale month as a corrected sale, or as a new sale if it supersedes nothing.
    """
    latest_deliveries = get_latest_records(
        _select_sale_amounts(feed, *DELIVERY_ORDER), ["sale_id"], DELIVERY_ORDER
    ).drop(*DELIVERY_ORDER)
    superseded = join_lookup(
        _select_sale_amounts(records),
        latest_deliveries.select("sale_id"),
        ["sale_id"],
        "semi",
    )
    retractions = superseded.groupBy("sale_id", "sale_month").agg(
        count("*").alias("records"),
        (-F.sum("premium")).alias("premium"),
        (-F.sum("claimed")).alias("claimed"),
    )
    is_delivery = col("records").isNull()
    is_existing_sale = col("months_withdrawn") > 0
    return (
        retractions.unionByName(latest_deliveries, allowMissingColumns=True)
        .withColumn(
            "months_withdrawn", count("records").over(Window.partitionBy("sale_id"))
        )
        .groupBy("sale_month")
        .agg(
            total("records").alias("withdrawn_records"),
            count_if(is_delivery & is_existing_sale).alias("corrected_sales"),
            count_if(is_delivery & ~is_existing_sale).alias("new_sales"),
            total("premium").alias("premium_change"),
            total("claimed").alias("claim_change"),
        )
    )


def _select_sale_amounts(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(
        "sale.sale_id",
        month_label(sale_day()).alias("sale_month"),
        col("sale.final_premium_amt").alias("premium"),
        claim_total().alias("claimed"),
        *extra_columns,
    ).dropna(subset="sale_id")
