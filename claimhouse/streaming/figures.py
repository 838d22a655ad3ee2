"""Streaming metrics over the feed. Results are independent of arrival order and micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter

from claimhouse.functions.dates import sale_day
from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.gold import claim_kpis
from claimhouse.operators.records import DELIVERY_ORDER, unpivot_dimensions
from claimhouse.operators.silver import drop_repeats
from claimhouse.schema import DIMENSIONS, ID, TEXT, struct_of
from claimhouse.sinks.batches import KeyedTable, RunningTotals
from claimhouse.streaming.job import AggregateStream, StreamJob


class ClaimKpiStream(AggregateStream):
    """Maintains claim count, total and average per policy. As in bronze, deliveries are not deduplicated."""

    def __init__(self, feed: DataFrame, folder: str):
        kpis = claim_kpis(
            explode_claims(feed), F.max("received_at").alias("last_received_at")
        )
        super().__init__(kpis, ["policy_id"], folder)


class DailyRevenueStream(AggregateStream):
    """Maintains revenue per sale day, split into on-time and late (received over ``grace_days`` after that day).

    Deliveries are deduplicated by sale, day and amount, and an entry is on time if any of its deliveries was. To be
    independent of arrival order, an entry is counted as late when first seen and reclassified when first seen
    on time. Deduplication ensures that each of these two events is emitted at most once.
    """

    def __init__(self, feed: DataFrame, folder: str, grace_days: int = 3):
        sales = feed.select(
            "sale.sale_id", sale_day(), "revenue.revenue_amt", "received_at"
        ).dropna()
        is_on_time = datediff(col("received_at").cast("date"), "sale_day") <= grace_days
        is_reclassified = explode(
            when(is_on_time, lit([False, True])).otherwise(lit([False]))
        )
        events = drop_repeats(
            sales.withColumn("moved", is_reclassified).drop("received_at")
        )
        on_time_delta = col("moved").cast(ID)
        late_delta = when(col("moved"), -1).otherwise(1).cast(ID)
        daily_revenue = events.groupBy("sale_day").agg(
            F.sum(on_time_delta).alias("on_time_count"),
            F.sum(on_time_delta * col("revenue_amt")).alias("on_time_revenue"),
            F.sum(late_delta).alias("late_count"),
            F.sum(late_delta * col("revenue_amt")).alias("late_revenue"),
        )
        super().__init__(daily_revenue, ["sale_day"], folder)


class CustomerDistributionStream(StreamJob):
    """Maintains customer counts per age group, channel and city, using each customer's latest record."""

    def __init__(self, feed: DataFrame, folder: str):
        details = feed.select("customer_code", *DELIVERY_ORDER, *DIMENSIONS).dropna(
            subset="customer_code"
        )
        super().__init__(details, folder)
        key_schema = struct_of(dimension=TEXT, dimension_value=TEXT)
        self.details = KeyedTable(
            self.spark,
            f"{folder}/customers",
            details.schema,
            ["customer_code"],
            DELIVERY_ORDER,
        )
        self.counts = RunningTotals(
            self.spark, f"{folder}/counts", key_schema, ["customers"]
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.counts.current().filter(col("customers") > 0)

    def _store(self, details: DataFrame, batch_id: int) -> None:
        self.details.upsert(batch_id, details)
        self.counts.add(
            batch_id,
            unpivot_dimensions(
                self.details.changes(batch_id), col("sign").alias("customers")
            ),
        )
