"""Alerts for incoming claims that far exceed their policy's historical average."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType

from claimhouse.operators.bronze import explode_claims
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import ID, NUMBER, TEXT, struct_of
from claimhouse.sinks.batches import BatchTable
from claimhouse.streaming.job import StreamJob

HISTORY_SCHEMA = struct_of(policy_id=TEXT, past_claims=ID, past_total=ID)
ALERT_SCHEMA = struct_of(
    delivery_id=ID,
    claim_no=NUMBER,
    policy_id=TEXT,
    sale_id=ID,
    customer_code=ID,
    claim_amount=NUMBER,
    avg_claim_amount=DoubleType(),
)


class ClaimAlertStream(StreamJob):
    """Appends an alert for each claim above ``factor`` times its policy's average claim in ``records``.

    The baseline is persisted when the job first starts, so the thresholds stay the same across restarts.
    """

    def __init__(
        self, feed: DataFrame, records: DataFrame, folder: str, factor: int = 5
    ):
        deliveries = feed.select(
            "delivery_id", "policy_id", "sale.sale_id", "customer_code", "claims"
        )
        super().__init__(
            explode_claims(deliveries).filter(col("claim_amount") > 0), folder
        )
        self.records, self.factor = records, factor
        self.history = BatchTable(self.spark, f"{folder}/history", HISTORY_SCHEMA)
        self.alerts = BatchTable(self.spark, f"{folder}/alerts", ALERT_SCHEMA)

    def writer(self) -> DataStreamWriter:
        by_policy = (
            explode_claims(self.records)
            .dropna(subset=["policy_id", "claim_amount"])
            .groupBy("policy_id")
        )
        history = by_policy.agg(
            F.count("*").alias("past_claims"), F.sum("claim_amount").alias("past_total")
        )
        self.history.append(0, history.filter(col("past_total") > 0))
        return self.stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _store(self, claims: DataFrame, batch_id: int) -> None:
        count = col("past_claims")
        total = col("past_total")
        # Cross-multiply as decimals so that a claim exactly at the threshold never triggers an alert.
        exceeds_threshold = col("claim_amount") * count.cast(
            "decimal(20)"
        ) > self.factor * total.cast("decimal(20)")
        alerts = join_lookup(claims, self.history.read(), ["policy_id"]).filter(
            exceeds_threshold
        )
        self.alerts.append(
            batch_id, alerts.withColumn("avg_claim_amount", total / count)
        )
