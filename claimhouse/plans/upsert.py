"""Incrementally maintain the current records and per-policy claim KPIs from feed batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    lit,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimhouse.functions.amounts import claim_count, claim_total
from claimhouse.operators.bronze import flatten, hash_identifiers
from claimhouse.operators.key_ranges import filter_by_batch_keys
from claimhouse.operators.records import DELIVERY_ORDER
from claimhouse.operators.skew import join_lookup
from claimhouse.schema import (
    DELIVERY_SCHEMA,
    FLAT_RECORD_SCHEMA,
    ID,
    TIMESTAMP,
    TEXT,
    struct_of,
)
from claimhouse.session import run_concurrently
from claimhouse.sinks.batches import BatchTable, KeyedTable, RunningTotals
from claimhouse.sources.tables import monthly_batches
from claimhouse.storage import materialise, drop_scratch_tables

INITIAL_BATCH_ID = 0


class RecordStore:
    """A store of flattened records with hashed identifiers, where a sale's latest delivery supersedes its other rows.

    Corrections are scattered across the initial records, so copy-on-write would rewrite the whole store for each
    batch. It uses merge-on-read instead: initial records are written once, and superseded ones are filtered on read.
    """

    def __init__(self, spark: SparkSession, folder: str, salt: str = ""):
        self.salt = salt
        schema = StructType([*DELIVERY_SCHEMA, *FLAT_RECORD_SCHEMA])
        self.opening = BatchTable(spark, f"{folder}/opening", FLAT_RECORD_SCHEMA)
        self.deliveries = KeyedTable(
            spark, f"{folder}/deliveries", schema, ["sale_id"], DELIVERY_ORDER
        )
        self.set_aside = BatchTable(spark, f"{folder}/without_sale_id", schema)

    def open_with(self, records: DataFrame) -> None:
        """Load the initial records that precede the feed, including duplicates."""
        self.opening.append(
            INITIAL_BATCH_ID, hash_identifiers(flatten(records), salt=self.salt)
        )

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Upsert deliveries by ``sale_id``, quarantining those where it is null."""
        rows = hash_identifiers(flatten(deliveries), salt=self.salt)
        quarantine = partial(
            self.set_aside.append, batch_id, rows.filter(col("sale_id").isNull())
        )
        upsert = partial(
            self.deliveries.upsert, batch_id, rows.filter(col("sale_id").isNotNull())
        )
        run_concurrently(deliveries.sparkSession, [quarantine, upsert])

    def current(self) -> DataFrame:
        """Return the records as of the last committed batch. Delivery columns are null for initial records."""
        latest_deliveries = self.deliveries.current()
        unchanged_records = join_lookup(
            self.opening.read(),
            latest_deliveries.select("sale_id"),
            ["sale_id"],
            "anti",
        )
        return latest_deliveries.unionByName(
            unchanged_records, allowMissingColumns=True
        )


class IncrementalClaimKpis:
    """Incrementally maintained per-policy claim KPIs for the records a :class:`RecordStore` would hold.

    Each sale's contribution is stored so that a correction can retract it from the policy it was attributed to.
    """

    SHARE = struct_of(
        sale_id=ID, policy_id=TEXT, claims=ID, amounts=ID, amount_total=ID
    )
    MEASURES = ("claims", "amounts", "amount_total")

    def __init__(self, spark: SparkSession, folder: str):
        versioned_schema = StructType(
            [*self.SHARE, *struct_of(changed_at=TIMESTAMP, delivery_id=ID)]
        )
        self.opening = BatchTable(
            spark, f"{folder}/opening", self.SHARE, sorted_by=["sale_id"]
        )
        self.sales = KeyedTable(
            spark, f"{folder}/sales", versioned_schema, ["sale_id"], DELIVERY_ORDER
        )
        self.totals = RunningTotals(
            spark, f"{folder}/figures", struct_of(policy_id=TEXT), self.MEASURES
        )

    def open_with(self, records: DataFrame) -> None:
        """Initialise the KPIs from the records that precede the feed."""
        self.opening.append(
            INITIAL_BATCH_ID, _claim_contributions(records).filter(col("claims") > 0)
        )
        self.totals.add(INITIAL_BATCH_ID, self.opening.read())

    def merge(self, batch_id: int, deliveries: DataFrame) -> None:
        """Add the versions that become current in this batch, and retract superseded deliveries and initial records.

        All three tables are sorted by key, so only the key ranges covering the batch's sales and policies are read.
        """
        if self.totals.table.has(batch_id):
            return
        self.sales.upsert(
            batch_id,
            _claim_contributions(deliveries, *DELIVERY_ORDER).filter(
                col("sale_id").isNotNull()
            ),
        )
        changes = materialise(self.sales.changes(batch_id))
        superseded = filter_by_batch_keys(
            self.opening.read(), changes.filter("is_new_key"), ["sale_id"]
        )
        deltas = changes.unionByName(
            superseded.withColumn("sign", lit(-1)), allowMissingColumns=True
        )
        self.totals.add(
            batch_id,
            deltas.withColumns(
                {name: col("sign") * col(name) for name in self.MEASURES}
            ),
        )
        drop_scratch_tables(changes)

    def current(self) -> DataFrame:
        """Return the claim count, total amount and average amount for each policy that currently has claims."""
        return (
            self.totals.current()
            .filter(col("claims") > 0)
            .select(
                "policy_id",
                col("claims").alias("total_claims"),
                when(col("amounts") > 0, col("amount_total")).alias(
                    "total_claim_amount"
                ),
                try_divide("amount_total", "amounts").alias("avg_claim_amount"),
            )
        )


def merge_feed(
    store: RecordStore | IncrementalClaimKpis, records: DataFrame, feed: DataFrame
) -> DataFrame:
    """Initialise ``store`` with the records, merge the feed in monthly batches, and return the current rows.

    Previously committed batches are skipped, so ``feed`` must contain only complete months.
    """
    store.open_with(records)
    for batch_id, deliveries in monthly_batches(feed):
        store.merge(batch_id, deliveries)
    return store.current()


def _claim_contributions(records: DataFrame, *extra_columns: str) -> DataFrame:
    return records.select(
        "sale.sale_id",
        "policy_id",
        claim_count().cast(ID).alias("claims"),
        zeroifnull(array_size(array_compact("claims"))).cast(ID).alias("amounts"),
        claim_total().alias("amount_total"),
        *extra_columns,
    )
