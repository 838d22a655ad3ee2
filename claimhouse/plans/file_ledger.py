"""Incremental bronze ingestion: each run loads only the files that have landed since the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, when
from pyspark.sql.types import StructType

from claimhouse.functions.amounts import total
from claimhouse.operators.skew import join_lookup
from claimhouse.plans.layers import claims_and_receipts
from claimhouse.schema import BRONZE_SCHEMA, ID, TEXT, struct_of
from claimhouse.session import unless_configured
from claimhouse.sinks.batches import BatchTable
from claimhouse.sources.inbound import SMALL_FILE_OPTIONS, InboundFolder, file_status
from claimhouse.storage import materialise, drop_scratch_tables

LEDGER_SCHEMA = struct_of(
    file_name=TEXT, status=TEXT, bronze_rows=ID, claim_total=ID, digest=TEXT
)


class IncrementalBronze:
    """A bronze table that records each row's source ``file_name``, with a ledger of all processed files.

    Each run writes its rows first and then commits them by writing the ledger entries. Uncommitted rows are not
    visible, so a run interrupted between the two writes can safely be retried.
    """

    def __init__(self, spark: SparkSession, folder: str, salt: str = ""):
        self.spark, self.salt = spark, salt
        self.claims = BatchTable(
            spark,
            f"{folder}/bronze",
            StructType([*struct_of(file_name=TEXT), *BRONZE_SCHEMA]),
        )
        self.entries = BatchTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def ingest(self, inbound: InboundFolder) -> None:
        """Ingest the files that are not yet in the ledger. Each is read once, and no other file is opened."""
        processed_files = self.entries.read().select(col("file_name").alias("sent_as"))
        pending_files = materialise(
            inbound.arrivals().join(processed_files, "sent_as", "anti")
        )
        if not pending_files.isEmpty():
            documents = inbound.documents(pending_files).withColumn(
                "digest", sha2("content", 256)
            )
            with unless_configured(self.spark, SMALL_FILE_OPTIONS):
                parsed = materialise(claims_and_receipts(documents, self.salt))
            file_statuses = materialise(
                self._verdicts(pending_files, parsed.filter("is_receipt"))
            )
            self._add(parsed.filter(~col("is_receipt")), file_statuses)
            drop_scratch_tables(parsed, file_statuses)
        drop_scratch_tables(pending_files)

    def rows(self) -> DataFrame:
        """Return the committed bronze rows of all loaded files."""
        return self.claims.read(self.entries.batches())

    def ledger(self) -> DataFrame:
        """Return each file's status, with the row count and claim total it added.

        The status is 'loaded', 'copy' (a duplicate of an earlier file), 'unreadable' or 'skipped'.
        """
        return self.entries.read().drop("digest")

    def _verdicts(self, pending_files: DataFrame, receipts: DataFrame) -> DataFrame:
        files = pending_files.join(
            receipts.select("file_name", "readable", "digest"), "file_name", "left"
        )
        arrival_order = struct("landed_at", "sent_as")
        digest_stats = files.groupBy("digest").agg(
            F.min(arrival_order).alias("first"), count("*").alias("sent")
        )
        loaded_digests = (
            self.entries.read()
            .filter(col("status") == "loaded")
            .select("digest", lit(True).alias("known"))
        )
        joined = join_lookup(
            files,
            digest_stats.join(loaded_digests, "digest", "left"),
            ["digest"],
            rows_per_key="sent",
        )
        is_duplicate = col("readable") & (
            col("known") | (arrival_order != col("first"))
        )
        status = when(is_duplicate, "copy").otherwise(file_status())
        return joined.select("file_name", "sent_as", "digest", status.alias("status"))

    def _add(self, claims: DataFrame, file_statuses: DataFrame) -> None:
        batch_id = len(self.entries.batches())
        loaded_files = file_statuses.filter(col("status") == "loaded").select(
            "file_name", "sent_as"
        )
        self.claims.replace(
            batch_id,
            claims.join(loaded_files, "file_name").withColumn(
                "file_name", col("sent_as")
            ),
        )
        file_totals = self.claims.read([batch_id]).groupBy("file_name")
        file_totals = file_totals.agg(
            count("*").alias("bronze_rows"), total("claim_amount").alias("claim_total")
        )
        entries = file_statuses.withColumn("file_name", col("sent_as")).join(
            file_totals, "file_name", "left"
        )
        self.entries.append(batch_id, entries.na.fill(0))
