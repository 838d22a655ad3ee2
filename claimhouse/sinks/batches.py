"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own folder and becomes visible only once that folder has a completion marker. An
interrupted write therefore leaves the last committed state readable, a replayed batch is skipped, and write cost
scales with batch size rather than table size. Each table supports one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    max_by,
    stack,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimhouse.operators.key_ranges import filter_by_batch_keys
from claimhouse.operators.records import get_latest_records
from claimhouse.schema import ID, struct_of
from claimhouse.sizes import is_broadcastable
from claimhouse.storage import (
    list_completed_numbers,
    completed_at,
    hadoop_location,
    mark_complete,
    materialise,
    latest_completed_number,
    drop_scratch_tables,
)

BATCHES_PER_SNAPSHOT = 24


class BatchTable:
    """A table appended to in batches with increasing IDs. Rows within each file are sorted by ``sorted_by``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        sorted_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.sorted_by = sorted_by
        self.compression = compression

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return list_completed_numbers(self.spark, f"{self.folder}/batch-")

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed, checking only its own completion marker."""
        return completed_at(self.spark, f"{self.folder}/batch-{batch}") is not None

    def append(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch``, unless that batch is already committed."""
        if self.has(batch):
            return
        last_batch = latest_completed_number(self.spark, f"{self.folder}/batch-")
        if last_batch is not None and batch < last_batch:
            raise ValueError(
                f"Batch {batch} comes after batch {last_batch}; numbers must rise."
            )
        self.replace(batch, df)

    def replace(self, batch: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch``, overwriting any output from a previous attempt."""
        df = df.select(*self.schema.names)
        sorted_df = df.sortWithinPartitions(*self.sorted_by) if self.sorted_by else df
        sorted_df.write.parquet(
            f"{self.folder}/batch-{batch}",
            mode="overwrite",
            compression=self.compression,
        )
        mark_complete(self.spark, f"{self.folder}/batch-{batch}")

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        folders = [
            f"{self.folder}/batch-{batch}"
            for batch in (self.batches() if batches is None else batches)
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)


class KeyedTable:
    """A merge-on-read table whose current row per key is the latest version according to ``order_by``.

    To bound the merge cost, a new generation starts every BATCHES_PER_SNAPSHOT batches, in a ``from-N`` folder whose
    first batch is a snapshot of the table through batch N. Only the latest generation is ever listed or read. A writer
    deletes the superseded generations that it created; those from previous runs can be expired at any time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str],
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = keys
        self.order = order_by
        self._begun_here: set[str] = set()

    def has(self, batch: int) -> bool:
        """Return whether a batch is committed, either on its own or as part of a snapshot."""
        snapshot_batch = self._snapshot_number()
        return (
            snapshot_batch is not None and batch <= snapshot_batch
        ) or self._generation(snapshot_batch).has(batch)

    def upsert(self, batch: int, updates_df: DataFrame) -> None:
        """Upsert a batch of row versions. A version older than the stored one never becomes current."""
        self.append(
            batch,
            get_latest_records(
                updates_df.select(*self.schema.names), self.keys, self.order
            ),
        )

    def append(self, batch: int, df: DataFrame) -> None:
        """Like :meth:`upsert`, but for input already deduplicated by key, which avoids a shuffle."""
        if self.has(batch):
            return
        generation = self._live()
        committed_batches = generation.batches()
        if len(committed_batches) <= BATCHES_PER_SNAPSHOT:
            self._note_if_new(generation)
            generation.append(batch, df)
        else:
            # Delete the old generation last, because the input may be derived from it.
            self._successor(generation, committed_batches[-1]).append(batch, df)
            self._delete_if_own(generation)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the unmerged row versions in the latest generation, optionally limited to the given batches."""
        return self._live().read(batches)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_records(self.read(), self.keys, self.order)

    def changes(self, batch: int) -> DataFrame:
        """Return the latest batch's changelog: newly current rows with ``sign`` 1, and the rows they replaced with -1.

        ``is_new_key`` flags inserts. Only the Parquet pages near the batch's keys are read.
        """
        generation = self._live()
        batch_df = generation.read([batch])
        previous_df = filter_by_batch_keys(
            generation.read(
                [batch_id for batch_id in generation.batches() if batch_id < batch]
            ),
            batch_df,
            self.keys,
        )
        version = struct(
            *self.order,
            *[
                name
                for name in self.schema.names
                if name not in (*self.keys, *self.order)
            ],
        )
        old_version = col("was")
        new_version = col("now")
        return (
            previous_df.withColumn("earlier", lit(True))
            .unionByName(batch_df.withColumn("earlier", lit(False)))
            .groupBy(*self.keys)
            .agg(
                F.max(when(col("earlier"), version)).alias("was"),
                F.max(version).alias("now"),
            )
            .filter(~old_version.eqNullSafe(new_version))
            .select(
                *self.keys,
                stack(lit(2), lit(-1), old_version, lit(1), new_version).alias(
                    "sign", "version"
                ),
                old_version,
            )
            .filter(col("version").isNotNull())
            .select(
                *self.keys,
                "version.*",
                "sign",
                old_version.isNull().alias("is_new_key"),
            )
        )

    def _snapshot_number(self) -> int | None:
        return latest_completed_number(self.spark, f"{self.folder}/from-")

    def _generation(self, start: int | None) -> BatchTable:
        name = "first" if start is None else f"from-{start}"
        return BatchTable(self.spark, f"{self.folder}/{name}", self.schema, self.keys)

    def _live(self) -> BatchTable:
        return self._generation(self._snapshot_number())

    def _note_if_new(self, generation: BatchTable) -> None:
        fs, path = hadoop_location(self.spark, generation.folder)
        if not fs.exists(path):
            self._begun_here.add(generation.folder)

    def _successor(self, old_generation: BatchTable, last_batch: int) -> BatchTable:
        new_generation = self._generation(last_batch)
        self._note_if_new(new_generation)
        new_generation.replace(
            last_batch,
            get_latest_records(
                old_generation.read().repartitionByRange(*self.keys),
                self.keys,
                self.order,
            ),
        )
        mark_complete(self.spark, new_generation.folder)
        return new_generation

    def _delete_if_own(self, old_generation: BatchTable) -> None:
        if old_generation.folder in self._begun_here:
            fs, path = hadoop_location(self.spark, old_generation.folder)
            fs.delete(path, True)
            self._begun_here.remove(old_generation.folder)


class RunningTotals:
    """Integer running totals per key. Each batch reads and rewrites only the affected keys."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key_schema: StructType,
        measures: Sequence[str],
    ):
        self.keys = key_schema.names
        self.measures = measures
        schema = StructType(
            [*key_schema, *struct_of(**dict.fromkeys(measures, ID), batch=ID)]
        )
        self.table = KeyedTable(spark, folder, schema, self.keys, ["batch"])

    def add(self, batch: int, amounts: DataFrame) -> None:
        """Add signed ``amounts`` to the totals for their keys, unless ``batch`` is already committed."""
        if self.table.has(batch):
            return
        deltas_df = amounts.select(*self.keys, *self.measures)
        stored_df = self.table.read()
        if not is_broadcastable(stored_df):
            deltas_df = materialise(
                deltas_df.groupBy(*self.keys).agg(
                    *[F.sum(measure).alias(measure) for measure in self.measures]
                )
            )
            stored_df = filter_by_batch_keys(stored_df, deltas_df, self.keys)
        is_delta = col("batch").isNull()

        def compute_total(measure: str) -> Column:
            return (
                zeroifnull(max_by(measure, "batch"))
                + F.sum(when(is_delta, col(measure)))
            ).alias(measure)

        totals_df = (
            deltas_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(*map(compute_total, self.measures), bool_or(is_delta).alias("touched"))
        )
        self.table.append(
            batch, totals_df.filter("touched").withColumn("batch", lit(batch).cast(ID))
        )
        drop_scratch_tables(deltas_df)

    def current(self) -> DataFrame:
        """Return the totals as of the last committed batch."""
        return self.table.current().drop("batch")
