"""Base classes for streaming jobs, each with an output directory, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimhouse.schema import ID, struct_of
from claimhouse.session import unless_configured
from claimhouse.sinks.batches import KeyedTable

# Late data is never dropped, so state is never evicted. RocksDB keeps it off-heap and checkpoints only the changelog.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that writes ``stream`` to a table under ``folder``.

    When restarted on the same folder, it resumes from its checkpoint with exactly-once semantics.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job with a trigger interval such as '1 minute'. Without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with unless_configured(self.spark, STATE_OPTIONS):
            return (
                self.writer()
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/checkpoint")
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()


class AggregateStream(StreamJob):
    """A job for a streaming aggregation grouped by ``keys``. Each micro-batch writes only the updated rows."""

    def __init__(self, aggregate: DataFrame, keys: Sequence[str], folder: str):
        super().__init__(aggregate, folder)
        sink_schema = StructType([*aggregate.schema, *struct_of(batch=ID)])
        self.figures = KeyedTable(
            self.spark, f"{folder}/figures", sink_schema, keys, ["batch"]
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.figures.current().drop("batch")

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self.figures.has(batch_id):
            # Spark commits state only when the rows are consumed, so a replayed batch still needs an action.
            updates.write.format("noop").mode("append").save()
        else:
            self.figures.append(
                batch_id, updates.withColumn("batch", lit(batch_id).cast(ID))
            )
