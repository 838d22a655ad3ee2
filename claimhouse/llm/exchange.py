"""Shuffle small NumPy records as compressed blocks.

Some operators emit one record per word in the corpus. As individual Spark rows, their serialization overhead would
exceed the payload, so each task packs its records into one row per destination bucket and Spark shuffles those rows.
With very many buckets, each row would hold only one or two records. In that case the shuffle runs in multiple stages,
each with a bounded fan-out.

When an operator merges records within a task, their routing depends on the rest of that task's input. The input order
must therefore be deterministic (read from files or sorted with :func:`sort_docs_within_partitions`), so that a retried
task emits the same blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from claimhouse.llm.arrays import find_runs
from claimhouse.session import unless_configured
from claimhouse.storage import materialise

Batches = Iterator[pa.RecordBatch]

# In intermediate stages, ``onward`` holds the destination bucket of each record in the block.
BLOCK_SCHEMA = "bucket int, block binary, onward binary"
MAX_FAN_OUT = 4096

# By default a text batch can reach 64 MB, and several off-heap copies exist while it is transferred to Python.
STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


def sort_docs_within_partitions(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, drop rows with a null id, and sort within each partition."""
    valid_docs = docs.select(
        col("doc_id").cast("long"), col("text").cast("string")
    ).dropna(subset="doc_id")
    return valid_docs.sortWithinPartitions("doc_id", "text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.select(F.sum(octet_length("text"))).first()[0] or 0


def target_task_bytes(spark: SparkSession) -> int:
    """Return the target bytes of records per task, taken from ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def bucket_count(spark: SparkSession, total: float, per_bucket: int) -> int:
    """Return the bucket count for a target size of ``per_bucket``, or the shuffle partition count if that is larger."""
    return max(
        math.ceil(total / per_bucket),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def shuffle_to_buckets(
    df: DataFrame, map_func: Callable[[Batches], Batches], num_buckets: int
) -> DataFrame:
    """Apply ``map_func``, which yields the output of :func:`pack`, and shuffle each bucket to its own partition."""
    for stage_func in (
        map_func,
        *[
            partial(_relay_blocks, num_buckets, width)
            for width in _hop_widths(num_buckets)[1:]
        ],
    ):
        df = df.mapInArrow(stage_func, BLOCK_SCHEMA).repartitionById(
            num_buckets, "bucket"
        )
    return df.select("block")


def pack(records: np.ndarray, hashes: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Serialize records into compressed blocks. Records with equal 64-bit ``hashes`` go to the same bucket."""
    record_bytes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    )
    bucket = ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.uint32)
    return _build_blocks(record_bytes, bucket, num_buckets, _hop_widths(num_buckets)[0])


def unpack(
    batches: Iterable[pa.RecordBatch], layout: np.dtype, limit: float = math.inf
) -> Iterator[np.ndarray]:
    """Deserialize a bucket in chunks of roughly ``limit`` records. An empty bucket yields nothing."""
    decompressor = zstandard.ZstdDecompressor()
    buffer = bytearray()
    for batch in batches:
        for block in batch["block"]:
            block_bytes = np.frombuffer(
                decompressor.decompress(block.as_py()), np.uint8
            )
            buffer += block_bytes.reshape(layout.itemsize, -1).T.tobytes()
            if len(buffer) >= limit * layout.itemsize:
                yield np.frombuffer(buffer, layout)
                buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, layout)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and delete its shuffle files from the executors."""
    with unless_configured(df.sparkSession, STEP_OPTIONS):
        return materialise(df)


def _hop_widths(num_buckets: int) -> list[int]:
    """Return the width of the bucket range that each shuffle stage routes to. The final width is 1."""
    widths = [1]
    while num_buckets > widths[0] * MAX_FAN_OUT:
        widths.insert(
            0,
            widths[0]
            * min(math.ceil(num_buckets / widths[0] / MAX_FAN_OUT), MAX_FAN_OUT),
        )
    return widths


def _build_blocks(
    record_bytes: np.ndarray, bucket: np.ndarray, num_buckets: int, width: int
) -> pa.RecordBatch:
    """Build one row per non-empty range of ``width`` buckets. The partition id selects the relay bucket in a range."""
    range_ids = (bucket // width).astype(np.uint16)
    order = np.argsort(range_ids, kind="stable")
    starts, lengths = find_runs(range_ids[order])
    record_bytes, bucket = record_bytes.take(order, axis=0), bucket[order]
    parts = [slice(start, start + length) for start, length in zip(starts, lengths)]
    compressor = zstandard.ZstdCompressor(level=1)
    # Transpose into byte planes so that the unused high bytes of small numbers compress well.
    blocks = pa.array(
        [compressor.compress(record_bytes[part].T.tobytes()) for part in parts],
        pa.binary(),
    )
    destinations = pa.array(
        [bucket[part].tobytes() if width > 1 else None for part in parts], pa.binary()
    )
    range_starts = (bucket[starts] // width * width).astype(np.int32)
    relay_offsets = TaskContext.get().partitionId() % np.minimum(
        width, num_buckets - range_starts
    )
    return pa.record_batch(
        {
            "bucket": range_starts + relay_offsets,
            "block": blocks,
            "onward": destinations,
        }
    )


def _relay_blocks(num_buckets: int, width: int, batches: Batches) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        destinations = [
            np.frombuffer(ids, np.uint32) for ids in batch["onward"].to_pylist()
        ]
        byte_planes = (
            np.frombuffer(decompressor.decompress(block), np.uint8)
            for block in batch["block"].to_pylist()
        )
        record_bytes = np.concatenate(
            [
                block.reshape(-1, len(ids)).T
                for block, ids in zip(byte_planes, destinations)
            ]
        )
        yield _build_blocks(
            record_bytes, np.concatenate(destinations), num_buckets, width
        )
