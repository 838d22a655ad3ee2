"""Shuffle word spans by document and merge those that overlap or are adjacent.

A span is the half-open interval [``start``, ``end``) of word positions. Its document is keyed by ``doc_id`` and
``version``, a hash that distinguishes different texts stored under the same id.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimhouse.llm.arrays import lengths_to_offsets, mix64, find_runs, ragged_indices
from claimhouse.llm.exchange import Batches, pack, unpack

SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("end", "<i4")]
)


def pack_spans(spans: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack spans into shuffle blocks, hash-partitioned by ``doc_id`` so that a document's spans share a bucket."""
    return pack(spans, mix64(spans["doc_id"]), n_buckets)


def merge_spans(blocks: DataFrame) -> DataFrame:
    """Merge shuffled blocks into one row per document: ``doc_id``, ``version`` and its sorted, merged ``spans``."""
    return blocks.mapInArrow(
        _merge_span_batches,
        "doc_id long, version int, spans array<struct<start: int, end: int>>",
    )


def _merge_span_batches(batches: Batches) -> Batches:
    for unsorted_spans in unpack(batches, SPAN_DTYPE):
        spans = unsorted_spans.take(
            np.lexsort(
                [unsorted_spans[field] for field in ("start", "version", "doc_id")]
            )
        )
        run_starts, run_lengths = find_runs(spans["doc_id"], spans["version"])
        doc_idx, _ = ragged_indices(run_lengths)
        # Pack the document index into the high 32 bits so that the running maximum resets for each document.
        running_max_end = np.maximum.accumulate(doc_idx << 32 | spans["end"])
        group_starts = np.flatnonzero(
            (doc_idx << 32 | spans["start"])
            > np.concatenate([[-1], running_max_end[:-1]])
        )
        ends = np.maximum.reduceat(spans["end"], group_starts)
        merged = pa.StructArray.from_arrays(
            [spans["start"][group_starts], ends], ["start", "end"]
        )
        spans_by_doc = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(doc_idx[group_starts])), merged
        )
        yield pa.record_batch(
            {
                "doc_id": spans["doc_id"][run_starts],
                "version": spans["version"][run_starts],
                "spans": spans_by_doc,
            }
        )
