"""Substring deduplication: remove passages that occur earlier in the corpus, so that a model sees each only once.

Repeats correspond to the deep internal nodes of a suffix tree (:mod:`claimhouse.llm.suffix_trees`). Most suffixes
would only become leaves near the root, so a cheap prefilter first discards those that are provably unique. The
prefilter only selects candidates: the tree determines what is repeated and which occurrence comes first.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    lit,
    when,
    zeroifnull,
)

from claimhouse.llm.arrays import ngram_hashes, mix64, build_structured_array, find_runs
from claimhouse.llm.bitmap import join_with_prefilter
from claimhouse.llm.exchange import (
    Batches,
    bucket_count,
    shuffle_to_buckets,
    sort_docs_within_partitions,
    pack,
    materialize_and_clean_shuffles,
    target_task_bytes,
    total_text_bytes,
    unpack,
)
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.spans import SPAN_DTYPE, merge_spans, pack_spans
from claimhouse.llm.suffix_trees import find_repeats
from claimhouse.llm.words import WordBatch, rebatch_by_bytes
from claimhouse.storage import drop_scratch_tables

ANCHOR_RUN_DTYPE = np.dtype(
    [("anchor", "<u8"), ("span", SPAN_DTYPE), ("shared", "?")], align=True
)
PREFILTER_CHUNK_BYTES = 3 << 20
ANCHOR_RUN_BYTES_PER_TEXT_BYTE = 1


def find_repeated_spans(
    docs: DataFrame, min_words: int = 20, group_size: int | None = None
) -> DataFrame:
    """Return ``doc_id``, ``version`` (a hash of the text) and the repeated ``spans`` of each document with repeats.

    A word is repeated if it is part of a sequence of ``min_words`` words that also occurs in a document with a smaller
    id, or earlier in the same document. Words are matched exactly, ignoring the whitespace between them. Spans are
    maximal and use zero-based word offsets. ``group_size`` is the number of suffixes whose subtrees one task builds.
    It does not affect the result; by default a group uses as much memory as one input file partition.
    """
    candidates = materialize_and_clean_shuffles(_find_candidate_spans(docs, min_words))
    candidate_docs = _join_spans(docs, candidates, "inner").select(
        *candidates.columns, "row.text"
    )
    schema = "doc_id long, version int, start int, end int, text binary"
    passages = materialize_and_clean_shuffles(
        candidate_docs.mapInArrow(_extract_passages, schema)
    )
    spans = materialize_and_clean_shuffles(
        find_repeats(passages, min_words, group_size)
    )
    drop_scratch_tables(candidates, passages)
    return spans


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_size: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from ``text`` and add their word count as ``n_removed``.

    Every row is returned. Null texts, empty texts and texts without repeats are preserved byte for byte; a fully
    repeated text becomes empty. Rows with a null id are neither compared nor changed. Rows that share an id are
    ordered by word offset only, so identical rows are not deduplicated against each other. Other columns pass
    through, except that an existing ``n_removed`` is replaced. Empty input gives an empty result.
    """
    repeated_spans = find_repeated_spans(docs, min_words, group_size)
    rows = _join_spans(docs, repeated_spans, "left")
    text = col("row.text")
    has_repeats = col("spans").isNotNull()
    deduped_text = arrow_udf(_remove_spans, "string")(when(has_repeats, text), "spans")
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return unwrap_rows(
        rows, text=coalesce(deduped_text, text), n_removed=zeroifnull(n_removed)
    )


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    rows = wrap_rows(docs, doc_id=col("doc_id").cast("long"), version=F.hash("text"))
    return join_with_prefilter(rows, spans, ["doc_id", "version"], how)


def _find_candidate_spans(docs: DataFrame, window_size: int) -> DataFrame:
    """Return, per document, the ``spans`` covering every word window that may have a duplicate.

    A window's anchor is its n-gram with the minimum hash (a minimizer). Equal windows have equal anchors, and adjacent
    windows usually share one, so a single record represents a whole run of windows. If an anchor is unique, so is
    every window in its run.
    """
    spark = docs.sparkSession
    n_buckets = bucket_count(
        spark,
        total_text_bytes(docs) * ANCHOR_RUN_BYTES_PER_TEXT_BYTE,
        target_task_bytes(spark),
    )

    def partition_anchor_runs(batches: Batches) -> Batches:
        for chunk in rebatch_by_bytes(batches, PREFILTER_CHUNK_BYTES):
            runs = _find_anchor_runs(chunk, window_size)
            # Only one run per anchor must be co-located with those from other chunks; the rest can go to any bucket.
            representative_idx = _mark_shared_anchors(runs)
            partition_keys = mix64(np.arange(len(runs)))
            partition_keys[representative_idx] = mix64(
                runs["anchor"][representative_idx]
            )
            yield pack(runs, partition_keys, n_buckets)

    def filter_shared_runs(batches: Batches) -> Batches:
        for runs in unpack(batches, ANCHOR_RUN_DTYPE):
            _mark_shared_anchors(runs)
            yield pack_spans(runs["span"].compress(runs["shared"]), n_buckets)

    texts = sort_docs_within_partitions(docs).withColumn("version", F.hash("text"))
    return merge_spans(
        shuffle_to_buckets(
            shuffle_to_buckets(texts, partition_anchor_runs, n_buckets),
            filter_shared_runs,
            n_buckets,
        )
    )


def _find_anchor_runs(chunk: pa.RecordBatch, window_size: int) -> np.ndarray:
    """Return one record for each run of consecutive windows with the same anchor position."""
    words = WordBatch(chunk["text"])
    # Shorter anchors need fewer records, but the larger the corpus, the more of them recur by chance.
    anchor_words = max(window_size * 3 // 5, 1)
    hashes = ngram_hashes(words.hashes(), anchor_words)
    # Pack the position into the low 32 bits so that ties on the hash resolve to the leftmost n-gram.
    minimizers = _sliding_minimum(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64),
        window_size - anchor_words + 1,
    )
    row_idx, window_starts = words.windows(window_size)
    anchor_positions = minimizers[window_starts].astype(np.uint32)
    run_starts, run_lengths = find_runs(anchor_positions)
    row_idx = row_idx[run_starts]
    start = window_starts[run_starts] - words.firsts[row_idx]
    doc_id, version = (
        chunk[name].to_numpy()[row_idx] for name in ("doc_id", "version")
    )
    spans = build_structured_array(
        SPAN_DTYPE,
        doc_id=doc_id,
        version=version,
        start=start,
        end=start + run_lengths + window_size - 1,
    )
    return build_structured_array(
        ANCHOR_RUN_DTYPE, span=spans, anchor=hashes[anchor_positions[run_starts]]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _mark_shared_anchors(runs: np.ndarray) -> np.ndarray:
    """Flag, in place, the runs whose anchor occurs more than once, and return the index of one run per anchor."""
    order = np.argsort(runs["anchor"])
    group_starts, group_sizes = find_runs(runs["anchor"][order])
    runs["shared"][order[np.repeat(group_sizes > 1, group_sizes)]] = True
    return order[group_starts]


def _extract_passages(batches: Batches) -> Batches:
    """Explode each document into one row per span, containing only the text of that span."""
    for chunk in rebatch_by_bytes(batches):
        words = WordBatch(chunk["text"])
        row_idx = chunk["spans"].value_parent_indices()
        starts, ends = chunk["spans"].flatten().flatten()
        texts = pa.array(
            map(
                words.passage, row_idx.to_pylist(), starts.to_pylist(), ends.to_pylist()
            ),
            pa.binary(),
        )
        keys = chunk.select(["doc_id", "version"]).take(row_idx)
        yield pa.record_batch(
            [*keys.columns, starts, ends, texts],
            [*keys.column_names, "start", "end", "text"],
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in rebatch_by_bytes([pa.record_batch({"text": texts, "spans": spans})]):
        words = WordBatch(chunk["text"])
        for row_idx, row_spans in enumerate(chunk["spans"].to_pylist()):
            results.append(
                row_spans
                and words.without(
                    row_idx, [(span["start"], span["end"]) for span in row_spans]
                )
            )
    return pa.array(results, pa.binary()).view(pa.string())
