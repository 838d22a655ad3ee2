"""A word-level suffix tree over a corpus, built as independent subtrees that each fit in one task.

Suffixes are partitioned by variable-length prefixes, as in Mansour et al., "ERA: Efficient Serial and Parallel Suffix
Tree Construction for Very Long Strings" (2011): a hot prefix (one with too many suffixes) is extended until its
partitions are small, and the prefixes are then assigned to evenly sized groups.

Only repeats of a minimum number of words matter, so the tree is truncated at that depth. A suffix is shuffled as its
path instead of its text: fingerprints of its first 1, 2, 4, ... words, plus a 64-bit fingerprint at the full depth.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from claimhouse.llm.arrays import (
    ngram_hashes,
    isin_sorted,
    mix64,
    build_structured_array,
    find_runs,
)
from claimhouse.llm.exchange import (
    Batches,
    bucket_count,
    shuffle_to_buckets,
    pack,
    target_task_bytes,
    unpack,
)
from claimhouse.llm.spans import SPAN_DTYPE, merge_spans, pack_spans
from claimhouse.llm.words import WordBatch, rebatch_by_bytes

# Minimum number of prefixes per group, so that hash partitioning fills the groups evenly.
PREFIXES_PER_GROUP = 4
# Caps the broadcast at 32 MiB per depth. A prefix dropped by the cap has under 1 / MAX_HOT_PREFIXES of all suffixes.
MAX_HOT_PREFIXES = 1 << 22


def find_repeats(
    passages: DataFrame, depth: int, group_size: int | None = None
) -> DataFrame:
    """Return the maximal spans covered by sequences of ``depth`` words that also occur earlier in the corpus.

    ``passages`` is a materialised table of ``doc_id``, ``version``, ``text`` and the ``start`` and ``end`` word
    offsets of that text in its document. The result has the same format as that of :func:`merge_spans`.
    """
    spark = passages.sparkSession
    n_suffixes = (
        passages.select(F.sum(col("end") - col("start") - depth + 1)).first()[0] or 0
    )
    depths = path_depths(depth)
    suffix_dtype = np.dtype(
        [("span", SPAN_DTYPE), ("path", "<u4", len(depths) + 1), ("repeats", "?")],
        align=True,
    )
    group_size = group_size or target_task_bytes(spark) // suffix_dtype.itemsize
    n_groups = bucket_count(spark, n_suffixes, group_size)
    hot_prefixes_bc = spark.sparkContext.broadcast(
        find_hot_prefixes(passages, depths, n_suffixes, group_size / PREFIXES_PER_GROUP)
    )

    def partition_suffixes(batches: Batches) -> Batches:
        for chunk in rebatch_by_bytes(batches):
            spans, prefixes = _extract_suffixes(chunk, depths)
            path = np.stack([*prefixes, prefixes[-1] >> 32], axis=1).astype(np.uint32)
            suffixes = build_structured_array(suffix_dtype, span=spans, path=path)
            # Repeats within the chunk are resolved map-side and bypass their subtree, which reduces skew on hot paths.
            suffixes["repeats"] = _has_earlier_duplicate(suffixes)
            partition_keys = np.where(
                suffixes["repeats"],
                mix64(np.arange(len(spans))),
                select_group_prefix(prefixes, hot_prefixes_bc.value),
            )
            yield pack(suffixes, partition_keys, n_groups)

    def find_subtree_repeats(batches: Batches) -> Batches:
        first_occurrences = np.empty(0, suffix_dtype)
        for incoming in unpack(batches, suffix_dtype, 2 * group_size):
            suffixes = np.concatenate([first_occurrences, incoming], dtype=suffix_dtype)
            is_repeat = suffixes["repeats"] | _has_earlier_duplicate(suffixes)
            first_occurrences = suffixes.compress(~is_repeat)
            yield pack_spans(suffixes["span"].compress(is_repeat), n_groups)

    return merge_spans(
        shuffle_to_buckets(
            shuffle_to_buckets(passages, partition_suffixes, n_groups),
            find_subtree_repeats,
            n_groups,
        )
    )


def path_depths(depth: int) -> list[int]:
    """Return the word depths at which a path can branch: powers of two up to half of ``depth``, then ``depth``."""
    return [*(1 << power for power in range(depth.bit_length() - 1)), depth]


def find_hot_prefixes(
    passages: DataFrame, depths: Sequence[int], total: int, limit: float
) -> list[np.ndarray]:
    """Return, for each successive depth, the sorted hashes of the prefixes that must be extended.

    Every prefix with more than ``limit`` suffixes is included. Each chunk omits counts below its proportional share
    of ``limit / 2``, so an aggregated count is underestimated by at most ``limit / 2``.
    """
    hot_prefixes: list[np.ndarray] = []
    while total > limit and len(hot_prefixes) < len(depths) - 1:
        counts = _count_prefix_extensions(
            passages, depths, hot_prefixes, limit / 2 / total
        )
        hot_counts = counts.filter(col("suffixes") > limit / 2).orderBy(
            desc("suffixes"), "prefix"
        )
        hot_hashes = (
            hot_counts.limit(MAX_HOT_PREFIXES)
            .toArrow()["prefix"]
            .to_numpy()
            .view(np.uint64)
        )
        if not len(hot_hashes):
            break
        hot_prefixes.append(np.sort(hot_hashes))
    return hot_prefixes


def select_group_prefix(
    prefixes: Sequence[np.ndarray], hot_prefixes: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the hash of each suffix's shortest prefix that is not hot, given its prefix hashes by depth."""
    selected = prefixes[0].copy()
    for level, suffix_idx in enumerate(
        _iter_suffixes_to_extend(prefixes, hot_prefixes)
    ):
        selected[suffix_idx] = prefixes[level][suffix_idx]
    return selected


def find_full_depth_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree of ``paths`` top-down and return its internal nodes at the full depth.

    Each step splits the suffixes of every node by their next symbol; singletons are leaves and are pruned. Returns
    the indices of the remaining suffixes, grouped by node, and the node id of each.
    """
    suffix_idx = np.arange(len(paths))
    node_ids = np.zeros(len(paths), np.uint64)
    for symbols in paths.T:
        edges = node_ids << 32 | symbols[suffix_idx]
        order = np.argsort(edges)
        _, node_sizes = find_runs(edges[order])
        suffix_idx = suffix_idx[order[np.repeat(node_sizes > 1, node_sizes)]]
        internal_sizes = node_sizes[node_sizes > 1]
        node_ids = np.repeat(
            np.arange(len(internal_sizes), dtype=np.uint64), internal_sizes
        )
    return suffix_idx, node_ids


def _has_earlier_duplicate(suffixes: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes that share a full-depth node with an earlier one, by ``(doc_id, start)``."""
    suffix_idx, node_ids = find_full_depth_nodes(suffixes["path"])
    node_starts, node_sizes = find_runs(node_ids)
    doc_id, start = (
        suffixes["span"][field][suffix_idx] for field in ("doc_id", "start")
    )
    in_first_doc = doc_id == np.repeat(
        np.minimum.reduceat(doc_id, node_starts), node_sizes
    )
    first_start = np.minimum.reduceat(
        np.where(in_first_doc, start, np.iinfo(np.int32).max), node_starts
    )
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[suffix_idx] = ~in_first_doc | (
        start > np.repeat(first_start, node_sizes)
    )
    return is_duplicate


def _extract_suffixes(
    chunk: pa.RecordBatch, depths: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the span and prefix hashes of every suffix in a chunk of passages that reaches the full depth."""
    words = WordBatch(chunk["text"])
    hashes = words.hashes()
    row_idx, window_starts = words.windows(depths[-1])
    doc_id, version, offset = (
        chunk[name].to_numpy()[row_idx] for name in ("doc_id", "version", "start")
    )
    start = offset + window_starts - words.firsts[row_idx]
    spans = build_structured_array(
        SPAN_DTYPE, doc_id=doc_id, version=version, start=start, end=start + depths[-1]
    )
    return spans, [ngram_hashes(hashes, depth)[window_starts] for depth in depths]


def _iter_suffixes_to_extend(
    prefixes: Sequence[np.ndarray], hot_prefixes: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield, for each successive depth, the indices of the suffixes whose shorter prefixes are all hot."""
    remaining = np.arange(len(prefixes[0]))
    yield remaining
    for hashes, hot_hashes in zip(prefixes, hot_prefixes):
        remaining = remaining[isin_sorted(hashes[remaining], hot_hashes)]
        yield remaining


def _count_prefix_extensions(
    passages: DataFrame, depths: Sequence[int], hot_prefixes: list, min_fraction: float
) -> DataFrame:
    """Count the ``suffixes`` for each ``prefix`` that extends the longest hot prefixes by one level."""
    hot_prefixes_bc = passages.sparkSession.sparkContext.broadcast(list(hot_prefixes))

    def count_prefixes(batches: Batches) -> Batches:
        for chunk in rebatch_by_bytes(batches):
            spans, prefixes = _extract_suffixes(chunk, depths)
            *_, suffix_idx = _iter_suffixes_to_extend(prefixes, hot_prefixes_bc.value)
            hashes, counts = np.unique(
                prefixes[len(hot_prefixes_bc.value)][suffix_idx], return_counts=True
            )
            is_frequent = counts >= min_fraction * len(spans)
            yield pa.record_batch(
                {
                    "prefix": hashes[is_frequent].view(np.int64),
                    "suffixes": counts[is_frequent],
                }
            )

    partial_counts = passages.mapInArrow(count_prefixes, "prefix long, suffixes long")
    return partial_counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
