"""Build each document's set of word shingles, with the exact document frequency of every shingle.

Frequencies are computed in two shuffles, one for requests and one for responses. Each chunk of documents sends one
pre-aggregated request per distinct shingle, so very common shingles do not cause skew. Responses are routed to the
requesting chunk's bucket. Shingles that occur only once get no response, as they cannot be in any intersection.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from claimhouse.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    split_by_weight,
    build_structured_array,
    find_runs,
)
from claimhouse.llm.exchange import (
    Batches,
    bucket_count,
    shuffle_to_buckets,
    sort_docs_within_partitions,
    pack,
    target_task_bytes,
    total_text_bytes,
    unpack,
)
from claimhouse.llm.signatures import PrefixScheme
from claimhouse.llm.words import WordBatch, rebatch_by_bytes

# ``row`` bit-packs the input partition id, the chunk index in that partition and the document index in that chunk.
ENTRY_DTYPE = np.dtype(
    [("value", "<u8"), ("row", "<u8"), ("count", "<u4"), ("kind", "<u4")]
)
ROW_BITS = CHUNK_BITS = 20
# Entry kinds: a chunk's frequency request for a shingle, another occurrence of that shingle, a document's id and size.
ASKS, WAITS, DOCUMENT = range(3)

SIGNATURE_SET_SCHEMA = (
    "doc_id long, size long, fingerprint long, twin long, shared array<long>, "
    "prefix array<struct<signature: long, reach: long>>"
)

CHUNK_BYTES = 2 << 20
ENTRY_BYTES_PER_TEXT_BYTE = 3
SIGNATURE_BATCH_SHINGLES = 100_000


def build_signature_sets(
    docs: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> DataFrame:
    """Return ``doc_id``, shingle set ``size``, ``shared`` shingles and ``prefix`` for each row with a non-null id.

    ``prefix`` lists signatures, each with its ``reach``. Both arrays are empty if a document has too many unique
    shingles to be similar to any other. They are also empty if ``twin`` is set: it points to a representative in the
    same chunk with an identical set, so signatures for a large group of duplicates are computed only once per chunk.
    Documents with the same size and shared shingles have the same ``fingerprint``, regardless of chunk.
    """
    spark = docs.sparkSession
    n_buckets = bucket_count(
        spark,
        total_text_bytes(docs) * ENTRY_BYTES_PER_TEXT_BYTE,
        target_task_bytes(spark),
    )

    def emit_requests(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        for chunk_idx, chunk in enumerate(rebatch_by_bytes(batches, CHUNK_BYTES)):
            entries = _build_entries(
                chunk,
                shingle_words,
                (partition_id << CHUNK_BITS | chunk_idx) << ROW_BITS,
            )
            yield pack(
                entries,
                np.where(
                    entries["kind"] == ASKS, entries["value"], mix64(entries["row"])
                ),
                n_buckets,
            )

    def sum_frequencies(batches: Batches) -> Batches:
        for entries in unpack(batches, ENTRY_DTYPE):
            _pool_counts(entries, entries["kind"] == ASKS, np.add)
            responses = entries.compress(
                (entries["kind"] != ASKS) | (entries["count"] > 1)
            )
            yield pack(responses, mix64(responses["row"] >> ROW_BITS), n_buckets)

    def emit_signatures(batches: Batches) -> Batches:
        for entries in unpack(batches, ENTRY_DTYPE):
            chunk_ids = entries["row"] >> ROW_BITS
            for chunk_id in np.unique(chunk_ids):
                yield from _build_signature_batches(
                    entries.compress(chunk_ids == chunk_id), scheme
                )

    return shuffle_to_buckets(
        shuffle_to_buckets(sort_docs_within_partitions(docs), emit_requests, n_buckets),
        sum_frequencies,
        n_buckets,
    ).mapInArrow(emit_signatures, SIGNATURE_SET_SCHEMA)


def _build_entries(
    chunk: pa.RecordBatch, shingle_words: int, first_row: int
) -> np.ndarray:
    """Build one entry per document in the chunk and one per distinct (document, shingle) pair."""
    doc_idx, hashes = _hash_shingles(
        WordBatch(pc.ascii_lower(chunk["text"])), shingle_words
    )
    unique_hashes, shingle_idx = np.unique(hashes, return_inverse=True)
    postings = np.sort(shingle_idx << ROW_BITS | doc_idx)
    shingle_idx, doc_idx = np.divmod(postings[find_runs(postings)[0]], 1 << ROW_BITS)
    shingles = build_structured_array(
        ENTRY_DTYPE,
        value=unique_hashes[shingle_idx],
        row=first_row + doc_idx,
        kind=WAITS,
    )
    run_starts, doc_counts = find_runs(shingle_idx)
    shingles["kind"][run_starts], shingles["count"][run_starts] = ASKS, doc_counts
    ids = chunk["doc_id"].to_numpy().view(np.uint64)
    sizes = np.bincount(doc_idx, minlength=len(chunk))
    documents = build_structured_array(
        ENTRY_DTYPE,
        value=ids,
        row=first_row + np.arange(len(chunk)),
        count=sizes,
        kind=DOCUMENT,
    )
    return np.concatenate([documents, shingles])


def _hash_shingles(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index and hash. Non-empty text shorter than a shingle counts as one shingle."""
    hashes = words.hashes()
    doc_idx, window_starts = words.windows(shingle_words)
    doc_indices = [doc_idx]
    shingles = [ngram_hashes(hashes, shingle_words)[window_starts]]
    for n in range(1, shingle_words):
        short_docs = np.flatnonzero(words.counts == n)
        doc_indices.append(short_docs)
        shingles.append(
            ngram_hashes(
                hashes[words.firsts[short_docs, None] + np.arange(n)].ravel(), n
            )[::n]
        )
    return np.concatenate(doc_indices), np.concatenate(shingles)


def _pool_counts(entries: np.ndarray, mask: np.ndarray, reducer: np.ufunc) -> None:
    """Group the entries selected by ``mask`` by ``value`` and set each ``count`` to its group's aggregate, in place."""
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(entries["value"][indices])]
    run_starts, run_lengths = find_runs(entries["value"][indices])
    aggregated = reducer.reduceat(entries["count"][indices], run_starts, dtype=np.int64)
    entries["count"][indices] = np.repeat(
        np.minimum(aggregated, np.iinfo(np.uint32).max), run_lengths
    )


def _first_equal_set(fingerprints: np.ndarray, is_complete: np.ndarray) -> np.ndarray:
    """Map each document to the index of the first one with an identical set. Incomplete sets map to themselves."""
    canonical_idx = np.arange(len(is_complete))
    _, first_idx, inverse = np.unique(
        fingerprints[is_complete], return_index=True, return_inverse=True
    )
    canonical_idx[is_complete] = canonical_idx[is_complete][first_idx][inverse]
    return canonical_idx


def _build_signature_batches(entries: np.ndarray, scheme: PrefixScheme) -> Batches:
    """Yield the output batches for one chunk's entries, after their frequencies have been aggregated."""
    is_document = entries["kind"] == DOCUMENT
    _pool_counts(entries, ~is_document, np.maximum)
    documents = entries.compress(is_document)
    shingles = entries.compress(~is_document)
    documents = documents.take(np.argsort(documents["row"]))
    ids = documents["value"].astype(np.int64)
    sizes = documents["count"].astype(np.int64)

    doc_idx = (shingles["row"] - documents["row"][0]).astype(np.int64)
    n_shared = np.bincount(doc_idx, minlength=len(documents))
    fingerprints = mix64(sizes)
    np.add.at(fingerprints, doc_idx, shingles["value"])
    canonical_idx = _first_equal_set(fingerprints, (n_shared == sizes) & (sizes > 0))
    is_canonical = canonical_idx == np.arange(len(canonical_idx))
    n_shared[~is_canonical | (n_shared < scheme.least_overlap(sizes))] = 0
    shingles = shingles.compress(n_shared[doc_idx] > 0)
    shingles = shingles.take(np.argsort(shingles["value"]))
    shingles = shingles.take(
        np.argsort(
            (shingles["row"] % (1 << ROW_BITS)) << 32 | shingles["count"], kind="stable"
        )
    )

    offsets = lengths_to_offsets(n_shared)
    for doc_slice in split_by_weight(n_shared, SIGNATURE_BATCH_SHINGLES):
        batch_shingles = shingles[offsets[doc_slice.start] : offsets[doc_slice.stop]]
        tokens = batch_shingles["value"].copy()
        signatures = scheme.signatures(
            tokens, batch_shingles["count"], n_shared[doc_slice], sizes[doc_slice]
        )
        prefix = pa.StructArray.from_arrays(
            [signatures.signature.view(np.int64), signatures.reach],
            ["signature", "reach"],
        )
        prefix_lengths = np.bincount(
            signatures.owner, minlength=doc_slice.stop - doc_slice.start
        )
        yield pa.record_batch(
            {
                "doc_id": ids[doc_slice],
                "size": sizes[doc_slice],
                "fingerprint": fingerprints[doc_slice].view(np.int64),
                "twin": pa.array(
                    ids[canonical_idx[doc_slice]], mask=is_canonical[doc_slice]
                ),
                "shared": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_shared[doc_slice]), tokens.view(np.int64)
                ),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(prefix_lengths), prefix
                ),
            }
        )
