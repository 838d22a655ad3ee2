"""Count exactly how many documents each document is similar to, without materializing the pairs.

Documents with the same ``fingerprint`` have the same size and differ only in shingles that occur in no other document.
They match the same documents, so they are deduplicated to one shingle set weighted by their count. Links never cross
components, so these sets are partitioned into bounded-size blocks per component. Blocks that share a signature are
verified, and each task emits only the aggregated counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    pmod,
    struct,
    xxhash64,
)

from claimhouse.llm.exchange import Batches, materialize_and_clean_shuffles
from claimhouse.llm.overlaps import are_similar
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import drop_scratch_tables


def with_link_counts(
    docs: DataFrame, candidates: DataFrame, block_count: Column, threshold_pct: int
) -> DataFrame:
    """Add ``n_links`` to materialized rows that have a ``fingerprint`` and their final ``component``.

    ``candidates`` holds the shingle sets, with signatures, that may have a link. ``block_count`` is the aggregate
    expression for the number of blocks that a group of sets needs.
    """
    shingle_sets = _distinct_sets_in_blocks(docs, candidates, block_count)
    members = collect_list(struct("fingerprint", "copies", "size", "shared"))
    blocks = materialize_and_clean_shuffles(
        shingle_sets.groupBy("block").agg(members.alias("members"))
    )
    block_pairs = materialize_and_clean_shuffles(
        _candidate_block_pairs(shingle_sets).union(blocks.select("block", "block"))
    )
    pairs_with_left = join_lookup(block_pairs, blocks.toDF("left", "ours"), ["left"])
    loaded_pairs = pairs_with_left.join(blocks.toDF("right", "theirs"), "right")

    def count_links(batches: Batches) -> Batches:
        for batch in batches:
            counts_per_pair = [
                _count_block_links(left.values, right.values, threshold_pct)
                for left, right in zip(*batch.columns)
            ]
            if counts_per_pair:
                yield pa.record_batch(
                    list(np.concatenate(counts_per_pair, axis=1)),
                    ["fingerprint", "n_links"],
                )

    partial_counts = loaded_pairs.select("ours", "theirs").mapInArrow(
        count_links, "fingerprint long, n_links long"
    )
    totals = materialize_and_clean_shuffles(
        partial_counts.groupBy("fingerprint").agg(F.sum("n_links").alias("n_links"))
    )
    docs_with_counts = materialize_and_clean_shuffles(
        join_lookup(docs, totals, ["fingerprint"], "left").fillna(0, "n_links")
    )
    drop_scratch_tables(shingle_sets, blocks, block_pairs, totals)
    return docs_with_counts


def _distinct_sets_in_blocks(
    docs: DataFrame, candidates: DataFrame, block_count: Column
) -> DataFrame:
    """Deduplicate sets by fingerprint, adding ``copies``, a ``block`` and the number of ``blocks`` in the component."""
    # Documents with the same fingerprint are in different components only if none of them has a link.
    fingerprint_counts = docs.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("component").alias("component")
    )
    distinct_sets = candidates.select(
        "fingerprint", "size", "shared", "prefix"
    ).dropDuplicates(["fingerprint"])
    weighted_sets = materialize_and_clean_shuffles(
        distinct_sets.join(fingerprint_counts, "fingerprint")
    )
    component_sizes = weighted_sets.groupBy("component").agg(
        block_count.alias("blocks"), count("*").alias("sets")
    )
    block = struct(
        "component", pmod(xxhash64("fingerprint"), col("blocks")).alias("number")
    )
    shingle_sets = materialize_and_clean_shuffles(
        join_lookup(
            weighted_sets, component_sizes, ["component"], rows_per_key="sets"
        ).withColumn("block", block)
    )
    drop_scratch_tables(weighted_sets)
    return shingle_sets


def _candidate_block_pairs(shingle_sets: DataFrame) -> DataFrame:
    """Return distinct ``left``/``right`` block pairs per component that share a signature and pass the size filter."""
    postings = shingle_sets.filter(col("blocks") > 1).select(
        "component", "block", "size", inline("prefix")
    )
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    block_bounds = postings.groupBy("component", "signature", "block").agg(*bound_aggs)
    joined = block_bounds.alias("a").join(
        block_bounds.alias("b"), ["component", "signature"]
    )
    candidate_pairs = joined.filter(
        "a.block < b.block AND a.size <= b.reach AND b.size <= a.reach"
    )
    return candidate_pairs.select("a.block", "b.block").toDF("left", "right").distinct()


def _count_block_links(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> np.ndarray:
    """Return two rows: the fingerprints of both blocks, and each one's count of similar documents in the other."""
    is_similar = are_similar(left, right, threshold_pct)
    (left_fingerprints, right_fingerprints), (left_copies, right_copies) = (
        [block.field(name).to_numpy() for block in (left, right)]
        for name in ("fingerprint", "copies")
    )
    if left_fingerprints[0] == right_fingerprints[0]:
        # The block is paired with itself, so exclude self-matches.
        return np.stack(
            [left_fingerprints, is_similar @ left_copies - is_similar.diagonal()]
        )
    return np.block(
        [
            [left_fingerprints, right_fingerprints],
            [is_similar @ right_copies, left_copies @ is_similar],
        ]
    )
