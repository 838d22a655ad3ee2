"""Cluster near-duplicate documents into exact connected components by the Jaccard similarity of their word shingles.

Only documents that share a signature (:mod:`claimhouse.llm.signatures`) can be similar. Thousands of duplicates may
share a signature, and pairwise verification is redundant once they are connected, so the join runs in two steps:

1. Verify each document against one leader, the most representative document that shares one of its signatures. This
   connects duplicate clusters at a cost linear in their size.
2. Where a signature still spans multiple components, verify its documents against each other in blocks of bounded
   size. No link that could change a component is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from claimhouse.llm.bitmap import join_with_prefilter, bitmap_prefilter
from claimhouse.llm.exchange import Batches, materialize_and_clean_shuffles
from claimhouse.llm.link_counts import with_link_counts
from claimhouse.llm.overlaps import are_similar
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.shingles import build_signature_sets
from claimhouse.llm.signatures import PrefixScheme
from claimhouse.operators.components import connected_components
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import drop_scratch_tables

# The result does not depend on the choice of leader, so a few signatures per document are enough to select one.
SIGNATURES_FOR_LEADER = 24
SHINGLES_PER_BLOCK = 1 << 17
DOCUMENTS_PER_BLOCK = 256


class SimilarityResult(NamedTuple):
    """The result of a similarity join.

    Attributes:
        components: ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for every row.
            If links were counted, also ``n_links``, the number of other rows that the row is similar to.
        links: Verified pairs of ``doc_id`` and ``similar_id``, sufficient to connect every component.
    """

    components: DataFrame
    links: DataFrame


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    count_links: bool = False,
) -> SimilarityResult:
    """Self-join a corpus on the Jaccard similarity of word shingles.

    Two documents are linked if their shingle sets meet the similarity threshold of ``scheme``. Shingles are ASCII
    case-insensitive and compared by 64-bit hash. A text shorter than a shingle counts as one shingle; a text that is
    null or has no words has no shingles and no links. Rows with the same id are each compared by their own text but
    share a component. Rows with a null id are not compared, and all their output columns are null. Other columns are
    ignored, and empty input returns an empty result.

    ``count_links`` also verifies links that do not affect the components. Exact duplicates add no cost, but the work
    is quadratic in the number of distinct texts in a near-duplicate cluster. Duplicate rows link to each other.
    """
    if shingle_words < 1 or not 0 < scheme.percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    shingle_sets = materialize_and_clean_shuffles(
        build_signature_sets(docs, shingle_words, scheme)
    )
    candidates = shingle_sets.filter(size("prefix") > 0)
    leader_comparisons = _compare_with_leaders(candidates, scheme.percent)
    leader_links = leader_comparisons.filter("similar").select(
        "doc_id", col("leader").alias("similar_id")
    )
    assignments = _assign_blocks(
        candidates, leader_comparisons, connected_components(leader_links)
    )
    block_pairs = _candidate_block_pairs(candidates, assignments)
    blocks = _load_blocks(candidates, assignments, block_pairs)
    duplicate_links = shingle_sets.select("doc_id", "twin").dropna()
    links = materialize_and_clean_shuffles(
        leader_links.union(duplicate_links).union(
            _verify_block_pairs(blocks, block_pairs, scheme.percent)
        )
    )
    labeled_docs = _with_component(
        shingle_sets.select("doc_id", "size", "fingerprint"),
        connected_components(links),
    )
    if count_links:
        docs_without_counts = materialize_and_clean_shuffles(labeled_docs)
        labeled_docs = with_link_counts(
            docs_without_counts, candidates, _block_count(), scheme.percent
        )
        drop_scratch_tables(docs_without_counts)
    column_renames = {"size": "n_shingles", "component": "component_id"}
    components = materialize_and_clean_shuffles(
        labeled_docs.drop("fingerprint").withColumnsRenamed(column_renames)
    )
    drop_scratch_tables(
        shingle_sets, leader_comparisons, assignments, block_pairs, blocks, labeled_docs
    )
    null_id_docs = docs.select(col("doc_id").cast("long")).filter(
        col("doc_id").isNull()
    )
    return SimilarityResult(
        components.unionByName(null_id_docs, allowMissingColumns=True), links
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Keep only the document with the minimum id in each :func:`similarity_join` component, preserving all columns.

    Texts without words and rows with a null id are all kept. Rows with the same id are kept or dropped together.
    """
    duplicates = similarity_join(docs, shingle_words, scheme).components.filter(
        col("doc_id") != col("component_id")
    )
    return unwrap_rows(
        join_with_prefilter(
            wrap_rows(docs, doc_id=col("doc_id").cast("long")),
            duplicates,
            ["doc_id"],
            "anti",
        )
    )


def _with_component(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _block_count() -> Column:
    """Return an aggregate for the number of blocks a group needs to meet the per-block document and shingle limits."""
    effective_size = greatest("size", lit(SHINGLES_PER_BLOCK // DOCUMENTS_PER_BLOCK))
    return ceil(F.sum(effective_size) / SHINGLES_PER_BLOCK)


def _compare_with_leaders(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each ``doc_id`` that has a ``leader`` other than itself, and whether the two are ``similar``.

    A signature's most representative document has the fewest shingles rarer than it, as indicated by a high ``reach``.
    """
    postings = candidates.select(
        "doc_id", "size", inline(F.slice("prefix", 1, SIGNATURES_FOR_LEADER))
    )
    leader_rank = struct((-col("reach") / col("size")).alias("shortfall"), "doc_id")
    signature_leaders = postings.groupBy("signature").agg(
        F.min(leader_rank).alias("best"), count("*").alias("holders")
    )
    leader_candidates = join_lookup(
        postings,
        signature_leaders.filter(col("holders") > 1),
        ["signature"],
        rows_per_key="holders",
    )
    doc_leaders = leader_candidates.groupBy("doc_id").agg(
        F.min("best").doc_id.alias("leader")
    )
    followers = materialize_and_clean_shuffles(
        doc_leaders.filter(col("doc_id") != col("leader"))
    )

    # Use a sort-merge join: followers and leaders both scale with the corpus, and read their sets from one shuffle.
    shingle_sets = candidates.select("doc_id", "size", "shared").hint("merge")
    leaders = shingle_sets.toDF("leader", "leader_size", "leader_shared").join(
        followers.groupBy("leader").count(), "leader"
    )
    pairs = join_lookup(
        followers.join(shingle_sets, "doc_id"),
        leaders,
        ["leader"],
        rows_per_key="count",
    )
    overlap = size(array_intersect("shared", "leader_shared")).cast("long")
    is_similar = (
        overlap * (100 + threshold_pct)
        >= (col("size") + col("leader_size")) * threshold_pct
    )
    leader_comparisons = materialize_and_clean_shuffles(
        pairs.select("doc_id", "leader", is_similar.alias("similar"))
    )
    drop_scratch_tables(followers)
    return leader_comparisons


def _assign_blocks(
    candidates: DataFrame, leader_comparisons: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return each candidate's ``doc_id``, current ``component``, bounded-size ``block``, and that block's ``side``.

    Blocks with the same ``side`` are already connected and need no comparison. Unmatched documents (``stray``), which
    are not similar to their leader and have no link yet, are grouped into blocks by leader; each such block gets its
    own ``side``.
    """
    failed_matches = (
        leader_comparisons.filter(~col("similar")).select("doc_id", "leader").distinct()
    )
    linked_ids = parents.select(
        explode(array("node", "parent")).alias("doc_id")
    ).distinct()
    unmatched_docs = failed_matches.join(linked_ids, "doc_id", "anti")
    doc_groups = materialize_and_clean_shuffles(
        _with_component(
            candidates.groupBy("doc_id").agg(F.sum("size").alias("size")), parents
        )
        .join(unmatched_docs, "doc_id", "left")
        .withColumns(
            {
                "stray": col("leader").isNotNull(),
                "home": coalesce("leader", "component"),
            }
        )
    )
    group_sizes = doc_groups.groupBy("home", "stray").agg(
        _block_count().alias("blocks"), count("*").alias("documents")
    )
    block_index = pmod(xxhash64("doc_id"), col("blocks"))
    # Sides sort by block count, so a signature's maximum side is the most expensive one to pair.
    side = struct(
        when(col("stray"), 1).otherwise(col("blocks")).alias("blocks"),
        "home",
        when(col("stray"), block_index).otherwise(-1).alias("number"),
    )
    doc_blocks = join_lookup(
        doc_groups, group_sizes, ["home", "stray"], rows_per_key="documents"
    ).select(
        "doc_id",
        "component",
        struct("home", "stray", block_index.alias("number")).alias("block"),
        side.alias("side"),
    )
    assignments = materialize_and_clean_shuffles(doc_blocks)
    drop_scratch_tables(parents, doc_groups)
    return assignments


def _candidate_block_pairs(candidates: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return ``left`` and ``right`` blocks that may contain a new link. A signature's main side is not self-joined."""
    block_bounds = _cross_side_signature_bounds(candidates, assignments)
    main_sides = block_bounds.groupBy("signature").agg(F.max("side").alias("main_side"))
    smaller_sides = block_bounds.join(main_sides, "signature").filter(
        col("side") != col("main_side")
    )
    join_condition = expr(
        "a.signature = b.signature AND a.side < b.side AND a.size <= b.reach AND b.size <= a.reach"
    )
    cross_side_pairs = (
        smaller_sides.alias("a")
        .join(block_bounds.alias("b"), join_condition)
        .select("a.block", "b.block")
    )
    self_pairs = assignments.filter("block.stray").select("block", "block")
    block_pairs = materialize_and_clean_shuffles(
        cross_side_pairs.toDF("left", "right").union(self_pairs).distinct()
    )
    drop_scratch_tables(block_bounds)
    return block_pairs


def _cross_side_signature_bounds(
    candidates: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the minimum ``size`` and maximum ``reach`` per block for each ``signature`` that spans multiple sides."""
    prefixes = materialize_and_clean_shuffles(
        candidates.hint("merge")
        .join(assignments, "doc_id")
        .select("block", "side", "size", "prefix")
    )
    postings = prefixes.select("block", "side", "size", inline("prefix"))
    # The smaller document in a similar pair always has reach >= size.
    min_partner_size = F.min(when(col("reach") >= col("size"), col("size"))).alias(
        "least_partner"
    )
    spans_sides = (F.min("side.home") != F.max("side.home")) | (
        F.min("side.number") != F.max("side.number")
    )
    signature_stats = postings.groupBy("signature").agg(
        min_partner_size, spans_sides.alias("disputed")
    )
    cross_side_signatures = materialize_and_clean_shuffles(
        signature_stats.filter(col("disputed") & col("least_partner").isNotNull())
    )
    bound_aggs = F.min("size").alias("size"), F.max("reach").alias("reach")
    grouped_postings = bitmap_prefilter(
        postings, cross_side_signatures, xxhash64("signature")
    ).groupBy("signature", "block", "side")
    block_bounds = materialize_and_clean_shuffles(
        grouped_postings.agg(*bound_aggs)
        .join(cross_side_signatures, "signature")
        .filter("reach >= least_partner")
    )
    drop_scratch_tables(prefixes, cross_side_signatures)
    return block_bounds


def _load_blocks(
    candidates: DataFrame, assignments: DataFrame, block_pairs: DataFrame
) -> DataFrame:
    """Return each paired ``block`` with the id, component, size and shared shingles of its ``documents``."""
    paired_blocks = block_pairs.select(
        explode(array("left", "right")).alias("block")
    ).distinct()
    paired_assignments = materialize_and_clean_shuffles(
        assignments.join(paired_blocks, "block", "semi")
    )
    shingle_sets = join_with_prefilter(
        candidates, paired_assignments, ["doc_id"], "inner"
    )
    documents = collect_list(struct("doc_id", "component", "size", "shared")).alias(
        "documents"
    )
    blocks = materialize_and_clean_shuffles(
        shingle_sets.groupBy("block").agg(documents)
    )
    drop_scratch_tables(paired_assignments)
    return blocks


def _verify_block_pairs(
    blocks: DataFrame, block_pairs: DataFrame, threshold_pct: int
) -> DataFrame:
    """Verify block pairs and return enough links to connect all components found to contain similar documents."""
    loaded_pairs = block_pairs.join(blocks.toDF("left", "ours"), "left").join(
        blocks.toDF("right", "theirs"), "right"
    )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            links_per_pair = [
                _find_spanning_links(left.values, right.values, threshold_pct)
                for left, right in zip(*batch.columns)
            ]
            endpoints = np.array(
                [link for links in links_per_pair for link in links], np.int64
            ).reshape(-1, 2)
            yield pa.record_batch(list(endpoints.T.copy()), ["doc_id", "similar_id"])

    return loaded_pairs.select("ours", "theirs").mapInArrow(
        verify_batches, "doc_id long, similar_id long"
    )


def _find_spanning_links(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs between two blocks, skipping those whose components are already connected."""
    match_indices = np.nonzero(are_similar(left, right, threshold_pct))
    id_pairs, component_pairs = (
        zip(
            *[
                block.field(name).to_numpy()[indices].tolist()
                for block, indices in zip((left, right), match_indices)
            ]
        )
        for name in ("doc_id", "component")
    )
    connected: dict[int, set[int]] = {}
    for link, (left_component, right_component) in zip(id_pairs, component_pairs):
        if right_component not in connected.setdefault(
            left_component, {left_component}
        ):
            merged = connected[left_component] | connected.get(
                right_component, {right_component}
            )
            connected.update(dict.fromkeys(merged, merged))
            yield link
