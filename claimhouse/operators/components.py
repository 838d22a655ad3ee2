"""Connected components of a graph of 64-bit ids.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) contract each
component into a star rooted at its minimum id, in a number of iterations logarithmic in its size. Between
iterations, each task merges its local edges, and leaf nodes are pruned until their parent's component is
resolved, so later iterations process a shrinking core of the graph.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise, drop_scratch_tables

# With Spark's default of 10,000 rows per Arrow batch, a task holds two million edges in memory at a time.
BATCHES_PER_MERGE = 200
# Small partitions are coalesced, because merging more edges per task reduces the number of iterations.
LINKS_PER_TASK = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to ``parent``, the minimum id in its component.

    The minimum id of a component has no row of its own.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("parent")
    )
    return _contract_to_stars(edges.filter(col("node") != col("parent")))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Recursively contract the core of the graph, then attach each leaf to its parent's root."""
    distinct_edges = materialise(edges.distinct())
    num_partitions = max(math.ceil(distinct_edges.count() / LINKS_PER_TASK), 1)
    edges = materialise(_merge_within_tasks(distinct_edges.coalesce(num_partitions)))
    junctions = materialise(_find_junctions(edges))
    drop_scratch_tables(distinct_edges)
    if junctions.isEmpty():
        drop_scratch_tables(junctions)
        return edges
    core_edges, leaf_edges = (
        join_lookup(edges, junctions, ["node"], how, rows_per_key="links")
        for how in ("semi", "anti")
    )
    large_star_edges = materialise(_large_star(core_edges).distinct())
    core_stars = _contract_to_stars(_small_star(large_star_edges))
    stars = materialise(
        core_stars.union(
            _relink_to_grandparents(leaf_edges, core_stars.toDF("node", "least"))
        )
    )
    drop_scratch_tables(edges, junctions, large_star_edges, core_stars)
    return stars


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    return _relink_to_grandparents(edges, _min_parents(edges))


def _relink_to_grandparents(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    grandparents = min_parents.withColumnRenamed("node", "parent")
    return join_lookup(edges, grandparents, ["parent"], "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    new_node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined_df = join_lookup(edges, _min_parents(edges), ["node"])
    return joined_df.select(new_node.alias("node"), col("least").alias("parent"))


def _find_junctions(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with a parent and a degree (``links``) above 1. A graph with none is a star forest."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        count("*").alias("links"), bool_or(col("role") == "node").alias("has_parent")
    )
    return node_stats.filter(col("has_parent") & (col("links") > 1)).select(
        col("id").alias("node"), "links"
    )


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Run union-find on each bounded chunk of edges, replacing it with stars that connect the same ids."""
    batches_per_chunk = BATCHES_PER_MERGE

    def merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_per_chunk):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            left, right = indices.reshape(2, -1)
            root = np.arange(len(ids))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            has_parent = ids[root] != ids
            yield pa.record_batch(
                {"node": ids[has_parent], "parent": ids[root][has_parent]}
            )

    return edges.mapInArrow(merge_edges, "node long, parent long")
