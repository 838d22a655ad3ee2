"""Verify pairwise Jaccard similarity between two bounded-size blocks of shingle sets.

A block is an Arrow array of structs, each with a set's ``size`` and the shingles ``shared`` with other sets.
"""

import numpy as np
import pyarrow as pa

MATMUL_BATCH_SHINGLES = 4096


def are_similar(
    left: pa.StructArray, right: pa.StructArray, threshold_pct: int
) -> np.ndarray:
    """Return a boolean matrix of the set pairs whose Jaccard similarity is at least ``threshold_pct`` percent."""
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    return (
        _intersection_sizes(left, right) * (100 + threshold_pct)
        >= size_sums * threshold_pct
    )


def _intersection_sizes(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Compute pairwise intersection sizes between two blocks as a product of incidence matrices."""
    shingle_sets = [block.field("shared") for block in (left, right)]
    shingles = [sets.flatten().to_numpy() for sets in shingle_sets]
    parent_indices = [sets.value_parent_indices().to_numpy() for sets in shingle_sets]
    common_shingles = np.intersect1d(*shingles)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), MATMUL_BATCH_SHINGLES):
        batch_shingles = common_shingles[start : start + MATMUL_BATCH_SHINGLES]
        matrices = [
            np.zeros((len(sets), len(batch_shingles)), np.float32)
            for sets in shingle_sets
        ]
        for matrix, values, row_indices in zip(matrices, shingles, parent_indices):
            col_indices = np.searchsorted(batch_shingles, values)
            in_batch = batch_shingles.take(col_indices, mode="clip") == values
            matrix[row_indices[in_batch], col_indices[in_batch]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
